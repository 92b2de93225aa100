"""Users with nearly the same purchase history, found by MinHash without comparing all users.

In each tree of an LSH forest (Bawa, Condie and Ganesan, 2005) users are sorted by a row of hashes
and compared with the next few. That compares all pairs of a small bucket, and parts a crowded one
by its further hashes. The more hashes it takes to part a user from the crowd, the likelier a true
neighbour is missed, so such users get further rounds with fresh hashes. Recall therefore does not
fall as the data grows. Those rounds sort only the buckets that such a user falls into.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import sorted_list, top_per_group, union_all
from cartwise.operators.joins import lookup_join, bloom_filter_rows
from cartwise.operators.pairs import symmetrize_pairs
from cartwise.session import shuffle_partitions
from cartwise.sources.scratch import materialize

NUM_HASHES = 64
NUM_TREES = 32
# Which hashes, counted from a tree's first, give the eight bytes of its sort key.
KEY_HASHES = (0, 1, 3, 7, 12, 20, 30, 44)
COMPARISON_WINDOW = 6
# So many bytes of the key make a bucket in the further rounds.
BUCKET_BYTES = 3
# A tree is sorted in ranges of about so many users.
RANGE_USERS = 250_000
# By how many standard errors a signature may understate a similarity and still be checked.
SIGNATURE_SLACK = 2.5


def similar_users(
    owned: DataFrame, min_families: int, min_similarity: float, miss_rate: float = 0.02
) -> DataFrame:
    """A neighbour for nearly every user who has one with Jaccard similarity ``min_similarity``.

    The search for a user ends once a neighbour would have been missed with a chance of
    ``miss_rate`` at most. It ends for all once those still open are at most that share of the users
    found. The reported ``similarity`` is exact; ``suggestions`` are the neighbour's other families.
    """
    histories = Baskets.of(owned, "user_id")
    sizes = histories.sizes().filter(col("size") >= min_families)
    seekers = materialize(sizes.select("user_id", lit(1.0).alias("doubt")))
    found = []
    for round_no in count():
        profiles = _minhash_signatures(histories, min_families, round_no)
        met = _find_candidates(profiles, min_similarity, seekers if round_no else None)
        options = _verify_candidates(met, seekers, histories, min_similarity)
        best = top_per_group(
            options, ["user_id"], [desc("similarity"), "neighbour_id"], 1
        )
        found.append(materialize(best.drop("slot")))

        missed = F.pow(1 - F.pow(lit(min_similarity), "depth"), NUM_TREES)
        unmatched = seekers.join(found[-1], "user_id", "left_anti").join(met, "user_id")
        doubts = unmatched.select("user_id", (col("doubt") * missed).alias("doubt"))
        seekers = materialize(doubts.filter(col("doubt") > miss_rate))
        if seekers.count() <= miss_rate * union_all(found).count():
            return _with_suggestions(
                union_all(found), histories.items.toDF("user_id", "family_no")
            )


def _minhash_signatures(
    histories: Baskets, min_families: int, round_no: int
) -> DataFrame:
    """Each user's ``hashes``, and as ``own`` the id, size and two more bits of each hash."""
    draw = f"xxhash64('{round_no}', item)"
    short = histories.short.filter(size("items") >= min_families)
    least = "array_min(transform(drawn, one -> hash(one, seed))) & 1023"
    users = short.selectExpr(
        "user_id", f"transform(items, item -> {draw}) AS drawn"
    ).selectExpr(
        "user_id",
        "bigint(size(drawn)) AS size",
        f"transform(sequence(0, {NUM_HASHES - 1}), seed -> {least}) AS hashes",
    )
    if histories.long is not None:
        drawn = histories.long.selectExpr("user_id", f"{draw} AS drawn").groupBy(
            "user_id"
        )
        minima = ", ".join(
            f"min(hash(drawn, {seed})) & 1023" for seed in range(NUM_HASHES)
        )
        long = drawn.agg(expr("count(*) size"), expr(f"array({minima}) hashes"))
        users = users.union(long.filter(col("size") >= min_families))
    low, high = (
        f"aggregate(hashes, 0L, (s, h) -> shiftleft(s, 1) | bit_get(h, {n}))"
        for n in (8, 9)
    )
    own = f"struct(user_id, size, {low} AS low, {high} AS high) AS own"
    return materialize(users.selectExpr(own, "hashes"))


def _find_candidates(
    profiles: DataFrame, min_similarity: float, seekers: DataFrame | None
) -> DataFrame:
    """Each user's plausible ``partners``, and the mean ``depth`` at which few others remain.

    Given ``seekers``, only their buckets are searched.
    """
    chance = min_similarity + (1 - min_similarity) / 4
    differing = NUM_HASHES * (1 - chance) + SIGNATURE_SLACK * math.sqrt(
        NUM_HASHES * chance * (1 - chance)
    )
    order = Window.partitionBy("range", "tree").orderBy("key", "lot")

    def partner(other: str) -> str:
        return f"""if(bit_count(own.low ^ {other}.low | own.high ^ {other}.high) <= {differing}
            AND least(own.size / {other}.size, {other}.size / own.size) >= {min_similarity},
            {other}.user_id, NULL)"""

    following = {
        f"next_{n}": lead("own", n).over(order) for n in range(1, COMPARISON_WINDOW + 1)
    }
    beyond = {
        side.__name__: side("key", COMPARISON_WINDOW).over(order)
        for side in (lead, lag)
    }
    shared_bytes = (f"(64 - length(bin(key ^ {side}))) DIV 8" for side in beyond)

    key = " | ".join(
        f"shiftleft(hashes[(tree * {NUM_HASHES // NUM_TREES} + {step}) % {NUM_HASHES}] & 255L, {56 - 8 * at})"
        for at, step in enumerate(KEY_HASHES)
    )
    seats = profiles.selectExpr("*", f"explode(sequence(0, {NUM_TREES - 1})) AS tree")
    seats = seats.selectExpr(
        "own", "tree", f"{key} AS key", "hash(tree, own.user_id) AS lot"
    )
    least_depth = 1
    if seekers is not None:
        bucket = shiftright("key", 64 - 8 * BUCKET_BYTES).alias("bucket")
        seats = seats.select("*", "own.user_id", bucket)
        sought = bloom_filter_rows(seats, seekers, ["user_id"]).select("tree", "bucket")
        seats = bloom_filter_rows(seats, materialize(sought), ["tree", "bucket"])
        least_depth = BUCKET_BYTES

    met = (
        _assign_ranges(seats, profiles.count())
        .withColumns(following | beyond)
        .selectExpr(
            "own.user_id",
            f"array_compact(array({', '.join(map(partner, following))})) AS partners",
            f"greatest({least_depth - 1}, {', '.join(shared_bytes)}) + 1 AS depth",
        )
    )
    partners = array_distinct(flatten(collect_set("partners"))).alias("partners")
    return materialize(
        met.groupBy("user_id").agg(partners, avg("depth").alias("depth"))
    )


def _assign_ranges(seats: DataFrame, users: int) -> DataFrame:
    """Add each seat's ``range`` within its tree. The seats of a few drawn users are the borders."""
    one_in = max(RANGE_USERS, users // shuffle_partitions(seats.sparkSession))
    place = struct("key", "lot")
    drawn = seats.filter(pmod(xxhash64("own.user_id"), lit(one_in)) == 0)
    borders = materialize(
        drawn.groupBy("tree").agg(collect_list(place).alias("borders"))
    )
    passed = size(F.filter("borders", lambda border: border <= place))
    return seats.join(broadcast(borders), "tree", "left").withColumn("range", passed)


def _verify_candidates(
    met: DataFrame, seekers: DataFrame, histories: Baskets, min_similarity: float
) -> DataFrame:
    """The exact ``similarity`` of each of the ``seekers`` with the similar users that they met."""

    def of_seekers(pairs: DataFrame) -> DataFrame:
        return symmetrize_pairs(pairs, "user_id", "neighbour_id").join(
            seekers, "user_id", "left_semi"
        )

    pairs = of_seekers(
        met.selectExpr("user_id AS left", "explode(partners) AS right")
    ).selectExpr(
        "least(user_id, neighbour_id) AS left",
        "greatest(user_id, neighbour_id) AS right",
    )
    compared = pairs = materialize(pairs.distinct())
    for side in ("left", "right"):
        arrays = histories.short.selectExpr(
            f"user_id AS {side}", f"items AS {side}_items"
        )
        compared = lookup_join(compared, arrays, [side], typical=pairs)
    both = "left_items, right_items"
    similarity = (
        f"size(array_intersect({both})) / size(array_union({both})) AS similarity"
    )
    scored = compared.selectExpr("left", "right", similarity)
    if histories.long is not None:
        scored = scored.union(_long_history_similarities(pairs, histories))
    return of_seekers(scored.filter(col("similarity") >= min_similarity))


def _long_history_similarities(pairs: DataFrame, histories: Baskets) -> DataFrame:
    """The ``similarity`` of those ``pairs`` that have a long history, compared row by row."""
    long = histories.long
    directed = symmetrize_pairs(pairs, "user_id", "neighbour_id")
    involved = materialize(lookup_join(directed, long, ["user_id"], "left_semi"))
    theirs = lookup_join(
        histories.items.toDF("neighbour_id", "item"), involved, ["neighbour_id"]
    )
    marked = lookup_join(
        theirs, long.withColumn("owned", lit(True)), ["user_id", "item"], "left"
    )
    overlaps = marked.groupBy("user_id", "neighbour_id").agg(
        F.count("owned").alias("shared"), count_if(isnull("owned")).alias("others")
    )
    return overlaps.join(long.groupBy("user_id").count(), "user_id").selectExpr(
        "user_id AS left",
        "neighbour_id AS right",
        "shared / (count + others) AS similarity",
    )


def _with_suggestions(chosen: DataFrame, items: DataFrame) -> DataFrame:
    theirs = lookup_join(
        chosen, items.toDF("neighbour_id", "family_no"), ["neighbour_id"]
    )
    marked = lookup_join(
        theirs, items.withColumn("owned", lit(True)), items.columns, "left"
    )
    suggestion = when(isnull("owned"), col("family_no"))
    return marked.groupBy(*chosen.columns).agg(
        sorted_list(suggestion).alias("suggestions")
    )
