"""Exact co-occurrence counts for item pairs in baskets of any length.

Pairs in short baskets are enumerated directly, at bounded cost. In long baskets, a pair's support
is bounded by that of its rarer item, so only pairs that could reach the minimum support given that
upper bound are looked up. The remaining pairs, whose items reach the minimum support in long
baskets alone, are generated in tiles distributed across the cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from cartwise.operators.baskets import Baskets, as_arrays
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.session import shuffle_partitions
from cartwise.sources.scratch import materialize
from cartwise.sources.sizing import fits_broadcast

TILE_ITEMS = 500


class Pairs(NamedTuple):
    """Pairs of items, with ``left`` < ``right``.

    ``supports`` has the scope and ``support`` of each pair that meets the minimum support.
    ``occurrences`` has a row with the basket's keys (and ``left_detail``, ``right_detail``) for
    every occurrence of those pairs, and may also include occurrences of infrequent pairs.
    """

    supports: DataFrame
    occurrences: DataFrame


def frequent_pairs(baskets: Baskets, min_support: Column | int) -> Pairs:
    """Return pairs that occur in at least ``min_support`` baskets within their scope."""
    return count_pairs(
        baskets, baskets.scope, min_support, baskets.common_items(min_support)
    )


def count_pairs(
    baskets: Baskets,
    scope: Sequence[str],
    min_support: Column | int,
    relevant_items: DataFrame | None = None,
) -> Pairs:
    """Count pairs grouped by ``scope``, which can be any subset of the basket keys.

    ``relevant_items`` is a pruning hint: pairs containing any other item may be omitted.
    """
    occurrences = pairs_within(baskets.short, baskets.keys)
    if relevant_items is not None and fits_broadcast(
        relevant_items := materialize_unless_small(relevant_items)
    ):
        for side in ("left", "right"):
            side_items = broadcast(relevant_items.withColumnRenamed("item", side))
            occurrences = occurrences.join(side_items, [*scope, side], "left_semi")
    counts = occurrences.groupBy(*scope, "left", "right").agg(
        count("*").alias("support")
    )
    if baskets.long is None:
        return Pairs(counts.filter(col("support") >= min_support), occurrences)
    combined = add_long_baskets(counts, baskets.long, baskets.keys, scope, min_support)
    return Pairs(combined.supports, occurrences.unionByName(combined.occurrences))


def pairs_within(short: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate all item pairs in each short basket."""
    subsequent_items = F.slice("items", col("i") + 2, size("items"))
    pairs = short.select("*", posexplode("items").alias("i", "left"))
    pairs = pairs.select("*", posexplode(subsequent_items).alias("j", "right"))
    details = []
    if "details" in short.columns:
        details = [
            expr("details[i] left_detail"),
            expr("details[i + j + 1] right_detail"),
        ]
    return pairs.select(*keys, "left", "right", *details)


def new_pairs_within(short: DataFrame, new_detail: Column | int) -> DataFrame:
    """Generate the pairs in each short basket where at least one item has ``new_detail``."""
    exploded = short.select("*", posexplode("items").alias("i", "one"))
    new_items = exploded.filter(expr("details[i]") == new_detail)
    pairs = new_items.select("*", posexplode("items").alias("j", "other"))
    return _order_pair_members(
        pairs.filter((expr("details[j]") != new_detail) | expr("i < j")), []
    )


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Emit each pair in both directions, as ``source`` and ``target`` columns."""
    directions = expr("stack(2, left, right, right, left)").alias(source, target)
    return pairs.select(
        directions, *(name for name in pairs.columns if name not in ("left", "right"))
    )


def add_long_baskets(
    short_counts: DataFrame,
    long: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str],
    min_support: Column | int,
) -> Pairs:
    """Add long-basket support to ``short_counts``. The returned occurrences cover only ``long``.

    Pairs are enumerated only among core items: those in at least ``min_support`` long baskets.
    """
    item_key = [*scope, "item"]
    pair_key = [*scope, "left", "right"]
    item_counts = long.groupBy(*item_key).agg(count("*").alias("holders"))
    item_counts = materialize(
        item_counts.withColumn("is_core", col("holders") >= min_support)
    )
    stats = item_counts.selectExpr("count_if(is_core)", "nvl(max(holders), 0)")
    num_core_items, max_item_count = stats.first()

    prefiltered = materialize_unless_small(
        short_counts.filter(col("support") + max_item_count >= min_support)
    )
    for side in ("left", "right"):
        aliases = [
            f"item AS {side}",
            f"holders AS {side}_holders",
            f"is_core AS {side}_is_core",
        ]
        prefiltered = lookup_join(
            prefiltered,
            item_counts.selectExpr(*scope, *aliases),
            [*scope, side],
            "left",
        )
    max_long_support = expr("least(nvl(left_holders, 0), nvl(right_holders, 0))")
    candidates = materialize(
        prefiltered.filter(col("support") + max_long_support >= min_support)
    )

    non_core_pairs = candidates.filter(
        (max_long_support > 0) & expr("NOT (left_is_core AND right_is_core)")
    )
    occurrences = _find_pairs(non_core_pairs, long, keys, scope)
    if num_core_items > 1:
        core_items = lookup_join(
            long, item_counts.filter("is_core"), item_key, "left_semi"
        )
        occurrences = occurrences.unionByName(tiled_pairs(core_items, keys))

    partial_counts = occurrences.select(*pair_key, lit(1).alias("support"))
    partial_counts = partial_counts.unionByName(candidates.select(*pair_key, "support"))
    supports = partial_counts.groupBy(*pair_key).agg(F.sum("support").alias("support"))
    return Pairs(supports.filter(col("support") >= min_support), occurrences)


def _as_member(items: DataFrame, name: str) -> DataFrame:
    return items.withColumnsRenamed({"item": name, "detail": f"{name}_detail"})


def _order_pair_members(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each pair's ``one`` and ``other`` into ``left`` and ``right``."""
    columns = []
    for suffix in ("", "_detail") if "one_detail" in pairs.columns else ("",):
        columns.append(
            expr(f"if(one < other, one{suffix}, other{suffix}) AS left{suffix}")
        )
        columns.append(
            expr(f"if(one < other, other{suffix}, one{suffix}) AS right{suffix}")
        )
    return pairs.select(*keys, *columns)


def _find_pairs(
    pairs: DataFrame, long: DataFrame, keys: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Find occurrences of ``pairs`` in long baskets, joining on the rarer item first."""
    rarer_first = pairs.select(
        *scope,
        expr("if(left_holders <= right_holders, left, right) AS one"),
        expr("if(left_holders <= right_holders, right, left) AS other"),
    )
    partial_matches = lookup_join(rarer_first, _as_member(long, "one"), [*scope, "one"])
    return _order_pair_members(
        lookup_join(partial_matches, _as_member(long, "other"), [*keys, "other"]), keys
    )


def tiled_pairs(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate each basket's pairs from blocks of about `TILE_ITEMS` items, one tile per block pair."""
    block_counts = items.groupBy(*keys).agg(ceil(count("*") / TILE_ITEMS).alias("n"))
    with_block = lookup_join(items, block_counts, keys).withColumn(
        "block", pmod(xxhash64("item"), "n")
    )
    blocks = materialize(as_arrays(with_block, [*keys, "n", "block"]))

    other_blocks = blocks.drop("n").withColumnsRenamed(
        {"block": "other_block", "items": "other_items", "details": "other_details"}
    )
    tiles = blocks.withColumn("other_block", explode(sequence("block", col("n") - 1)))
    tiles = tiles.join(other_blocks, [*keys, "other_block"])
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    tiles = tiles.repartition(
        shuffle_partitions(items.sparkSession), *keys, "block", "other_block"
    )

    pairs = tiles.select("*", posexplode("items").alias("i", "one"))
    pairs = pairs.select("*", posexplode("other_items").alias("j", "other"))
    if "details" in blocks.columns:
        pairs = pairs.selectExpr(
            "*", "details[i] one_detail", "other_details[j] other_detail"
        )
    return _order_pair_members(pairs.filter("block < other_block OR i < j"), keys)
