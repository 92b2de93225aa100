"""SimHash near-duplicate detection, with candidates generated from deletion-variant signatures.

Two fingerprints within Hamming distance 3 differ by at most one bit in one of their two halves.
Each distinct half is indexed by its variants with one bit replaced by a wildcard, so an equi-join
finds the halves at distance 1 (Zhang et al., "HmSearch", 2013). At most two halves share a
signature, so that join has no hot keys.

Fingerprints whose halves are equal or one bit apart form a bucket, in which distances are verified.
An oversized bucket is split recursively on its other half. Splitting loses no edges, and stops at
the latest when too few free bits remain to form a large bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartwise.llm.columns import to_utf8_bytes
from cartwise.llm.components import find_connected_components
from cartwise.llm.tasks import map_partitions, make_column_udf
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join, unique_column_name
from cartwise.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Maximum number of fingerprints compared per bucket. Affects the query plan, not the result.
BUCKET_SIZE = 2_048
_MAX_HASHES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_HASHES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_HASHES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (``left``, ``right``) edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within Hamming distance
    ``max_distance``, but each bucket emits at most one edge per member instead of every pair.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one wildcard reach distances from 0 to 3")
    members = fingerprints.selectExpr("0L AS bucket", "0 AS free_from", "fingerprint")
    final_buckets = []
    for width in (32, 16, 8, 4):
        bucketed = materialize(_split_buckets(members, width))
        # After the last split, four free bits and four wildcards limit a bucket to 256 members.
        is_oversized = (col("size") > bucket_size) & lit(width > 4)
        final_buckets.append(bucketed.filter(~is_oversized))
        members = bucketed.filter(is_oversized).drop("size")
        if members.isEmpty():
            break
    buckets = (
        union_all(final_buckets)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return map_partitions(
        buckets.select("members"), find_edges, "left long, right long"
    ).distinct()


def _split_buckets(members: DataFrame, width: int) -> DataFrame:
    """Split each bucket's free bits into two ``width``-bit segments and rebucket on each."""
    segment_keys = ["bucket", "shift", "segment"]
    halves = members.selectExpr(
        "*", f"explode(array(free_from, free_from + {width})) AS shift"
    )
    segment_expr = (
        f"shiftrightunsigned(fingerprint, shift) & {(1 << width) - 1}L AS segment"
    )
    segments = halves.selectExpr("bucket", "shift", segment_expr, "fingerprint")
    segment_counts = segments.groupBy(*segment_keys).agg(count("*").alias("size"))

    variants = segment_counts.selectExpr(
        "*", f"explode(sequence(0, {width - 1})) AS wildcard"
    ).selectExpr(
        "bucket",
        "shift",
        "wildcard",
        "segment & ~shiftleft(1L, wildcard) AS known",
        "bit_get(segment, wildcard) AS hidden",
        "size",
    )
    signature_keys = ["bucket", "shift", "wildcard", "known"]
    zeros, ones = (
        variants.filter(f"hidden = {bit}").select(
            *signature_keys, col("size").alias(f"size_{bit}")
        )
        for bit in (0, 1)
    )
    one_bit_matches = zeros.join(ones.hint("merge"), signature_keys).selectExpr(
        *signature_keys,
        "explode(array(known, known | shiftleft(1L, wildcard))) AS segment",
        "size_0 + size_1 AS size",
    )
    exact_matches = segment_counts.filter("size > 1").selectExpr(
        "*", "-1 AS wildcard", "segment AS known"
    )
    bucket_mapping = one_bit_matches.unionByName(exact_matches).select(
        *segment_keys, xxhash64(*signature_keys).alias("target"), "size"
    )
    return lookup_join(segments, materialize(bucket_mapping), segment_keys).selectExpr(
        "target AS bucket", f"shift ^ {width} AS free_from", "fingerprint", "size"
    )


def _find_spanning_edges(
    buckets: Iterator[dict], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    for bucket in buckets:
        unvisited = np.sort(np.array(bucket["members"], np.int64))
        while len(unvisited) > 1:
            root = int(unvisited[0])
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                distances = np.bitwise_count(
                    (frontier[:, None] ^ unvisited).view(np.uint64)
                )
                is_neighbour = (distances <= max_distance).any(axis=0)
                frontier = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                yield from zip(frontier.tolist(), repeat(root))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    The full ``text`` is split on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle forms one shingle. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved, ``component_id`` is null only if every id in the group is
    null, empty input gives empty output, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_udf = make_column_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select("doc_id", simhash_udf(to_utf8_bytes("text")).alias("fingerprint"))
    )
    agg_exprs = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
    distinct = materialize(doc_fingerprints.groupBy("fingerprint").agg(*agg_exprs))

    labels = find_connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "label")
    labelled = lookup_join(distinct, labels, ["fingerprint"], "left")
    duplicates = labelled.filter("copies > 1 OR label IS NOT NULL").select(
        "fingerprint", "first_id", coalesce("label", "fingerprint").alias("label")
    )
    duplicates = materialize(duplicates)
    component_ids = duplicates.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(duplicates, component_ids, ["label"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id``, including null, are treated as one document and deduplicated to
    the row whose text sorts first. Texts are shuffled only if there are too many dropped ids to
    broadcast.
    """
    join_key = unique_column_name("identity", docs)
    keep_col = unique_column_name("stays", docs)
    key_expr = struct("doc_id").alias(join_key)
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    keep_flags = groups.groupBy(key_expr).agg(
        expr("bool_or(doc_id <=> component_id)").alias(keep_col),
        count("*").alias("n_rows"),
    )
    duplicate_ids = materialize(
        keep_flags.filter(f"NOT {keep_col} OR n_rows > 1").drop("n_rows")
    )

    keyed_docs = docs.select("*", key_expr)
    unique_docs = lookup_join(keyed_docs, duplicate_ids, [join_key], "left_anti").drop(
        join_key
    )
    if duplicate_ids.filter(keep_col).isEmpty():
        return unique_docs
    duplicate_rows = lookup_join(
        keyed_docs, duplicate_ids.filter(keep_col), [join_key], "left_semi"
    )
    deduplicated = duplicate_rows.groupBy(join_key).agg(
        min_by(struct("*"), struct("text")).alias("first")
    )
    return unique_docs.unionByName(deduplicated.select("first.*").drop(join_key))
