"""Helpers for merging batches of changes into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, xxhash64

from cartwise.operators.joins import selective_semi_join
from cartwise.sources.batches import BatchTable
from cartwise.sources.sizing import fits_broadcast

# A batch that changes this fraction of a table touches nearly every file, so pruning cannot help.
INDEXED_SHARE = 0.05


def read_versions_for_keys(
    table: BatchTable, changes: DataFrame, key: Sequence[str], before: int
) -> DataFrame:
    """Read the row versions written prior to batch ``before`` for the keys in ``changes``.

    For a large table, only the key index and the files containing those keys are read, and little
    beyond the matching rows is shuffled. Large batches bypass the index.
    """
    versions = table.versions(before)
    if (
        not fits_broadcast(versions)
        and changes.count() < INDEXED_SHARE * versions.count()
    ):
        typed_keys = (col(name).cast(versions.schema[name].dataType) for name in key)
        key_hashes = changes.select(xxhash64(*typed_keys).alias("key_hash"))
        index_entries = selective_semi_join(
            table.key_index(key, before), key_hashes, ["key_hash"]
        )
        matching_files = index_entries.select("file").distinct().collect()
        versions = table.versions_in([file for (file,) in matching_files])
    return selective_semi_join(versions, changes, key)


def read_state_for_keys(
    table: BatchTable, changes: DataFrame, key: Sequence[str], before: int
) -> DataFrame:
    """Read the table state prior to batch ``before`` for the keys in ``changes``."""
    return table.fold(read_versions_for_keys(table, changes, key, before))


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal-sized ranges of ``order_col``, which must not contain nulls."""
    fractions = [n / num_ranges for n in range(1, num_ranges + 1)]
    quantiles = df.select(
        percentile_approx(order_col, fractions, 100).cast("array<string>")
    )
    ranges, remaining = [], df
    for upper_bound in (quantiles.first()[0] or [None] * num_ranges)[:-1]:
        is_within = col(order_col) <= lit(upper_bound).cast(
            df.schema[order_col].dataType
        )
        ranges.append(remaining.filter(is_within))
        remaining = df.filter(~is_within)
    return [*ranges, remaining]
