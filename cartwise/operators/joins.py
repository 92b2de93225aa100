"""Skew-tolerant joins using broadcasting, key salting and Bloom filters."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType

from cartwise.session import shuffle_partitions
from cartwise.sources.scratch import materialize
from cartwise.sources.sizing import fits_broadcast, input_bytes, is_source_scan

HOT_KEY_SAMPLE = 0.02
# Target size of a sort or aggregation task, in rows, or in input bytes when rows are wide.
TASK_ROWS = 1_000_000
TASK_BYTES = 16 << 20
# Bloom filters are capped at 2^22 64-bit words so that they can always be broadcast.
FILTER_WORD_BITS = 22
# Below the cap, one word per few keys keeps the false positive rate under 1%.
MIN_FILTER_WORD_BITS = 15
KEYS_PER_WORD = 4


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a reliable size estimate, unless it is a source scan or broadcastable."""
    return df if is_source_scan(df) or fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    typical: DataFrame | None = None,
    min_salts: int = 1,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting the lookup if it fits and salting keys otherwise.

    ``how`` is an inner or any left join. Detecting hot keys requires a scan of ``df``; if that is
    expensive or impossible (e.g. for a stream), pass a ``typical`` DataFrame with the same hot keys.
    If none is available, use ``min_salts`` to salt every key. Inner joins also salt keys that are
    hot in ``lookup_df``.
    """
    if not fits_broadcast(lookup_df):
        is_semi_or_anti = how in ("left_semi", "left_anti")
        lookup_df = materialize_unless_small(
            lookup_df.select(*on).distinct() if is_semi_or_anti else lookup_df
        )
        if not fits_broadcast(lookup_df):
            # A left join needs all lookup rows for a key together to detect unmatched rows.
            sides = [typical or df, lookup_df] if how == "inner" else [typical or df]
            return _salted_join(
                df, lookup_df, list(on), how, estimate_key_load(sides, on), min_salts
            )
    return df.join(broadcast(lookup_df), list(on), how)


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives."""
    word_col, bits_col = (unique_column_name(name, df) for name in ("_word", "_bits"))
    hash_sql = f"xxhash64({', '.join(on)})"
    needed_bits = (keys_df.count() // KEYS_PER_WORD).bit_length()
    word_bits = min(max(needed_bits, MIN_FILTER_WORD_BITS), FILTER_WORD_BITS)
    word_index = expr(f"shiftrightunsigned({hash_sql}, {64 - word_bits})").alias(
        word_col
    )
    key_mask = expr(
        " | ".join(f"shiftleft(1L, int({hash_sql} >> {6 * n} & 63))" for n in range(4))
    )
    bloom = materialize(
        keys_df.groupBy(word_index).agg(bit_or(key_mask).alias(bits_col))
    )
    probed = df.select("*", word_index).join(broadcast(bloom), word_col)
    return probed.filter(col(bits_col).bitwiseAND(key_mask) == key_mask).drop(
        word_col, bits_col
    )


def selective_semi_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join when few rows match, reducing shuffle with a Bloom filter if ``keys_df`` is large."""
    if not fits_broadcast(keys_df):
        keys_df = materialize_unless_small(keys_df.select(*on).distinct())
    if not fits_broadcast(keys_df):
        df = materialize(bloom_filter_rows(df, keys_df, on))
    return lookup_join(df, keys_df, on, "left_semi")


def estimate_task_count(df: DataFrame, count: float) -> int:
    """Estimate the number of tasks needed to process ``count`` rows derived from ``df``."""
    if count <= TASK_ROWS:
        return 1
    spark = df.sparkSession
    tasks_by_bytes = min(input_bytes(df) // TASK_BYTES, shuffle_partitions(spark))
    return max(
        math.ceil(count / TASK_ROWS),
        tasks_by_bytes,
        spark.sparkContext.defaultParallelism,
    )


class KeyLoad(NamedTuple):
    """The hot keys (see `find_hot_keys`) and required task count of a join or aggregation."""

    hot: DataFrame
    tasks: int


def estimate_key_load(
    sides: Sequence[DataFrame], on: Sequence[str], growth: float = 1
) -> KeyLoad:
    """Estimate hot keys and task count from a sample; ``growth`` scales row counts for task sizing."""
    count_cols = [f"_count_{i}" for i in range(len(sides))]
    samples = (
        side.select(*on, lit(count_col).alias("_side")).sample(
            HOT_KEY_SAMPLE, seed=i << 20
        )
        for i, (side, count_col) in enumerate(zip(sides, count_cols))
    )
    count_exprs = (
        count_if(col("_side") == count_col).alias(count_col) for count_col in count_cols
    )
    counts = materialize(
        reduce(lambda a, b: a.union(b), samples).groupBy(*on).agg(*count_exprs)
    )
    product = math.prod(col(count_col) / HOT_KEY_SAMPLE for count_col in count_cols)
    output_per_key = when(reduce(lambda a, b: a & b, map(isnotnull, on)), product)
    totals = counts.select(F.sum(output_per_key), *map(F.sum, count_cols)).first()
    output_rows, *sample_sizes = (total or 0 for total in totals)
    estimated_rows = growth * max(output_rows, sum(sample_sizes) / HOT_KEY_SAMPLE)
    tasks = max(estimate_task_count(side, estimated_rows) for side in sides)

    partitions = max(tasks, shuffle_partitions(counts.sparkSession))
    partition_sizes = (max(1, total / partitions) for total in sample_sizes)
    salts = [
        ceil(col(count_col) / size)
        for count_col, size in zip(count_cols, partition_sizes)
    ]
    salts_by_output = try_divide(
        output_per_key, math.prod(salts[1:], start=lit(TASK_ROWS))
    )
    salts[0] = greatest(salts[0], ceil(salts_by_output))
    key_salts = counts.select(*on, array(salts).cast("array<int>").alias("_salts"))
    return KeyLoad(key_salts.filter("array_max(_salts) > 1"), tasks)


def find_hot_keys(sides: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Return keys too large for one shuffle partition, with the salt count per side (``_salts``).

    Regardless of the data, each side has fewer such keys than there are partitions.
    """
    return estimate_key_load(sides, on).hot


def _stripe(df: DataFrame, num_salts: Column) -> Column:
    """Compute a salt: row values spread rows within a partition, the partition ID spreads duplicates."""
    hashable_cols = [
        f"`{field.name}`" for field in df.schema if _is_hashable(field.dataType)
    ]
    return pmod(xxhash64(spark_partition_id(), *hashable_cols), num_salts).cast("int")


def _is_hashable(data_type: DataType) -> bool:
    return isinstance(
        data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        AtomicType,
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    load: KeyLoad,
    min_salts: int,
) -> DataFrame:
    """Join with two-sided salting, so that matching rows share exactly one pair of salts.

    Each side is split by its own salt and replicated across the other side's salts.
    """
    names = ("_key", "_salts", "_salt", "_table_salt")
    key_col, salts_col, left_salt, right_salt = (
        unique_column_name(name, df, lookup_df) for name in names
    )
    num_salts = {
        left_salt: greatest(get(salts_col, 0), lit(min_salts)),
        right_salt: greatest(get(salts_col, 1), lit(1)),
    }
    # Wrap the key in a struct so that hot null keys also match their salt counts.
    hot_keys = broadcast(
        load.hot.select(struct(*on).alias(key_col), col("_salts").alias(salts_col))
    )

    def add_salts(side: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_counts = side.withColumn(key_col, struct(*on)).join(
            hot_keys, key_col, "left"
        )
        salted = with_counts.withColumn(own_salt, _stripe(side, num_salts[own_salt]))
        other_salt_values = explode(sequence(lit(0), num_salts[other_salt] - 1))
        replicated = salted.withColumn(other_salt, other_salt_values).drop(
            key_col, salts_col
        )
        if load.tasks == 1 or df.isStreaming:
            return replicated
        return replicated.repartition(load.tasks, *on, left_salt, right_salt)

    salt_cols = [left_salt, right_salt]
    return (
        add_salts(df, *salt_cols)
        .join(add_salts(lookup_df, *salt_cols[::-1]), on + salt_cols, how)
        .drop(*salt_cols)
    )
