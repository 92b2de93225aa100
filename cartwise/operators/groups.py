"""Skew-resistant grouping and ranking that never shuffle a hot key's raw rows to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from cartwise.operators.joins import estimate_key_load, lookup_join
from cartwise.session import shuffle_partitions
from cartwise.sources.scratch import materialize
from cartwise.sources.sizing import has_small_input, requires_shuffle

REPEAT_BLOCK = 10_000
# Groups that would fill more than this many tasks need partial aggregation before the shuffle.
LARGEST_GROUP_TASKS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sorted_list(column: Column | str) -> Column:
    """Aggregate a group's non-null values into an array sorted ascending."""
    return sort_array(collect_list(column))


def collect_sorted_sets(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Collect each key's distinct values into the array column ``name``, sorted ascending.

    Rows are deduplicated across the cluster first, so a task receives only the values it outputs.
    Use this for final output only; intermediate results should keep one row per key and value.
    """
    return (
        df.select(*keys, value_col)
        .distinct()
        .groupBy(*keys)
        .agg(sorted_list(value_col).alias(name))
    )


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    within: Sequence[str] = (),
    typical: DataFrame | None = None,
    growth: float = 1,
) -> DataFrame:
    """Aggregate by ``keys`` and ``within`` when there are nearly as many groups as rows.

    Map-side aggregation of such data uses a lot of memory and saves little. Instead, rows are
    repartitioned by ``keys`` into partitions of bounded size, and hot keys are salted by
    ``within``. Sizes are estimated from a sample of ``df``, or of ``typical``, where each row
    represents ``growth`` input rows. Only the few groups that would fill many tasks are partially
    aggregated before the shuffle.
    """
    group_cols, skewed_parts = [*keys, *within], []
    if not has_small_input(df):
        if typical is None and requires_shuffle(df):
            df = materialize(df)
        hot_keys, num_tasks = estimate_key_load([typical or df], keys, growth)
        if num_tasks > 1 and within:
            salt = pmod(xxhash64(*within), get("_salts", 0))
            df = df.join(broadcast(hot_keys), list(keys), "left").withColumn(
                "_stripe", salt
            )
            df = df.repartition(num_tasks, *keys, "_stripe")
            group_cols.append("_stripe")
        elif num_tasks > 1:
            # Wrap the keys in a struct to make the join null-safe.
            join_key = struct(*keys)
            oversized_keys = hot_keys.filter(
                get("_salts", 0) > LARGEST_GROUP_TASKS
            ).select(join_key.alias("_huge"))
            if not oversized_keys.isEmpty():
                skewed_parts.append(
                    df.join(
                        broadcast(oversized_keys), join_key == col("_huge"), "left_semi"
                    )
                )
                df = df.join(
                    broadcast(oversized_keys), join_key == col("_huge"), "left_anti"
                )
            df = df.repartition(num_tasks, *keys)
    parts = [df, *skewed_parts]
    if not aggregates:
        return union_all(part.select(*group_cols).distinct() for part in parts).drop(
            "_stripe"
        )
    return union_all(part.groupBy(*group_cols).agg(*aggregates) for part in parts).drop(
        "_stripe"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``slot``.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("slot", row_number).filter(col("slot") <= limit)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_so_far``: the inclusive cumulative sum per key, ordered by ``order_by``.

    A plain window would process each key in a single task. Instead, rows are range-partitioned
    evenly, summed within each partition, and offset by the key's totals from earlier partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]

    subtotals = with_range_id.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = struct(
        *(F.sum(name).over(offset_window).alias(name) for name in amount_cols)
    )
    offsets = subtotals.select(*range_keys, prior_totals.alias("_carried"))
    offsets = offsets.filter(isnotnull(f"_carried.{amount_cols[0]}"))

    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{name}_so_far": F.sum(name).over(local_window)
        + coalesce(f"_carried.{name}", lit(0))
        for name in amount_cols
    }
    return (
        lookup_join(with_range_id, offsets, range_keys, "left")
        .withColumns(totals)
        .drop("_range", "_carried")
    )


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number, ``position``, using range partitions and their offsets."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    ]
    numbered = materialize(partitioned.selectExpr("*", *id_exprs))
    partition_stats = (
        numbered.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )

    offsets = [0] * (max(partition_stats)[0] + 1 if partition_stats else 1)
    cumulative_rows = 0
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_row_id
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return numbered.selectExpr(*df.columns, f"_serial + {offset} AS position")


def repeat_rows(df: DataFrame, count_col: str, spread: bool = False) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``position``.

    Counts must be positive. Large counts are exploded in blocks, which are repartitioned across
    tasks if ``spread`` is set.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {REPEAT_BLOCK})) AS _first"
    )
    if spread:
        blocks = blocks.repartition(
            shuffle_partitions(df.sparkSession), *blocks.columns
        )
    positions_sql = f"sequence(_first, least(_first + {REPEAT_BLOCK - 1}, {count_col}))"
    return blocks.selectExpr("*", f"explode({positions_sql}) AS position").drop(
        "_first", count_col
    )
