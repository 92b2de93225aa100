"""Broadcast and partitioning heuristics based on input size. None of them triggers a Spark job."""

import re

from pyspark.sql import Column, DataFrame

# Spark's default minimum split size for a file scan task.
MIN_SPLIT_BYTES = 4 << 20
# Partition count for an input that is just large enough to be worth repartitioning.
MIN_PARTITIONS = 8
# Tables with a measured size up to this are broadcast even if automatic broadcasting is disabled.
ALWAYS_BROADCAST_BYTES = 1 << 20
# Sizes refer to compressed files. The in-memory hash table can be ten times larger.
NEVER_BROADCAST_BYTES = 24 << 20


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files or other sources that ``df`` reads."""
    sources = _optimized_plan(df).collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def is_source_scan(df: DataFrame) -> bool:
    """Check whether ``df`` is a plain source scan with no transformations."""
    return _optimized_plan(df).children().isEmpty()


def requires_shuffle(df: DataFrame) -> bool:
    """Check whether ``df`` requires a shuffle by key, ignoring the broadcast side of joins."""

    def has_shuffle(node) -> bool:
        if node.nodeName() == "BroadcastHashJoin":
            return has_shuffle(node.streamedPlan())
        children = node.children()
        is_shuffled = re.search("Join|Aggregate|Window", node.nodeName())
        return bool(is_shuffled) or any(
            has_shuffle(children.apply(i)) for i in range(children.size())
        )

    return has_shuffle(df._jdf.queryExecution().sparkPlan())


def _broadcast_limit(df: DataFrame) -> int:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return max(min(threshold, NEVER_BROADCAST_BYTES), ALWAYS_BROADCAST_BYTES)


def has_small_input(df: DataFrame) -> bool:
    """Check whether the total input size of ``df`` is within the broadcast threshold."""
    return input_bytes(df) <= _broadcast_limit(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether both ``df`` and its input files are within the broadcast threshold."""
    return max(
        _optimized_plan(df).stats().sizeInBytes(), input_bytes(df)
    ) <= _broadcast_limit(df)


def repartition_if_small(
    df: DataFrame, *cols: Column | str, worth_bytes: int = 128 << 10
) -> DataFrame:
    """Repartition ``df`` if its input reaches ``worth_bytes`` but cannot occupy half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    if worth_bytes <= size <= cores * MIN_SPLIT_BYTES // 2:
        return df.repartition(min(cores, MIN_PARTITIONS * size // worth_bytes), *cols)
    return df
