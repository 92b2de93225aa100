"""Helpers for managing streaming state across micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from cartwise.operators.baskets import Baskets
from cartwise.operators.joins import materialize_unless_small
from cartwise.operators.merging import read_versions_for_keys
from cartwise.sources import folders
from cartwise.sources.batches import BatchTable


def with_batch_stamp(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``stamp``, constant within a batch and across retries."""
    return stream_df.withColumn("stamp", current_timestamp())


def is_first_seen_in_batch(condition: Column | None = None) -> Column:
    """Return a stateful aggregate that is true if the group first meets ``condition`` in this batch.

    An alternative to ``dropDuplicates`` that combines duplicates map-side, before the shuffle.
    """
    batch_ts = col("stamp") if condition is None else when(condition, col("stamp"))
    return (F.min(batch_ts) == current_timestamp()) & (
        F.max(batch_ts) == current_timestamp()
    )


def update_baskets(
    state_table: BatchTable, batch_id: int, events: DataFrame, seen_at: Column
) -> Baskets:
    """Write a batch's families to state and return the full contents of every affected basket.

    ``state_table`` holds the basket keys, ``item`` and ``detail``, with one row per item to support
    baskets of any size. An item's ``detail`` is the minimum ``seen_at`` ever recorded for it.
    """
    key_cols = [name for name in state_table.columns if name not in ("item", "detail")]
    by_item = events.groupBy(*key_cols, col("family_no").alias("item"))
    state_table.write(batch_id, by_item.agg(F.min(seen_at).alias("detail")))

    batch_items = state_table.changes([batch_id])
    prior_items = materialize_unless_small(
        read_versions_for_keys(state_table, batch_items, key_cols, batch_id)
    )
    return Baskets.pack(prior_items.unionByName(batch_items), key_cols)


def arrival_span(
    batch_df: DataFrame, batch_id: int, watermark_dir: str
) -> tuple[Column, Column] | None:
    """Return the batch's minimum and maximum arrival times, or None if it is empty.

    For order-dependent jobs: saves a high watermark and raises ValueError if a batch precedes it.
    """
    spark = batch_df.sparkSession
    watermark = (
        folders.read_text_file(spark, f"{watermark_dir}/{batch_id - 1}")
        if batch_id
        else ""
    )
    min_ts, max_ts = batch_df.selectExpr(
        "string(min(arrived_at))", "string(max(arrived_at))"
    ).first()
    if min_ts and min_ts < watermark:
        raise ValueError(f"rows of {min_ts} were delivered after rows of {watermark}")
    folders.write_text_file(spark, f"{watermark_dir}/{batch_id}", max_ts or watermark)
    return (
        (lit(min_ts).cast("timestamp_ntz"), lit(max_ts).cast("timestamp_ntz"))
        if max_ts
        else None
    )
