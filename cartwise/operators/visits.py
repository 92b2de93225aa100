"""Sessionize clickstream events that have no session id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    lag,
    schema_of_variant,
    timestamp_diff,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from cartwise.functions.ids import NUMBER_PATTERN, SALE, VIEW
from cartwise.functions.text import matches
from cartwise.operators.groups import sorted_list
from cartwise.operators.joins import lookup_join
from cartwise.sources.scratch import materialize

PURCHASE = "purchase"
IDLE_MINUTES = 30


def clicked_product(column: str) -> Column:
    """Extract the unsigned integer at key ``k`` of a JSON object, or null for any other input."""
    value = try_variant_get(try_parse_json(column), "$.k", "variant")
    is_number = (schema_of_variant(value) == "BIGINT") & matches(
        to_json(value), NUMBER_PATTERN
    )
    # The parser ignores trailing text and the sign of zero, so check the raw string for both.
    is_valid = col(column).rlike(r"\}\s*\z") & ~col(column).rlike(r'"k"\s*:\s*-0')
    return when(is_number & is_valid, value.try_cast("bigint"))


def sessionize(events: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Group each user's events into sessions with start and end times, ``products`` and ``bought``.

    Sessions are numbered from 0, and a gap longer than ``idle_minutes`` starts a new one. Events
    are pre-aggregated into time buckets of that length, which cannot contain such a gap. The window
    therefore processes one row per bucket, regardless of how many events a user has.
    """
    idle_micros = idle_minutes * 60_000_000
    bucketed = events.dropna(subset=["user_id", "ts"]).select(
        "user_id",
        "ts",
        expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', ts) DIV {idle_micros} AS cell"
        ),
        clicked_product("props").alias("product"),
        col("event_type").eqNullSafe(PURCHASE).alias("bought"),
    )
    agg_exprs = [
        F.min("first").alias("first"),
        *(F.max(c).alias(c) for c in ("last", "bought")),
    ]
    bucketed = bucketed.withColumns({"first": col("ts"), "last": col("ts")})
    activity = materialize(
        bucketed.groupBy("user_id", "cell", "product").agg(*agg_exprs)
    )

    user_window = Window.partitionBy("user_id").orderBy("cell")
    gap = timestamp_diff("MICROSECOND", lag("last").over(user_window), col("first"))
    buckets = (
        activity.groupBy("user_id", "cell").agg(*agg_exprs).withColumn("pause", gap)
    )
    session_no = (
        count_if(col("pause") > idle_micros).over(user_window).alias("session_no")
    )
    sessionized = lookup_join(
        activity, buckets.select("user_id", "cell", session_no), ["user_id", "cell"]
    )

    products = sessionized.groupBy("user_id", "session_no", "product").agg(*agg_exprs)
    return products.groupBy("user_id", "session_no").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        sorted_list("product").alias("products"),
        sorted_list(when(col("bought"), col("product"))).alias("bought"),
    )


def as_transactions(sessions: DataFrame) -> DataFrame:
    """Convert sessions with at least one product to prepared transactions.

    A session counts as a sale only if all of its products were purchased.
    """
    return sessions.filter("size(products) > 0").select(
        col("started_at").cast("date").alias("day_id"),
        format_string("u-%d", "user_id").alias("user_id"),
        format_string("u-%d_%d", "user_id", "session_no").alias("session_id"),
        concat_ws(";", col("products").cast("array<string>")).alias("families"),
        when(col("bought") == col("products"), SALE)
        .otherwise(VIEW)
        .alias("event_type"),
    )
