"""Compare product views with purchases in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from cartwise.functions.ids import is_sale, is_view
from cartwise.functions.ratios import percent
from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import aggregate_high_cardinality
from cartwise.operators.joins import lookup_join
from cartwise.operators.mining import MinSupport
from cartwise.operators.pairs import frequent_pairs
from cartwise.session import run_concurrently
from cartwise.sources.scratch import materialize


def interactions(events: DataFrame) -> DataFrame:
    """Return one row per session and family, with ``viewed`` and ``bought`` flags."""
    keys = ["session_id", "family_no"]
    views_and_sales = events.filter(is_view() | is_sale()).select(
        *keys, is_sale().alias("is_sale")
    )
    flags = expr("bool_or(NOT is_sale) AS viewed"), expr("bool_or(is_sale) AS bought")
    return aggregate_high_cardinality(views_and_sales, keys, *flags)


def conversion_counts(interactions_df: DataFrame) -> DataFrame:
    """Count the sessions that viewed each family, bought it and did both."""
    counts = interactions_df.groupBy("family_no").agg(
        count_if("viewed").alias("viewed"),
        count_if("bought").alias("bought"),
        count_if(col("viewed") & col("bought")).alias("converted"),
    )
    return counts.withColumn("conversion", try_divide("converted", "viewed"))


def view_to_sale_rules(
    interactions_df: DataFrame, min_support: MinSupport
) -> DataFrame:
    """Mine association rules from viewing one family to buying another."""
    baskets = Baskets.of(interactions_df, "session_id", detail="struct(viewed, bought)")
    views = baskets.items.filter("detail.viewed")
    views_by_family = views.groupBy(col("item").alias("viewed_family"))
    num_viewing_sessions, view_counts = run_concurrently(
        interactions_df.sparkSession,
        views.select("session_id").distinct().count,
        lambda: materialize(views_by_family.agg(count("*").alias("viewing_sessions"))),
    )
    threshold = min_support.among(num_viewing_sessions)
    pairs = frequent_pairs(baskets, threshold).occurrences.groupBy("left", "right")
    counts = pairs.agg(
        expr("count_if(left_detail.viewed AND right_detail.bought) AS forward"),
        expr("count_if(right_detail.viewed AND left_detail.bought) AS backward"),
    )
    directed = counts.selectExpr(
        "stack(2, left, right, forward, right, left, backward)"
    )
    directed = directed.toDF("viewed_family", "bought_family", "support")
    rules = lookup_join(
        directed.filter(col("support") >= threshold), view_counts, ["viewed_family"]
    )
    return rules.withColumn("confidence", percent("support", "viewing_sessions"))


def find_substitutes(
    interactions_df: DataFrame, min_support: MinSupport, exclusivity_ratio: int = 4
) -> DataFrame:
    """Find frequently co-viewed pairs that are rarely bought together.

    Buying exactly one must be more than ``exclusivity_ratio`` times as frequent as buying both.
    """
    baskets = Baskets.of(
        interactions_df.filter("viewed"), "session_id", detail="bought"
    )
    threshold = min_support.among(baskets.count)
    pairs = frequent_pairs(baskets, threshold).occurrences
    counts = pairs.groupBy(
        col("left").alias("family_a"), col("right").alias("family_b")
    ).agg(
        count("*").alias("compared"),
        expr("count_if(left_detail != right_detail) AS bought_one"),
        expr("count_if(left_detail AND right_detail) AS bought_both"),
    )
    is_exclusive = col("bought_one") > exclusivity_ratio * col("bought_both")
    return counts.filter((col("compared") >= threshold) & is_exclusive)
