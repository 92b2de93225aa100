"""Approximate analyses that use sampling, sketches and pruned search instead of full counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwise.functions.calendar import week_number
from cartwise.functions.itemsets import format_itemset
from cartwise.functions.text import is_non_empty
from cartwise.operators import sketches
from cartwise.operators.mining import MinSupport
from cartwise.operators.neighbours import similar_users
from cartwise.operators.partners import similar_pairs
from cartwise.operators.preparation import with_valid_day
from cartwise.plans.inputs import Shop
from cartwise.sources.scratch import scratch_path
from cartwise.sources.tables import save

PREVIEW_SUPPORT = MinSupport(floor=35, one_in=2_000)
ALL_WEEKS = -1


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a reproducible 20% random sample of sessions."""
    events = Shop(spark, data_dir).session_events()
    itemsets = sketches.sampled_itemsets(events, "session_id", 5, PREVIEW_SUPPORT)
    return itemsets.select("k", format_itemset("itemset"), "estimated_support")


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pairs (0.01% of all session pairs) without counting every pair."""
    heavy_pairs = sketches.heavy_pairs(
        Shop(spark, data_dir).session_baskets(), one_in=10_000
    )
    return heavy_pairs.toDF("family_a", "family_b", "estimated_support")


def approx_family_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate weekly and overall (week -1) distinct users per family from stored sketches."""
    shop = Shop(spark, data_dir)
    log = with_valid_day(shop.log().filter(is_non_empty("user_id")))
    events = shop.family_events(log.withColumn("week_no", week_number("day_no")))
    weekly_sketches = save(
        sketches.audience_sketches(events), output or scratch_path(spark)
    )
    overall = sketches.merged_audience(weekly_sketches).withColumn(
        "week_no", lit(ALL_WEEKS)
    )
    return sketches.weekly_audience(weekly_sketches).unionByName(overall)


def approx_associated_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family pairs that usually co-occur, including those too rare for support thresholds."""
    baskets = Shop(spark, data_dir).session_baskets()
    pairs = similar_pairs(baskets, min_support=2, min_similarity=0.4)
    return pairs.toDF("family_a", "family_b", "shared_baskets", "similarity")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match users to a neighbour with similar purchases and list that neighbour's extra families."""
    return similar_users(
        Shop(spark, data_dir).owned(), min_families=5, min_similarity=0.5
    )
