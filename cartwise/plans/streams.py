"""Streaming jobs, backfilled from the stored logs."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.rule_sets import distinct_rules, scored_rules
from cartwise.plans.inputs import Shop
from cartwise.sources.scratch import scratch_path
from cartwise.streaming.aggregates import (
    DailyFamilySupport,
    PurchaseHistory,
    SessionBaskets,
)
from cartwise.streaming.live_rules import RuleMonitor, SessionOffers
from cartwise.streaming.log_ingest import LogIngest
from cartwise.streaming.pair_rules import PairRules
from cartwise.streaming.replay import replay
from cartwise.streaming.view_to_sale import ViewToSale


def _job_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return the input and working directories for a streaming job."""
    output = output or scratch_path(spark)
    return f"{output}/inbox", f"{output}/job"


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the outlet's transactions as its log files arrive."""
    job = LogIngest(spark, *_job_folders(spark, output))
    return replay(job, Shop(spark, data_dir).table("log_lines"), "line_id")


def stream_session_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain session baskets from the stream, with their first and last arrival times."""
    shop = Shop(spark, data_dir)
    job = SessionBaskets(spark, *_job_folders(spark, output), shop.catalog())
    return replay(job, shop.log(), "arrived_at")


def stream_purchase_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the first purchase and purchase session count per user and family from the stream."""
    shop = Shop(spark, data_dir)
    job = PurchaseHistory(spark, *_job_folders(spark, output), shop.catalog())
    return replay(job, shop.log(), "arrived_at")


def stream_daily_family_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count daily sessions per family, dropping late rows from 72 hours after their day starts."""
    shop = Shop(spark, data_dir)
    job = DailyFamilySupport(spark, *_job_folders(spark, output), shop.catalog())
    return replay(job, shop.log(), "arrived_at")


def stream_pair_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive pair rules from family and pair support counts updated in each micro-batch."""
    shop = Shop(spark, data_dir)
    job = PairRules(spark, *_job_folders(spark, output), shop.catalog())
    return replay(job, shop.log(), "arrived_at")


def stream_session_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend families as soon as a session's basket contains a rule's full antecedent."""
    shop = Shop(spark, data_dir)
    rules = distinct_rules(shop.rules())
    job = SessionOffers(spark, *_job_folders(spark, output), shop.catalog(), rules)
    return replay(job, shop.log(), "arrived_at")


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure drift between live and stored rule confidence per calendar week."""
    shop = Shop(spark, data_dir)
    job = RuleMonitor(
        spark, *_job_folders(spark, output), shop.catalog(), scored_rules(shop.rules())
    )
    return replay(job, shop.log(), "arrived_at")


def stream_view_to_sale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each sold product to its latest view in the same session within the preceding hour."""
    job = ViewToSale(spark, *_job_folders(spark, output))
    return replay(job, Shop(spark, data_dir).log(), "arrived_at")
