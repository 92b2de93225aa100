"""Prepare baskets, transactions and purchase histories from the logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cartwise.jobs import preparation as jobs
from cartwise.operators import preparation, visits
from cartwise.operators.groups import collect_sorted_sets
from cartwise.plans.inputs import Shop
from cartwise.session import run_concurrently
from cartwise.sources.delimited import TRANSACTIONS
from cartwise.sources.scratch import materialize, scratch_path
from cartwise.sources.tables import save


def prepare_family_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one basket of families per session from the outlet's raw log and catalog files."""
    shop = Shop(spark, data_dir)
    output = output or scratch_path(spark)
    export_actions = [
        partial(shop.line_files, name) for name in ("catalog_lines", "log_lines")
    ]
    catalog_path, log_path = run_concurrently(spark, *export_actions)
    jobs.prepare_baskets(spark, catalog_path, log_path, output)
    return jobs.read_baskets(spark, output)


def merge_session_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the app's prepared transactions into one basket per session."""
    transactions_path = Shop(spark, data_dir).field_files(
        "family_transactions", TRANSACTIONS
    )
    return jobs.merge_sessions(
        spark, transactions_path, output or scratch_path(spark)
    ).result


def build_purchase_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the full purchase history of each app user."""
    transactions_path = Shop(spark, data_dir).field_files(
        "family_transactions", TRANSACTIONS
    )
    return jobs.build_histories(
        spark, transactions_path, output or scratch_path(spark)
    ).result


def distinct_log_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the log to one row per product, deduplicating resent rows and repeated products."""
    return preparation.distinct_log_items(Shop(spark, data_dir).log())


def transaction_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct transaction's products to families, without merging by session."""
    shop = Shop(spark, data_dir)
    return preparation.transaction_families(shop.log(), shop.catalog())


def user_product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct product numbers from the full log, without a catalog lookup."""
    user_products = preparation.user_products(Shop(spark, data_dir).log())
    baskets = collect_sorted_sets(user_products, ["user_id"], "product_no", "products")
    return baskets.withColumn("basket_size", size("products").cast("bigint"))


def user_sale_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each app user's purchases ordered by day, preserving transaction boundaries.

    The output is written in chunks, so the stored format has no limit on purchases per user.
    """
    chunks = preparation.sale_chunks(Shop(spark, data_dir).table("family_transactions"))
    return preparation.sale_transactions(save(chunks, output or scratch_path(spark)))


def sessionize_click_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize click events on inactivity gaps over 30 minutes and write them for mining."""
    sessions = materialize(visits.sessionize(Shop(spark, data_dir).table("events")))
    TRANSACTIONS.write(visits.as_transactions(sessions), output or scratch_path(spark))
    return sessions
