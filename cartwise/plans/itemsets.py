"""Frequent itemset analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwise.functions.itemsets import format_itemset
from cartwise.jobs.mining import mine_to_convergence
from cartwise.operators import itemset_reports, mining, revenue
from cartwise.plans.inputs import Shop
from cartwise.sources.scratch import scratch_path
from cartwise.sources.tables import save

SWEEP_FACTORS = (1, 2, 4, 8)
# Order line prices at or above this threshold are treated as input errors.
PRICE_OUTLIER_THRESHOLD = 10**9


def frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write frequent itemsets of one to four families with their support, partitioned by size."""
    itemsets = mining.frequent_itemsets(Shop(spark, data_dir).session_baskets())
    table = save(itemsets, output or scratch_path(spark), ["k"])
    return table.select("k", format_itemset("itemset"), "support")


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate 3- and 4-itemsets after subset pruning, with their support shortfall."""
    candidates = mining.candidate_itemsets(Shop(spark, data_dir).session_baskets())
    return candidates.select("k", format_itemset("itemset"), "support", "shortfall")


def mine_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine itemsets of any size with decreasing minimum support, resumable at any level."""
    shop = Shop(spark, data_dir)
    log_path = shop.path("shop_log")
    catalog_path = shop.path("product_catalog")
    itemsets = mine_to_convergence(
        spark, log_path, catalog_path, output or scratch_path(spark)
    )
    return itemsets.select("k", format_itemset("itemset"), "support", "threshold")


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed frequent itemsets, from which all others derive, and flag maximal ones."""
    baskets = Shop(spark, data_dir).session_baskets()
    itemsets = mining.frequent_itemsets(baskets, max_k=None, falling=False)
    closed = itemset_reports.closed_itemsets(itemsets)
    return closed.select("k", format_itemset("itemset"), "support", "is_maximal")


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pairs and triples by support, including ties, with no threshold to tune."""
    ranked = itemset_reports.top_itemsets(Shop(spark, data_dir).session_baskets())
    return ranked.select("k", format_itemset("itemset"), "support", "support_rank")


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules at several constant or decreasing support thresholds for tuning."""
    baskets = Shop(spark, data_dir).session_baskets()
    base_threshold = mining.DEFAULT_SUPPORT.among(baskets.count)
    itemsets = mining.frequent_itemsets(baskets)
    return itemset_reports.threshold_sweep(
        itemsets, base_threshold, SWEEP_FACTORS, mining.MAX_K
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand itemsets with at least seven orders and 0.05% of total revenue."""
    price = col("l_extendedprice")
    lines = (
        Shop(spark, data_dir)
        .brand_lines()
        .filter((price > 0) & (price < PRICE_OUTLIER_THRESHOLD))
    )
    priced_lines = lines.withColumn("cents", F.round(100 * price).cast("bigint"))
    itemsets = revenue.high_revenue_itemsets(
        priced_lines, "l_orderkey", min_support=7, one_in=2_000
    )
    return itemsets.withColumn("itemset", format_itemset("itemset"))
