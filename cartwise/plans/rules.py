"""Association rules between families, products, categories and brands."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.ids import is_sale, is_view
from cartwise.functions.itemsets import format_itemset
from cartwise.jobs.mining import mine_rules, write_rules
from cartwise.operators import rules
from cartwise.operators.baskets import Baskets
from cartwise.operators.catalog import categories
from cartwise.operators.mining import (
    DEFAULT_SUPPORT,
    MAX_K,
    USER_SUPPORT,
    MinSupport,
    frequent_itemsets,
)
from cartwise.operators.preparation import classified_events, session_rows
from cartwise.plans.inputs import Shop
from cartwise.sources.delimited import RULES, TRANSACTIONS
from cartwise.sources.scratch import scratch_path

# Brands have low cardinality, so their baskets are dense and need a higher relative support.
ORDER_SUPPORT = MinSupport(floor=7, one_in=300)
MIN_CONFIDENCE = 60


def _read_rules(spark: SparkSession, path: str, *scope: str) -> DataFrame:
    stored_rules = RULES.read(
        spark, path, [*(f"{name} string" for name in scope), "k int"]
    )
    return stored_rules.selectExpr(
        *scope, "k", "antecedent", "superset", "double(confidence)"
    )


def mine_family_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine family rules from the app's files, with one basket per transaction."""
    transactions_path = Shop(spark, data_dir).field_files(
        "family_transactions", TRANSACTIONS
    )
    output = output or scratch_path(spark)
    mine_rules(spark, transactions_path, output, MAX_K + 1, DEFAULT_SUPPORT, "family")
    return _read_rules(spark, output)


def mine_product_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine product rules from the outlet's raw log files, with one basket per user."""
    log_path = Shop(spark, data_dir).line_files("log_lines")
    output = output or scratch_path(spark)
    mine_rules(spark, log_path, output, MAX_K + 1, USER_SUPPORT, "product")
    return _read_rules(spark, output)


def mine_session_product_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine product rules with one basket per session, requiring no catalog or user ID."""
    log_path = Shop(spark, data_dir).line_files("log_lines")
    output = output or scratch_path(spark)
    mine_rules(spark, log_path, output, MAX_K + 1, DEFAULT_SUPPORT, "session-product")
    return _read_rules(spark, output)


def rules_by_event_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine co-purchase and co-view rules in one run, with a support threshold per event type."""
    shop = Shop(spark, data_dir)
    output = output or scratch_path(spark)
    events = shop.family_events(session_rows(shop.log()).filter(is_sale() | is_view()))
    baskets = Baskets.of(events, "session_id", scope="event_type")
    mined_rules = rules.association_rules(frequent_itemsets(baskets), baskets.scope)
    write_rules(mined_rules, output, ["event_type", "k"])
    return _read_rules(spark, output, "event_type")


def confident_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rules with at least 60% confidence, including each consequent family."""
    mined_rules = rules.association_rules(
        frequent_itemsets(Shop(spark, data_dir).session_baskets())
    )
    return rules.filter_by_confidence(mined_rules, MIN_CONFIDENCE).select(
        "k",
        format_itemset("antecedent"),
        format_itemset("superset"),
        "consequent",
        "support",
        "confidence",
    )


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score session rules by lift, leverage and conviction to control for item popularity."""
    baskets = Shop(spark, data_dir).session_baskets()
    scored = rules.interest_measures(frequent_itemsets(baskets), baskets.count)
    measures = ["support", "confidence", "lift", "leverage", "conviction"]
    return scored.select(
        format_itemset("antecedent"),
        format_itemset("superset"),
        "consequent",
        *measures,
    )


def significant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rules whose lift is significant at a 5% false discovery rate."""
    baskets = Shop(spark, data_dir).session_baskets()
    significant = rules.significant_rules(
        frequent_itemsets(baskets), baskets.count, MAX_K
    )
    return significant.select(
        format_itemset("antecedent"), "consequent", "support", "lift", "log10_p"
    )


def multi_consequent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rules with two or three families in the consequent, for bundle offers."""
    bundles = rules.bundle_rules(
        frequent_itemsets(Shop(spark, data_dir).session_baskets())
    )
    return bundles.select(
        format_itemset("antecedent"),
        format_itemset("consequent"),
        "support",
        "confidence",
    )


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rules with higher confidence than any shorter rule for the same consequent."""
    baskets = Shop(spark, data_dir).session_baskets()
    non_redundant = rules.non_redundant_rules(frequent_itemsets(baskets), baskets.count)
    return non_redundant.select(
        format_itemset("antecedent"), "consequent", "confidence", "improvement"
    )


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine session rules between catalog categories, one level above families."""
    shop = Shop(spark, data_dir)
    events = classified_events(session_rows(shop.log()), categories(shop.catalog()))
    mined_rules = rules.association_rules(
        frequent_itemsets(Baskets.of(events, "session_id", "category"))
    )
    return mined_rules.select("antecedent", "consequent", "support", "confidence")


def order_brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand rules with one basket per warehouse order."""
    orders = Baskets.of(Shop(spark, data_dir).brand_lines(), "l_orderkey", "item")
    mined_rules = rules.association_rules(frequent_itemsets(orders, ORDER_SUPPORT))
    return mined_rules.select(
        "k", format_itemset("antecedent"), format_itemset("superset"), "confidence"
    )
