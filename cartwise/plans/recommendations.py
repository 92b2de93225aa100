"""Per-user recommendations, with reach and uptake metrics for the underlying rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwise.functions.itemsets import format_itemset
from cartwise.functions.text import is_non_empty, tokens
from cartwise.jobs import recommendation as jobs
from cartwise.jobs.mining import mine_rules
from cartwise.jobs.preparation import build_histories, prepare_baskets
from cartwise.operators import recommendation
from cartwise.operators.containment import match_rules
from cartwise.operators.mining import DEFAULT_SUPPORT, MAX_K
from cartwise.operators.preparation import purchases
from cartwise.operators.rule_sets import count_matches, distinct_rules, scored_rules
from cartwise.plans.inputs import Shop
from cartwise.session import run_concurrently
from cartwise.sources.delimited import FIRED_RULES, HISTORIES, read_bracketed
from cartwise.sources.scratch import scratch_path
from cartwise.sources.tables import save

RANKED_OFFERS = 10
GUARANTEED_OFFERS = 5
CHAIN_CONFIDENCE = 80


def fire_rules_for_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each stored purchase history to the stored rules whose full antecedent it contains."""
    shop = Shop(spark, data_dir)
    output = output or scratch_path(spark)
    rules_path, histories_path = run_concurrently(
        spark, shop.rule_files, partial(shop.field_files, "stored_histories", HISTORIES)
    )
    jobs.fire_rules(spark, rules_path, histories_path, output)
    return FIRED_RULES.read(spark, output)


def _write_consolidated(
    spark: SparkSession, fired: str, output: str, bracketed: bool
) -> DataFrame:
    jobs.consolidate_recommendations(spark, fired, output, bracketed=bracketed)
    consolidated = read_bracketed(spark, output, ["user_id", "items"])
    return consolidated.withColumn("items", tokens("items", " "))


def consolidate_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate a campaign's fired-rule files into one set of items per user."""
    fired_path = Shop(spark, data_dir).line_files("fired_rule_lines")
    return _write_consolidated(
        spark, fired_path, output or scratch_path(spark), bracketed=True
    )


def recommend_from_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate the outlet's recommendations by chaining the five file-based jobs."""
    shop, output = Shop(spark, data_dir), output or scratch_path(spark)
    export_actions = [
        partial(shop.line_files, name) for name in ("catalog_lines", "log_lines")
    ]
    baskets_path, sales_path, rules_path, histories_path, fired_path = (
        f"{output}/{name}"
        for name in ("baskets", "sales", "rules", "histories", "fired")
    )
    prepare_baskets(
        spark,
        *run_concurrently(spark, *export_actions),
        baskets_path,
        sales_path=sales_path,
    )
    run_concurrently(
        spark,
        partial(
            mine_rules,
            spark,
            baskets_path,
            rules_path,
            MAX_K + 1,
            DEFAULT_SUPPORT,
            "family",
        ),
        partial(build_histories, spark, sales_path, histories_path),
    )
    jobs.fire_rules(spark, rules_path, histories_path, fired_path)
    return _write_consolidated(
        spark, fired_path, f"{output}/recommendations", bracketed=False
    )


def recommend_products_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend products to each of the outlet's buyers using only its raw log files."""
    output = output or scratch_path(spark)
    jobs.recommend_products(
        spark, Shop(spark, data_dir).line_files("log_lines"), output
    )
    return spark.read.schema(jobs.RECOMMENDATION_SCHEMA).parquet(
        f"{output}/recommendations"
    )


def recommend_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine rules from sessions, build histories from sales and generate recommendations."""
    shop = Shop(spark, data_dir)
    log_path = shop.path("shop_log")
    catalog_path = shop.path("product_catalog")
    return jobs.recommend_from_log(
        spark, log_path, catalog_path, output or scratch_path(spark)
    )


def recommend_unowned_families(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend families from the stored rules, excluding those the user has already bought."""
    shop = Shop(spark, data_dir)
    fired_rules = match_rules(*shop.histories_with(distinct_rules(shop.rules())))
    return save(
        recommendation.unowned_families(fired_rules), output or scratch_path(spark)
    )


def resolve_offers_to_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each family that the stored rules recommend to a user to its best-selling product."""
    shop = Shop(spark, data_dir)
    fired_rules = match_rules(*shop.histories_with(distinct_rules(shop.rules())))
    best_sellers = recommendation.best_sellers(shop.log(), shop.catalog())
    return save(
        recommendation.product_offers(fired_rules, best_sellers),
        output or scratch_path(spark),
    )


def top_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's top ten unpurchased families by confidence, with the rule antecedents."""
    shop = Shop(spark, data_dir)
    fired_rules = match_rules(*shop.histories_with(scored_rules(shop.rules())))
    ranked = recommendation.top_offers(fired_rules, RANKED_OFFERS).select(
        "user_id",
        "slot",
        "family_no",
        "confidence",
        "rule_count",
        format_itemset("reason"),
    )
    return save(ranked, output or scratch_path(spark))


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five families per known user, using rules first and popularity as a fallback."""
    shop = Shop(spark, data_dir)
    users = (
        shop.table("stored_histories").filter(is_non_empty("user_id")).select("user_id")
    )
    offers = recommendation.offers_with_fallback(
        *shop.histories_with(scored_rules(shop.rules())), users, GUARANTEED_OFFERS
    )
    return offers.select("user_id", "slot", "family_no", "origin")


def chained_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend families by forward chaining high-confidence rules from each purchase history."""
    shop = Shop(spark, data_dir)
    confident_rules = scored_rules(shop.rules()).filter(
        col("confidence") >= CHAIN_CONFIDENCE
    )
    return recommendation.chained_offers(
        shop.owned(), confident_rules.drop("confidence")
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each stored rule matches and those it recommends a new family to."""
    shop = Shop(spark, data_dir)
    return count_matches(*shop.histories_with(distinct_rules(shop.rules()))).select(
        format_itemset("antecedent"),
        format_itemset("superset"),
        col("antecedent_baskets").alias("fired_users"),
        (col("antecedent_baskets") - col("rule_baskets")).alias("open_users"),
    )


def rule_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many users targeted by each stored rule later bought its recommendation."""
    shop = Shop(spark, data_dir)
    fired_rules = match_rules(*shop.histories_with(distinct_rules(shop.rules())))
    uptake = recommendation.rule_uptake(
        fired_rules, shop.family_events(purchases(shop.log()))
    )
    return uptake.select(
        format_itemset("antecedent"),
        format_itemset("superset"),
        "offered_users",
        "buying_users",
        "uptake",
    )
