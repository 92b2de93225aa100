"""Update stored tables incrementally by merging changes instead of rebuilding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwise.functions.calendar import day_start
from cartwise.functions.itemsets import format_itemset
from cartwise.jobs.basket_tables import RefreshableBasketTable, WeeklyBasketTable
from cartwise.jobs.catalog_table import CatalogTable
from cartwise.jobs.history_table import HistoryTable
from cartwise.jobs.itemset_store import ItemsetStore
from cartwise.jobs.offer_table import OfferTable
from cartwise.operators.containment import match_rules
from cartwise.operators.groups import union_all
from cartwise.operators.merging import split_into_ranges
from cartwise.operators.preparation import purchases, session_items
from cartwise.operators.recommendation import offers
from cartwise.operators.rule_sets import distinct_rules
from cartwise.plans.inputs import BASELINE, CANDIDATE, TRAINING_DAYS, Shop
from cartwise.sources.scratch import scratch_path

EDIT_BATCHES = 3


def upsert_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge catalog changes in batches and return the updated product-to-family table."""
    shop = Shop(spark, data_dir)
    table = CatalogTable(spark, output or scratch_path(spark))
    table.load(shop.catalog())
    batches = split_into_ranges(
        shop.table("catalog_changes"), "change_id", EDIT_BATCHES
    )
    for batch_id, changes in enumerate(batches, start=1):
        table.merge(batch_id, changes)
    return table.read()


def upsert_purchase_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert logged sales into the stored histories and return each history with its additions."""
    shop = Shop(spark, data_dir)
    table = HistoryTable(spark, output or scratch_path(spark))
    table.load(shop.owned())
    table.merge(1, shop.family_events(purchases(shop.log())))
    return table.read()


def upsert_session_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert session baskets by week, recording the weeks each was created and last updated."""
    shop = Shop(spark, data_dir)
    table = WeeklyBasketTable(spark, output or scratch_path(spark))
    table.load(shop.log(), shop.catalog())
    return table.read()


def refresh_baskets_after_catalog_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh baskets affected by catalog changes and report their added and removed families."""
    shop = Shop(spark, data_dir)
    table = RefreshableBasketTable(spark, output or scratch_path(spark))
    table.load(shop.log(), shop.catalog())
    return table.refresh(1, shop.log(), shop.catalog(), shop.table("catalog_changes"))


def update_itemsets_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report frequent itemsets added, dropped or retained on merging arrivals after week eight."""
    shop = Shop(spark, data_dir)
    store = ItemsetStore(spark, output or scratch_path(spark))
    is_initial_batch = col("arrived_at") < day_start(lit(TRAINING_DAYS))
    store.apply(0, session_items(shop.log().filter(is_initial_batch), shop.catalog()))
    store.apply(1, session_items(shop.log().filter(~is_initial_batch), shop.catalog()))
    return store.changes(1).withColumn("itemset", format_itemset("itemset"))


def recommendation_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the published offers added and removed per user on switching to the candidate rules."""
    shop = Shop(spark, data_dir)
    rules = union_all(
        distinct_rules(shop.rules(name)).withColumn("rule_set", lit(name))
        for name in (BASELINE, CANDIDATE)
    )
    histories, anchored_rules = shop.histories_with(rules)

    def build_offers(rule_set: str) -> DataFrame:
        return offers(
            match_rules(histories, anchored_rules.filter(col("rule_set") == rule_set))
        )

    table = OfferTable(spark, output or scratch_path(spark))
    table.publish(0, build_offers(BASELINE))
    return table.publish(1, build_offers(CANDIDATE))
