"""Product family affinity analyses: co-purchases, substitutes, sequences and graph metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwise.functions.itemsets import format_itemset
from cartwise.operators import browsing
from cartwise.operators.baskets import Baskets
from cartwise.operators.graph import connected_components, page_rank
from cartwise.operators.mining import DEFAULT_SUPPORT, MinSupport
from cartwise.operators.pairs import frequent_pairs
from cartwise.operators.partners import similar_pairs, top_partners
from cartwise.operators.preparation import (
    with_valid_day,
    session_rows,
    purchases,
    sales,
)
from cartwise.operators.sequences import frequent_sequences
from cartwise.plans.inputs import Shop

PARTNERS = 5
LINK_BASKETS = 7
LINK_SIMILARITY = 0.1
SEQUENCE_SUPPORT = MinSupport(floor=7, one_in=1_000)


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return browsing.interactions(Shop(spark, data_dir).session_events())


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's top five same-session co-purchases, with no minimum support."""
    shop = Shop(spark, data_dir)
    baskets = Baskets.of(
        shop.family_events(sales(session_rows(shop.log()))), "session_id"
    )
    partners = top_partners(baskets, PARTNERS).withColumnRenamed("item", "family_no")
    return partners.select(
        "family_no", "slot", "partner", "shared_baskets", "confidence"
    )


def family_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's view and sale session counts and its view-to-sale conversion rate."""
    return browsing.conversion_counts(_interactions(spark, data_dir))


def view_to_sale_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking a viewed family to other families purchased in the same session."""
    return browsing.view_to_sale_rules(_interactions(spark, data_dir), DEFAULT_SUPPORT)


def substitute_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of families that are often viewed together but rarely purchased together."""
    return browsing.find_substitutes(_interactions(spark, data_dir), DEFAULT_SUPPORT)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four families purchased on strictly increasing days."""
    shop = Shop(spark, data_dir)
    sequences = frequent_sequences(
        shop.family_events(with_valid_day(purchases(shop.log()))), SEQUENCE_SUPPORT
    )
    return sequences.select("k", format_itemset("family_sequence"), "support")


def family_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster families into connected components, using strong co-occurrences as edges."""
    baskets = Shop(spark, data_dir).session_baskets()
    nodes = baskets.supports.select(col("item").alias("node"))
    edges = similar_pairs(baskets, LINK_BASKETS, LINK_SIMILARITY)
    return connected_components(nodes, edges).withColumnRenamed("node", "family_no")


def family_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's PageRank, with edges weighted by the number of shared sessions."""
    edges = frequent_pairs(
        Shop(spark, data_dir).session_baskets(), LINK_BASKETS
    ).supports
    return page_rank(edges, "support").withColumnRenamed("node", "family_no")
