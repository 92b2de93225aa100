"""Data quality checks to run on the log and catalog before relying on mining results."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import quality
from cartwise.plans.inputs import Shop


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged products dropped from baskets due to a missing family, and their impact."""
    shop = Shop(spark, data_dir)
    return quality.unmatched_products(shop.log(), shop.catalog())


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products mapped to multiple families and the sessions with resulting spurious pairs."""
    shop = Shop(spark, data_dir)
    return quality.catalog_conflicts(shop.log(), shop.catalog())


def session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions spanning multiple users, days or event types, which merging would hide."""
    return quality.session_conflicts(Shop(spark, data_dir).log())


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile session and user basket sizes and their combination counts to plan a mining run."""
    shop = Shop(spark, data_dir)
    return quality.basket_size_profile(shop.family_events(shop.log()))
