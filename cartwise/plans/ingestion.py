"""Ingest raw files into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.itemsets import format_itemset
from cartwise.jobs import ingest
from cartwise.plans.inputs import Shop
from cartwise.sources.delimited import RULES
from cartwise.sources.scratch import scratch_path


def ingest_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the outlet's log, returning each line's status and, if loaded, its typed fields."""
    lines = Shop(spark, data_dir).table("log_lines")
    return ingest.ingest_log_lines(lines, output or scratch_path(spark))


def ingest_catalog_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the outlet's product and family numbers, counting catalog duplicates and conflicts."""
    catalog_path = Shop(spark, data_dir).line_files("catalog_lines")
    return ingest.ingest_catalog(spark, catalog_path, output or scratch_path(spark))


def ingest_rule_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files for all rule sets and levels into one validated, deduplicated table."""
    rules_path = scratch_path(spark, "rule_files")
    RULES.write(
        Shop(spark, data_dir).table("stored_rules"), rules_path, ["rule_set", "k"]
    )
    rules = ingest.ingest_rules(spark, rules_path, output or scratch_path(spark))
    return rules.withColumns(
        {name: format_itemset(name) for name in ("antecedent", "superset")}
    )
