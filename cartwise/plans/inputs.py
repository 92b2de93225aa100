"""Input datasets shared by the analyses."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwise.functions.ids import parse_brand_number
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import anchor_rules
from cartwise.operators.joins import lookup_join
from cartwise.operators.preparation import family_events, session_rows
from cartwise.session import run_concurrently
from cartwise.sources.delimited import RULES, Layout, write_lines
from cartwise.sources.records import owned_families, rule_records
from cartwise.sources.scratch import scratch_path
from cartwise.sources.tables import read_table, table_path

# The current rule set and its proposed replacement.
BASELINE = "baseline"
CANDIDATE = "candidate"
# Models and backtests train on the first eight weeks and are evaluated on the rest.
TRAINING_DAYS = 56


@dataclass(frozen=True)
class Shop:
    """Accessor for the shop's tables, stored as ``<name>.parquet`` under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def log(self) -> DataFrame:
        return self.table("shop_log")

    def catalog(self) -> DataFrame:
        return self.table("product_catalog")

    def family_events(self, log: DataFrame) -> DataFrame:
        return family_events(log, self.catalog())

    def session_events(self) -> DataFrame:
        return self.family_events(session_rows(self.log()))

    def session_baskets(self) -> Baskets:
        """Build one basket of families per session, across all event types."""
        return Baskets.of(self.session_events(), "session_id")

    def owned(self) -> DataFrame:
        return owned_families(self.table("stored_histories"))

    def histories_with(self, rules: DataFrame) -> tuple[Baskets, DataFrame]:
        """Return the stored purchase histories as baskets and ``rules`` anchored for matching."""
        build_histories = partial(Baskets.of, self.owned(), "user_id")
        return tuple(
            run_concurrently(self.spark, build_histories, partial(anchor_rules, rules))
        )

    def written_rules(self, rule_set: str = BASELINE) -> DataFrame:
        return self.table("stored_rules").filter(col("rule_set") == rule_set)

    def rules(self, rule_set: str = BASELINE) -> DataFrame:
        return rule_records(self.written_rules(rule_set))

    def brand_lines(self) -> DataFrame:
        """Return warehouse order lines that have a brand, with the brand number as ``item``."""
        parts = (
            self.table("part")
            .select("p_partkey", parse_brand_number("p_brand"))
            .dropna()
        )
        return lookup_join(
            self.table("lineitem"), parts.toDF("l_partkey", "item"), ["l_partkey"]
        )

    def line_files(self, name: str) -> str:
        """Export a table of lines as text files for the file-based jobs and return the path."""
        path = scratch_path(self.spark, name)
        write_lines(self.table(name), path)
        return path

    def field_files(self, name: str, layout: Layout) -> str:
        path = scratch_path(self.spark, name)
        layout.write(self.table(name), path)
        return path

    def rule_files(self, rule_set: str = BASELINE) -> str:
        path = scratch_path(self.spark, rule_set)
        RULES.write(self.written_rules(rule_set), path, ["k"])
        return path
