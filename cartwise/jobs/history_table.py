"""Purchase histories with one row per user, updated incrementally from new sales."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.groups import collect_sorted_sets
from cartwise.operators.merging import read_state_for_keys
from cartwise.sources.batches import BatchTable, keep_latest
from cartwise.sources.scratch import materialize

SCHEMA = "user_id string, families array<bigint>, added bigint, status string"


class HistoryTable:
    """Purchased families per user. ``added`` and ``status`` describe the user's latest change."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, SCHEMA, keep_latest("user_id"))

    def load(self, purchases: DataFrame) -> None:
        """Write the initial ``user_id`` and ``family_no`` rows as batch 0."""
        histories = collect_sorted_sets(purchases, ["user_id"], "family_no", "families")
        self.table.write(
            0, histories.selectExpr("*", "0 AS added", "'unchanged' AS status")
        )

    def merge(self, batch_id: int, purchases: DataFrame) -> None:
        """Upsert the users whose ``purchases`` include a family not yet in their history."""
        user_purchases = materialize(
            collect_sorted_sets(purchases, ["user_id"], "family_no", "bought")
        )
        existing = read_state_for_keys(
            self.table, user_purchases, ["user_id"], batch_id
        )
        merged = user_purchases.join(existing, "user_id", "left").selectExpr(
            "user_id",
            "sort_array(array_union(nvl(families, array()), bought)) AS families",
            "size(array_except(bought, nvl(families, array()))) AS added",
            "if(families IS NULL, 'inserted', 'updated') AS status",
        )
        self.table.write(batch_id, merged.filter("added > 0"))

    def read(self) -> DataFrame:
        return self.table.read()
