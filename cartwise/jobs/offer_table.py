"""Published recommendations, updated by writing only the rows that a new rule set changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartwise.operators.groups import aggregate_high_cardinality
from cartwise.sources.batches import BatchTable, keep_latest

KEY = ["user_id", "family_no"]
SCHEMA = "user_id string, family_no bigint, deleted boolean"


class OfferTable:
    """One row per ``user_id`` and offered ``family_no``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, SCHEMA, keep_latest(*KEY))

    def publish(self, batch_id: int, offers: DataFrame) -> DataFrame:
        """Sync the table to ``offers`` and return the ``added`` and ``removed`` rows."""
        existing = self.table.read(batch_id).select(*KEY, lit(True).alias("deleted"))
        incoming = offers.select(*KEY, lit(False).alias("deleted"))
        aggregations = F.min("deleted").alias("deleted"), F.max("deleted").alias(
            "stored"
        )
        offer_diff = aggregate_high_cardinality(
            existing.unionByName(incoming),
            ["user_id"],
            *aggregations,
            within=["family_no"]
        )
        self.table.write(batch_id, offer_diff.filter("deleted = stored"))
        status = when(col("deleted"), "removed").otherwise("added")
        return self.table.changes([batch_id]).select(*KEY, status.alias("status"))

    def read(self) -> DataFrame:
        return self.table.read().select(*KEY)
