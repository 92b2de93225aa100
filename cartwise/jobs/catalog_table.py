"""The product-to-family mapping table, updated incrementally by merging catalog edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from cartwise.functions.text import is_non_empty
from cartwise.operators.catalog import family_ids, latest_edits
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.sources.batches import BatchTable

SCHEMA = (
    "product_id string, family_id string, change_id bigint, changed_at timestamp_ntz"
)


def _get_latest_product_rows(rows: DataFrame) -> DataFrame:
    """Return each product's rows from its latest batch. A product may have several families."""
    latest_batches = rows.groupBy("product_id").agg(F.max("batch").alias("batch"))
    return lookup_join(rows, latest_batches, latest_batches.columns, "left_semi").drop(
        "batch"
    )


class CatalogTable:
    """A catalog that tracks each product's latest edit, so edits can arrive out of order.

    A deleted product is kept as a tombstone (a row with no family) so older edits cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, SCHEMA, _get_latest_product_rows)

    def load(self, catalog: DataFrame) -> None:
        """Write the initial catalog as batch 0."""
        change_defaults = {"change_id": lit(None), "changed_at": lit(None)}
        self.table.write(0, family_ids(catalog).withColumns(change_defaults))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply the ``changes`` that are newer than each product's stored version."""
        edits = materialize_unless_small(latest_edits(changes))
        version = struct("changed_at", "change_id")
        applied_edits = self.table.versions(batch_id).filter(isnotnull("change_id"))
        applied_by_product = lookup_join(
            applied_edits, edits, ["product_id"], "left_semi"
        ).groupBy("product_id")
        joined = edits.join(
            applied_by_product.agg(F.max(version).alias("stored")), "product_id", "left"
        )
        is_newer = isnull("stored") | (version > col("stored"))
        self.table.write(batch_id, joined.filter(is_newer))

    def read(self) -> DataFrame:
        return self.table.read().filter(is_non_empty("family_id")).drop("changed_at")
