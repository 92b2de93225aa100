"""Product-to-family and product-to-category mappings, and catalog change processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from cartwise.functions.ids import parse_family_number
from cartwise.functions.text import is_non_empty, remove_substring
from cartwise.operators.groups import aggregate_high_cardinality
from cartwise.operators.joins import lookup_join

# Catalog change types.
UPSERT = "UPSERT"
DELETE = "DELETE"


def family_ids(catalog: DataFrame) -> DataFrame:
    """Return distinct ``product_id`` and ``family_id`` pairs, removing spaces from family ids."""
    products = catalog.select(
        "product_id", remove_substring("family_id", " ").alias("family_id")
    )
    return products.filter(
        is_non_empty("product_id") & is_non_empty("family_id")
    ).distinct()


def family_numbers(catalog: DataFrame) -> DataFrame:
    """Return distinct ``product_id`` and ``family_no`` pairs, skipping malformed family ids."""
    family_no = parse_family_number(remove_substring("family_id", " "))
    products = catalog.select("product_id", family_no.alias("family_no"))
    valid_products = products.filter(
        is_non_empty("product_id") & isnotnull("family_no")
    )
    return aggregate_high_cardinality(valid_products, valid_products.columns)


def categories(catalog: DataFrame) -> DataFrame:
    """Return distinct ``product_id`` and ``category`` pairs."""
    products = catalog.select("product_id", "category")
    return products.filter(
        is_non_empty("product_id") & is_non_empty("category")
    ).distinct()


def latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest edit per product, ordered by ``changed_at``, then ``change_id``.

    Deletes have a null ``family_id``.
    """
    family_id = when(col("change_type") == UPSERT, remove_substring("family_id", " "))
    edit = struct("changed_at", "change_id", family_id.alias("family_id"))
    valid_changes = changes.filter(
        is_non_empty("product_id") & col("change_type").isin(UPSERT, DELETE)
    )
    latest = valid_changes.groupBy("product_id").agg(F.max(edit).alias("last"))
    return latest.select("product_id", "last.*")


def apply_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest ``edits`` into the catalog, returning ``product_id`` and ``family_id``."""
    columns = ["product_id", "family_id"]
    unchanged = lookup_join(
        catalog.select(*columns), edits, ["product_id"], "left_anti"
    )
    return unchanged.unionByName(edits.select(*columns))
