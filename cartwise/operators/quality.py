"""Data quality reports on log and catalog records that are dropped or ambiguous in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from cartwise.functions.ids import is_sale
from cartwise.functions.itemsets import choose
from cartwise.functions.text import is_non_empty, tokens, remove_substring
from cartwise.operators.catalog import family_ids
from cartwise.operators.groups import aggregate_high_cardinality, sorted_list
from cartwise.operators.joins import lookup_join
from cartwise.operators.preparation import session_rows, product_events
from cartwise.sources.scratch import materialize


def unmatched_products(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report logged products with no catalog entry (``unlisted``) or family (``no_family``)."""
    has_family = coalesce(is_non_empty(remove_substring("family_id", " ")), lit(False))
    listings = catalog.groupBy("product_id").agg(
        bool_or(has_family).alias("has_family")
    )
    product_id = explode(array_distinct(tokens("products", ",")))
    joined = lookup_join(
        log.withColumn("product_id", product_id), listings, ["product_id"], "left"
    )
    reason = when(isnull("has_family"), "unlisted").otherwise("no_family")
    return (
        joined.filter("has_family IS NOT TRUE")
        .groupBy("product_id", reason.alias("reason"))
        .agg(
            count("*").alias("log_rows"),
            count_if(is_sale()).alias("sale_rows"),
            count_distinct(nullif("session_id", lit(""))).alias("sessions"),
        )
    )


def catalog_conflicts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report products mapped to multiple families, which cause spurious co-occurrences."""
    by_product = family_ids(catalog).groupBy("product_id")
    families = by_product.agg(sorted_list("family_id").alias("families"))
    conflicts = materialize(families.filter(size("families") > 1))
    events = product_events(session_rows(log))
    affected = lookup_join(
        events, conflicts.select("product_id"), ["product_id"], "left_semi"
    )
    sessions = affected.groupBy("product_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    return conflicts.join(sessions, "product_id", "left").fillna(0, ["sessions"])


def session_conflicts(log: DataFrame) -> DataFrame:
    """Report sessions with multiple users, days or event types; merging keeps only one of each."""
    count_cols = {
        "user_count": "user_id",
        "day_count": "day_id",
        "type_count": "event_type",
    }
    fields = list(count_cols.values())
    stack_args = ", ".join(
        field if field == target else "NULL" for target in fields for field in fields
    )
    stacked = session_rows(log).select(
        "session_id", expr(f"stack(3, {stack_args})").alias(*fields)
    )
    deduped = aggregate_high_cardinality(stacked, ["session_id"], within=fields)
    counts = [
        count_if(is_non_empty(field)).alias(name) for name, field in count_cols.items()
    ]
    sessions = deduped.groupBy("session_id").agg(
        *counts, bool_or(is_sale()).alias("has_sale")
    )
    return sessions.filter(greatest(*count_cols) > 1)


def basket_size_profile(events: DataFrame) -> DataFrame:
    """Count session and user baskets by size, along with the combinations they would generate."""
    grains = expr("stack(2, 'session', session_id, 'user', user_id)").alias(
        "grain", "basket"
    )
    items = events.select(grains, "family_no").filter(is_non_empty("basket"))
    items = aggregate_high_cardinality(items, ["grain", "basket"], within=["family_no"])
    sizes = items.groupBy("grain", "basket").agg(count("*").alias("basket_size"))
    profile = sizes.groupBy("grain", "basket_size").agg(count("*").alias("baskets"))
    combinations = {"pairs": 2, "triples": 3, "quadruples": 4}
    return profile.withColumns(
        {
            name: col("baskets") * choose("basket_size", k)
            for name, k in combinations.items()
        }
    )
