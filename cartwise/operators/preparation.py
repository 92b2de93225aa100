"""Transform log rows into products, families, session baskets and purchase histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from cartwise.functions.ids import (
    PRODUCT_PREFIX,
    parse_day_number,
    is_sale,
    parse_id_list,
)
from cartwise.functions.text import is_non_empty, tokens, remove_substring
from cartwise.operators.catalog import family_ids, family_numbers
from cartwise.operators.groups import sorted_list, collect_sorted_sets
from cartwise.operators.joins import lookup_join
from cartwise.sources.records import LOG_FIELDS
from cartwise.sources.scratch import materialize


def session_rows(log: DataFrame) -> DataFrame:
    return log.filter(is_non_empty("session_id"))


def sales(log: DataFrame) -> DataFrame:
    return log.filter(is_sale())


def purchases(log: DataFrame) -> DataFrame:
    """Return the sale rows that have a non-empty ``user_id``."""
    return sales(log).filter(is_non_empty("user_id"))


def with_valid_day(log: DataFrame) -> DataFrame:
    """Parse ``day_id`` into ``day_no`` and drop rows where it is missing or malformed."""
    return log.withColumn("day_no", parse_day_number("day_id")).filter(
        isnotnull("day_no")
    )


def product_events(log: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the log to one row per ``product_id``. ``keep_empty`` keeps null and empty ids."""
    events = log.selectExpr("*", "explode_outer(split(products, ',')) AS product_id")
    return (events if keep_empty else events.filter("product_id != ''")).drop(
        "products"
    )


def classified_events(log: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Join product events to ``product_classes``, dropping unmatched products."""
    return lookup_join(product_events(log), product_classes, ["product_id"])


def family_events(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per product event and matching catalog ``family_no``."""
    return classified_events(log, family_numbers(catalog))


def session_items(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``session_id`` and family number (``item``) for all events, keeping duplicates."""
    events = family_events(session_rows(log), catalog)
    return events.select("session_id", col("family_no").alias("item"))


def bought_items(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``user_id`` and family number (``item``) for all purchases, keeping duplicates."""
    events = family_events(purchases(log), catalog)
    return events.select("user_id", col("family_no").alias("item"))


def distinct_log_items(log: DataFrame) -> DataFrame:
    return product_events(log.select(*LOG_FIELDS)).distinct()


def transaction_families(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate transactions and add their sorted ``families``, dropping those with none."""
    # To limit shuffle size, group long product lists by hash and keep the list on one row only.
    keys = ["day_id", "user_id", "session_id", "event_type", "tag"]
    tagged = log.selectExpr(
        "*", "if(length(products) < 64, products, sha2(products, 256)) AS tag"
    )
    exploded = tagged.select(
        "*", posexplode(tokens("products", ",")).alias("i", "product_id")
    )
    exploded = exploded.selectExpr(
        *keys, "product_id", "if(i = 0, products, NULL) AS products"
    )
    joined = lookup_join(exploded, family_ids(catalog), ["product_id"], "left")
    transactions = joined.groupBy(*keys).agg(
        F.max("products").alias("products"),
        sort_array(collect_set("family_id")).alias("families"),
    )
    return transactions.filter("size(families) > 0").select(*LOG_FIELDS, "families")


def merge_sessions(events: DataFrame) -> DataFrame:
    """Aggregate to one row per session, with sorted distinct ``family_id`` values as ``families``.

    Day, user and event type are taken from the session's minimum (day, user, event type) tuple,
    which makes the result independent of row order.
    """
    min_label = F.min(struct("day_id", "user_id", "event_type")).alias("label")
    session_families = (
        session_rows(events).groupBy("session_id", "family_id").agg(min_label)
    )
    merged = session_families.groupBy("session_id").agg(
        F.min("label").alias("label"), sorted_list("family_id").alias("families")
    )
    return merged.select(
        "label.day_id", "label.user_id", "session_id", "families", "label.event_type"
    )


def merge_transactions(transactions: DataFrame) -> DataFrame:
    """Apply `merge_sessions` to prepared transactions, keeping sessions without families."""
    family_id = explode_outer(tokens("families", ";"))
    return merge_sessions(transactions.withColumn("family_id", family_id))


def purchase_history(transactions: DataFrame) -> DataFrame:
    """Return each user's sorted distinct purchased ``items``, with the product prefix removed."""
    item = explode(tokens(remove_substring("families", PRODUCT_PREFIX), ";"))
    purchased_items = purchases(transactions).select("user_id", item.alias("item"))
    return collect_sorted_sets(purchased_items, ["user_id"], "item", "items")


def sale_chunks(transactions: DataFrame) -> DataFrame:
    """Sort each user's distinct sales by day and split them into arrays ordered by ``chunk_no``.

    Sales without a valid day sort last. Range partitioning spreads the sort for a skewed user
    across tasks and limits each array to the size of one partition.
    """
    day_no = parse_day_number("day_id")
    sale = struct(isnull(day_no).alias("undated"), day_no.alias("day_no"), "families")
    distinct_sales = purchases(transactions).filter(is_non_empty("families")).distinct()
    salt = F.hash("day_id", "session_id").alias("lot")
    salted = distinct_sales.select("user_id", sale.alias("sale"), salt)
    partitioned = salted.repartitionByRange(*salted.columns)
    partitioned = partitioned.withColumn("chunk_no", spark_partition_id())
    chunks = materialize(partitioned).groupBy("user_id", "chunk_no")
    return chunks.agg(sorted_list("sale")["families"].alias("transactions"))


def sale_transactions(chunks: DataFrame) -> DataFrame:
    """Concatenate each user's `sale_chunks` in order. The result must fit in a single row."""
    sorted_chunks = sorted_list(struct("chunk_no", "transactions"))["transactions"]
    flattened = chunks.groupBy("user_id").agg(
        flatten(sorted_chunks).alias("transactions")
    )
    return flattened.withColumn(
        "transaction_count", size("transactions").cast("bigint")
    )


def user_products(log: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``product_no`` for every product interaction by a known user."""
    product_no = explode(parse_id_list("products", PRODUCT_PREFIX, ", "))
    return log.filter(is_non_empty("user_id")).select(
        "user_id", product_no.alias("product_no")
    )
