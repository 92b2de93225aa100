"""Parse lines and string fields into typed columns. Missing or malformed values become null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, get, isnotnull, split, translate

from cartwise.functions.ids import parse_family_number
from cartwise.functions.itemsets import is_itemset, parse_confidence, parse_itemset
from cartwise.functions.text import is_non_empty, tokens

# The fields of a raw log line, in order.
LOG_FIELDS = ("day_id", "user_id", "session_id", "products", "event_type")


def _with_fields(lines: DataFrame, parts: Column, names: Sequence[str]) -> DataFrame:
    fields = {name: get("_parts", position) for position, name in enumerate(names)}
    return lines.withColumn("_parts", parts).withColumns(fields).drop("_parts")


def log_records(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Add the five log fields to each line; ``event_type`` is null if there are too few."""
    return _with_fields(lines, split("line_text", separator), LOG_FIELDS)


def catalog_records(lines: DataFrame) -> DataFrame:
    """Add ``product_id`` and ``family_id`` to lines like ``p-1;f-10;boots;...``."""
    return _with_fields(lines, split("line_text", ";"), ("product_id", "family_id"))


def fired_rule_records(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``antecedent`` and ``superset`` to lines like ``(u-17,f-6,f-6 f-9)``."""
    parts = split(translate("line_text", "()", ""), ",")
    return _with_fields(lines, parts, ("user_id", "antecedent", "superset"))


def has_itemsets() -> Column:
    """Check whether both itemsets of a serialized rule are well-formed."""
    return is_itemset("antecedent") & is_itemset("superset")


def rule_records(raw_rules: DataFrame) -> DataFrame:
    """Parse each rule's itemsets and confidence. ``has_itemsets`` flags well-formed itemsets."""
    return raw_rules.withColumns(
        {
            "has_itemsets": has_itemsets(),
            "antecedent": parse_itemset("antecedent"),
            "superset": parse_itemset("superset"),
            "confidence": parse_confidence("confidence"),
        }
    )


def owned_families(raw_histories: DataFrame) -> DataFrame:
    """Explode histories into ``user_id`` and ``family_no`` rows, dropping malformed entries."""
    return (
        raw_histories.filter(is_non_empty("user_id"))
        .select("user_id", explode(tokens("item_list", " ")).alias("family_id"))
        .select("user_id", parse_family_number("family_id").alias("family_no"))
        .filter(isnotnull("family_no"))
    )
