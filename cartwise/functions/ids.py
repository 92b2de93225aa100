"""Parsing of shop identifiers: ``d-12`` is a day, ``p-13522`` a product and ``f-47`` a family."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract_all, substr, when

from cartwise.functions.text import matches, remove_substring

# Event types and id prefixes as they appear in the logs.
SALE = "SALE"
VIEW = "VIEW"
DAY_PREFIX = "d-"
PRODUCT_PREFIX = "p-"
FAMILY_PREFIX = "f-"
BRAND_PREFIX = "Brand#"

# Up to 18 digits always fit in a bigint.
NUMBER_PATTERN = "[0-9]{1,18}"
DAY_NUMBER_PATTERN = "[0-9]{1,4}"


def _parse_prefixed_number(
    prefix: str, text: Column | str, pattern: str = NUMBER_PATTERN
) -> Column:
    number = substr(text, lit(len(prefix) + 1)).cast("bigint")
    return when(matches(text, prefix + pattern), number)


def parse_family_number(family_id: Column | str) -> Column:
    """Parse a family id such as ``f-47`` to 47; return null unless the whole string is valid."""
    return _parse_prefixed_number(FAMILY_PREFIX, family_id)


def parse_product_number(product_id: Column | str) -> Column:
    return _parse_prefixed_number(PRODUCT_PREFIX, product_id)


def parse_brand_number(brand: Column | str) -> Column:
    return _parse_prefixed_number(BRAND_PREFIX, brand)


def parse_day_number(day_id: Column | str) -> Column:
    return _parse_prefixed_number(DAY_PREFIX, day_id, DAY_NUMBER_PATTERN).cast("int")


def parse_id_list(id_list: Column | str, prefix: str, separators: str) -> Column:
    """Parse a delimited list of optionally prefixed ids into numbers, skipping invalid tokens."""
    token_pattern = f"(?<![^{separators}]){NUMBER_PATTERN}(?![^{separators}])"
    numbers = regexp_extract_all(
        remove_substring(id_list, prefix), lit(token_pattern), 0
    )
    return numbers.cast("array<bigint>")


def is_sale() -> Column:
    return col("event_type").eqNullSafe(SALE)


def is_view() -> Column:
    return col("event_type").eqNullSafe(VIEW)
