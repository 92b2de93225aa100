"""Itemsets are ascending arrays, serialized as text (``[2, 4, 10]``) only in files and reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_get,
    btrim,
    col,
    concat,
    lit,
    replace,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

from cartwise.functions.ids import NUMBER_PATTERN
from cartwise.functions.text import as_column, matches

# Rule file formats. The possessive quantifier avoids a regex stack overflow on long lists.
ITEMSET_PATTERN = rf"\[{NUMBER_PATTERN}(?:, {NUMBER_PATTERN})*+\]"
CONFIDENCE_PATTERN = "[0-9]+(?:[.][0-9]+)?(?:E-[0-9]+)?"


def is_itemset(text: Column | str) -> Column:
    return matches(text, ITEMSET_PATTERN)


def parse_itemset(text: Column | str) -> Column:
    """Parse an itemset string into a sorted, deduplicated array; return null if malformed."""
    numbers = split(btrim(text, lit("[]")), ",").cast("array<bigint>")
    return when(is_itemset(text), sort_array(array_distinct(numbers)))


def format_id_list(text: Column | str, prefix: str) -> Column:
    """Format an itemset string as ids, preserving order: ``[12, 6]`` becomes ``f-12 f-6``."""
    joined_ids = replace(btrim(text, lit("[]")), lit(", "), lit(f" {prefix}"))
    return concat(lit(prefix), joined_ids)


def parse_confidence(text: Column | str) -> Column:
    return when(matches(text, CONFIDENCE_PATTERN), as_column(text).cast("double"))


def format_itemset(column_name: str) -> Column:
    """Format an array column as an itemset string, keeping the column name."""
    joined_items = array_join(col(column_name).cast("array<string>"), ", ")
    return concat(lit("["), joined_items, lit("]")).alias(column_name)


def subsets(itemset: Column | str) -> Column:
    """Return the power set of a small itemset, including the empty set and the itemset itself."""
    masks = sequence(lit(0), F.pow(lit(2), F.size(itemset)).cast("int") - 1)
    return transform(
        masks,
        lambda mask: F.filter(
            itemset, lambda _, position: bit_get(mask, position) == 1
        ),
    )


def choose(n: Column | str, k: int) -> Column:
    """Return the binomial coefficient as a double, since it quickly overflows a bigint."""
    size = as_column(n).cast("double")
    coefficient = math.prod(
        (size - i for i in range(1, k)), start=size
    ) / math.factorial(k)
    return when(size >= k, coefficient).otherwise(0.0)
