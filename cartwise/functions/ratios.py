"""Arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from cartwise.functions.text import as_column


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * (numerator / denominator)``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts without overflow or rounding, for comparing fractions."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
