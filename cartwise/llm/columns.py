"""Column expressions and sampling helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, pmod, transform, xxhash64

from cartwise.operators.joins import unique_column_name


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Encode the column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a plain column into a lambda, where it is evaluated once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, based on a hash of ``key``.

    Rows are pre-filtered so that the final sort only handles a small multiple of ``limit`` rows.
    """
    key_hash = xxhash64(key)
    candidates = df.filter(pmod(key_hash, lit(max(1, df.count()))) < 2 * limit)
    return candidates.orderBy(key_hash, *df.columns).limit(limit)
