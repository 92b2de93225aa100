"""Delimited text files exchanged between jobs. Each line is a record, and only LF ends a line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    substring,
    try_url_decode,
)

from cartwise.sources.tables import overwrite_writer

LINE_END = "\n"
# Spark's placeholder for a null or empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _reject_delimiters(name: str, delimiters: str, description: str) -> Column:
    """Cast the column to string, failing the write if a delimiter in it would corrupt a record."""
    has_delimiter = " OR ".join(
        f"contains(string({name}), chr({ord(char)}))" for char in delimiters
    )
    error_expr = f"raise_error('a value of {name} holds {description} and cannot be written in this layout')"
    return expr(f"if({has_delimiter}, {error_expr}, string({name})) AS {name}")


def _reject_line_breaks(name: str) -> Column:
    return _reject_delimiters(name, LINE_END, "a line break")


@dataclass(frozen=True)
class Layout:
    """A delimited file format with a fixed list of string fields and no header.

    Fields are quoted only when necessary. A missing value is null and ``""`` is an empty string.
    Disable ``quoted`` to read files from a writer that never quotes.
    """

    fields: tuple[str, ...]
    separator: str
    quoted: bool = True

    def _options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "lineSep": LINE_END,
            "quote": '"' * self.quoted,
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def _parsing(self) -> tuple[str, dict[str, str]]:
        """Return the schema and CSV options for reading.

        No field can equal a line feed, so using it as the null marker keeps "" distinct from null.
        """
        schema = ", ".join(f"{name} string" for name in self.fields)
        return schema, {**self._options(), "nullValue": LINE_END}

    def read(
        self, spark: SparkSession, path: str, partition_fields: Sequence[str] = ()
    ) -> DataFrame:
        """Read files known to be valid. ``partition_fields`` declares partition columns as DDL."""
        schema, options = self._parsing()
        reader = spark.read.schema(", ".join([schema, *partition_fields])).options(
            **options
        )
        return reader.option("recursiveFileLookup", not partition_fields).csv(path)

    def read_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Read each line's fields, ``file_path`` and ``damage`` (blank, short, long or null)."""
        separator = self.separator
        expected_count = len(self.fields) - 1
        unquoted = "value"
        if self.quoted:
            quoted_pattern = f'(?<![^{separator}])(?:"[^"]*+")++(?![^{separator}])'
            unquoted = f"""if(contains(value, '"'), regexp_replace(value, '{quoted_pattern}', ''), value)"""
        separator_count = f"octet_length({unquoted}) - octet_length(replace({unquoted}, '{separator}'))"
        parse_error = f"""CASE WHEN value = '' THEN 'blank'
            ELSE element_at(array('short', NULL, 'long'), int(sign({separator_count} - {expected_count})) + 2) END"""
        lines = spark.read.text(path, lineSep=LINE_END, recursiveFileLookup=True)
        record = from_csv("value", *self._parsing()).alias("record")
        parsed = lines.select(
            record, "_metadata.file_path", expr(f"{parse_error} AS damage")
        )
        return parsed.select("record.*", "file_path", "damage")

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        records = df.select(*map(_reject_line_breaks, self.fields), *partition_by)
        overwrite_writer(records, path, partition_by).options(**self._options()).csv(
            path
        )


# d-0,u-17,u-17_0,f-6;f-12,SALE
TRANSACTIONS = Layout(
    ("day_id", "user_id", "session_id", "families", "event_type"), ","
)
# u-17,f-6 f-12
HISTORIES = Layout(("user_id", "item_list"), ",")
# [6, 12];[6, 9, 12];62.5
RULES = Layout(("antecedent", "superset", "confidence"), ";")
# u-17,f-6 f-12,f-6 f-9 f-12
FIRED_RULES = Layout(("user_id", "antecedent", "superset"), ",")


def is_well_formed() -> Column:
    """Check whether a line from `Layout.read_lines` has the expected number of fields."""
    return isnull("damage")


def partition_value(name: str) -> Column:
    """Extract the last ``<name>=<value>`` partition value in ``file_path``; empty if absent."""
    value = regexp_extract("file_path", f"^.*/{name}=([^/]*)/", 1)
    # The value is escaped twice: once in the directory name and again in the URI.
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return nullif(value, lit(_HIVE_DEFAULT_PARTITION))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``file_name`` and ``line_text``."""
    lines = spark.read.text(path, lineSep=LINE_END, recursiveFileLookup=True)
    return lines.select("_metadata.file_name", col("value").alias("line_text"))


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    records = lines.select(_reject_line_breaks("line_text"), *partition_by)
    overwrite_writer(records, path, partition_by).text(path, lineSep=LINE_END)


def write_bracketed(df: DataFrame, path: str) -> None:
    """Write each row like ``(u-17,f-6 f-9)``. Only the first field may contain commas."""
    line = concat(lit("("), concat_ws(",", *df.columns), lit(")"))
    write_lines(df.select(line.alias("line_text")), path)


def write_for_campaigns(fired: DataFrame, path: str) -> None:
    """Write fired rules like ``(u-17,f-6,f-6 f-9)``. Downstream readers do not support quoting."""
    user_id = _reject_delimiters("user_id", "(),", "a comma or bracket")
    write_bracketed(fired.select(user_id, "antecedent", "superset"), path)


def read_bracketed(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read files written by `write_bracketed`."""
    inner = substring("line_text", 2, length("line_text") - 2)
    parts = col("parts")
    first_width = size(parts) - (len(fields) - 1)
    first_field = array_join(F.slice(parts, 1, first_width), ",")
    other_fields = [parts[first_width + offset] for offset in range(len(fields) - 1)]
    split_df = read_lines(spark, path).select(split(inner, ",").alias("parts"))
    return split_df.select(first_field, *other_fields).toDF(*fields)
