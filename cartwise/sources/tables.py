"""Parquet tables. Schemas are declared, never inferred."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from cartwise.sources.folders import require_replaceable
from cartwise.sources.sizing import repartition_if_small

# The columns that the library reads from each input table.
SCHEMAS = {
    "shop_log": (
        "day_id string, user_id string, session_id string, products string, event_type string, "
        "arrived_at timestamp_ntz"
    ),
    "product_catalog": "product_id string, family_id string, category string",
    "catalog_changes": (
        "change_id bigint, product_id string, family_id string, change_type string, "
        "changed_at timestamp_ntz"
    ),
    "log_lines": "line_id bigint, file_name string, line_text string",
    "catalog_lines": "line_id bigint, line_text string",
    "family_transactions": (
        "day_id string, user_id string, session_id string, families string, event_type string"
    ),
    "stored_rules": "rule_set string, k int, antecedent string, superset string, confidence string",
    "stored_histories": "user_id string, item_list string",
    "fired_rule_lines": "line_id bigint, line_text string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double",
    "part": "p_partkey bigint, p_brand string",
    "events": "user_id bigint, ts timestamp_ntz, event_type string, props string",
}

RUN_ROWS = 512


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return _repartition_across_cores(spark.read.schema(SCHEMAS[name]).parquet(path))


def read_checked(
    spark: SparkSession, path: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from ``path`` after validating them against the declared schema."""
    df = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    expected = StructType.fromDDL(SCHEMAS[name])
    mismatches = [
        expected[c].simpleString()
        for c in columns
        if actual_types.get(c) != expected[c].dataType
    ]
    if mismatches:
        raise SchemaError(
            f"{path} is not a {name} table: it lacks {', '.join(mismatches)}"
        )
    return _repartition_across_cores(df).select(*columns)


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table in chunks of adjacent rows, which tend to share a session."""
    chunk_id = expr(f"_metadata.row_index DIV {RUN_ROWS}")
    return repartition_if_small(df, chunk_id, worth_bytes=1 << 20)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    nulls = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*nulls).limit(0)


def overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a full-overwrite writer that adds a success marker, regardless of session config.

    Only earlier Spark output is overwritten, so a mistyped ``path`` raises instead of being wiped.
    """
    require_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.partitionBy(*partition_by) if partition_by else writer


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    overwrite_writer(df, path, partition_by).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df
