"""Read the Parquet tables in a corpus directory. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.sizing import repartition_if_small
from cartwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_if_small(df, df.columns[0], worth_bytes=4 << 20)
