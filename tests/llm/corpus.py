"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import physical_plan

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ e\u0301 J\u030c ﬁ 東京 😀😀",
    "x" * 3_000,
    "again " * 70_000,
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def values_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the first column."""
    return [value for _, value in sorted(df.select(df.columns[0], column).collect())]


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkprstv" for vowel in "aeou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in physical_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
