"""Utilities for running Python functions in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import cartwise
from cartwise.sources import folders
from cartwise.sources.scratch import application_path

# Limits how much of an Arrow batch is converted to Python objects at a time.
SLICE_BYTES = 1 << 20
MEMO_ENTRIES = 340_000
MEMO_KEY_LENGTH = 48

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(cartwise.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{application_path(spark, 'library')}.zip"
        folders.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size is independent of the corpus. Workers deserialize it once."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


class BoundedCache(dict):
    """A memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, func: Callable[[Any], Any], max_entries: int = MEMO_ENTRIES):
        self.function, self.entries = func, max_entries

    def __missing__(self, key: Hashable) -> Any:
        value = self.function(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


def _split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve ``batch`` until each slice is a single row or at most `SLICE_BYTES`."""
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))


def make_column_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF with the DDL-formatted ``return_type``."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.array([func(value) for value in chunk.to_pylist()], arrow_type)

    return arrow_udf(apply, spark_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields tuples matching ``schema``."""
    ship_library(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for chunk in _split_batch(batch)
            for row in chunk.to_pylist()
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, (bytes, str)) else 8 for value in row
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(apply, schema)
