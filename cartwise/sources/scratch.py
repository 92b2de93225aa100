"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss and provides size
statistics, which later joins use to decide whether it can be broadcast.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources import folders

# Plain encoding is faster to write and keeps the file size close to the in-memory size.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], str] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwise-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _application_lock:
        if key not in _application_folders:
            app_dir = f"{checkpoint_dir.rstrip('/')}/cartwise-{uuid.uuid4().hex}"
            fs, hadoop_path = folders.resolve(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = app_dir
        return _application_folders[key]


def application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that lasts for the lifetime of the application."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the current scratch scope, or else in the application directory."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = folders.resolve(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    DataFrames that depend on them must not be used afterwards.
    """
    with _temporary_path(spark, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to an intermediate table and reading it back."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    with _temporary_path(rows.sparkSession, "table") as path:
        yield _write_and_reload(rows, path)
