"""Base classes for streaming jobs with a file source, an output directory and checkpoints.

Spark replays an interrupted micro-batch with the same batch ID and rows. Jobs write each result
under that ID and read only earlier batches, so a replay neither loses nor duplicates data.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cartwise.operators.catalog import family_numbers
from cartwise.operators.joins import lookup_join
from cartwise.operators.preparation import product_events
from cartwise.sources import folders
from cartwise.sources.batches import BatchTable
from cartwise.sources.scratch import materialize, scratch_scope
from cartwise.sources.tables import SCHEMAS, overwrite_writer

# Query defaults, unless overridden in the session. State can outgrow the heap, hence RocksDB.
# No-data batches are unnecessary because the next non-empty batch evicts expired state.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
TYPICAL_FILES = 64
# Salt buckets per product when there are no input files yet to sample for hot keys.
DEFAULT_SALTS = 16

_settings_lock = threading.Lock()


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the session config temporarily. A query copies it at startup, so this suffices."""
    with _settings_lock:
        query_conf = {
            key: spark.conf.get(key, None) or default
            for key, default in STREAM_DEFAULTS.items()
        }
        if partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(partitions)
        previous_conf = {key: spark.conf.get(key, None) for key in query_conf}
        for key, value in query_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamJob(ABC):
    """A job that streams shop log Parquet files from ``inbox`` and writes results under ``path``.

    A backlog is processed in batches of about ``batch_bytes``, oldest files first. If it is None,
    a batch includes all available files.
    """

    batch_bytes: int | None = 16 << 30

    def __init__(self, spark: SparkSession, inbox: str, path: str):
        self.spark = spark
        self.inbox = inbox
        self.path = path

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint, once over available data or at ``interval`` ("5 minutes").

        The first start permanently fixes the number of state store ``partitions``.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = self.writers()
        with _query_settings(self.spark, partitions):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.path}/progress/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        queries = self.start(partitions=partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def reader(self) -> DataStreamReader:
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        return self.spark.readStream.options(recursiveFileLookup=True, **rate_limit)

    def arrivals(self) -> DataFrame:
        return self.reader().schema(SCHEMAS["shop_log"]).parquet(self.inbox)

    @staticmethod
    def write_delivery(df: DataFrame, path: str) -> None:
        """Write ``df`` in the format that `arrivals` reads."""
        overwrite_writer(df, path).parquet(path)

    def table(self, name: str, schema: str, **table_options) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", schema, **table_options)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


class FamilyStreamJob(StreamJob):
    """A streaming job that maps products to families using a static catalog."""

    def __init__(self, spark: SparkSession, inbox: str, path: str, catalog: DataFrame):
        super().__init__(spark, inbox, path)
        self.listings = materialize(family_numbers(catalog))

    def family_events(self, log: DataFrame) -> DataFrame:
        """Return one row per product event and ``family_no``, for a streaming or batch log."""
        if not log.isStreaming:
            return lookup_join(product_events(log), self.listings, ["product_id"])
        files = folders.list_data_files(self.spark, self.inbox, TYPICAL_FILES)
        sample_df = product_events(
            self.spark.read.schema(SCHEMAS["shop_log"]).parquet(*files)
        )
        num_salts = 1 if files else DEFAULT_SALTS
        return lookup_join(
            product_events(log),
            self.listings,
            ["product_id"],
            "inner",
            sample_df,
            num_salts,
        )
