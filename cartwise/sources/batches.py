"""Merge-on-read tables on plain Parquet.

Each batch of changes is written to its own numbered directory and becomes visible only once it is
committed. Write cost therefore scales with the change rather than the table, a crash leaves the
table unchanged, and rewriting a batch is idempotent. Reads merge the batches into the table's
current rows, starting from the latest snapshot.

A batch can have an index that maps keys to its files. The index is stored in the batch directory,
so overwriting the batch also removes it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from cartwise.sources import folders
from cartwise.sources.sizing import input_bytes
from cartwise.sources.tables import empty_table, overwrite_writer

SNAPSHOT_AFTER = 20

MergeStrategy = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Keep every row. This is the merge strategy for append-only tables."""
    return rows.drop("batch")


def keep_latest(*key: str) -> MergeStrategy:
    """Return a strategy that keeps each key's latest row, unless its ``deleted`` flag is true."""

    def merge(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key).orderBy(desc("batch"))
        )
        latest_df = (
            rows.withColumn("batch", row_number).filter("batch = 1").drop("batch")
        )
        return (
            latest_df.filter("NOT deleted") if "deleted" in rows.columns else latest_df
        )

    return merge


def aggregate_by_key(*key: str, **aggregates: Callable[[str], Column]) -> MergeStrategy:
    """Return a per-key aggregation strategy, e.g. ``aggregate_by_key("item", support=F.sum)``."""

    def merge(rows: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        return rows.groupBy(*key).agg(*agg_exprs)

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table with increasing batch IDs."""

    spark: SparkSession
    path: str
    schema: str
    fold: MergeStrategy = all_rows
    partition_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def finished(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return self._numbers("changes", before)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self._write("changes", batch_id, rows)
        if self._is_snapshot_due():
            self.compact()

    def compact(self) -> None:
        """Merge all committed batches into a snapshot to keep reads cheap."""
        _, delta_ids = self._needed()
        if delta_ids:
            self._write("snapshots", delta_ids[-1], self.read())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as of the start of batch ``before``."""
        return self.fold(self.versions(before))

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the rows that `read` merges, with their ``batch``. Filter these before merging."""
        snapshot_ids, delta_ids = self._needed(before)
        changes = self.changes(delta_ids)
        return (
            changes.union(self._scan("snapshots", snapshot_ids))
            if snapshot_ids
            else changes
        )

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the rows written by the given batches, with their ``batch``."""
        return self._scan("changes", batch_ids)

    def key_index(self, key: Sequence[str], before: int | None = None) -> DataFrame:
        """Map each ``key_hash`` in `versions` to its ``file``. A batch is indexed on first use."""
        snapshot_ids, delta_ids = self._needed(before)
        batch_dirs = [f"snapshots/batch={n}" for n in snapshot_ids] + [
            f"changes/batch={n}" for n in delta_ids
        ]
        index_paths = [
            f"{self.path}/{batch_dir}/_index-{'-'.join(key)}"
            for batch_dir in batch_dirs
        ]
        for batch_dir, index_path in zip(batch_dirs, index_paths):
            if not folders.is_finished(self.spark, index_path):
                rows = self.spark.read.schema(self.schema).parquet(
                    f"{self.path}/{batch_dir}"
                )
                file = regexp_extract("_metadata.file_path", f".*/({batch_dir}/.*)", 1)
                entries = rows.select(
                    xxhash64(*key).alias("key_hash"), file.alias("file")
                )
                overwrite_writer(entries.distinct(), index_path).parquet(index_path)
        reader = self.spark.read.schema("key_hash bigint, file string")
        return reader.parquet(*(f"{index_path}/part-*" for index_path in index_paths))

    def versions_in(self, files: Sequence[str]) -> DataFrame:
        """Read the rows of the given files from `key_index`, with their ``batch``."""
        changes, snapshots = (
            self._read(part, [unquote(file) for file in files if file.startswith(part)])
            for part in ("changes", "snapshots")
        )
        return changes.union(snapshots)

    def _needed(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches after it."""
        snapshot_ids = self._numbers("snapshots", before)[-1:]
        return snapshot_ids, [
            n for n in self.finished(before) if not snapshot_ids or n > snapshot_ids[0]
        ]

    def _is_snapshot_due(self) -> bool:
        """Defer compaction until changes reach the snapshot's size, to keep rewrite cost linear."""
        snapshot_ids, delta_ids = self._needed()
        if len(delta_ids) < SNAPSHOT_AFTER:
            return False
        return input_bytes(self.changes(delta_ids)) >= input_bytes(
            self._scan("snapshots", snapshot_ids)
        )

    def _numbers(self, part: str, before: int | None = None) -> list[int]:
        batch_ids = folders.finished_numbers(self.spark, f"{self.path}/{part}", "batch")
        return [n for n in batch_ids if before is None or n < before]

    def _write(self, part: str, batch_id: int, rows: DataFrame) -> None:
        fields = StructType.fromDDL(self.schema)
        rows = rows.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields)
        )
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        batch_path = f"{self.path}/{part}/batch={batch_id}"
        overwrite_writer(rows, batch_path, self.partition_by).parquet(batch_path)

    def _scan(self, part: str, batch_ids: Sequence[int]) -> DataFrame:
        return self._read(part, [f"{part}/batch={n}" for n in batch_ids])

    def _read(self, part: str, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{part}"
        )
        rows = reader.parquet(*(f"{self.path}/{path}" for path in paths))
        return rows.select(*self.columns, "batch")
