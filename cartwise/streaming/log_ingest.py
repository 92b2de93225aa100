"""Streaming ingestion of raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from cartwise.functions.ids import parse_day_number, is_sale, is_view
from cartwise.functions.text import is_non_empty
from cartwise.session import run_concurrently
from cartwise.sources.delimited import LINE_END, write_lines
from cartwise.sources.records import log_records
from cartwise.streaming.job import StreamJob

SCHEMA = (
    "day_no int, user_id string, session_id string, products string, event_type string"
)


class LogIngest(StreamJob):
    """Writes deduplicated transactions to a table partitioned by day and quarantines invalid lines.

    Duplicates are dropped no matter how late they arrive. The target table serves as the
    deduplication state: each batch is compared only with the day partitions it touches.
    """

    def __init__(self, spark: SparkSession, input_dir: str, path: str):
        super().__init__(spark, input_dir, path)
        self.transactions = self.table("transactions", SCHEMA, partition_by=["day_no"])
        self.quarantine = self.table("quarantine", "file_name string, line_text string")

    def arrivals(self) -> DataFrame:
        lines = self.reader().text(self.inbox, lineSep=LINE_END)
        return lines.select("_metadata.file_name", col("value").alias("line_text"))

    @staticmethod
    def write_delivery(df: DataFrame, path: str) -> None:
        write_lines(df, path)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"load": self.each_batch(self.arrivals(), self._load)}

    def result(self) -> DataFrame:
        return self.transactions.read()

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        records = log_records(batch_df).withColumn("day_no", parse_day_number("day_id"))
        is_valid = (
            isnotnull("day_no")
            & (is_sale() | is_view())
            & is_non_empty("user_id")
            & is_non_empty("session_id")
            & is_non_empty("products")
        )
        run_concurrently(
            self.spark,
            lambda: self._add_unseen(records.filter(is_valid), batch_id),
            lambda: self.quarantine.write(batch_id, records.filter(~is_valid)),
        )

    def _add_unseen(self, valid_records: DataFrame, batch_id: int) -> None:
        columns = self.transactions.columns
        days = [day for (day,) in valid_records.select("day_no").distinct().collect()]
        existing = self.transactions.read(batch_id).filter(col("day_no").isin(days))
        new_records = (
            valid_records.select(*columns)
            .distinct()
            .join(existing, columns, "left_anti")
        )
        self.transactions.write(batch_id, new_records)
