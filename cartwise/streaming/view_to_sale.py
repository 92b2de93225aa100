"""Last-touch attribution of sales to product views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when
from pyspark.sql.streaming import DataStreamWriter

from cartwise.functions.calendar import epoch_hour
from cartwise.functions.ids import is_sale, is_view
from cartwise.operators.preparation import session_rows, product_events
from cartwise.sources.tables import empty_table, save
from cartwise.streaming.job import StreamJob
from cartwise.streaming.state import arrival_span

EVENT_SCHEMA = (
    "session_id string, product_id string, arrived_at timestamp_ntz, is_sale boolean"
)
LINK_SCHEMA = "session_id string, product_id string, sold_at timestamp_ntz, viewed_at timestamp_ntz"
HOUR = "INTERVAL 1 HOUR"


def link_sales(events: DataFrame) -> DataFrame:
    """Link each distinct sale to the session's latest view of that product in the preceding hour.

    Events are bucketed by hour, and each view is replicated into the next bucket. This keeps window
    partitions small even for unbounded sessions and avoids a many-to-many join of views and sales.
    """
    hour = epoch_hour("arrived_at")
    buckets = when(col("is_sale"), array(hour)).otherwise(array(hour, hour + 1))
    running_window = (
        Window.partitionBy("session_id", "product_id", "hour")
        .orderBy("arrived_at", "is_sale")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_view = F.max(when(~col("is_sale"), col("arrived_at"))).over(running_window)
    enriched = (
        events.distinct()
        .withColumn("hour", explode(buckets))
        .withColumn("view", last_view)
    )
    return enriched.filter("is_sale").selectExpr(
        "session_id",
        "product_id",
        "arrived_at AS sold_at",
        f"if(view >= arrived_at - {HOUR}, view, NULL) AS viewed_at",
    )


class ViewToSale(StreamJob):
    """Writes each sale once, with its latest view. The log must be delivered in arrival order.

    State holds only the last hour of views, plus the sales at the latest timestamp, since a view
    with that same timestamp may still arrive.
    """

    def __init__(self, spark: SparkSession, input_dir: str, path: str):
        super().__init__(spark, input_dir, path)
        self.links = self.table("links", LINK_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        log_df = session_rows(self.arrivals()).filter(is_sale() | is_view())
        return {"links": self.each_batch(log_df, self._link)}

    def result(self) -> DataFrame:
        pending_links = link_sales(self._kept(len(self.links.finished())))
        return self.links.read().unionByName(pending_links)

    def _slot(self, num_batches: int) -> str:
        """Return one of two alternating state paths, so a retried batch can reread its input state."""
        return f"{self.path}/kept/{num_batches % 2}"

    def _kept(self, num_batches: int) -> DataFrame:
        if not num_batches:
            return empty_table(self.spark, EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self._slot(num_batches))

    def _link(self, batch_df: DataFrame, batch_id: int) -> None:
        time_range = arrival_span(batch_df, batch_id, f"{self.path}/clock")
        if time_range is None:
            return
        _, max_ts = time_range
        num_batches = len(self.links.finished(batch_id))
        state_df = self._kept(num_batches)
        new_events = (
            product_events(batch_df)
            .withColumn("is_sale", is_sale())
            .select(*state_df.columns)
        )
        events = new_events.unionByName(state_df)

        retention_cutoff = when(col("is_sale"), max_ts).otherwise(max_ts - expr(HOUR))
        save(
            events.filter(col("arrived_at") >= retention_cutoff),
            self._slot(num_batches + 1),
        )
        self.links.write(batch_id, link_sales(events).filter(col("sold_at") < max_ts))
