"""Tables maintained by stateful streaming aggregations over the log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_set,
    count_if,
    expr,
    sort_array,
    timestamp_seconds,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from cartwise.functions.calendar import FIRST_DAY, day_start
from cartwise.functions.ids import is_sale
from cartwise.operators.preparation import with_valid_day, session_rows, purchases
from cartwise.sources.batches import aggregate_by_key, keep_latest
from cartwise.sources.tables import SCHEMAS
from cartwise.streaming.job import FamilyStreamJob
from cartwise.streaming.state import is_first_seen_in_batch, with_batch_stamp

SECONDS_PER_DAY = 86_400


class SessionBaskets(FamilyStreamJob):
    """One basket of families per session. State never expires, so late rows update their basket."""

    def __init__(self, spark: SparkSession, inbox: str, path: str, catalog: DataFrame):
        super().__init__(spark, inbox, path, catalog)
        schema = (
            "session_id string, families array<bigint>, first_arrival timestamp_ntz, "
            "last_arrival timestamp_ntz, has_sale boolean"
        )
        self.baskets = self.table("baskets", schema, fold=keep_latest("session_id"))

    def writers(self) -> dict[str, DataStreamWriter]:
        sessions = self.family_events(session_rows(self.arrivals())).groupBy(
            "session_id"
        )
        updates = sessions.agg(
            sort_array(collect_set("family_no")).alias("families"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            bool_or(is_sale()).alias("has_sale"),
        )
        return {"baskets": self.each_batch(updates, self._upsert, "update")}

    def result(self) -> DataFrame:
        return self.baskets.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        self.baskets.write(batch_id, updates)


class PurchaseHistory(FamilyStreamJob):
    """First purchase time and number of purchase sessions per user and family."""

    def __init__(self, spark: SparkSession, inbox: str, path: str, catalog: DataFrame):
        super().__init__(spark, inbox, path, catalog)
        self.history = self.table(
            "history",
            "user_id string, family_no bigint, first_bought_at timestamp_ntz, sessions bigint",
            fold=aggregate_by_key(
                "user_id", "family_no", first_bought_at=F.min, sessions=F.sum
            ),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        purchase_events = with_batch_stamp(
            self.family_events(purchases(self.arrivals()))
        )
        # Key the state by session to avoid skew from guest accounts with many sessions.
        updates = purchase_events.groupBy("user_id", "family_no", "session_id").agg(
            F.min("arrived_at").alias("first_bought_at"),
            is_first_seen_in_batch().alias("is_new"),
        )
        return {"history": self.each_batch(updates, self._upsert, "update")}

    def result(self) -> DataFrame:
        return self.history.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        increments = updates.withColumn(
            "sessions", expr("if(is_new AND session_id != '', 1, 0)")
        )
        self.history.write(batch_id, self.history.fold(increments))


class DailyFamilySupport(FamilyStreamJob):
    """Session counts per day and family, for a log delivered in arrival order.

    A day's window closes ``open_hours`` after it starts. Rows that arrive later are written to the
    ``late_rows`` table, and a watermark evicts the day's state.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        catalog: DataFrame,
        open_hours: int = 72,
        first_day: date = FIRST_DAY,
    ):
        super().__init__(spark, inbox, path, catalog)
        self.open_hours = open_hours
        self.first_day = first_day
        self.late_rows = self.table("late_rows", SCHEMAS["shop_log"])
        self.counts = self.table(
            "counts",
            "day_no int, family_no bigint, sessions bigint, sale_sessions bigint",
            fold=aggregate_by_key(
                "day_no", "family_no", sessions=F.sum, sale_sessions=F.sum
            ),
            partition_by=["day_no"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        log = with_valid_day(self.arrivals()).withColumn(
            "opens_at", day_start("day_no", self.first_day)
        )
        is_late = expr(f"arrived_at >= opens_at + INTERVAL {self.open_hours} HOURS")
        events = self.family_events(
            self._with_watermark(session_rows(log).filter(~is_late))
        )
        updates = (
            with_batch_stamp(events)
            .groupBy("day", "day_no", "family_no", "session_id")
            .agg(
                is_first_seen_in_batch().alias("is_new"),
                is_first_seen_in_batch(is_sale()).alias("is_new_sale"),
            )
        )
        return {
            "counts": self.each_batch(updates, self._count, "update"),
            "late_rows": self.each_batch(log.filter(is_late), self._set_aside),
        }

    def result(self) -> DataFrame:
        return self.counts.read()

    def _with_watermark(self, log: DataFrame) -> DataFrame:
        """Add a watermark on ``day``. Future-dated rows count, but must not close earlier days."""
        epoch_day = unix_date(to_date("opens_at")).cast("bigint")
        events = log.withColumn("day", timestamp_seconds(epoch_day * SECONDS_PER_DAY))
        on_time_df = events.filter("arrived_at >= opens_at")
        future_df = events.filter("arrived_at < opens_at")
        return on_time_df.withWatermark("day", f"{self.open_hours} hours").unionByName(
            future_df
        )

    def _count(self, updates: DataFrame, batch_id: int) -> None:
        increments = updates.groupBy("day_no", "family_no").agg(
            count_if("is_new").alias("sessions"),
            count_if("is_new_sale").alias("sale_sessions"),
        )
        self.counts.write(batch_id, increments)

    def _set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        self.late_rows.write(batch_id, late_df)
