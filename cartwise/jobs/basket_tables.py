"""Session basket tables, updated incrementally for late-arriving log rows and catalog edits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from cartwise.functions.calendar import week_start
from cartwise.operators.catalog import apply_edits, family_numbers, latest_edits
from cartwise.operators.groups import collect_sorted_sets
from cartwise.operators.joins import selective_semi_join, lookup_join
from cartwise.operators.merging import read_state_for_keys
from cartwise.operators.preparation import family_events, session_rows, product_events
from cartwise.sources import folders
from cartwise.sources.batches import BatchTable, keep_latest
from cartwise.sources.scratch import materialize, scratch_path
from cartwise.sources.tables import save

BASKET_COLUMNS = "session_id string, families array<bigint>"
# Batch id = the week's date ordinal * REVISIONS + the number of earlier merges of that week.
REVISIONS = 1_000_000


class WeeklyBasketTable:
    """Baskets loaded incrementally by arrival week. The latest week stays open for new rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{BASKET_COLUMNS}, created_week date, changed_week date"
        self.table = BatchTable(spark, path, schema, keep_latest("session_id"))

    def finished_weeks(self) -> list[date]:
        weeks = {batch_id // REVISIONS for batch_id in self.table.finished()}
        return [date.fromordinal(week) for week in sorted(weeks)]

    def load(self, log: DataFrame, catalog: DataFrame) -> None:
        """Merge the weeks of ``log`` in chronological order, starting at the last finished week.

        That week is reprocessed because more rows may have arrived. Earlier weeks are closed:
        raises ``ValueError`` if one of them has more rows than when it was loaded.
        """
        spark = log.sparkSession
        pending = session_rows(log).withColumn("week", week_start("arrived_at"))
        weekly_counts = dict(pending.groupBy("week").count().collect())
        first_open_week = max(
            self.finished_weeks(), default=min(weekly_counts, default=None)
        )
        for week in (week for week in weekly_counts if week < first_open_week):
            if weekly_counts[week] > self._rows_loaded(week):
                raise ValueError(
                    f"the week of {week} has grown, but later weeks are already loaded"
                )

        events = family_events(pending.filter(col("week") >= first_open_week), catalog)
        staging_path = scratch_path(spark, "weeks")
        save(
            collect_sorted_sets(
                events, ["week", "session_id"], "family_no", "families"
            ),
            staging_path,
            ["week"],
        )
        for week in sorted(week for week in weekly_counts if week >= first_open_week):
            row_count = max(weekly_counts[week], self._rows_loaded(week))
            folders.write_text_file(
                spark, f"{self.table.path}/rows/{week}", str(row_count)
            )
            if folders.exists(spark, partition_path := f"{staging_path}/week={week}"):
                self.merge(
                    week, spark.read.schema(BASKET_COLUMNS).parquet(partition_path)
                )

    def _rows_loaded(self, week: date) -> int:
        spark = self.table.spark
        count_path = f"{self.table.path}/rows/{week}"
        return int(
            folders.exists(spark, count_path)
            and folders.read_text_file(spark, count_path)
            or 0
        )

    def merge(self, week: date, baskets: DataFrame) -> None:
        """Upsert the sessions that gain at least one family from the week's ``baskets``."""
        batch_id = max(
            [week.toordinal() * REVISIONS, *(n + 1 for n in self.table.finished())]
        )
        existing = read_state_for_keys(self.table, baskets, ["session_id"], batch_id)
        joined = baskets.withColumnRenamed("families", "arrived").join(
            existing, "session_id", "left"
        )
        existing_families = coalesce("families", array())
        upserts = joined.filter(
            size(array_except("arrived", existing_families)) > 0
        ).select(
            "session_id",
            sort_array(array_union(existing_families, "arrived")).alias("families"),
            coalesce("created_week", lit(week)).alias("created_week"),
            lit(week).alias("changed_week"),
        )
        self.table.write(batch_id, upserts)

    def read(self) -> DataFrame:
        return self.table.read()


class RefreshableBasketTable:
    """Baskets refreshed incrementally when catalog edits move products between families."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{BASKET_COLUMNS}, gained array<bigint>, lost array<bigint>, deleted boolean"
        self.table = BatchTable(spark, path, schema, keep_latest("session_id"))

    def load(self, log: DataFrame, catalog: DataFrame) -> None:
        """Build baskets using the initial catalog and write them as batch 0."""
        events = family_events(session_rows(log), catalog)
        baskets = collect_sorted_sets(events, ["session_id"], "family_no", "families")
        change_defaults = {"gained": array(), "lost": array(), "deleted": lit(False)}
        self.table.write(0, baskets.withColumns(change_defaults))

    def refresh(
        self, batch_id: int, log: DataFrame, catalog: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Insert, update or delete the baskets affected by applying ``changes`` to ``catalog``.

        Only sessions with an edited product are rebuilt. Returns the changed baskets with the
        families they ``gained`` and ``lost``.
        """
        edits = materialize(latest_edits(changes))
        session_products = product_events(
            session_rows(log).select("session_id", "products")
        )
        affected_sessions = selective_semi_join(session_products, edits, ["product_id"])
        affected_sessions = materialize(
            affected_sessions.select("session_id").distinct()
        )
        product_families = family_numbers(apply_edits(catalog, edits))
        events = selective_semi_join(
            session_products, affected_sessions, ["session_id"]
        )
        events = lookup_join(events, product_families, ["product_id"], "left")
        rebuilt = collect_sorted_sets(events, ["session_id"], "family_no", "rebuilt")

        existing = read_state_for_keys(
            self.table, affected_sessions, ["session_id"], batch_id
        )
        basket_diff = rebuilt.join(existing, "session_id", "left").selectExpr(
            "session_id",
            "rebuilt AS families",
            "array_except(rebuilt, nvl(families, array())) AS gained",
            "array_except(nvl(families, array()), rebuilt) AS lost",
            "size(rebuilt) = 0 AS deleted",
        )
        self.table.write(batch_id, basket_diff.filter("size(gained) + size(lost) > 0"))
        return self.table.changes([batch_id]).drop("deleted", "batch")

    def read(self) -> DataFrame:
        return self.table.read().select("session_id", "families")
