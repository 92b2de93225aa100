"""Session baskets and their frequent itemsets, updated incrementally as new log data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cartwise.operators.baskets import Baskets
from cartwise.operators.incremental import update_itemsets
from cartwise.operators.itemset_reports import with_highest_min_support
from cartwise.operators.merging import read_state_for_keys
from cartwise.operators.mining import (
    DEFAULT_SUPPORT,
    MAX_K,
    MinSupport,
    frequent_itemsets,
    support_reduction,
)
from cartwise.sources import folders
from cartwise.sources.batches import BatchTable
from cartwise.sources.scratch import materialize
from cartwise.sources.stages import claim_folder
from cartwise.sources.tables import save

COUNT_SCHEMA = "k int, itemset array<bigint>, old_support bigint, support bigint"


class ItemsetStore:
    """Per-batch snapshots of a mining run whose support threshold decreases by level.

    Each snapshot stores counts for every itemset that meets the lowest threshold of any level.
    Whether an itemset is frequent can then be derived from its subsets' counts, so itemsets that
    become frequent only because a subset did are not missed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: MinSupport = DEFAULT_SUPPORT,
        max_k: int = MAX_K,
    ):
        claim_folder(spark, path, min_support=min_support, max_k=max_k)
        self.spark = spark
        self.path = path
        self.min_support = min_support
        self.max_k = max_k
        self.items = BatchTable(
            spark, f"{path}/baskets", "session_id string, item bigint"
        )

    def apply(self, batch_id: int, items: DataFrame) -> None:
        """Add ``session_id`` and ``item`` rows, ignoring duplicates and rows already stored."""
        if batch_id in self._states():
            return
        previous_id = self._previous(batch_id)
        last_started_id = max(self.items.finished(), default=None)
        if last_started_id not in (previous_id, batch_id):
            raise ValueError(
                f"batch {batch_id} cannot follow batch {last_started_id}, unfinished or later"
            )
        if previous_id is None:
            basket_count, counts = self._mine(batch_id, items.distinct())
        else:
            basket_count, counts = self._update(
                batch_id, materialize(items.distinct()), previous_id
            )
        folders.write_text_file(
            self.spark, f"{self.path}/basket_counts/{batch_id}", str(basket_count)
        )
        save(counts, self._counts_path(batch_id))

    def frequent(self, batch_id: int) -> DataFrame:
        """Return the frequent itemsets as of ``batch_id``."""
        basket_count = self._basket_count(batch_id)
        counts = self._counts(batch_id).filter(
            col("support") >= self._lowest_threshold(basket_count)
        )
        candidates = with_highest_min_support(counts.drop("old_support"))
        is_frequent = col("highest_minimum") >= self.min_support.among(basket_count)
        return candidates.filter(is_frequent).drop("highest_minimum")

    def changes(self, batch_id: int) -> DataFrame:
        """Return itemsets a batch ``added``, ``dropped`` or ``kept``, with old and new support."""
        previous_id = self._previous(batch_id)
        current_itemsets = self.frequent(batch_id)
        previous_itemsets = (
            current_itemsets.limit(0)
            if previous_id is None
            else self.frequent(previous_id)
        )
        flagged_counts = self._counts(batch_id)
        for itemsets, flag_name in (
            (previous_itemsets, "was_frequent"),
            (current_itemsets, "is_frequent"),
        ):
            flags = itemsets.select("itemset", lit(True).alias(flag_name))
            flagged_counts = flagged_counts.join(flags, "itemset", "left")
        status = when(isnull("was_frequent"), "added").when(
            isnull("is_frequent"), "dropped"
        )
        return flagged_counts.filter("was_frequent OR is_frequent").select(
            "k",
            "itemset",
            "old_support",
            col("support").alias("new_support"),
            status.otherwise("kept").alias("status"),
        )

    def _mine(self, batch_id: int, items: DataFrame) -> tuple[int, DataFrame]:
        self.items.write(batch_id, items)
        baskets = Baskets.pack(self.items.changes([batch_id]), ["session_id"])
        lowest_support = MinSupport(self._lowest_threshold(baskets.count))
        counts = frequent_itemsets(baskets, lowest_support, self.max_k, falling=False)
        return baskets.count, counts.selectExpr("*", "0L AS old_support")

    def _update(
        self, batch_id: int, items: DataFrame, previous_id: int
    ) -> tuple[int, DataFrame]:
        existing_items = self.items.read(batch_id).withColumn("detail", lit(False))
        affected_items = read_state_for_keys(
            self.items, items, ["session_id"], batch_id
        )
        affected_items = materialize(affected_items.withColumn("detail", lit(False)))
        self.items.write(
            batch_id, items.join(affected_items, items.columns, "left_anti")
        )
        new_items = (
            self.items.changes([batch_id]).drop("batch").withColumn("detail", lit(True))
        )
        affected_baskets = Baskets.pack(
            new_items.unionByName(affected_items), ["session_id"]
        )

        old_basket_count = self._basket_count(previous_id)
        new_basket_count = (
            old_basket_count
            + affected_baskets.count
            - affected_items.select("session_id").distinct().count()
        )
        thresholds = self._lowest_threshold(old_basket_count), self._lowest_threshold(
            new_basket_count
        )
        previous_counts = self._counts(previous_id)
        all_items = new_items.unionByName(existing_items)
        return new_basket_count, update_itemsets(
            previous_counts, affected_baskets, all_items, *thresholds, self.max_k
        )

    def _states(self) -> list[int]:
        return folders.finished_numbers(self.spark, f"{self.path}/itemsets", "batch")

    def _previous(self, batch_id: int) -> int | None:
        return max(
            (snapshot_id for snapshot_id in self._states() if snapshot_id < batch_id),
            default=None,
        )

    def _counts_path(self, batch_id: int) -> str:
        return f"{self.path}/itemsets/batch={batch_id}"

    def _counts(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(COUNT_SCHEMA).parquet(self._counts_path(batch_id))

    def _basket_count(self, batch_id: int) -> int:
        return int(
            folders.read_text_file(self.spark, f"{self.path}/basket_counts/{batch_id}")
        )

    def _lowest_threshold(self, basket_count: int) -> int:
        return max(
            1, self.min_support.among(basket_count) - support_reduction(self.max_k)
        )
