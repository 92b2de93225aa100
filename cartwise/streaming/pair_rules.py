"""Incremental mining of pairwise association rules from streaming baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from cartwise.operators.baskets import Baskets, as_arrays
from cartwise.operators.evaluation import pair_rules
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join
from cartwise.operators.merging import read_state_for_keys
from cartwise.operators.mining import DEFAULT_SUPPORT, MinSupport, support_reduction
from cartwise.operators.pairs import add_long_baskets, new_pairs_within, pairs_within
from cartwise.operators.preparation import session_rows
from cartwise.session import run_concurrently
from cartwise.sources.batches import aggregate_by_key
from cartwise.sources.scratch import materialize
from cartwise.streaming.job import FamilyStreamJob
from cartwise.streaming.state import update_baskets


class PairRules(FamilyStreamJob):
    """Maintains family and pair support counts, from which rules can be derived at any time.

    Each batch writes only the deltas for its new items. Pair supports cover short baskets only:
    when a basket becomes long, its pairs are retracted and counted at read time instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        path: str,
        catalog: DataFrame,
        min_support: MinSupport = DEFAULT_SUPPORT,
    ):
        super().__init__(spark, input_dir, path, catalog)
        self.min_support = min_support
        self.ledger = self.table(
            "baskets", "session_id string, item bigint, detail bigint"
        )
        self.long_baskets = self.table("long_baskets", "session_id string")
        # The row with a null item holds the total basket count.
        self.family_supports = self.table(
            "family_supports",
            "item bigint, support bigint",
            fold=aggregate_by_key("item", support=F.sum),
        )
        self.pair_supports = self.table(
            "pair_supports",
            "left bigint, right bigint, support bigint",
            fold=aggregate_by_key("left", "right", support=F.sum),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "supports": self.each_batch(session_rows(self.arrivals()), self._update)
        }

    def result(self) -> DataFrame:
        committed_ids = set(self.family_supports.finished()) & set(
            self.pair_supports.finished()
        )
        next_batch_id = max(committed_ids, default=-1) + 1
        supports = materialize(self.family_supports.read(next_batch_id))
        total_row = supports.filter("item IS NULL").first()
        min_count = self.min_support.among(total_row.support if total_row else 0)
        frequent_items = supports.filter(
            isnotnull("item") & (col("support") >= min_count)
        )
        pairs = self._frequent_pairs(
            next_batch_id, frequent_items, max(1, min_count - support_reduction(2))
        )
        consequents = frequent_items.select(col("item").alias("consequent"))
        rules = lookup_join(
            pair_rules(pairs, frequent_items), consequents, ["consequent"], "left_semi"
        )
        return rules.select("antecedent", "consequent", "support", "confidence")

    def _frequent_pairs(
        self, before_batch_id: int, frequent_items: DataFrame, min_count: int
    ) -> DataFrame:
        """Return frequent pairs, aggregating only ``frequent_items`` as no others can form a rule."""
        deltas = self.pair_supports.versions(before_batch_id)
        items = materialize(frequent_items.select("item"))
        for side in ("left", "right"):
            deltas = lookup_join(deltas, items.toDF(side), [side], "left_semi")
        counts = self.pair_supports.fold(deltas)
        if not self.long_baskets.finished(before_batch_id):
            return counts.filter(col("support") >= min_count)
        sessions = self.long_baskets.read(before_batch_id)
        long_baskets = read_state_for_keys(
            self.ledger, sessions, ["session_id"], before_batch_id
        )
        long_baskets = materialize(long_baskets.select("session_id", "item").distinct())
        return add_long_baskets(
            counts, long_baskets, ["session_id"], [], min_count
        ).supports

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        baskets = update_baskets(
            self.ledger, batch_id, self.family_events(batch_df), lit(batch_id)
        )
        deltas = new_pairs_within(baskets.short, batch_id).withColumn("support", lit(1))
        if baskets.long is not None:
            retracted_pairs = pairs_within(self._turn_long(baskets.long, batch_id), [])
            deltas = deltas.unionByName(retracted_pairs.withColumn("support", lit(-1)))
        run_concurrently(
            self.spark,
            lambda: self.family_supports.write(
                batch_id, _family_gains(baskets, batch_id)
            ),
            lambda: self.pair_supports.write(batch_id, self.pair_supports.fold(deltas)),
        )

    def _turn_long(self, long_baskets: DataFrame, batch_id: int) -> DataFrame:
        """Record the baskets that become long in this batch and return their previous contents."""
        newly_long = lookup_join(
            long_baskets, self.long_baskets.read(batch_id), ["session_id"], "left_anti"
        )
        self.long_baskets.write(batch_id, newly_long.select("session_id").distinct())
        return as_arrays(
            newly_long.filter(col("detail") < batch_id).drop("detail"), ["session_id"]
        )


def _family_gains(baskets: Baskets, batch_id: int) -> DataFrame:
    session_starts = baskets.items.groupBy("session_id").agg(
        F.min("detail").alias("detail")
    )
    new_rows = union_all([baskets.items, session_starts]).filter(
        col("detail") == batch_id
    )
    return new_rows.groupBy("item").agg(count("*").alias("support"))
