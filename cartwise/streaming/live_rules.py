"""Streaming jobs that apply stored association rules to incrementally updated baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, size
from pyspark.sql.streaming import DataStreamWriter

from cartwise.functions.calendar import week_start
from cartwise.functions.ratios import percent
from cartwise.operators.containment import anchor_rules, match_rules
from cartwise.operators.groups import aggregate_high_cardinality, union_all
from cartwise.operators.preparation import session_rows
from cartwise.operators.rule_sets import RULE_KEY
from cartwise.sources.batches import aggregate_by_key
from cartwise.streaming.job import FamilyStreamJob
from cartwise.streaming.state import arrival_span, update_baskets

# Estimated number of offers per basket item, used to size aggregation tasks.
OFFERS_PER_ITEM = 5


class SessionOffers(FamilyStreamJob):
    """Emits one offer per session and family as soon as the basket matches a rule recommending it.

    The log must be delivered in arrival order. Rows with the same timestamp are treated as
    simultaneous even across batches, so an offer at the latest timestamp is not ``settled`` until
    a later timestamp has been seen.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        path: str,
        catalog: DataFrame,
        rules: DataFrame,
    ):
        super().__init__(spark, input_dir, path, catalog)
        self.rules = anchor_rules(rules.select(*RULE_KEY))
        self.ledger = self.table(
            "baskets", "session_id string, item bigint, detail timestamp_ntz"
        )
        self.offers = self.table(
            "offers",
            "session_id string, family_no bigint, offered_at timestamp_ntz, settled boolean",
            fold=lambda df: df.filter("settled"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"offers": self.each_batch(session_rows(self.arrivals()), self._offer)}

    def result(self) -> DataFrame:
        next_batch_id = max(self.offers.finished(), default=-1) + 1
        offers = self.offers.read(next_batch_id).unionByName(
            self._unsettled(next_batch_id)
        )
        return offers.select("session_id", "family_no", "offered_at")

    def _unsettled(self, before_batch_id: int) -> DataFrame:
        return self.offers.changes(self.offers.finished(before_batch_id)[-1:]).filter(
            "NOT settled"
        )

    def _offer(self, batch_df: DataFrame, batch_id: int) -> None:
        time_range = arrival_span(batch_df, batch_id, f"{self.path}/clock")
        if time_range is None:
            return
        min_ts, max_ts = time_range
        baskets = update_baskets(
            self.ledger, batch_id, self.family_events(batch_df), col("arrived_at")
        )
        candidates = match_rules(baskets, self.rules).select(
            "session_id",
            explode("added").alias("family_no"),
            col("antecedent_detail").alias("offered_at"),
        )
        key_cols = ["session_id", "family_no"]
        basket_items = baskets.items.toDF(*key_cols, "held_since")
        earliest_offers = aggregate_high_cardinality(
            union_all([candidates, self._unsettled(batch_id), basket_items]),
            ["session_id"],
            F.min("offered_at").alias("offered_at"),
            F.min("held_since").alias("held_since"),
            (count("settled") > 0).alias("was_unsettled"),
            within=["family_no"],
            typical=basket_items,
            growth=OFFERS_PER_ITEM,
        )
        valid_offers = earliest_offers.filter(
            "held_since IS NULL OR held_since > offered_at"
        )
        updates = valid_offers.filter(
            col("was_unsettled") | (col("offered_at") >= min_ts)
        )
        # Sorting by session makes the output compress much better.
        updates = updates.sortWithinPartitions("session_id", "offered_at", "family_no")
        self.offers.write(
            batch_id, updates.withColumn("settled", col("offered_at") < max_ts)
        )


class RuleMonitor(FamilyStreamJob):
    """Tracks the drift between live and stored rule confidences per calendar week."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        path: str,
        catalog: DataFrame,
        rules: DataFrame,
        min_baskets: int = 7,
    ):
        super().__init__(spark, input_dir, path, catalog)
        self.rules = anchor_rules(rules.select(*RULE_KEY, "confidence"))
        self.min_baskets = min_baskets
        self.ledger = self.table(
            "baskets",
            "week_start date, session_id string, item bigint, detail bigint",
            partition_by=["week_start"],
        )
        self.counts = self.table(
            "counts",
            "week_start date, antecedent array<bigint>, superset array<bigint>, "
            "antecedent_baskets bigint, rule_baskets bigint",
            fold=aggregate_by_key(
                "week_start", *RULE_KEY, antecedent_baskets=F.sum, rule_baskets=F.sum
            ),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"counts": self.each_batch(session_rows(self.arrivals()), self._count)}

    def result(self) -> DataFrame:
        eligible_counts = self.counts.read().filter(
            col("antecedent_baskets") >= self.min_baskets
        )
        drift = F.abs(percent("rule_baskets", "antecedent_baskets") - col("confidence"))
        by_week = eligible_counts.join(self.rules, RULE_KEY).groupBy("week_start")
        return by_week.agg(
            count("*").alias("measured_rules"), F.sum(drift).alias("total_deviation")
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write count deltas, counting each basket in the batch that adds its last required item."""
        events = self.family_events(
            batch_df.withColumn("week_start", week_start("arrived_at"))
        )
        baskets = update_baskets(self.ledger, batch_id, events, lit(batch_id))
        completes_rule = (size("missing") == 0) & (col("rule_detail") == batch_id)
        deltas = (
            match_rules(baskets, self.rules)
            .groupBy("week_start", *RULE_KEY)
            .agg(
                count_if(col("antecedent_detail") == batch_id).alias(
                    "antecedent_baskets"
                ),
                count_if(completes_rule).alias("rule_baskets"),
            )
        )
        self.counts.write(batch_id, deltas)
