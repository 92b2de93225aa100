"""Evaluate how well association rules generalize to held-out data and other periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from cartwise.functions.ratios import percent
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import match_rules
from cartwise.operators.joins import lookup_join
from cartwise.operators.mining import MinSupport
from cartwise.operators.pairs import symmetrize_pairs, count_pairs, frequent_pairs
from cartwise.operators.recommendation import offers
from cartwise.operators.rule_sets import RULE_KEY, rule_set_diff
from cartwise.sources.scratch import materialize


def pair_rules(
    pairs: DataFrame, supports: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Build a rule in each direction per pair, with scalar ``antecedent`` and ``consequent``."""
    antecedents = supports.withColumnsRenamed(
        {"item": "antecedent", "support": "antecedent_support"}
    )
    rules = lookup_join(
        symmetrize_pairs(pairs, "antecedent", "consequent"),
        antecedents,
        [*scope, "antecedent"],
    )
    return rules.withColumn("confidence", percent("support", "antecedent_support"))


def holdout_deviation(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return rule counts and the total absolute confidence difference of the shared rules.

    The result is empty if the two sets have no rules in common.
    """
    totals = rule_set_diff(training, holdout).agg(
        count("baseline_confidence").alias("training_rules"),
        count("candidate_confidence").alias("holdout_rules"),
        count("shift").alias("common_rules"),
        F.sum(F.abs("shift")).alias("total_deviation"),
    )
    return totals.filter("common_rules > 0")


def rule_trends(baskets: Baskets, min_support: MinSupport) -> DataFrame:
    """Compare pair rule confidence across consecutive periods (the baskets' numeric scope)."""
    (period_col,) = baskets.scope
    labelled, threshold = min_support.applied_to(baskets)
    pairs = materialize(frequent_pairs(labelled, threshold).supports)
    # Frequent pairs contain only frequent items, so the lookup stays small for any period size.
    frequent_items = labelled.supports.filter(col("support") >= threshold)
    join_keys = [period_col, "antecedent", "consequent"]
    rules = pair_rules(pairs, frequent_items, labelled.scope).select(
        *join_keys, "confidence"
    )
    previous = rules.withColumn(period_col, col(period_col) + 1).toDF(
        *join_keys, "previous_confidence"
    )
    previous = lookup_join(previous, baskets.scopes, [period_col], "left_semi")
    return rules.join(previous, join_keys, "full")


def fold_stability(
    baskets: Baskets, num_folds: int, min_support: MinSupport
) -> DataFrame:
    """Cross-validate pair rules over baskets whose scope is a fold from 0 to ``num_folds`` - 1.

    Counts are computed once per fold; a training count is the total minus the held-out fold.
    """
    (fold_col,) = baskets.scope
    fold_sizes = dict(
        baskets.scopes.filter(col(fold_col).between(0, num_folds - 1)).collect()
    )
    thresholds = [
        min_support.among(baskets.count - fold_sizes.get(n, 0))
        for n in range(num_folds)
    ]

    def sum_by_fold(weight: Column, name: str) -> list[Column]:
        fold_sums = [
            F.sum(when(col(fold_col) == n, weight).otherwise(0))
            for n in range(num_folds)
        ]
        return [F.sum(weight).alias(name), array(*fold_sums).alias(f"{name}_by_fold")]

    items = baskets.supports.groupBy("item").agg(*sum_by_fold(col("support"), "given"))
    items = materialize(items.filter(col("given") >= min(thresholds)))
    occurrences = count_pairs(
        baskets, [], min(thresholds), items.select("item")
    ).occurrences
    pairs = occurrences.groupBy("left", "right").agg(*sum_by_fold(lit(1), "both"))
    rules = symmetrize_pairs(
        pairs.filter(col("both") >= min(thresholds)), "item", "consequent"
    )

    fold_rules = lookup_join(rules, items, ["item"]).select(
        "*", posexplode(lit(thresholds))
    )
    holdout_pair_support = expr("both_by_fold[pos]")
    holdout_item_support = expr("given_by_fold[pos]")
    training_confidence = percent(
        col("both") - holdout_pair_support, col("given") - holdout_item_support
    )
    deviation = F.abs(
        training_confidence - percent(holdout_pair_support, holdout_item_support)
    )
    frequent_rules = fold_rules.filter(col("both") - holdout_pair_support >= col("col"))
    return frequent_rules.groupBy(col("item").alias("antecedent"), "consequent").agg(
        count("*").cast("int").alias("folds_found"),
        count(deviation).cast("int").alias("folds_tested"),
        avg(deviation).alias("mean_deviation"),
    )


def split_purchases(
    purchases: DataFrame, is_training: Column
) -> tuple[Baskets, DataFrame]:
    """Split purchases into training histories and newly bought families, for users with both."""
    keys = ["user_id", "family_no"]
    families = materialize(
        purchases.groupBy(*keys).agg(bool_or(is_training).alias("owned"))
    )
    users = families.groupBy("user_id").agg(expr("min(owned) < max(owned) AS has_both"))
    eligible = lookup_join(families, users.filter("has_both"), ["user_id"], "left_semi")
    return Baskets.of(eligible.filter("owned"), "user_id"), eligible.filter(
        "NOT owned"
    ).select(*keys)


def backtest(rules: DataFrame, histories: Baskets, targets: DataFrame) -> DataFrame:
    """Compute precision and recall of the recommendations from ``rules`` against ``targets``."""
    recommendations = offers(match_rules(histories, rules.select(*RULE_KEY))).select(
        *targets.columns
    )
    flagged = recommendations.selectExpr("*", "true AS is_offer").union(
        targets.selectExpr("*", "false")
    )
    outcomes = flagged.groupBy(*targets.columns).agg(
        bool_or("is_offer").alias("offer"), (~bool_and("is_offer")).alias("target")
    )
    totals = outcomes.agg(
        lit(histories.count).cast("bigint").alias("user_count"),
        count_if("offer").alias("recommended"),
        count_if("target").alias("targets"),
        count_if(col("offer") & col("target")).alias("hits"),
    )
    return totals.withColumns(
        {
            "hit_precision": try_divide("hits", "recommended"),
            "hit_recall": try_divide("hits", "targets"),
        }
    )
