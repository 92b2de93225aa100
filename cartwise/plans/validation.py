"""Validate rules against another rule set, held-out days and later purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwise.functions.calendar import week_number
from cartwise.functions.itemsets import format_itemset
from cartwise.jobs import validation as jobs
from cartwise.operators import evaluation, rule_sets
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import anchor_rules
from cartwise.operators.mining import DEFAULT_SUPPORT, frequent_itemsets
from cartwise.operators.preparation import with_valid_day, session_rows, purchases
from cartwise.operators.rules import association_rules
from cartwise.plans.inputs import BASELINE, CANDIDATE, TRAINING_DAYS, Shop
from cartwise.session import run_concurrently
from cartwise.sources.scratch import scratch_path


def _format_rule_keys(rules: DataFrame) -> DataFrame:
    return rules.withColumns(
        {name: format_itemset(name) for name in rule_sets.RULE_KEY}
    )


def validate_rule_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the total confidence deviation over rules common to both stored rule sets."""
    shop = Shop(spark, data_dir)
    output = output or scratch_path(spark)
    export_actions = [partial(shop.rule_files, name) for name in (BASELINE, CANDIDATE)]
    baseline_path, candidate_path = run_concurrently(spark, *export_actions)
    jobs.compare_rule_sets(spark, baseline_path, candidate_path, output)
    return spark.read.parquet(output)


def validate_on_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure pair rule deviation between training and holdout data, split 80/20 by day."""
    shop = Shop(spark, data_dir)
    return jobs.validate_on_holdout(
        shop.log(), shop.catalog(), output or scratch_path(spark)
    )


def rule_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules added, dropped or changed in the candidate rule set relative to the baseline."""
    shop = Shop(spark, data_dir)
    scored_rule_sets = (
        rule_sets.scored_rules(shop.rules(name)) for name in (BASELINE, CANDIDATE)
    )
    return _format_rule_keys(rule_sets.rule_set_diff(*scored_rule_sets))


def recount_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute support and confidence on current session baskets to revalidate stored rules."""
    shop = Shop(spark, data_dir)
    prepare_rules = partial(anchor_rules, rule_sets.scored_rules(shop.rules()))
    rule_stats = rule_sets.recount_rules(
        *run_concurrently(spark, shop.session_baskets, prepare_rules)
    )
    measures = [
        "antecedent_baskets",
        "rule_baskets",
        "stored_confidence",
        "current_confidence",
    ]
    return _format_rule_keys(rule_stats.select(*rule_sets.RULE_KEY, *measures))


def rule_stability_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate pair rules over five day-based folds, reporting frequency and stability."""
    shop = Shop(spark, data_dir)
    log = with_valid_day(session_rows(shop.log())).withColumn(
        "fold", col("day_no") % jobs.FOLDS
    )
    baskets = Baskets.of(shop.family_events(log), "session_id", scope="fold")
    return evaluation.fold_stability(baskets, jobs.FOLDS, DEFAULT_SUPPORT)


def weekly_rule_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pair rules week over week to identify new, dropped and changed rules."""
    shop = Shop(spark, data_dir)
    log = with_valid_day(session_rows(shop.log())).withColumn(
        "week_no", week_number("day_no")
    )
    baskets = Baskets.of(shop.family_events(log), "session_id", scope="week_no")
    return evaluation.rule_trends(baskets, DEFAULT_SUPPORT)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules mined from the first eight weeks against later first-time purchases."""
    shop = Shop(spark, data_dir)
    log = with_valid_day(shop.log())
    is_training = col("day_no") < TRAINING_DAYS
    training_events = shop.family_events(session_rows(log).filter(is_training))
    itemsets, (histories, targets) = run_concurrently(
        spark,
        lambda: frequent_itemsets(
            Baskets.of(training_events, "session_id"), falling=False
        ),
        lambda: evaluation.split_purchases(
            shop.family_events(purchases(log)), is_training
        ),
    )
    return evaluation.backtest(association_rules(itemsets), histories, targets)
