"""Clean and compare stored rule sets, and evaluate them against current baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, size, when

from cartwise.functions.ratios import percent
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import match_rules
from cartwise.operators.groups import running_totals, union_all

RULE_KEY = ["antecedent", "superset"]


def is_scored() -> Column:
    return col("has_itemsets") & isnotnull("confidence")


def distinct_rules(records: DataFrame) -> DataFrame:
    """Return the distinct rules with valid itemsets, ignoring confidence."""
    return records.filter("has_itemsets").select(*RULE_KEY).distinct()


def scored_rules(records: DataFrame) -> DataFrame:
    """Deduplicate rules that have a valid confidence, keeping the highest confidence."""
    by_rule = records.filter(is_scored()).groupBy(*RULE_KEY)
    return by_rule.agg(F.max("confidence").alias("confidence"))


def confidence_deviation(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute ``matched_pairs`` and ``total_deviation`` over the rules present in both sets.

    The result is empty if no rules match. Duplicate rules match many-to-many, but the pairs are
    never materialized: with rows sorted by confidence, a row's distance to all earlier rows of the
    other set is derived from their running count and sum.
    """
    combined = union_all(
        rules.select(*RULE_KEY, "confidence", lit(is_first).alias("is_first"))
        for rules, is_first in ((first, True), (second, False))
    )
    counts = combined.groupBy(*RULE_KEY, "confidence").agg(
        count_if("is_first").alias("firsts"),
        count_if(~col("is_first")).alias("seconds"),
    )
    counts = counts.selectExpr(
        "*", "firsts * confidence AS first_sum", "seconds * confidence AS second_sum"
    )
    sum_cols = ["firsts", "seconds", "first_sum", "second_sum"]
    totals = running_totals(counts, RULE_KEY, ["confidence"], sum_cols).selectExpr(
        "sum(firsts * seconds_so_far + seconds * (firsts_so_far - firsts)) AS matched_pairs",
        """sum(firsts * (seconds_so_far * confidence - second_sum_so_far)
             + seconds * (firsts_so_far * confidence - first_sum_so_far)) AS total_deviation""",
    )
    return totals.filter("matched_pairs > 0")


def rule_set_diff(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Full outer join two deduplicated rule sets, adding confidence ``shift`` and ``status``."""
    old = col("baseline_confidence")
    new = col("candidate_confidence")
    before = baseline.select(*RULE_KEY, col("confidence").alias("baseline_confidence"))
    after = candidate.select(*RULE_KEY, col("confidence").alias("candidate_confidence"))
    status = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return before.join(after, RULE_KEY, "full").withColumns(
        {"shift": new - old, "status": status}
    )


def count_matches(baskets: Baskets, anchored_rules: DataFrame) -> DataFrame:
    """Count, per rule, the baskets containing its antecedent and those containing its superset."""
    counts = (
        match_rules(baskets, anchored_rules)
        .groupBy("rule_id")
        .agg(
            count("*").alias("antecedent_baskets"),
            count_if(size("missing") == 0).alias("rule_baskets"),
        )
    )
    joined = anchored_rules.join(counts, "rule_id", "left")
    return joined.fillna(0, ["antecedent_baskets", "rule_baskets"])


def recount_rules(baskets: Baskets, anchored_rules: DataFrame) -> DataFrame:
    """Return `count_matches` with both ``stored_confidence`` and ``current_confidence``."""
    counts = count_matches(baskets, anchored_rules).withColumnRenamed(
        "confidence", "stored_confidence"
    )
    return counts.withColumn(
        "current_confidence", percent("rule_baskets", "antecedent_baskets")
    )
