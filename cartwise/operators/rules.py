"""Association rules derived from frequent itemsets.

A rule states that baskets containing the ``antecedent`` tend to contain the entire ``superset``.
Its confidence is the percentage of those baskets that do.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    bool_and,
    col,
    explode,
    lit,
    log10,
    size,
    try_divide,
)

from cartwise.functions.itemsets import subsets
from cartwise.functions.ratios import exact_product, percent
from cartwise.functions.significance import log10_hypergeometric_tail
from cartwise.operators.groups import with_global_position
from cartwise.operators.joins import lookup_join
from cartwise.sources.scratch import materialize


def with_support_of(
    df: DataFrame, column: str, itemsets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_support``, the support of the itemset in ``column``."""
    supports = itemsets.select(
        *scope, col("itemset").alias(column), col("support").alias(f"{column}_support")
    )
    return lookup_join(df, supports, [*scope, column])


def _with_confidence(
    rules: DataFrame, itemsets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    joined = with_support_of(rules, "antecedent", itemsets, scope)
    return joined.withColumn("confidence", percent("support", "antecedent_support"))


def association_rules(itemsets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Generate k rules per k-itemset, using each item as the ``consequent`` of the other items."""
    supersets = itemsets.filter("k > 1").withColumnRenamed("itemset", "superset")
    rules = supersets.withColumn("consequent", explode("superset"))
    rules = rules.withColumn("antecedent", array_remove("superset", col("consequent")))
    return _with_confidence(rules, itemsets, scope)


def filter_by_confidence(rules: DataFrame, min_confidence: float) -> DataFrame:
    """Keep mined rules with at least ``min_confidence`` percent, compared as exact fractions."""
    threshold = Fraction(str(min_confidence)) / 100
    scaled_support = exact_product("support", lit(threshold.denominator))
    return rules.filter(
        scaled_support >= exact_product("antecedent_support", lit(threshold.numerator))
    )


def bundle_rules(itemsets: DataFrame) -> DataFrame:
    """Generate rules whose ``consequent`` has two or more items."""
    splits = itemsets.filter("k > 2").withColumn(
        "antecedent", explode(subsets("itemset"))
    )
    splits = splits.filter(size("antecedent").between(1, col("k") - 2))
    rules = splits.withColumn("consequent", array_except("itemset", "antecedent"))
    return _with_confidence(rules, itemsets)


def _item_supports(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter("k = 1").select(
        col("itemset")[0].alias("consequent"), "support"
    )


def interest_measures(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Return rules with ``lift``, ``leverage`` and ``conviction``, which adjust for popularity."""
    consequent_supports = _item_supports(itemsets).withColumnRenamed(
        "support", "consequent_support"
    )
    rules = lookup_join(
        association_rules(itemsets), consequent_supports, ["consequent"]
    )
    n_both, n_antecedent, n_consequent = map(
        col, ("support", "antecedent_support", "consequent_support")
    )
    n_total = lit(basket_count)
    observed = exact_product(n_both, n_total)
    expected = exact_product(n_antecedent, n_consequent)
    expected_misses = exact_product(n_antecedent, n_total - n_consequent).cast("double")
    observed_misses = exact_product(n_total, n_antecedent - n_both).cast("double")
    return rules.withColumns(
        {
            "lift": observed.cast("double") / expected.cast("double"),
            "leverage": (observed - expected).cast("double") / float(basket_count) ** 2,
            "conviction": try_divide(expected_misses, observed_misses),
        }
    )


def significant_rules(
    itemsets: DataFrame,
    basket_count: int,
    max_k: int,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return rules whose lift is significant under Fisher's exact test, with their ``log10_p``.

    The threshold comes from the Benjamini-Hochberg procedure. Mining implicitly combines every
    frequent itemset smaller than ``max_k`` with every other frequent item, so each combination
    counts as a test. Infrequent combinations cannot pass, so they are counted but never generated.
    """
    if not 0 < false_discovery_rate <= 0.25:
        raise ValueError("the false discovery rate must be above 0 and at most 0.25")
    counts_by_size = dict(itemsets.groupBy("k").count().collect())
    test_count = sum(
        n * (counts_by_size[1] - k) for k, n in counts_by_size.items() if k < max_k
    )
    counts = map(col, ("support", "antecedent_support", "consequent_support"))
    positive = interest_measures(itemsets, basket_count).filter("lift > 1")
    tested = materialize(
        positive.withColumn(
            "log10_p", log10_hypergeometric_tail(*counts, lit(basket_count))
        )
    )

    critical_value = log10("position") + math.log10(
        false_discovery_rate / max(1, test_count)
    )
    ranked = with_global_position(tested.select("log10_p"), ["log10_p"])
    (threshold,) = (
        ranked.filter(col("log10_p") <= critical_value).select(F.max("log10_p")).first()
    )
    return tested.filter(col("log10_p") <= lit(threshold))


def non_redundant_rules(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Return rules with higher confidence than every more general rule for the same consequent.

    ``improvement`` is the smallest confidence gain, in percentage points. The most general rule has
    an empty antecedent; its confidence is the percentage of baskets containing the consequent.
    """
    rules = association_rules(itemsets)
    columns = ["antecedent", "consequent", "support", "antecedent_support"]
    unconditional = _item_supports(itemsets).withColumns(
        {"antecedent": array(), "antecedent_support": lit(basket_count)}
    )
    subrules = rules.select(*columns).unionByName(unconditional)
    subrules = subrules.toDF("shorter", "consequent", "rival_hits", "rival_tries")

    pairs = rules.withColumn("shorter", explode(subsets("antecedent")))
    pairs = lookup_join(
        pairs.filter("shorter != antecedent"), subrules, ["shorter", "consequent"]
    )
    scaled_support = exact_product("support", "rival_tries")
    is_improvement = scaled_support > exact_product("rival_hits", "antecedent_support")
    confidence_gain = col("confidence") - percent("rival_hits", "rival_tries")
    improvements = pairs.groupBy("antecedent", "consequent", "confidence").agg(
        F.min(confidence_gain).alias("improvement"),
        bool_and(is_improvement).alias("wins_all"),
    )
    return improvements.filter("wins_all").drop("wins_all")
