"""Incrementally update frequent itemsets after items are added to baskets.

This follows FUP (Cheung, Han, Ng and Wong, 1996). Previously frequent itemsets only need their
support delta counted in the changed baskets. Any other itemset was below the old threshold, so it
must occur in enough changed baskets to reach the new one; only those few candidates are counted
across all baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, size

from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import anchor_rules, match_rules
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.operators.mining import Level
from cartwise.session import run_concurrently
from cartwise.sources.scratch import materialize


def update_itemsets(
    old_itemsets: DataFrame,
    changed_baskets: Baskets,
    all_items: DataFrame,
    old_threshold: int,
    new_threshold: int,
    max_k: int,
) -> DataFrame:
    """Return ``old_support`` and ``support`` for old itemsets and all reaching ``new_threshold``.

    ``old_itemsets`` must contain every itemset of up to ``max_k`` items that reached
    ``old_threshold``. ``all_items`` has one row per item of every basket, and ``changed_baskets``
    includes every basket with new items. In both, ``detail`` flags the newly added items.
    """
    deltas = _count(_as_rules(old_itemsets), changed_baskets).selectExpr(
        "itemset", "support - old_support AS gain"
    )
    updated = old_itemsets.join(deltas, "itemset", "left").selectExpr(
        "k", "itemset", "support AS old_support", "support + nvl(gain, 0) AS support"
    )
    results = [materialize(updated)]

    min_delta = max(1, new_threshold - old_threshold + 1)
    is_frequent = col("support") >= new_threshold
    level = Level.first(changed_baskets, min_delta)
    while True:
        new_candidates = materialize(
            lookup_join(level.candidates, old_itemsets, ["itemset"], "left_anti")
        )
        if not new_candidates.isEmpty():
            supports = _count_in_all_baskets(
                new_candidates, level.k, all_items, changed_baskets.keys
            )
            results.append(materialize(supports.filter(is_frequent)))
        if level.k == max_k:
            return union_all(results)
        level = level.extend(
            union_all(results).filter(is_frequent & (col("k") == level.k)), min_delta
        )


def _as_rules(itemsets: DataFrame) -> DataFrame:
    return anchor_rules(
        itemsets.selectExpr("itemset AS antecedent", "itemset AS superset")
    )


def _count_in_all_baskets(
    itemsets: DataFrame, k: int, all_items: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Count support in one scan of all baskets, shuffling only the items in ``itemsets``."""
    members = itemsets.select(explode("itemset").alias("item")).distinct()
    relevant_items = lookup_join(all_items, members, ["item"], "left_semi")
    if k == 1:
        return _count_supports(
            relevant_items.selectExpr("array(item) AS itemset", "detail AS is_new")
        )
    rules, baskets = run_concurrently(
        itemsets.sparkSession,
        lambda: _as_rules(itemsets),
        lambda: Baskets.pack(materialize_unless_small(relevant_items), keys),
    )
    return _count(rules, baskets)


def _count(rules: DataFrame, baskets: Baskets) -> DataFrame:
    matches = match_rules(baskets, rules)
    return _count_supports(
        matches.selectExpr("antecedent AS itemset", "antecedent_detail AS is_new")
    )


def _count_supports(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(size("itemset").alias("k"), "itemset").agg(
        count_if(~col("is_new")).alias("old_support"), count("*").alias("support")
    )
