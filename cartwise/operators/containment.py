"""Match baskets to the rules whose antecedents they contain, using only equi-joins.

Each rule uses one antecedent item, its anchor, as the join key, so it joins only to baskets that
contain that item. The remaining items are checked with array functions for short baskets and with
a row-level join for long baskets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    when,
)

from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import sorted_list
from cartwise.operators.joins import selective_semi_join, lookup_join, bloom_filter_rows
from cartwise.sources.scratch import materialize
from cartwise.sources.sizing import fits_broadcast

# Unroll lookups for arrays up to this length, because Spark has no codegen for lambda expressions.
MAX_UNROLLED_MEMBERS = 4


def anchor_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate ``rules``, assign each a ``rule_id`` and materialize them for matching.

    A rule's items are split into the ``anchor``, the rest of the antecedent (``others``) and the
    rest of the superset (``added``). The anchor is the item that occurs in the fewest antecedents,
    which avoids a join explosion on popular items that appear in many baskets and many rules.
    """
    members = rules.withColumn("item", explode("antecedent"))
    with_counts = lookup_join(
        members, members.groupBy("item").agg(count("*").alias("uses")), ["item"]
    )
    anchored_rules = with_counts.groupBy(*rules.columns).agg(
        min_by("item", "uses").alias("anchor")
    )
    return materialize(
        anchored_rules.selectExpr(
            "*",
            "array_remove(antecedent, anchor) AS others",
            "array_except(superset, antecedent) AS added",
            "monotonically_increasing_id() AS rule_id",
        )
    )


def match_rules(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose ``antecedent`` it contains.

    ``missing`` lists the items of the rule's ``superset`` that are not in the basket. If items have
    a detail, such as the time they were added, ``antecedent_detail`` is its maximum over the
    antecedent and ``rule_detail`` its maximum over all of the rule's items in the basket.
    To match the same rules several times, pass them through `anchor_rules` first.
    """
    anchored_rules = rules if "anchor" in rules.columns else anchor_rules(rules)
    matches = _match_arrays(baskets.short, anchored_rules)
    if baskets.long is None:
        return matches
    return matches.unionByName(match_rows(baskets.long, baskets.keys, anchored_rules))


def _missing_members_sql(members: str) -> str:
    """Build SQL for the ``members`` that are not in ``items``.

    In the common single-member case, a linear scan is faster than hashing.
    """
    return f"""CASE
        WHEN size({members}) > 1 THEN array_except({members}, items)
        WHEN array_contains(items, get({members}, 0)) THEN slice({members}, 1, 0)
        ELSE {members} END"""


def _max_detail_sql(members: str, longest: int) -> str:
    """Build SQL for the maximum detail of the ``members`` present in ``items``."""
    detail_sql = "get(details, int(array_position(items, {})) - 1)".format
    if longest > MAX_UNROLLED_MEMBERS:
        return f"array_max(transform({members}, m -> {detail_sql('m')}))"
    detail_exprs = (detail_sql(f"get({members}, {i})") for i in range(max(1, longest)))
    return f"greatest(NULL, {', '.join(detail_exprs)})"


def _match_arrays(short_baskets: DataFrame, anchored_rules: DataFrame) -> DataFrame:
    probes = short_baskets.selectExpr("*", "explode(items) AS anchor")
    if not fits_broadcast(anchored_rules):
        probes = bloom_filter_rows(probes, anchored_rules, ["anchor"])
    candidates = lookup_join(probes, anchored_rules, ["anchor"])
    contains_others = f"array_contains(items, others[0]) AND size({_missing_members_sql('others')}) = 0"
    output_exprs = [f"{_missing_members_sql('added')} AS missing"]
    if "details" in short_baskets.columns:
        array_cols = ("antecedent", "added")
        max_lengths = anchored_rules.selectExpr(
            *(f"nvl(max(size({name})), 0)" for name in array_cols)
        ).first()
        antecedent_sql, added_sql = map(_max_detail_sql, array_cols, max_lengths)
        output_exprs.append(f"{antecedent_sql} AS antecedent_detail")
        output_exprs.append(f"greatest({antecedent_sql}, {added_sql}) AS rule_detail")
    matches = candidates.filter(
        f"if(size(others) = 0, true, {contains_others})"
    ).selectExpr("*", *output_exprs)
    return matches.drop("items", "details", "anchor", "others")


def match_rows(
    items: DataFrame, keys: Sequence[str], anchored_rules: DataFrame
) -> DataFrame:
    """Match rules to baskets of any size, given as one row per item. See `match_rules`."""
    candidates = lookup_join(
        items.select(*keys, col("item").alias("anchor")), anchored_rules, ["anchor"]
    )
    return _verify_candidates(candidates, items, keys, anchored_rules)


def candidate_rules_for_items(
    new_items: DataFrame, keys: Sequence[str], anchored_rules: DataFrame
) -> DataFrame:
    """Join each basket to the rules whose antecedent contains any of its ``new_items``."""
    rules_by_item = anchored_rules.withColumn("item", explode("antecedent"))
    return (
        lookup_join(new_items.select(*keys, "item"), rules_by_item, ["item"])
        .drop("item")
        .distinct()
    )


def match_new_items(
    new_items: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    anchored_rules: DataFrame,
) -> DataFrame:
    """Return the matches completed by ``new_items``, which must be a subset of ``items``."""
    members = anchored_rules.select("rule_id", "antecedent", "added")
    candidates = materialize(candidate_rules_for_items(new_items, keys, members))
    return _verify_candidates(
        candidates, selective_semi_join(items, candidates, keys), keys, anchored_rules
    )


def _verify_candidates(
    candidates: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    anchored_rules: DataFrame,
) -> DataFrame:
    """Keep the ``candidates`` whose basket contains every item of the antecedent.

    Only the rule id is shuffled with each item; the other rule columns are joined back at the end.
    """
    members = candidates.selectExpr(
        "*", "posexplode(concat(antecedent, added)) AS (_place, _member)"
    )
    probes = members.selectExpr(
        *keys, "rule_id", "_member AS item", "_place < size(antecedent) AS required"
    )
    joined = lookup_join(
        probes, items.withColumn("held", lit(True)), [*keys, "item"], "left"
    )

    is_missing = isnull("held")
    is_required = col("required")
    aggregates = [sorted_list(when(is_missing, col("item"))).alias("missing")]
    if "detail" in items.columns:
        aggregates.append(
            F.max(when(is_required, col("detail"))).alias("antecedent_detail")
        )
        aggregates.append(F.max("detail").alias("rule_detail"))
    is_incomplete = bool_or(is_missing & is_required).alias("fails")
    matches = (
        joined.groupBy(*keys, "rule_id")
        .agg(*aggregates, is_incomplete)
        .filter("NOT fails")
    )
    rules = anchored_rules.drop("anchor", "others")
    return lookup_join(matches.drop("fails"), rules, ["rule_id"], typical=candidates)
