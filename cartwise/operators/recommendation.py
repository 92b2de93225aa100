"""Recommend product families to users. Histories are `Baskets` keyed by ``user_id``.

A rule matches (fires for) a user whose history contains its entire antecedent. The superset items
that the user does not own become offers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    isnull,
    lit,
    split,
    struct,
    when,
)

from cartwise.functions.ids import FAMILY_PREFIX
from cartwise.functions.itemsets import format_id_list
from cartwise.functions.ratios import percent
from cartwise.functions.text import is_non_empty, tokens
from cartwise.operators.baskets import Baskets
from cartwise.operators.catalog import family_numbers
from cartwise.operators.containment import anchor_rules, match_new_items, match_rules
from cartwise.operators.groups import (
    repeat_rows,
    sorted_list,
    collect_sorted_sets,
    top_per_group,
    union_all,
    with_global_position,
)
from cartwise.operators.joins import lookup_join
from cartwise.operators.preparation import session_rows, product_events, sales
from cartwise.session import run_concurrently
from cartwise.sources.scratch import materialize


def match_raw_rules(
    raw_rules: DataFrame, raw_histories: DataFrame, prefix: str = FAMILY_PREFIX
) -> DataFrame:
    """Return one row per raw history row and matching valid rule row, preserving duplicates.

    Rule item lists keep their order and are formatted with the histories' ``prefix``, for example
    ``f-6 f-12``.
    """
    rule_counts = raw_rules.groupBy(
        format_id_list("antecedent", prefix).alias("given"),
        format_id_list("superset", prefix).alias("whole"),
    ).count()
    itemset_cols = {"antecedent": split("given", " "), "superset": split("whole", " ")}
    known_users = raw_histories.filter(is_non_empty("user_id"))
    histories, anchored_rules = run_concurrently(
        rule_counts.sparkSession,
        lambda: Baskets.of_rows(
            known_users, tokens("item_list", " "), carry=["user_id"]
        ),
        lambda: anchor_rules(rule_counts.withColumns(itemset_cols)),
    )
    matches = repeat_rows(match_rules(histories, anchored_rules), "count")
    return matches.selectExpr("user_id", "given AS antecedent", "whole AS superset")


def consolidate_fired_rules(
    raw_matches: DataFrame, raw_histories: DataFrame | None = None
) -> DataFrame:
    """Collect the sorted distinct ``items`` from the raw supersets of each user's matched rules.

    Items already in the user's ``raw_histories`` rows are excluded, which may leave an empty array.
    """
    items = raw_matches.select(
        "user_id", explode(tokens("superset", " ")).alias("item")
    )
    if raw_histories is not None:
        item = explode(tokens("item_list", " ")).alias("item")
        owned = raw_histories.select(
            "user_id", item, lit(True).alias("owned")
        ).distinct()
        flagged = items.distinct().join(owned, ["user_id", "item"], "left")
        items = flagged.selectExpr("user_id", "if(owned, NULL, item) AS item")
    return collect_sorted_sets(items, ["user_id"], "item", "items")


def offers(matches: DataFrame) -> DataFrame:
    """Explode rule matches to one row per offered ``family_no``."""
    return matches.withColumn("family_no", explode("missing")).drop("missing")


def unowned_families(matches: DataFrame) -> DataFrame:
    """Return the sorted, possibly empty ``families`` offered to each user with a rule match."""
    user_offers = matches.select("user_id", explode_outer("missing").alias("family_no"))
    return collect_sorted_sets(user_offers, ["user_id"], "family_no", "families")


def recommendation_lists(matches: DataFrame) -> DataFrame:
    """Return each user's matched superset items (``recommended``) and the ``unowned`` subset."""
    exploded = matches.withColumn("family_no", explode("superset"))
    is_new = array_contains("missing", col("family_no")).alias("is_new")
    deduped = exploded.select("user_id", "family_no", is_new).distinct()
    return deduped.groupBy("user_id").agg(
        sorted_list("family_no").alias("recommended"),
        sorted_list(when(col("is_new"), col("family_no"))).alias("unowned"),
    )


def top_offers(matches: DataFrame, limit: int) -> DataFrame:
    """Return each user's top ``limit`` offers, ranked by confidence and then rule count.

    ``reason`` is the antecedent of the highest-confidence rule.
    """
    scored = (
        offers(matches)
        .groupBy("user_id", "family_no")
        .agg(
            F.max("confidence").alias("confidence"),
            count("*").alias("rule_count"),
            F.max(struct("confidence", "antecedent"))["antecedent"].alias("reason"),
        )
    )
    order = [desc("confidence"), desc("rule_count"), "family_no"]
    return top_per_group(scored, ["user_id"], order, limit)


def popularity_ranking(histories: Baskets) -> DataFrame:
    """Rank each ``item`` by owner count as ``position``, breaking ties by ascending item."""
    return with_global_position(histories.supports, [desc("support"), "item"])


def popular_unowned(
    histories: Baskets,
    ranking: DataFrame,
    min_items: int,
    extra_users: DataFrame | None = None,
) -> DataFrame:
    """Return at least ``min_items`` top-ranked unowned families per user, with their ``position``.

    For a user who owns n families, only the first n + ``min_items`` positions are needed, so the
    cost scales with history size rather than users times families. ``extra_users`` adds users who
    may have no history.
    """
    user_items = (
        histories.items
        if extra_users is None
        else union_all([histories.items, extra_users])
    )
    depths = user_items.groupBy("user_id").agg(
        (count("item") + min_items).alias("depth")
    )
    user_positions = repeat_rows(depths, "depth", spread=True)
    popular = lookup_join(
        user_positions, ranking.select("position", "item"), ["position"]
    )
    unowned = popular.join(histories.items, ["user_id", "item"], "left_anti")
    return unowned.withColumnRenamed("item", "family_no")


def offers_with_fallback(
    histories: Baskets, rules: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Recommend ``limit`` families per user by rule confidence, falling back to popularity.

    ``origin`` records which of the two produced each row.
    """
    rule_offers = offers(match_rules(histories, rules)).select(
        "user_id", "family_no", "confidence"
    )
    fallback_offers = popular_unowned(
        histories, popularity_ranking(histories), limit, users
    )
    candidates = (
        union_all([rule_offers, fallback_offers])
        .groupBy("user_id", "family_no")
        .agg(
            F.max("confidence").alias("confidence"), F.max("position").alias("position")
        )
    )
    is_fallback = isnull("confidence")
    order = [
        desc_nulls_last("confidence"),
        when(is_fallback, col("position")),
        "family_no",
    ]
    selected = top_per_group(candidates, ["user_id"], order, limit)
    return selected.withColumn("origin", when(is_fallback, "popular").otherwise("rule"))


def chained_offers(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply rules iteratively, treating offered families as ``owned``, until none are added.

    ``round_no`` is the iteration that added the family. After the first, each iteration evaluates
    only rules whose antecedent contains a family added for that user in the previous iteration.
    """
    histories, anchored_rules = run_concurrently(
        owned.sparkSession,
        lambda: Baskets.of(owned, "user_id"),
        lambda: anchor_rules(rules),
    )
    matches = match_rules(histories, anchored_rules)
    deltas = []
    while True:
        new_items = (
            offers(matches).selectExpr("user_id", "family_no AS item").distinct()
        )
        deltas.append(
            materialize(new_items).withColumn("round_no", lit(len(deltas) + 1))
        )
        if deltas[-1].isEmpty():
            return union_all(deltas).withColumnRenamed("item", "family_no")
        user_items = union_all([histories.items, *deltas]).drop("round_no")
        matches = match_new_items(deltas[-1], user_items, ["user_id"], anchored_rules)


def best_sellers(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each family's top ``product_id`` by sale sessions, breaking ties by smallest id."""
    sales_by_product = product_events(sales(session_rows(log))).groupBy("product_id")
    counts = sales_by_product.agg(count_distinct("session_id").alias("sale_sessions"))
    products = lookup_join(
        family_numbers(catalog), counts, ["product_id"], "left"
    ).fillna(0)
    order = [desc("sale_sessions"), "product_id"]
    return top_per_group(products, ["family_no"], order, 1).drop("slot")


def product_offers(matches: DataFrame, top_products: DataFrame) -> DataFrame:
    """Left join each user's distinct offered families to the output of `best_sellers`."""
    user_offers = offers(matches).select("user_id", "family_no")
    joined = lookup_join(
        user_offers.distinct(), top_products, ["family_no"], "left", typical=user_offers
    )
    return joined.select("user_id", "family_no", "product_id", "sale_sessions")


def rule_uptake(matches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count, per rule, the users who received an offer and those who bought an offered family."""
    purchased = (
        purchases.select("user_id", "family_no")
        .distinct()
        .withColumn("taken", lit(True))
    )
    outcomes = lookup_join(offers(matches), purchased, ["user_id", "family_no"], "left")
    rule_key = ["antecedent", "superset"]
    user_outcomes = outcomes.groupBy(*rule_key, "user_id").agg(
        bool_or("taken").alias("taken")
    )
    totals = user_outcomes.groupBy(*rule_key).agg(
        count("*").alias("offered_users"), count_if("taken").alias("buying_users")
    )
    return totals.withColumn("uptake", percent("buying_users", "offered_users"))
