"""Item-to-item similarity and top co-occurring items."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, desc, expr, lit, xxhash64

from cartwise.functions.ratios import percent
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import match_rules
from cartwise.operators.groups import (
    aggregate_high_cardinality,
    top_per_group,
    union_all,
)
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.operators.pairs import (
    symmetrize_pairs,
    count_pairs,
    pairs_within,
    tiled_pairs,
)
from cartwise.sources.scratch import materialize

# Sentinel size that ranks long baskets as the largest.
MAX_INT = 2**31 - 1


def prefix_pairs(baskets: Baskets, min_support: int, threshold: Fraction) -> DataFrame:
    """Return candidate pairs with their item supports and an upper bound on overlap (``most``).

    Similar items share at least a ``threshold`` fraction of their baskets, so they still co-occur
    if each skips just under that many of its largest baskets, which generate nearly all pairs. This
    is the prefix filter of Chaudhuri, Ganti and Kaushik (2006), with baskets ordered by size.
    """
    keys = baskets.keys
    numerator = threshold.numerator
    denominator = threshold.denominator
    items = baskets.short.selectExpr(
        *keys, "size(items) AS size", "explode(items) AS item"
    )
    if baskets.long is not None:
        items = union_all([items, baskets.long.withColumn("size", lit(MAX_INT))])

    histogram = aggregate_high_cardinality(
        items, ["item", "size"], count("*").alias("count")
    ).selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY item) AS support",
        "sum(count) OVER (PARTITION BY item ORDER BY size DESC) - count AS ignored",
    )
    can_skip = (
        f"ignored < {min_support} OR ignored * {denominator} < support * {numerator}"
    )
    valid_cutoffs = histogram.filter(
        f"support >= {min_support} AND ({can_skip})"
    ).groupBy("item")
    cutoffs = materialize(
        valid_cutoffs.agg(expr("min(struct(size, support, ignored)) AS detail"))
    )
    prefix_items = lookup_join(items, cutoffs, ["item"]).filter("size <= detail.size")

    occurrences = count_pairs(
        Baskets.pack(prefix_items, keys), [], min_support=1
    ).occurrences.selectExpr(
        "left",
        "right",
        "left_detail.support AS left_support",
        "right_detail.support AS right_support",
        "greatest(left_detail.ignored, right_detail.ignored) AS ignored",
    )
    supports = "left_support, right_support"
    candidates = occurrences.filter(
        f"least({supports}) * {denominator} >= greatest({supports}) * {numerator}"
    )
    group_cols = ["left", "right", "left_support", "right_support"]
    return aggregate_high_cardinality(
        candidates, group_cols, expr("count(*) + max(ignored) AS most")
    )


def similar_pairs(
    baskets: Baskets, min_support: int, min_similarity: float
) -> DataFrame:
    """Return item pairs that meet ``min_support`` and have Jaccard similarity >= ``min_similarity``."""
    threshold = Fraction(str(min_similarity))

    def build_threshold_sql(overlap_col: str) -> str:
        union_size = f"left_support + right_support - {overlap_col}"
        is_similar = f"{overlap_col} * {threshold.denominator} >= ({union_size}) * {threshold.numerator}"
        return f"{overlap_col} >= {min_support} AND {is_similar}"

    candidates = materialize(
        prefix_pairs(baskets, min_support, threshold).filter(
            build_threshold_sql("most")
        )
    )
    pair = array("left", "right")
    matches = match_rules(
        baskets, candidates.withColumns({"antecedent": pair, "superset": pair})
    )
    counts = matches.groupBy(*candidates.columns).agg(count("*").alias("support"))
    similarity = "support / (left_support + right_support - support) AS similarity"
    return counts.filter(build_threshold_sql("support")).selectExpr(
        "left", "right", "support", similarity
    )


def top_partners(baskets: Baskets, limit: int) -> DataFrame:
    """Return the top ``limit`` partners per ``item`` by co-occurrence count, with no minimum support."""
    shared_count = count("*").alias("shared_baskets")
    pairs = aggregate_high_cardinality(
        pairs_within(baskets.short, []), ["left", "right"], shared_count
    )
    partners = symmetrize_pairs(pairs, "item", "partner")
    if baskets.long is not None:
        partners = _add_long_baskets(partners, baskets.long, baskets.keys, limit)
    top_ranked = top_per_group(
        partners, ["item"], [desc("shared_baskets"), "partner"], limit
    )
    with_support = lookup_join(
        materialize_unless_small(top_ranked), baskets.supports, ["item"]
    )
    return with_support.withColumn("confidence", percent("shared_baskets", "support"))


def _add_long_baskets(
    partners: DataFrame, long: DataFrame, keys: tuple[str, ...], limit: int
) -> DataFrame:
    """Add co-occurrence counts from long baskets without enumerating their item pairs.

    Items that appear in exactly the same long baskets form a cohort, and only cohorts are paired.
    Pairs from short baskets have their cohorts' overlap added. Any other partner can reach an
    item's top ``limit`` only if it is among the top-ranked partners of that item's cohort.
    """
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), *keys)) for seed in range(2)))
    cohorts = long.groupBy("item").agg(
        fingerprint.alias("cohort"), count("*").alias("overlap")
    )
    cohorts = materialize(cohorts)
    top_items = materialize(top_per_group(cohorts, ["cohort"], ["item"], limit + 1))
    representatives = top_items.filter("slot = 1")

    basket_cohorts = lookup_join(long, representatives, ["item"]).select(
        *keys, col("cohort").alias("item")
    )
    inter_cohort = (
        tiled_pairs(basket_cohorts, keys)
        .groupBy("left", "right")
        .agg(count("*").alias("overlap"))
    )
    intra_cohort = representatives.select(
        "cohort", col("cohort").alias("partner_cohort"), "overlap"
    )
    overlaps = materialize(
        union_all(
            [symmetrize_pairs(inter_cohort, "cohort", "partner_cohort"), intra_cohort]
        )
    )

    item_cohorts = cohorts.select("item", "cohort")
    partners = materialize_unless_small(partners)
    existing = lookup_join(partners, item_cohorts, ["item"], "left")
    existing = lookup_join(
        existing,
        item_cohorts.toDF("partner", "partner_cohort"),
        ["partner"],
        "left",
        partners,
    )
    existing = lookup_join(existing, overlaps, ["cohort", "partner_cohort"], "left")
    existing = existing.selectExpr(
        "item", "partner", "shared_baskets + nvl(overlap, 0) AS shared"
    )

    candidates = top_items.selectExpr("cohort AS partner_cohort", "item AS partner")
    cohort_partners = lookup_join(overlaps, candidates, ["partner_cohort"])
    cohort_partners = top_per_group(
        cohort_partners, ["cohort"], [desc("overlap"), "partner"], limit + 1
    )
    long_partners = lookup_join(item_cohorts, cohort_partners, ["cohort"]).filter(
        "item != partner"
    )
    combined = union_all(
        [existing, long_partners.selectExpr("item", "partner", "overlap AS shared")]
    )
    shared_count = F.max("shared").alias("shared_baskets")
    return aggregate_high_cardinality(
        combined, ["item"], shared_count, within=["partner"]
    )
