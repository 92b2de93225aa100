"""Aggregations based on sampling and fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from cartwise.operators.baskets import Baskets
from cartwise.operators.joins import lookup_join
from cartwise.operators.mining import MinSupport, frequent_itemsets
from cartwise.operators.pairs import add_long_baskets, pairs_within, tiled_pairs
from cartwise.session import run_concurrently
from cartwise.sources.scratch import materialize

# 2**13 HyperLogLog registers give a standard error of about one percent.
AUDIENCE_PRECISION = 13
COUNTERS_PER_HEAVY_PAIR = 8


def audience_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of distinct users per ``family_no`` and ``week_no``."""
    sketch = hll_sketch_agg("user_id", AUDIENCE_PRECISION)
    return events.groupBy("family_no", "week_no").agg(sketch.alias("sketch"))


def weekly_audience(sketches: DataFrame) -> DataFrame:
    estimate = hll_sketch_estimate("sketch")
    return sketches.select("family_no", "week_no", estimate.alias("estimated_users"))


def merged_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per family across weeks. Filter ``sketches`` to select the range."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("family_no").agg(estimate.alias("estimated_users"))


def heavy_pairs(baskets: Baskets, one_in: int) -> DataFrame:
    """Return exact counts for pairs that make up at least 1/``one_in`` of all pair occurrences."""
    total = (
        baskets.sizes()
        .selectExpr("sum(CAST(size AS decimal(18, 0)) * (size - 1))")
        .first()[0]
    )
    min_count = max(1, -(-int(total or 0) // (2 * one_in)))
    counts = candidate_heavy_pairs(baskets, min_count, one_in * COUNTERS_PER_HEAVY_PAIR)
    if baskets.long is None:
        return counts.filter(col("support") >= min_count)
    return add_long_baskets(counts, baskets.long, baskets.keys, [], min_count).supports


def candidate_heavy_pairs(
    baskets: Baskets, min_count: int, num_buckets: int
) -> DataFrame:
    """Count short-basket ``support`` for pairs that could reach ``min_count`` across all baskets.

    The first pass hashes pairs into a fixed number of buckets (Park, Chen and Yu, 1995), and the
    second counts only pairs in frequent buckets. Long baskets generate pairs only for the few items
    that are frequent among them; the threshold is lowered by the most they could contribute to any
    other pair.
    """
    short_pairs = pairs = pairs_within(baskets.short, [])
    threshold = min_count
    if baskets.long is not None:
        item_counts = materialize(baskets.long.groupBy("item").count())
        is_frequent = col("count") > min_count // 2
        threshold -= (
            item_counts.filter(~is_frequent).selectExpr("nvl(max(count), 0)").first()[0]
        )
        frequent = lookup_join(
            baskets.long, item_counts.filter(is_frequent), ["item"], "left_semi"
        )
        pairs = short_pairs.unionByName(
            tiled_pairs(frequent, baskets.keys).select(*short_pairs.columns)
        )

    bucket = pmod(xxhash64("left", "right"), lit(num_buckets)).alias("counter")
    heavy_buckets = materialize(
        pairs.groupBy(bucket).count().filter(col("count") >= threshold)
    )
    candidates = lookup_join(
        short_pairs.select("*", bucket), heavy_buckets, ["counter"], "left_semi"
    )
    return candidates.groupBy("left", "right").agg(count("*").alias("support"))


def sampled_itemsets(
    events: DataFrame, key: str, one_in: int, min_support: MinSupport
) -> DataFrame:
    """Mine frequent itemsets with ``estimated_support`` from a 1/``one_in`` sample of baskets.

    Sampling by a hash of the basket key is deterministic and keeps each basket intact.
    """
    sampled_events = events.filter(pmod(xxhash64(key), lit(one_in)) == 0)
    sample, basket_count = run_concurrently(
        events.sparkSession,
        lambda: Baskets.of(sampled_events, key),
        events.select(key).distinct().count,
    )
    sample_min_support = MinSupport(math.ceil(min_support.among(basket_count) / one_in))
    itemsets = frequent_itemsets(sample, sample_min_support, falling=False)
    return itemsets.select(
        "k", "itemset", (col("support") * one_in).alias("estimated_support")
    )
