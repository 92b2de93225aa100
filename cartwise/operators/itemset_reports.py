"""Frequent itemset reports: closed itemsets, threshold sweeps and top itemsets by support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    size,
)

from cartwise.functions.itemsets import subsets
from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import union_all
from cartwise.operators.mining import Level
from cartwise.operators.rules import with_support_of
from cartwise.sources.scratch import materialize

# Divisor that `top_itemsets` applies to the support threshold when it finds too few itemsets.
THRESHOLD_DECAY_FACTOR = 4


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support; set ``is_maximal`` if none is frequent.

    ``itemsets`` must be complete for a single flat threshold. Support is anti-monotone, so checking
    supersets with one extra item is enough for both properties.
    """
    supersets = itemsets.filter("k > 1").withColumn("extra", explode("itemset"))
    by_subset = supersets.groupBy(
        array_remove("itemset", col("extra")).alias("itemset")
    )
    superset_supports = by_subset.agg(F.max("support").alias("grown_support"))
    closed = itemsets.join(superset_supports, "itemset", "left").filter(
        "NOT support <=> grown_support"
    )
    return closed.select(*itemsets.columns, isnull("grown_support").alias("is_maximal"))


def with_highest_min_support(
    itemsets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``highest_minimum``, the largest minimum support at which an itemset stays frequent.

    Assumes a falling threshold, which decreases with itemset size.
    """
    exploded = itemsets.withColumn("subset", explode(subsets("itemset")))
    exploded = with_support_of(exploded, "subset", itemsets, scope)
    max_threshold = col("subset_support") + floor(size("subset") / 2)
    return exploded.groupBy(*itemsets.columns).agg(
        F.min(max_threshold).alias("highest_minimum")
    )


def threshold_sweep(
    itemsets: DataFrame, min_support: int, factors: Sequence[int], max_k: int
) -> DataFrame:
    """Count itemsets and rules at multiples of ``min_support``, from one run at that minimum."""
    sizes = itemsets.sparkSession.range(1, max_k + 1, numPartitions=1)
    k_values = sizes.select(col("id").cast("int").alias("k"))
    sweep = union_all([with_highest_min_support(itemsets), k_values])
    sweep = sweep.withColumn("factor", explode(lit(list(factors))))
    sweep = sweep.withColumn("min_support", col("factor").cast("bigint") * min_support)
    counts = sweep.groupBy("factor", "k", "min_support").agg(
        count_if(col("support") >= col("min_support")).alias("flat_itemsets"),
        count_if(col("highest_minimum") >= col("min_support")).alias(
            "falling_itemsets"
        ),
    )
    return counts.withColumn("rule_count", expr("if(k > 1, k * falling_itemsets, 0)"))


def _highest_supports(counts: DataFrame, limit: int) -> list[int]:
    top = counts.select("support").orderBy(desc("support")).limit(limit)
    return [row.support for row in top.collect()]


def _try_mine_levels(
    baskets: Baskets, threshold: int, max_k: int, min_itemsets: int
) -> list[DataFrame] | None:
    """Mine itemsets of 2 to ``max_k`` items at ``threshold``.

    Return None if ``threshold`` is above 1 and any size has fewer than ``min_itemsets`` results.
    """
    level = Level.first(baskets, threshold)
    frequent, levels = level.candidates, []
    for _ in range(2, max_k + 1):
        level = level.extend(frequent, threshold)
        frequent = materialize(level.candidates)
        if threshold > 1 and frequent.count() < min_itemsets:
            return None
        levels.append(frequent)
    return levels


def top_itemsets(baskets: Baskets, limit: int = 100, max_k: int = 3) -> DataFrame:
    """Return the top ``limit`` itemsets by ``support_rank`` for each size from 2, including ties.

    The threshold starts from the support of the most frequent items and is lowered until every size
    has enough itemsets, which avoids generating the long tail of rare combinations.
    """
    threshold = min(_highest_supports(baskets.supports, limit), default=1)
    levels = None
    while levels is None:
        threshold = max(2, threshold // THRESHOLD_DECAY_FACTOR) if threshold > 2 else 1
        levels = _try_mine_levels(baskets, threshold, max_k, limit)

    def rank_by_support(level: DataFrame) -> DataFrame:
        top_supports = lit(_highest_supports(level, limit)).cast("array<bigint>")
        rank = array_position(top_supports, col("support")).cast("int")
        return level.withColumn("support_rank", rank).filter("support_rank > 0")

    return union_all(map(rank_by_support, levels))
