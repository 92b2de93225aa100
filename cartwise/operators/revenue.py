"""High-utility itemset mining, which scores itemsets by revenue rather than frequency.

Revenue is not anti-monotone, so it cannot be used directly for pruning. Instead, the revenue of an
itemset plus that of the later items in its baskets is an upper bound for the itemset and all its
extensions by those items (Liu and Qu, 2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from cartwise.functions.ratios import exact_product
from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join
from cartwise.sources.scratch import materialize


def high_revenue_itemsets(
    line_items: DataFrame, key: str, min_support: int, one_in: int
) -> DataFrame:
    """Return itemsets that meet ``min_support`` and earn at least 1/``one_in`` of total revenue.

    ``line_items`` has the basket ``key``, an ``item`` and positive ``cents``; duplicates are summed.
    ``revenue_cents`` is the revenue of an itemset's own items in baskets that contain all of them.
    """
    item_revenue = materialize(
        line_items.groupBy(key, "item").agg(F.sum("cents").alias("detail"))
    )
    (total_revenue,) = item_revenue.selectExpr("nvl(sum(detail), 0)").first()
    frequent = item_revenue.groupBy("item").count().filter(col("count") >= min_support)
    baskets = Baskets.pack(
        lookup_join(item_revenue, materialize(frequent), ["item"], "left_semi"), [key]
    )

    def meets_min_revenue(column: str) -> Column:
        return exact_product(column, lit(one_in)) >= total_revenue

    initial_cols = ["slice(array(item), 1, 0) AS itemset", "0L AS cents"]
    suffix_sums = (
        "aggregate(reverse(details), array(0L), (s, n) -> array_prepend(s, s[0] + n))"
    )
    short = baskets.short.selectExpr(
        "*", "items[0] AS item", f"{suffix_sums} AS from_here"
    )
    short = materialize(short).selectExpr(
        "items", "details", "from_here", "-1 AS position", *initial_cols
    )
    long = baskets.long and baskets.long.selectExpr(key, *initial_cols).distinct()
    long_items = baskets.long and _with_basket_totals(baskets.long, key)

    levels = []
    while not (levels and levels[-1].isEmpty()):
        if levels:
            short = lookup_join(short, levels[-1], ["itemset"], "left_semi")
            long = long and materialize(
                lookup_join(long, levels[-1], ["itemset"], "left_semi")
            )
        short = _extend_short(short)
        long = long and _extend_long(long, long_items, key)
        totals = (
            union_all(filter(None, [short, long]))
            .groupBy("itemset")
            .agg(
                count("*").alias("support"),
                F.sum("cents").alias("revenue_cents"),
                F.sum("bound").alias("bound"),
            )
        )
        candidates = totals.filter(
            (col("support") >= min_support) & meets_min_revenue("bound")
        )
        levels.append(materialize(candidates))
    itemsets = union_all(levels).filter(meets_min_revenue("revenue_cents"))
    return itemsets.select(
        size("itemset").alias("k"), "itemset", "support", "revenue_cents"
    )


def _extend_short(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each later item in its basket, without a shuffle."""
    next_positions = (
        "if(position + 1 < size(items), sequence(position + 1, size(items) - 1), NULL)"
    )
    return candidates.selectExpr("*", f"explode({next_positions}) AS next").selectExpr(
        "items",
        "details",
        "from_here",
        "next AS position",
        "concat(itemset, array(items[next])) AS itemset",
        "cents + details[next] AS cents",
        "cents + from_here[next] AS bound",
    )


def _with_basket_totals(items: DataFrame, key: str) -> DataFrame:
    totals = items.groupBy(key).agg(F.sum("detail").alias("total"))
    return materialize(lookup_join(items, totals, [key]))


def _extend_long(candidates: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Extend itemsets using a join, for baskets too large to fit in one row.

    The basket's total revenue is used as the upper bound.
    """
    joined = lookup_join(candidates, items, [key]).filter(
        "nvl(item > try_element_at(itemset, -1), true)"
    )
    return joined.selectExpr(
        key,
        "concat(itemset, array(item)) AS itemset",
        "cents + detail AS cents",
        "total AS bound",
    )
