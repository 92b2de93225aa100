"""Sequential pattern mining over the product families that users purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join
from cartwise.operators.mining import MAX_K, MinSupport
from cartwise.operators.pairs import count_pairs
from cartwise.sources.scratch import materialize


def frequent_sequences(
    purchases: DataFrame, min_support: MinSupport, max_k: int = MAX_K
) -> DataFrame:
    """Mine frequent sequences of 2 to ``max_k`` families purchased on strictly increasing days.

    As in PrefixSpan (Pei et al., 2001), the projected database holds, per user and frequent prefix,
    the days on which each family was bought after the prefix's first occurrence. Extending a
    sequence takes two such families, so this reuses pair counting, which also handles users with
    very large histories.
    """
    if max_k < 2:
        raise ValueError("max_k must be at least 2")
    days = sort_array(collect_set("day_no")).alias("detail")
    user_items = materialize(
        purchases.groupBy("user_id", col("family_no").alias("item")).agg(days)
    )
    min_count = min_support.among(user_items.select("user_id").distinct().count())
    frequent_items = (
        user_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    projected = lookup_join(user_items, frequent_items, ["item"], "left_semi")
    projected = projected.withColumn("prefix", F.slice(array("item"), 1, 0))
    levels = []
    for k in range(2, max_k + 1):
        projected = materialize(projected)
        baskets = Baskets.pack(projected, ["user_id", "prefix"])
        extended = _extend_prefixes(
            projected, count_pairs(baskets, ["prefix"], min_count).occurrences
        )
        counts = extended.groupBy("prefix", "item").agg(count("*").alias("support"))
        frequent = materialize(counts.filter(col("support") >= min_count))
        sequence = array_append("prefix", col("item")).alias("family_sequence")
        levels.append(frequent.select(lit(k).alias("k"), sequence, "support"))
        if k == max_k or frequent.isEmpty():
            break
        projected = lookup_join(extended, frequent, ["prefix", "item"], "left_semi")
    return union_all(levels)


def _extend_prefixes(projected: DataFrame, pairs: DataFrame) -> DataFrame:
    """Append an item to each prefix, keeping items bought on a later day, including repurchases."""
    columns = ["user_id", "prefix", "first", "since", "item", "days"]
    self_pairs = projected.selectExpr(
        "user_id", "prefix", "item", "detail[0]", "item", "detail"
    )
    directed_pairs = pairs.selectExpr(
        "user_id",
        "prefix",
        """stack(2, left, left_detail[0], right, right_detail,
                    right, right_detail[0], left, left_detail)""",
    )
    transitions = self_pairs.toDF(*columns).unionByName(directed_pairs.toDF(*columns))
    return transitions.filter("since < element_at(days, -1)").selectExpr(
        "user_id",
        "array_append(prefix, first) AS prefix",
        "item",
        "filter(days, day -> day > since) AS detail",
    )
