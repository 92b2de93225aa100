"""Level-wise frequent itemset mining.

The search tracks the frequent k-itemsets in each basket (AprioriTid; Agrawal and Srikant, 1994)
and extends them in one of two ways. While the frequent itemsets can be broadcast, a short basket
extends each itemset with its subsequent items, so only counts are shuffled. Otherwise, and always
for long baskets, a basket's itemsets are grouped by prefix; their last items form a smaller basket
whose pairs make up the next level.

Long baskets are excluded from the search if there are too few to make an itemset frequent on their
own. Each item gets a bitmask of those baskets, and ANDing the masks gives an itemset's support there.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import match_rules
from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.operators.pairs import Pairs, add_long_baskets
from cartwise.session import run_concurrently
from cartwise.sources.scratch import materialize, materialized
from cartwise.sources.sizing import fits_broadcast

MAX_K = 4
# Rewrite baskets without infrequent items once those reach this fraction of all item occurrences.
TRIM_THRESHOLD = 0.25
MASK_BITS = 64


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: at least ``floor`` baskets and, optionally, ``1 / one_in`` of all baskets."""

    floor: int
    one_in: int | None = None

    def __post_init__(self):
        if self.one_in is not None and self.one_in < 1:
            raise ValueError("one_in must be at least 1")

    def among(self, basket_count: int) -> int:
        relative_min = -(-basket_count // self.one_in) if self.one_in else 0
        return max(1, self.floor, relative_min)

    def applied_to(self, baskets: Baskets) -> tuple[Baskets, Column]:
        """Return the baskets and a threshold expression. Scoped baskets gain a ``minimum`` column."""
        if not baskets.scope:
            return baskets, lit(self.among(baskets.count))
        relative_min_sql = (
            f"(count + {self.one_in - 1}) DIV {self.one_in}" if self.one_in else "0"
        )
        threshold_sql = f"greatest({self.among(0)}, {relative_min_sql}) AS minimum"
        thresholds = baskets.scopes.selectExpr(*baskets.scope, threshold_sql)
        return baskets.labelled(thresholds), col("minimum")


DEFAULT_SUPPORT = MinSupport(floor=7, one_in=5_000)
# User baskets are fewer and denser than session baskets, so they need a higher relative support.
USER_SUPPORT = MinSupport(floor=7, one_in=500)


def support_reduction(k: int) -> int:
    """Return the reduction in minimum support at itemset size ``k``: one basket per two levels."""
    return k // 2


def level_threshold(min_support: Column, k: int, falling: bool = True) -> Column:
    return (
        greatest(lit(1), min_support - support_reduction(k)) if falling else min_support
    )


def _member_columns(k: int) -> list[str]:
    return [f"member_{position}" for position in range(1, k + 1)]


def _as_itemsets(counts: DataFrame, scope: tuple[str, ...], k: int) -> DataFrame:
    itemset = array(*_member_columns(k)).alias("itemset")
    return counts.select(*scope, lit(k).alias("k"), itemset, "support")


def _start_prefixes(short: DataFrame, member_col: str) -> DataFrame:
    return short.drop("details").selectExpr(
        "*", f"posexplode(items) AS (position, {member_col})"
    )


def _extend_prefixes(prefixes: DataFrame, member_col: str) -> DataFrame:
    """Extend each itemset with every item that follows its last member in the basket."""
    passthrough_cols = [name for name in prefixes.columns if name != "position"]
    suffix_sql = f"posexplode(slice(items, position + 2, size(items))) AS (skipped, {member_col})"
    extended = prefixes.selectExpr("*", suffix_sql)
    return extended.selectExpr(
        *passthrough_cols, member_col, "position + skipped + 1 AS position"
    )


class _FrequentSetFilter:
    """Filters rows with one column per itemset member against a level's frequent itemsets."""

    def __init__(self, frequent: DataFrame, scope: tuple[str, ...], k: int):
        self.scope = scope
        member_exprs = (
            f"itemset[{i}] AS {member}" for i, member in enumerate(_member_columns(k))
        )
        self.table = materialize_unless_small(
            frequent.selectExpr(*scope, *member_exprs)
        )
        self.is_small = fits_broadcast(self.table)

    def keep(self, df: DataFrame, member_cols: Sequence[str]) -> DataFrame:
        """Keep rows whose ``member_cols`` form a frequent itemset."""
        join_keys = [*self.scope, *member_cols]
        return lookup_join(df, self.table.toDF(*join_keys), join_keys, "left_semi")

    def prune(
        self, df: DataFrame, member_cols: Sequence[str], omit_cols: Sequence[str]
    ) -> DataFrame:
        """Keep rows where every subset formed by dropping one of ``omit_cols`` is frequent."""
        for omitted in omit_cols:
            df = self.keep(df, [member for member in member_cols if member != omitted])
        return df


@dataclass(frozen=True)
class Level:
    """One level of the search, for callers that choose which itemsets to extend.

    ``candidates`` has the scope, ``k``, ``itemset`` and ``support`` of the k-itemsets that meet the
    level's threshold and whose subsets were all retained at the previous level. Their occurrences
    are split into ``walks`` (packed, with the basket's item array) and ``loose`` (unpacked, without).
    """

    baskets: Baskets
    k: int
    candidates: DataFrame
    walks: DataFrame
    loose: DataFrame | None

    @classmethod
    def first(cls, baskets: Baskets, threshold: Column | int) -> "Level":
        counts = baskets.supports.filter(col("support") >= threshold)
        singletons = counts.withColumnRenamed("item", *_member_columns(1))
        return cls.resume(baskets, 1, _as_itemsets(singletons, baskets.scope, 1))

    @classmethod
    def resume(cls, baskets: Baskets, k: int, frequent: DataFrame) -> "Level":
        """Rebuild a level from precomputed ``frequent`` itemsets by locating their occurrences."""
        if k == 1:
            (member,) = _member_columns(1)
            unpacked = baskets.long and baskets.long.selectExpr(
                *baskets.keys, f"item AS {member}"
            )
            return cls(
                baskets, 1, frequent, _start_prefixes(baskets.short, member), unpacked
            )
        matches = match_rules(
            baskets, frequent.selectExpr("itemset antecedent", "itemset superset")
        )
        member_exprs = (
            f"antecedent[{i}] AS {member}"
            for i, member in enumerate(_member_columns(k))
        )
        unpacked = matches.selectExpr(*baskets.keys, *member_exprs)
        empty_packed = unpacked.selectExpr(
            "*", "array(member_1) AS items", "0 AS position"
        ).limit(0)
        return cls(baskets, k, frequent, empty_packed, unpacked)

    def extend(self, frequent: DataFrame, threshold: Column | int) -> "Level":
        """Build the next level by extending this level's ``frequent`` itemsets."""
        scope, k = self.baskets.scope, self.k + 1
        *prefix, last_col, new_col = member_cols = _member_columns(k)
        set_filter = _FrequentSetFilter(frequent, scope, self.k)
        packed, long = self._survivors(set_filter)
        packed = _extend_prefixes(packed, new_col)
        unpacked = None

        # Subset pruning before the aggregation only pays off if it needs no shuffle.
        occurrences = (
            set_filter.prune(packed, member_cols, [last_col, *prefix])
            if set_filter.is_small
            else packed
        )
        counts = occurrences.groupBy(*scope, *member_cols).agg(
            F.count("*").alias("support")
        )
        if long is not None:
            counts, unpacked = self._with_long_groups(counts, long, threshold)
        counts = counts.filter(col("support") >= threshold)
        if long is not None or not set_filter.is_small:
            counts = set_filter.prune(counts, member_cols, prefix)
        return Level(self.baskets, k, _as_itemsets(counts, scope, k), packed, unpacked)

    def _survivors(
        self, set_filter: _FrequentSetFilter
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return frequent itemset occurrences: packed for short groups, as item rows for long ones."""
        *prefix, last_col = member_cols = _member_columns(self.k)
        packed = []
        unpacked = [] if self.loose is None else [self.loose]
        if set_filter.is_small:
            packed.append(set_filter.keep(self.walks, member_cols))
        else:
            unpacked.append(self.walks.drop("items", "position"))
        if not unpacked:
            return packed[0], None

        last_items = set_filter.keep(
            union_all(unpacked), member_cols
        ).withColumnRenamed(last_col, "item")
        if set_filter.is_small and not prefix:
            return packed[0], last_items
        with materialized(last_items) as stored:
            groups = Baskets.pack(stored, [*self.baskets.keys, *prefix])
        return (
            union_all([*packed, _start_prefixes(groups.short, last_col)]),
            groups.long,
        )

    def _with_long_groups(
        self, counts: DataFrame, long: DataFrame, threshold: Column | int
    ) -> Pairs:
        """Add support from long groups, counting the last two members as a pair within each prefix."""
        *prefix, last_col, new_col = _member_columns(self.k + 1)
        keys = [*self.baskets.keys, *prefix]
        scope = [*self.baskets.scope, *prefix]
        pair_counts = counts.withColumnsRenamed({last_col: "left", new_col: "right"})
        pairs = add_long_baskets(pair_counts, long, keys, scope, threshold)
        return Pairs(
            *(
                df.withColumnsRenamed({"left": last_col, "right": new_col})
                for df in pairs
            )
        )


@dataclass(frozen=True)
class _FewBaskets:
    """A bitmap index of ``count`` baskets: each ``item`` has a ``mask`` of those containing it."""

    count: int = 0
    masks: DataFrame | None = None

    @classmethod
    def split_off(
        cls, baskets: Baskets, fewer_than: int
    ) -> tuple[Baskets, "_FewBaskets"]:
        """Move long baskets into a bitmap index, unless they are scoped or there are too many."""
        if baskets.long is None or baskets.scope:
            return baskets, cls()
        key = struct(*baskets.keys)
        basket_ids = baskets.long.select(to_json(key)).distinct().take(MASK_BITS + 1)
        if len(basket_ids) >= min(fewer_than, MASK_BITS + 1):
            return baskets, cls()
        bit = (
            array_position(
                lit([basket_id for (basket_id,) in basket_ids]), to_json(key)
            )
            - 1
        )
        by_item = baskets.long.withColumn("bit", bit).groupBy("item")
        masks = materialize_unless_small(
            by_item.agg(expr("bit_or(shiftleft(1L, int(bit))) AS mask"))
        )
        return replace(baskets, long=None), cls(len(basket_ids), masks)

    def counted_in(self, level: Level) -> DataFrame:
        """Return the level's candidates with support from the indexed baskets added."""
        if self.masks is None:
            return level.candidates
        itemsets = level.candidates.withColumn("shared", lit(-1))
        for position in range(level.k):
            with_item = itemsets.withColumn("item", col("itemset")[position])
            with_mask = lookup_join(with_item, self.masks, ["item"], "left")
            itemsets = with_mask.selectExpr(
                "k", "itemset", "support", "shared & nvl(mask, 0) AS shared"
            )
        return itemsets.selectExpr(
            "k", "itemset", "support + bit_count(shared) AS support"
        )


def _trim_infrequent_items(baskets: Baskets, min_support: Column) -> Baskets:
    """Drop infrequent items from the baskets if the savings justify an extra pass."""
    infrequent_ratio = F.sum(
        when(col("support") < min_support, col("support"))
    ) / F.sum("support")
    if (baskets.supports.select(infrequent_ratio).first()[0] or 0) < TRIM_THRESHOLD:
        return baskets
    return baskets.keeping(baskets.common_items(min_support))


def frequent_itemsets(
    baskets: Baskets,
    min_support: MinSupport = DEFAULT_SUPPORT,
    max_k: int | None = MAX_K,
    falling: bool = True,
) -> DataFrame:
    """Return the scope, ``k``, ``itemset`` and ``support`` of frequent itemsets up to size ``max_k``.

    An itemset is frequent if it meets the minimum support and all its subsets are frequent. With
    ``falling``, the threshold decreases slightly for larger itemsets, so the second condition matters.
    The search stops at the first level with no frequent itemsets.
    """
    if max_k is not None and max_k < 1:
        raise ValueError("max_k must be at least 1")
    if not baskets.scope:
        run_concurrently(
            baskets.short.sparkSession, lambda: baskets.count, lambda: baskets.supports
        )
    baskets, min_count = min_support.applied_to(baskets)
    results = [Level.first(baskets, min_count).candidates]

    lowest_threshold = min_support.among(0 if baskets.scope else baskets.count)
    if falling:
        lowest_threshold = lowest_threshold - support_reduction(max_k) if max_k else 1
    trimmed, bitmap = _FewBaskets.split_off(
        _trim_infrequent_items(baskets, min_count), fewer_than=lowest_threshold
    )
    level = Level.resume(trimmed, 1, results[0])
    while level.k != max_k and not results[-1].isEmpty():
        threshold = level_threshold(min_count, level.k + 1, falling)
        level = level.extend(results[-1], threshold - bitmap.count)
        results.append(
            materialize(bitmap.counted_in(level).filter(col("support") >= threshold))
        )
    return union_all(results).drop("minimum")


def candidate_itemsets(
    baskets: Baskets, min_support: MinSupport = DEFAULT_SUPPORT, max_k: int = MAX_K
) -> DataFrame:
    """Return observed itemsets of size 3 to ``max_k`` whose subsets are all frequent.

    ``shortfall`` is the number of additional baskets an itemset would need to be frequent.
    """
    if max_k < 3:
        raise ValueError("max_k must be at least 3")
    baskets, min_count = min_support.applied_to(baskets)
    level = Level.first(baskets, min_count)
    level = level.extend(level.candidates, level_threshold(min_count, 2))
    frequent = materialize(level.candidates)
    levels = []
    for k in range(3, max_k + 1):
        level = level.extend(frequent, threshold=1)
        shortfall = greatest(lit(0), level_threshold(min_count, k) - col("support"))
        levels.append(materialize(level.candidates.withColumn("shortfall", shortfall)))
        frequent = levels[-1].filter("shortfall = 0")
    return union_all(levels).drop("minimum")
