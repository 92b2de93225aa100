"""Baskets: sets of items grouped by a key such as session, user or order.

A basket can be arbitrarily large (a guest account, a crawler's session). Basket sizes are
therefore checked before aggregation, and only short baskets are stored as arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cartwise.operators.groups import aggregate_high_cardinality, sorted_list
from cartwise.operators.joins import lookup_join, estimate_task_count
from cartwise.sources.scratch import materialize
from cartwise.sources.sizing import (
    has_small_input,
    requires_shuffle,
    repartition_if_small,
)

SHORT_BASKET = 1_000
# Expected number of rows sampled from a basket of SHORT_BASKET items when estimating sizes.
SAMPLED_ROWS = 20


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, each identified by the ``keys`` columns.

    ``short`` has one row per basket of at most `SHORT_BASKET` items, with ``items`` sorted
    ascending. ``long`` has one row per ``item`` of all other baskets, or is None if there are none.
    An item may have a ``detail``, such as when it was added; short baskets store these in the
    ``details`` array.

    ``scope`` is the subset of the keys, such as a week or a store, that counts are grouped by.
    """

    keys: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None
    scope: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        item: str = "family_no",
        scope: str | None = None,
        detail: str | None = None,
    ) -> "Baskets":
        """Build baskets from ``df``, deduplicating items and keeping their minimum ``detail``."""
        keys = [scope, key] if scope else [key]
        if detail:
            grouped = df.groupBy(*keys, expr(f"{item} AS item"))
            return cls.pack(grouped.agg(expr(f"min({detail}) AS detail")), keys, scope)
        return cls.pack(df.selectExpr(*keys, f"{item} AS item"), keys, scope)

    @classmethod
    def pack(
        cls, items: DataFrame, keys: Sequence[str], scope: str | None = None
    ) -> "Baskets":
        """Build baskets from keys and ``item``. With a ``detail``, duplicates must be rare."""
        return cls.of_blocks(materialize(group_into_blocks(items, keys)), keys, scope)

    @classmethod
    def of_blocks(
        cls, blocks: DataFrame, keys: Sequence[str], scope: str | None = None
    ) -> "Baskets":
        """Build baskets from the materialized output of `group_into_blocks`.

        A basket is classified as short or long by its distinct item count.
        """
        keys = tuple(keys)
        scope_cols = (scope,) if scope else ()
        short = blocks.filter("block IS NULL").drop("block")
        salted = blocks.filter("block IS NOT NULL")
        (min_block_size,) = salted.selectExpr("min(size(items))").first()
        if min_block_size is None:
            return cls(keys, short, None, scope_cols)
        if min_block_size > SHORT_BASKET:
            return cls(
                keys, short, materialize(_explode_baskets(salted, keys)), scope_cols
            )
        size_flags = salted.groupBy(*keys).agg(
            expr(f"sum(size(items)) > {SHORT_BASKET} AS is_long")
        )
        flagged = materialize(
            lookup_join(_explode_baskets(salted, keys), materialize(size_flags), keys)
        )
        regrouped = materialize(as_arrays(flagged.filter("NOT is_long"), keys))
        long = flagged.filter("is_long").drop("is_long")
        return cls(
            keys,
            short.unionByName(regrouped),
            None if long.isEmpty() else long,
            scope_cols,
        )

    @classmethod
    def of_rows(
        cls, df: DataFrame, items: Column, carry: Sequence[str] = ()
    ) -> "Baskets":
        """Build one basket per row, including duplicate rows, from its ``items`` array."""
        keys = (*carry, "row_no")
        arrays = df.select(*carry, sort_array(array_distinct(items)).alias("items"))
        arrays = repartition_if_small(arrays, *arrays.columns).filter("size(items) > 0")
        arrays = materialize(arrays.withColumn("row_no", monotonically_increasing_id()))
        is_short = size("items") <= SHORT_BASKET
        long = arrays.filter(~is_short).select(*keys, explode("items").alias("item"))
        return cls(
            keys, arrays.filter(is_short), None if long.isEmpty() else materialize(long)
        )

    @cached_property
    def count(self) -> int:
        return self.sizes().count()

    @cached_property
    def scopes(self) -> DataFrame:
        """The ``count`` of baskets in each scope."""
        return materialize(self.sizes().groupBy(*self.scope).count())

    @cached_property
    def items(self) -> DataFrame:
        """One row per basket and ``item``, with its ``detail`` if it has one."""
        exploded = _explode_baskets(self.short, self.keys)
        return exploded if self.long is None else exploded.unionByName(self.long)

    @cached_property
    def supports(self) -> DataFrame:
        """The number of baskets (``support``) containing each ``item``, per scope."""
        keys = [*self.scope, "item"]
        return materialize(
            aggregate_high_cardinality(
                self.items.select(*keys), keys, F.count("*").alias("support")
            )
        )

    def common_items(self, min_support: Column | int) -> DataFrame:
        return self.supports.filter(col("support") >= min_support).drop("support")

    def sizes(self) -> DataFrame:
        """Return the ``size`` of each basket."""
        sizes = self.short.selectExpr(*self.keys, "bigint(size(items)) AS size")
        return (
            sizes
            if self.long is None
            else sizes.union(self.long.groupBy(*self.keys).count())
        )

    def labelled(self, labels: DataFrame) -> "Baskets":
        """Join ``labels`` on the scope and add its other columns to the keys and the scope."""
        label_cols = tuple(name for name in labels.columns if name not in self.scope)
        short = lookup_join(self.short, labels, self.scope)
        long = self.long and lookup_join(self.long, labels, self.scope)
        return Baskets(
            (*label_cols, *self.keys), short, long, (*label_cols, *self.scope)
        )

    def keeping(self, items: DataFrame) -> "Baskets":
        """Filter baskets to the given ``items`` per scope, then rebuild and materialize them."""
        filtered = lookup_join(self.items, items, [*self.scope, "item"], "left_semi")
        return replace(Baskets.pack(filtered, self.keys), scope=self.scope)


def _explode_baskets(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "details" not in arrays.columns:
        return arrays.selectExpr(*keys, "explode(items) AS item")
    exploded = arrays.selectExpr("*", "posexplode(items) AS (i, item)")
    return exploded.selectExpr(*keys, "item", "details[i] AS detail")


def group_into_blocks(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect distinct items per basket in one shuffle. Potentially long baskets get a ``block``.

    Unless the input is small, basket sizes are first estimated from a sample, and oversized baskets
    are salted by item hash into several blocks. Input that is expensive to recompute is
    materialized first. Array aggregation sorts all rows in a task, so rows are repartitioned into
    partitions of bounded size beforehand.
    """
    default_block_sql = f"if(size(items) > {SHORT_BASKET}, 0L, NULL)"
    if has_small_input(items):
        return as_arrays(repartition_if_small(items, *keys), keys).selectExpr(
            "*", f"{default_block_sql} AS block"
        )
    if requires_shuffle(items):
        items = materialize(items)
    samples_per_block = min(SAMPLED_ROWS, SHORT_BASKET)
    fraction = samples_per_block / SHORT_BASKET
    sample = items.sample(fraction, seed=0)
    counts = materialize(sample.groupBy(*keys).agg(F.count("*").alias("_sampled")))
    total_sampled, max_sampled = (
        n or 0 for n in counts.select(F.sum("_sampled"), F.max("_sampled")).first()
    )
    block_counts = counts.select(
        *keys, floor(col("_sampled") / samples_per_block).alias("blocks")
    )
    salted = lookup_join(items, block_counts.filter("blocks > 1"), keys, "left")
    salted = salted.withColumn("block", pmod(xxhash64("item"), "blocks"))
    if (num_tasks := estimate_task_count(items, total_sampled / fraction)) > 1:
        if max_sampled > total_sampled / num_tasks and "detail" not in items.columns:
            salted = _deduplicate_long_baskets(salted.select(*keys, "block", "item"))
        salted = salted.repartition(num_tasks, *keys, "block")
    return as_arrays(salted, [*keys, "block"]).withColumn(
        "block", expr(f"nvl(block, {default_block_sql})")
    )


def _deduplicate_long_baskets(items: DataFrame) -> DataFrame:
    """Deduplicate salted rows, as an item's duplicates share a block and could overload a task."""
    return items.filter("block IS NULL").union(
        items.filter("block IS NOT NULL").distinct()
    )


def as_arrays(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's distinct items into a sorted array. Groups must be small."""
    grouped = items.groupBy(*keys)
    if "detail" not in items.columns:
        return grouped.agg(sort_array(collect_set("item")).alias("items"))
    entries = grouped.agg(sorted_list(struct("item", "detail")).alias("entries"))
    dedup_sql = "filter(entries, (entry, i) -> NOT entry.item <=> get(entries, i - 1).item) AS firsts"
    return entries.selectExpr(*keys, dedup_sql).selectExpr(
        *keys, "firsts.item AS items", "firsts.detail AS details"
    )
