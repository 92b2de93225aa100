"""Helpers for building small basket datasets and counting their itemsets by brute force."""

import random
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import combinations

from cartwise.operators.baskets import Baskets


def create_baskets(spark, baskets: Sequence[Collection[int]]) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return Baskets.of(
        spark.createDataFrame(rows, "basket int, family_no long"), "basket"
    )


def generate_random_baskets(
    seed: int, count: int = 70, items: int = 14
) -> list[set[int]]:
    """Generate mostly short baskets skewed toward popular items, plus one containing every item."""
    rng = random.Random(seed)
    weights = [1 / (1 + item) for item in range(items)]
    sizes = [rng.choice([1, 2, 3, 3, 4, 4, 9]) for _ in range(count)]
    baskets = [set(rng.choices(range(items), weights, k=size)) for size in sizes]
    return [*baskets, set(range(items + 8))]


def supports(baskets: Sequence[Collection[int]], k: int) -> Counter:
    return Counter(
        itemset for items in baskets for itemset in combinations(sorted(set(items)), k)
    )


def reference_frequent_itemsets(
    baskets: Sequence[Collection[int]], thresholds: Sequence[int]
) -> dict:
    """Return support by itemset, where the itemset and all subsets meet their size's threshold."""
    frequent_itemsets = {}
    for k, threshold in enumerate(thresholds, start=1):
        for itemset, support in supports(baskets, k).items():
            subsets = filter(None, combinations(itemset, k - 1))
            if support >= threshold and all(
                subset in frequent_itemsets for subset in subsets
            ):
                frequent_itemsets[itemset] = support
    return frequent_itemsets


def collect_by_itemset(itemsets) -> dict:
    rows = itemsets.collect()
    support_by_itemset = {tuple(row.itemset): row.support for row in rows}
    assert len(support_by_itemset) == len(rows)
    return support_by_itemset
