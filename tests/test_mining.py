"""Tests for itemset, pair and rule mining against worked examples and brute-force counts."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.ml.fpm import FPGrowth

from cartwise.operators.baskets import Baskets
from cartwise.operators.itemset_reports import top_itemsets
from cartwise.operators.mining import MinSupport, frequent_itemsets
from cartwise.operators.pairs import frequent_pairs, new_pairs_within
from cartwise.operators.partners import prefix_pairs, similar_pairs, top_partners
from cartwise.operators.rules import association_rules, filter_by_confidence
from tests.comparison import assert_rows
from tests.small_baskets import (
    create_baskets,
    collect_by_itemset,
    reference_frequent_itemsets,
    generate_random_baskets,
    supports,
)


def test_min_support_is_max_of_absolute_and_relative_thresholds():
    assert [MinSupport(7, 5_000).among(n) for n in (0, 35_000, 35_001)] == [7, 7, 8]
    assert MinSupport(7).among(10**15) == 7
    assert MinSupport(0).among(10) == 1
    with pytest.raises(ValueError):
        MinSupport(7, 0)


def test_decreasing_min_support_matches_brute_force(spark, any_scale):
    transactions = generate_random_baskets(seed=3)
    result = frequent_itemsets(create_baskets(spark, transactions), MinSupport(5))
    expected = reference_frequent_itemsets(transactions, [5, 4, 4, 3])
    assert max(map(len, expected)) == 4
    assert collect_by_itemset(result) == expected


def test_pruning_long_baskets_preserves_support_counts(spark, long_baskets):
    short_baskets = [
        items for items in generate_random_baskets(seed=3, count=120) if len(items) <= 4
    ]
    singletons = [{item} for item in range(100, 250)]
    transactions = [
        *short_baskets,
        *singletons,
        set(range(20)),
        set(range(1, 9)),
        {0, 1, *range(300, 310)},
    ]
    result = frequent_itemsets(create_baskets(spark, transactions), MinSupport(5))
    expected = reference_frequent_itemsets(transactions, [5, 4, 4, 3])
    assert max(map(len, expected)) == 4
    assert collect_by_itemset(result) == expected


def test_large_inputs_are_split_by_row_count_but_classified_by_distinct_items(
    spark, long_baskets, no_broadcast
):
    baskets = create_baskets(spark, [[1, 2], [1, 2, 3] * 9, [*range(7)] * 3])
    assert_rows(baskets.short, [(0, [1, 2]), (1, [1, 2, 3])])
    assert_rows(baskets.long, [(2, item) for item in range(7)])


def test_many_scopes_are_mined_with_per_scope_min_support(spark):
    small_stores = spark.range(3_000).selectExpr(
        "id AS store", "0L AS basket", "7L AS family_no"
    )
    large_store = spark.range(8).selectExpr(
        "-1L AS store", "id AS basket", "least(id, 4) AS family_no"
    )
    baskets = Baskets.of(small_stores.union(large_store), "basket", scope="store")
    result = frequent_itemsets(baskets, MinSupport(1, one_in=2), max_k=2)
    assert_rows(
        result, [(-1, 1, [4], 4), *((store, 1, [7], 1) for store in range(3_000))]
    )


def test_only_pairs_with_new_item_are_generated(spark):
    short_baskets = spark.createDataFrame(
        [([1, 2, 3, 4], [0, 7, 0, 7])], ["items", "details"]
    )
    assert_rows(
        new_pairs_within(short_baskets, 7), [(1, 2), (2, 3), (2, 4), (1, 4), (3, 4)]
    )


def test_prefix_filtering_skips_largest_baskets(spark):
    transactions = [range(200), range(200), *[[n, n + 1] for n in range(0, 200, 2)] * 4]
    assert (
        prefix_pairs(create_baskets(spark, transactions), 2, Fraction(2, 5)).count()
        == 100
    )


def test_constant_min_support_without_size_limit_matches_fp_growth(spark):
    transactions = generate_random_baskets(seed=4)
    df = spark.createDataFrame(
        [(sorted(items),) for items in transactions], "items array<long>"
    )
    model = FPGrowth(minSupport=2.5 / len(transactions)).fit(df)

    result = frequent_itemsets(
        create_baskets(spark, transactions), MinSupport(3), None, falling=False
    )

    expected = {
        tuple(sorted(items)): count for items, count in model.freqItemsets.collect()
    }
    assert collect_by_itemset(result) == expected


def test_itemset_is_pruned_when_subset_fails_higher_threshold(spark):
    transactions = [
        {1, 2, 3, 4},
        {1, 2, 3, 4},
        {1, 2},
        {1, 3},
        {1, 4},
        {2, 3},
        {2, 4},
        {3, 4},
    ]
    result = frequent_itemsets(create_baskets(spark, transactions), MinSupport(4))
    assert Counter((row.k, row.support) for row in result.collect()) == {
        (1, 5): 4,
        (2, 3): 6,
    }


def test_duplicate_items_count_once_and_min_support_stays_positive(spark):
    result = frequent_itemsets(create_baskets(spark, [[5, 5, 7]]), MinSupport(1))
    assert collect_by_itemset(result) == {(5,): 1, (7,): 1, (5, 7): 1}


def test_singleton_itemsets_produce_no_rules(spark):
    itemsets = frequent_itemsets(
        create_baskets(spark, [[1, 2]]), MinSupport(1), max_k=1
    )
    assert itemsets.count() == 2
    assert association_rules(itemsets).isEmpty()


def test_confidence_percentage_is_compared_exactly(spark):
    baskets = create_baskets(spark, [[1, 2]] * 29 + [[1]] * 71)
    rules = association_rules(frequent_itemsets(baskets, MinSupport(1), max_k=2))
    columns = ["antecedent", "consequent", "confidence"]
    # In double precision, 29 / 100 evaluates to slightly less than 29 percent.
    assert_rows(
        filter_by_confidence(rules, 29).select(*columns),
        [([1], 2, 29.0), ([2], 1, 100.0)],
    )
    assert_rows(filter_by_confidence(rules, 29.01).select(*columns), [([2], 1, 100.0)])


@pytest.mark.parametrize("min_support", [1, 6])
def test_pair_support_is_exact_for_long_baskets(spark, long_baskets, min_support):
    transactions = generate_random_baskets(seed=5)
    pairs = frequent_pairs(create_baskets(spark, transactions), min_support)

    expected = [
        (*pair, n) for pair, n in supports(transactions, 2).items() if n >= min_support
    ]
    assert_rows(pairs.supports, expected)
    occurrence_counts = pairs.occurrences.groupBy("left", "right").count()
    assert_rows(occurrence_counts.filter(f"count >= {min_support}"), expected)


def test_very_long_basket_is_counted_without_enumerating_its_pairs(spark):
    baskets = create_baskets(spark, [range(60_000), [1, 2, 3], [1, 2, 3], [7, 59_999]])

    assert frequent_pairs(baskets, 2).occurrences.count() == 11
    assert (
        collect_by_itemset(frequent_itemsets(baskets, MinSupport(3), 3, falling=False))[
            1, 2, 3
        ]
        == 3
    )
    partners = top_partners(baskets, 2).filter("item IN (0, 59999)")
    assert_rows(
        partners.select("item", "slot", "partner", "shared_baskets"),
        [(0, 1, 1, 1), (0, 2, 2, 1), (59_999, 1, 7, 2), (59_999, 2, 0, 1)],
    )


def test_similar_pairs_match_brute_force(spark, long_baskets):
    transactions = [
        *generate_random_baskets(seed=7),
        {*range(5), 15, 16, 17},
        {*range(3, 9), 16, 17},
        {15},
    ]
    item_counts = supports(transactions, 1)
    pair_counts = supports(transactions, 2)
    scored_pairs = [
        (a, b, n, n / (item_counts[(a,)] + item_counts[(b,)] - n))
        for (a, b), n in pair_counts.items()
    ]
    expected = [row for row in scored_pairs if row[2] >= 2 and row[3] >= 0.3]

    assert (16, 17, 3, 1.0) in expected
    assert_rows(similar_pairs(create_baskets(spark, transactions), 2, 0.3), expected)


def test_top_partners_match_brute_force(spark, long_baskets):
    transactions = [
        *generate_random_baskets(seed=6, items=30),
        set(range(20, 50)),
        set(range(35, 60)),
    ]
    pair_counts = supports(transactions, 2)
    expected = []
    for item in set().union(*transactions):
        candidates = [
            (-n, a + b - item) for (a, b), n in pair_counts.items() if item in (a, b)
        ]
        top_ranked = enumerate(sorted(candidates)[:3], start=1)
        expected += [(item, rank, partner, -n) for rank, (n, partner) in top_ranked]

    result = top_partners(create_baskets(spark, transactions), 3)

    assert_rows(result.select("item", "slot", "partner", "shared_baskets"), expected)


def test_top_itemsets_include_all_ties_at_limit(spark):
    transactions = [[1, 2]] * 40 + [[3, 4], [5, 6], [7, 8, 9]] * 2 + [[1, 5, 9]]
    result = top_itemsets(create_baskets(spark, transactions), limit=2)
    tied = [(pair, 2) for pair in ([3, 4], [5, 6], [7, 8], [7, 9], [8, 9])]
    expected = [([1, 2], 1), *tied, ([7, 8, 9], 1), ([1, 5, 9], 2)]
    assert_rows(result.select("itemset", "support_rank"), expected)
