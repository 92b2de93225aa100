"""Tests for approximate algorithms, validated against exact counts."""

import json
import math
import random
from itertools import combinations

import pytest

from cartwise.operators import sketches
from cartwise.operators.neighbours import similar_users
from cartwise.plans import estimates
from tests.comparison import assert_rows, group_by_key, query
from tests.small_baskets import create_baskets, supports


def test_sampled_itemsets_are_accurate_complete_and_deterministic(spark, sample_data):
    items = query(sample_data, "WITH $session_baskets SELECT item, basket FROM baskets")
    exact_itemsets = query(
        sample_data,
        "WITH RECURSIVE $session_itemsets SELECT itemset, support FROM frequent",
    )
    baskets_by_item = group_by_key(items)

    result = estimates.sampled_frequent_itemsets(spark, sample_data)

    actual = {
        tuple(json.loads(row.itemset)): row.estimated_support
        for row in result.collect()
    }
    for itemset, estimate in actual.items():
        support = len(set.intersection(*(baskets_by_item[item] for item in itemset)))
        assert estimate >= 35
        assert abs(estimate - support) <= 12 * math.sqrt(support) + 30
        subsets = combinations(itemset, len(itemset) - 1)
        assert all(actual[subset] >= estimate for subset in subsets if subset)
    required = [
        tuple(s)
        for s, support in exact_itemsets
        if support - 12 * math.sqrt(support) - 30 >= 35
    ]
    assert required and set(required) <= actual.keys()
    assert_rows(result, estimates.sampled_frequent_itemsets(spark, sample_data))


def test_audience_estimates_approximate_distinct_counts(spark, sample_data):
    exact_counts = query(
        sample_data,
        """WITH $family_events
        SELECT family_no, week_no, count(DISTINCT user_id)
        FROM (SELECT *, unnest([-1, day_no // 7]) AS week_no FROM family_events)
        WHERE user_id <> '' AND day_no IS NOT NULL GROUP BY ALL""",
    )
    rows = sorted(estimates.approx_family_audience(spark, sample_data).collect())
    for (*key, estimate), (*exact_key, user_count) in zip(
        rows, sorted(exact_counts), strict=True
    ):
        assert key == exact_key
        assert estimate == pytest.approx(user_count, rel=0.05)


def test_audience_sketches_merge_over_any_range_of_weeks(spark):
    events = spark.range(300_000).selectExpr(
        "1L AS family_no", "int(id % 3) AS week_no", "concat('u-', id DIV 2) AS user_id"
    )
    week_filter = "week_no BETWEEN 1 AND 2"
    merged = sketches.merged_audience(
        sketches.audience_sketches(events).filter(week_filter)
    )
    user_count = events.filter(week_filter).select("user_id").distinct().count()
    assert merged.first().estimated_users == pytest.approx(user_count, rel=0.04)


def check_neighbours(result, histories: dict[str, set]) -> float:
    """Validate every row and return the recall over users who have a true neighbour."""
    histories = {
        user: families for user, families in histories.items() if len(families) >= 5
    }

    def jaccard(user: str, other: str) -> float:
        return len(histories[user] & histories[other]) / len(
            histories[user] | histories[other]
        )

    rows = result.collect()
    for user, neighbour, similarity, suggestions in rows:
        assert user != neighbour
        assert similarity == jaccard(user, neighbour) >= 0.5
        assert suggestions == sorted(histories[neighbour] - histories[user])
    assert len({row.user_id for row in rows}) == len(rows)
    similar_pairs = [
        pair for pair in combinations(histories, 2) if jaccard(*pair) >= 0.5
    ]
    return len(rows) / len(set().union(*similar_pairs))


def test_approx_similar_users_has_high_recall(spark, sample_data):
    histories = group_by_key(query(sample_data, "WITH $owned FROM owned"))
    recall = check_neighbours(
        estimates.approx_similar_users(spark, sample_data), histories
    )
    assert recall >= 0.95


def test_similar_users_has_full_recall_with_many_duplicate_histories(spark):
    histories = {f"copy-{n}": set(range(6)) for n in range(300)}
    histories |= {f"near-{n}": {*range(6), 100 + n} for n in range(300)}
    histories |= {
        "hoarder": set(range(3_000)),
        "twin": set(range(500, 3_200)),
        "small": {1, 2},
    }
    rows = [
        (user, family) for user, families in histories.items() for family in families
    ]
    purchases = spark.createDataFrame(rows * 2, "user_id string, family_no long")
    assert check_neighbours(similar_users(purchases, 5, 0.5), histories) == 1


def test_similar_users_are_found_in_large_lsh_buckets(spark):
    rng = random.Random(1)
    rows = []
    num_pairs = 15_000
    for pair_id in range(num_pairs):
        families = rng.sample(range(100), 16)
        rows += [(f"{pair_id} a", families[:12]), (f"{pair_id} b", families[4:])]
    histories = spark.createDataFrame(rows, "user_id string, families array<long>")
    result = similar_users(
        histories.selectExpr("user_id", "explode(families) AS family_no"), 5, 0.5
    )
    assert result.count() >= 0.93 * 2 * num_pairs


def test_heavy_pair_candidates_are_pruned_despite_long_basket(spark):
    rng = random.Random(2)
    transactions = [rng.sample(range(3, 60), 4) for _ in range(600)] + [[1, 2]] * 24
    candidates = sketches.candidate_heavy_pairs(
        create_baskets(spark, [*transactions, range(1_001)]), 25, 4_000
    )
    assert len(supports(transactions, 2)) > 1_000
    assert (1, 2, 24) in candidates.collect() and candidates.count() < 20
