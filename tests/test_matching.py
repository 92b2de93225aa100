"""Tests for matching rules against baskets and comparing rule sets."""

import random

import pytest

from cartwise.operators.containment import anchor_rules, match_rules
from cartwise.operators.recommendation import chained_offers
from cartwise.operators.rule_sets import confidence_deviation
from tests.comparison import assert_rows, physical_plan
from tests.small_baskets import create_baskets, generate_random_baskets

RULES_SCHEMA = "antecedent array<long>, superset array<long>"


def test_match_rules_agrees_with_brute_force(spark, any_scale):
    rng = random.Random(1)
    transactions = generate_random_baskets(seed=1)

    def sample_itemset() -> tuple:
        return tuple(sorted(rng.sample([*range(8), 99], rng.randint(1, 4))))

    rules = {(sample_itemset(), sample_itemset()) for _ in range(60)}
    matches = match_rules(
        create_baskets(spark, transactions),
        spark.createDataFrame(list(rules), RULES_SCHEMA),
    )

    expected = [
        (basket_id, list(antecedent), list(superset), sorted(set(superset) - items))
        for basket_id, items in enumerate(transactions)
        for antecedent, superset in rules
        if items.issuperset(antecedent)
    ]
    assert_rows(matches.select("basket", "antecedent", "superset", "missing"), expected)
    assert "NestedLoop" not in physical_plan(
        matches
    ) and "Cartesian" not in physical_plan(matches)


def test_frequent_item_is_anchor_only_for_single_item_antecedents(spark):
    rules = [([1], [1, 2])] + [([1, n], [1, n, 99]) for n in range(2, 6)]
    anchored = anchor_rules(spark.createDataFrame(rules, RULES_SCHEMA))
    assert all(row.anchor == row.antecedent[-1] for row in anchored.collect())


def test_chained_offers_advance_one_hop_per_iteration_and_handle_cycles(spark):
    rules = [
        ([1], [1, 2]),
        ([2], [2, 3]),
        ([3], [1, 3]),
        ([1, 3], [1, 3, 4]),
        ([4, 9], [4, 5, 9]),
    ]
    purchases = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 9)], "user_id string, family_no long"
    )
    assert_rows(
        chained_offers(purchases, spark.createDataFrame(rules, RULES_SCHEMA)),
        [("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 1, 1), ("b", 2, 2), ("b", 4, 2)],
    )


def test_confidence_deviation_with_duplicate_rules_matches_pairwise_sum(spark):
    rng = random.Random(2)
    rule_sets = [
        [([min(rng.randrange(6), 3)], [9], rng.randrange(400) / 4) for _ in range(600)]
        for _ in range(2)
    ]
    diffs = [
        abs(a[2] - b[2]) for a in rule_sets[0] for b in rule_sets[1] if a[:2] == b[:2]
    ]
    first, second = (
        spark.createDataFrame(rows, f"{RULES_SCHEMA}, confidence double")
        for rows in rule_sets
    )

    assert confidence_deviation(first, second).first() == (
        len(diffs),
        pytest.approx(sum(diffs)),
    )
    disjoint_rule_sets = first.filter("antecedent[0] = 0"), second.filter(
        "antecedent[0] = 1"
    )
    assert confidence_deviation(*disjoint_rule_sets).isEmpty()
