"""Analyses checked against hand-computed results on small synthetic datasets."""

import math
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from cartwise.functions.significance import log10_hypergeometric_tail
from cartwise.plans.registry import analyses
from cartwise.session import run_concurrently
from tests.awkward_shop import START, write_tables
from tests.comparison import assert_rows

CATALOG = [(f"p-{n}", f"f-{n}", "boots" if n % 2 else "bags") for n in range(1, 10)]


def make_session_rows(
    count: int,
    families: list[int],
    event_type: str = "SALE",
    day: int = 0,
    name: str = "",
):
    """Build log rows for ``count`` single-session users. The same ``name`` gives the same users."""
    name, products = name or f"{families} {day}", ",".join(f"p-{n}" for n in families)
    return [
        (f"d-{day}", f"{name} {n}", f"{name} {n} {day}", products, event_type, START)
        for n in range(count)
    ]


def make_rule_row(
    antecedent: list[int],
    consequent: int,
    confidence: float,
    rule_set: str = "baseline",
) -> tuple:
    superset = sorted([*antecedent, consequent])
    return rule_set, len(superset), str(antecedent), str(superset), str(confidence)


@pytest.fixture
def check(spark, tmp_path):
    """Run each named analysis on the given tables and compare its output with the expected rows."""

    def check_analyses(tables: dict[str, list[tuple]], **expected: list[tuple]) -> None:
        data_dir = write_tables(str(tmp_path), {"product_catalog": CATALOG, **tables})
        results = run_concurrently(
            spark, *(partial(analyses()[name], spark, data_dir) for name in expected)
        )
        for result, rows in zip(results, expected.values()):
            assert_rows(result, rows)

    return check_analyses


def test_quality_reports(check):
    log = [
        ("d-0", "u-1", "a", "p-1,p-7,p-7", "VIEW", START),
        ("d-1", "u-2", "a", "p-7,p-3", "SALE", START),
        ("d-1", "u-2", "b", "p-2", "VIEW", START),
    ]
    catalog = [
        ("p-1", "f-1", None),
        ("p-1", "f-2", None),
        ("p-2", "f-2", None),
        ("p-3", " ", None),
    ]
    profile = [(1, 1, 0.0, 0.0, 0.0), (2, 1, 1.0, 0.0, 0.0)]
    check(
        {"shop_log": log, "product_catalog": catalog},
        unmatched_products=[
            ("p-7", "unlisted", 2, 1, 1),
            ("p-3", "no_family", 1, 1, 1),
        ],
        catalog_conflicts=[("p-1", ["f-1", "f-2"], 1)],
        session_conflicts=[("a", 2, 2, 2, True)],
        basket_size_profile=[
            (grain, *row) for grain in ("session", "user") for row in profile
        ],
    )


def test_log_items_are_exploded_and_deduplicated(check):
    row = ("d-0", "u-1", "a", "p-2,p-1,p-2,,p-77", "SALE")
    check(
        {"shop_log": [(*row, START), (*row, START + timedelta(days=1))]},
        distinct_log_items=[(*row[:3], "SALE", f"p-{n}") for n in (1, 2, 77)],
        transaction_families=[(*row, ["f-1", "f-2"])],
        user_product_baskets=[("u-1", [1, 2, 77], 3)],
    )


def test_triples_and_their_rules(check):
    # Each pair of 4, 5 and 6 is in six baskets, but only one basket contains all three.
    log = (
        make_session_rows(7, [1, 2, 3])
        + make_session_rows(7, [1])
        + make_session_rows(1, [4, 5, 6])
    )
    log += (
        make_session_rows(5, [4, 5])
        + make_session_rows(5, [4, 6])
        + make_session_rows(5, [5, 6])
    )
    counts = {
        (1, 1): (6, 6, 0),
        (1, 2): (3, 6, 12),
        (1, 3): (1, 1, 3),
        (2, 1): (1, 1, 0),
    }
    check(
        {"shop_log": log},
        candidate_itemsets=[(3, "[1, 2, 3]", 7, 0), (3, "[4, 5, 6]", 1, 5)],
        multi_consequent_rules=[
            ("[1]", "[2, 3]", 7, 50.0),
            ("[2]", "[1, 3]", 7, 100.0),
            ("[3]", "[1, 2]", 7, 100.0),
        ],
        support_threshold_sweep=[
            (factor, k, 7 * factor, *counts.get((factor, k), (0, 0, 0)))
            for factor in (1, 2, 4, 8)
            for k in range(1, 5)
        ],
    )


def test_rule_evaluation_on_unseen_data(check):
    # Day 4 is the holdout set, where half the baskets with family 1 lack family 2.
    tables = {
        "shop_log": make_session_rows(8, [1, 2])
        + make_session_rows(8, [1, 2], day=4)
        + make_session_rows(8, [1], day=4),
        "stored_rules": [make_rule_row([1], 2, 90), make_rule_row([5], 6, 10)],
        "stored_histories": [("a", "f-1"), ("b", "f-1 f-2")],
    }
    check(
        tables,
        validate_on_holdout=[(2, 2, 2, 50.0)],
        recount_stored_rules=[
            ("[1]", "[1, 2]", 24, 16, 90.0, 200 / 3),
            ("[5]", "[5, 6]", 0, 0, 10.0, None),
        ],
        recommendation_reach=[("[1]", "[1, 2]", 2, 1), ("[5]", "[5, 6]", 0, 0)],
    )


def test_pair_rule_metrics(check):
    # Of 40 baskets, 10 contain family 1, 16 contain family 2, and 8 contain both.
    log = (
        make_session_rows(8, [1, 2])
        + make_session_rows(2, [1])
        + make_session_rows(8, [2])
        + make_session_rows(22, [3])
    )
    p_value = sum(
        math.comb(10, n) * math.comb(30, 16 - n) for n in (8, 9, 10)
    ) / math.comb(40, 16)
    check(
        {"shop_log": log},
        rule_interest_measures=[
            ("[1]", "[1, 2]", 2, 8, 80.0, 2.0, 0.1, 3.0),
            ("[2]", "[1, 2]", 1, 8, 50.0, 2.0, 0.1, 1.5),
        ],
        confident_rules=[(2, "[1]", "[1, 2]", 2, 8, 80.0)],
        non_redundant_rules=[("[1]", 2, 80.0, 40.0), ("[2]", 1, 50.0, 25.0)],
        significant_rules=[
            (f"[{n}]", 3 - n, 8, 2.0, math.log10(p_value)) for n in (1, 2)
        ],
        closed_and_maximal_itemsets=[
            (1, "[1]", 10, False),
            (1, "[2]", 16, False),
            (1, "[3]", 22, True),
            (2, "[1, 2]", 8, True),
        ],
        category_rules=[(["bags"], "boots", 8, 50.0), (["boots"], "bags", 8, 25.0)],
    )


def test_significant_rules_apply_multiple_testing_correction(check):
    # Both rules have a p-value of 0.018, but the threshold at rank 2 of 12 tests is 0.008.
    log = (
        make_session_rows(7, [1, 2])
        + make_session_rows(3, [1])
        + make_session_rows(8, [2])
        + make_session_rows(11, [3])
        + make_session_rows(11, [4])
    )
    check({"shop_log": log}, significant_rules=[])


def test_hypergeometric_tail_is_accurate_for_tiny_probabilities(spark):
    cases = [(3_000, 3_000, 3_000, 100_000), (260, 500, 500, 1_000), (7, 7, 900, 1_000)]
    df = spark.createDataFrame(cases, "both long, first long, second long, total long")
    for count_ab, count_a, count_b, total, actual in df.select(
        "*", log10_hypergeometric_tail(*map(col, df.columns))
    ).collect():
        overlaps = range(count_ab, min(count_a, count_b) + 1)
        ways = sum(
            math.comb(count_a, n) * math.comb(total - count_a, count_b - n)
            for n in overlaps
        )
        assert actual == pytest.approx(
            math.log10(ways) - math.log10(math.comb(total, count_b))
        )


def test_view_to_sale_analyses(check):
    log = (
        make_session_rows(8, [1, 2], "VIEW", name="a")
        + make_session_rows(7, [2], name="a")
        + make_session_rows(2, [1], "VIEW")
    )
    check(
        {"shop_log": log},
        family_conversion=[(1, 10, 0, 0, 0.0), (2, 8, 7, 7, 0.875)],
        view_to_sale_rules=[(1, 2, 7, 10, 70.0)],
        substitute_families=[(1, 2, 8, 7, 0)],
        rules_by_event_type=[
            ("VIEW", 2, "[1]", "[1, 2]", 80.0),
            ("VIEW", 2, "[2]", "[1, 2]", 100.0),
        ],
    )


def test_purchase_sequences_require_strictly_increasing_days(check):
    families_by_day = {0: [2, 3], 4: [1], 9: [2]}
    log = [
        row
        for day, families in families_by_day.items()
        for row in make_session_rows(7, families, day=day, name="a")
    ]
    sequences = [[2, 1], [3, 1], [2, 2], [3, 2], [1, 2], [2, 1, 2], [3, 1, 2]]
    check(
        {"shop_log": log},
        purchase_sequences=[(len(seq), str(seq), 7) for seq in sequences],
    )


def test_weekly_trends_and_fold_stability(check):
    # Days 0 and 8 fall in weeks 0 and 1 and in folds 0 and 3. Day 14 has no pair.
    log = (
        make_session_rows(8, [1, 2])
        + make_session_rows(7, [1, 2], day=8)
        + make_session_rows(7, [1], day=8)
    )
    log += make_session_rows(1, [3], day=14)
    check(
        {"shop_log": log},
        weekly_rule_trends=[
            (0, 1, 2, 100.0, None),
            (0, 2, 1, 100.0, None),
            (1, 1, 2, 50.0, 100.0),
            (1, 2, 1, 100.0, 100.0),
            (2, 1, 2, None, 50.0),
            (2, 2, 1, None, 100.0),
        ],
        rule_stability_across_folds=[(1, 2, 5, 2, 50.0), (2, 1, 5, 2, 0.0)],
    )


def test_backtest(check):
    # Four owners of family 1 are offered family 2. Three later buy family 3; one also buys 2.
    log = make_session_rows(7, [1, 2]) + make_session_rows(4, [1], name="a")
    log += make_session_rows(3, [3], day=56, name="a") + make_session_rows(
        1, [2], day=60, name="a"
    )
    check({"shop_log": log}, recommendation_backtest=[(3, 3, 4, 1, 1 / 3, 0.25)])


def test_offers_from_stored_rules(check):
    rules = [
        make_rule_row([1], 2, 90),
        make_rule_row([2], 77, 85),
        make_rule_row([1, 3], 4, 20),
        make_rule_row([1], 2, 70, "candidate"),
    ]
    tables = {
        "stored_rules": rules,
        "stored_histories": [("a 0", "f-1 f-3"), ("b", "f-2 f-3"), ("c", None)],
        "shop_log": make_session_rows(1, [2], name="a") + make_session_rows(2, [20]),
        "product_catalog": [*CATALOG, ("p-20", "f-2", None), ("p-10", "f-4", None)],
    }
    offers_by_user = {"a 0": ([2, 4], []), "b": ([77], [1]), "c": ([], [3, 1, 2])}
    check(
        tables,
        recommend_unowned_families=[("a 0", [2, 4]), ("b", [77])],
        top_recommendations=[
            ("a 0", 1, 2, 90.0, 1, "[1]"),
            ("a 0", 2, 4, 20.0, 1, "[1, 3]"),
            ("b", 1, 77, 85.0, 1, "[2]"),
        ],
        recommendations_with_fallback=[
            (user, slot, family, "rule" if family in rule_based else "popular")
            for user, (rule_based, popular) in offers_by_user.items()
            for slot, family in enumerate(rule_based + popular, start=1)
        ],
        chained_recommendations=[("a 0", 2, 1), ("a 0", 77, 2), ("b", 77, 1)],
        resolve_offers_to_products=[
            ("a 0", 2, "p-20", 2),
            ("a 0", 4, "p-10", 0),
            ("b", 77, None, None),
        ],
        rule_uptake=[
            ("[1]", "[1, 2]", 1, 1, 100.0),
            ("[2]", "[2, 77]", 1, 0, 0.0),
            ("[1, 3]", "[1, 3, 4]", 1, 0, 0.0),
        ],
        recommendation_changes=[("a 0", 4, "removed"), ("b", 77, "removed")],
        rule_set_diff=[
            ("[1]", "[1, 2]", 90.0, 70.0, -20.0, "changed"),
            ("[2]", "[2, 77]", 85.0, None, None, "dropped"),
            ("[1, 3]", "[1, 3, 4]", 20.0, None, None, "dropped"),
        ],
    )


def test_itemset_can_meet_revenue_threshold_when_its_items_do_not(check):
    # The revenue threshold is 1,000.7 cents. Brand 3 far exceeds it but is in too few orders.
    line_items = [(order, part, 1.0) for order in range(7) for part in (1, 2)] + [
        (9, 3, 20_000.0)
    ]
    tables = {"lineitem": line_items, "part": [(n, f"Brand#{n}") for n in (1, 2, 3)]}
    check(
        tables,
        high_revenue_itemsets=[(2, "[1, 2]", 7, 1_400)],
        order_brand_rules=[(2, "[1]", "[1, 2]", 100.0), (2, "[2]", "[1, 2]", 100.0)],
    )


def test_sessionization_splits_on_gaps_over_30_minutes(check):
    times = [START + timedelta(minutes=minutes) for minutes in (-10, 20, 50)]
    later = times[-1] + timedelta(minutes=30, microseconds=1)
    clicks = [("view", '{"k": 9}'), ("error", "{"), ("purchase", '{"k": 4}')]
    events = [(1, time, *click) for time, click in zip(times, clicks)] + [
        (1, later, "view", None)
    ]
    expected = [(1, 0, times[0], times[-1], [4, 9], [4]), (1, 1, later, later, [], [])]
    check({"events": events}, sessionize_click_events=expected)
