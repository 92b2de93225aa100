"""Verify that each analysis with a SQL definition returns exactly the same results as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwise.plans.definitions import sql_definitions
from cartwise.plans.registry import analyses
from tests.awkward_shop import EdgeCaseShop, write_tables
from tests.comparison import assert_matches_sql

ANALYSES = analyses()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), EdgeCaseShop(seed=1).tables()
    )


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(ANALYSES[name](spark, data_dir), DEFINITIONS[name], data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                check, spark, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_analysis_matches_sql_definition(outcomes, name, data):
    outcomes[name, data].result()


def check_all(spark, names: list[str], data_dir: str) -> None:
    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(check, spark, name, data_dir) for name in names}
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}


def test_results_match_sql_with_low_long_basket_threshold(
    spark, awkward_data, long_baskets
):
    names = [
        "update_itemsets_incrementally",
        "stream_pair_rules",
        "stream_rule_monitor",
        "stream_session_recommendations",
        "purchase_sequences",
        "candidate_itemsets",
        "bought_together",
        "rule_stability_across_folds",
        "view_to_sale_rules",
        "approx_heavy_pairs",
        "fire_rules_for_users",
        "high_revenue_itemsets",
        "approx_associated_families",
        "chained_recommendations",
    ]
    check_all(spark, names, awkward_data)


def test_results_match_sql_with_broadcast_disabled(spark, awkward_data, no_broadcast):
    names = [
        "recommend_end_to_end",
        "stream_daily_family_support",
        "recommendations_with_fallback",
        "weekly_rule_trends",
        "upsert_catalog",
        "prepare_family_baskets",
        "validate_rule_sets",
        "stream_rule_monitor",
        "refresh_baskets_after_catalog_changes",
        "ingest_log_files",
    ]
    check_all(spark, names, awkward_data)


def test_empty_tables_return_empty_results_or_zero_counts(spark, tmp_path):
    names = [
        "support_threshold_sweep",
        "recommendation_backtest",
        "recommend_end_to_end",
        "mine_family_rules",
        "fire_rules_for_users",
        "validate_on_holdout",
        "validate_rule_sets",
        "family_rank",
        "stream_pair_rules",
        "upsert_session_baskets",
        "significant_rules",
        "high_revenue_itemsets",
        "recommend_products_from_files",
    ]
    check_all(spark, names, write_tables(str(tmp_path), {}))
