"""Large inputs are split into tasks of bounded size and avoid unnecessary shuffles."""

import re
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import count, lit, raise_error, spark_partition_id

from cartwise.jobs.offer_table import OfferTable
from cartwise.learning import propensity, segments
from cartwise.learning.recommender import Recommender
from cartwise.operators import (
    baskets,
    browsing,
    evaluation,
    groups,
    joins,
    neighbours,
    partners,
    quality,
)
from cartwise.operators.baskets import Baskets
from cartwise.operators.catalog import family_numbers
from cartwise.operators.containment import anchor_rules, match_new_items, match_rules
from cartwise.operators.merging import read_state_for_keys
from cartwise.plans import estimates, validation
from cartwise.sources.batches import BatchTable
from cartwise.sources.scratch import materialize
from cartwise.streaming.pair_rules import PairRules
from tests.comparison import assert_rows, physical_plan
from tests.small_baskets import generate_random_baskets


@pytest.fixture
def small_tasks(no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)


def get_max_shuffle_partitions(df) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", physical_plan(df)))
    )


def test_join_partition_count_scales_with_output_rows(spark, small_tasks):
    df = spark.range(100).selectExpr("id % 4 AS key", "id")
    lookup_df = df.toDF("key", "found")
    joined = joins.lookup_join(df, lookup_df, ["key"])
    assert get_max_shuffle_partitions(joined) == 25
    assert_rows(joined, df.join(lookup_df, "key"))


def test_hot_key_is_aggregated_across_partitions(spark, small_tasks):
    df = spark.range(2_000).selectExpr(
        "if(id < 1990, 0, NULL) AS key", "id DIV 2 AS part"
    )
    counts = groups.aggregate_high_cardinality(df, ["key"], count("*"), within=["part"])
    assert_rows(counts, df.groupBy("key", "part").count())
    assert (
        max(n for _, n in counts.groupBy(spark_partition_id()).count().collect()) < 300
    )


def test_recommendations_do_not_depend_on_task_size(spark, tmp_path, request):
    rows = [
        (str(n), item)
        for n, items in enumerate(generate_random_baskets(1))
        for item in items
    ]
    histories = Baskets.of(
        spark.createDataFrame(rows, ["user_id", "family_no"]), "user_id"
    )
    model = Recommender.learn(histories, str(tmp_path))
    expected = model.recommend(histories, 30).drop("slot").collect()
    request.getfixturevalue("small_tasks")
    result = model.recommend(histories, 30)
    assert get_max_shuffle_partitions(result) > 30
    assert_rows(result.drop("slot"), expected)


def capture_plans(module, monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of each DataFrame ``module`` materializes."""
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_signatures_avoid_shuffle_and_identical_users_match_in_any_range(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "RANGE_USERS", 10)
    plans = capture_plans(neighbours, monkeypatch)
    user_families = spark.range(600).selectExpr(
        "string(id DIV 6) AS user_id", "id DIV 12 * 6 + id % 6 AS family_no"
    )
    result = neighbours.similar_users(user_families, 5, 0.5)
    assert_rows(result, [(str(n), str(n ^ 1), 1.0, []) for n in range(100)])
    (signature_plan,) = (
        plan for plan in plans if "1023" in plan and "AS hashes" in plan
    )
    assert "Exchange" not in signature_plan


def test_large_batch_does_not_build_index(spark, tmp_path, no_broadcast):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(100))
    assert_rows(
        read_state_for_keys(table, spark.range(50, 150), ["id"], before=1),
        spark.range(50, 100),
    )
    assert not list(tmp_path.rglob("_index-*"))


def test_offers_are_compared_across_partitions(spark, tmp_path, small_tasks):
    offers = spark.range(2_000).selectExpr(
        "string(id % 500) AS user_id", "id AS family_no"
    )
    changes = OfferTable(spark, str(tmp_path)).publish(0, offers)
    assert_rows(changes, offers.withColumn("status", lit("added")))
    assert len(changes.inputFiles()) >= 20


def test_basket_aggregation_shuffles_all_items_only_once(
    spark, no_broadcast, monkeypatch
):
    sizes = {0: 3, 1: 1_000, 2: 1_001, 3: 9_000}
    sizes_df = spark.createDataFrame(list(sizes.items()), ["basket", "size"]).distinct()
    items = sizes_df.selectExpr(
        "basket", "explode(concat(sequence(1, size), array(1))) AS item"
    )
    plans = capture_plans(baskets, monkeypatch)
    blocks = baskets.group_into_blocks(items, ["basket"])
    assert not any(
        re.search(r"hashpartitioning\(basket#\w+, item", plan) for plan in plans
    )
    packed = Baskets.of_blocks(materialize(blocks), ["basket"])
    assert dict(packed.sizes().collect()) == sizes
    assert_rows(packed.short.select("basket"), [(0,), (1,)])


@pytest.mark.parametrize("length", [2, 6])
def test_rule_details_use_lambda_only_for_long_rules(spark, length):
    df = spark.range(8).selectExpr("0 AS basket", "id AS family_no", "id * 10 AS since")
    rule = (list(range(length)), [*range(length + 1), 99])
    rules = spark.createDataFrame([rule], ["antecedent", "superset"])
    matches = match_rules(Baskets.of(df, "basket", detail="since"), rules)
    expected = [([99], 10 * length - 10, 10 * length)]
    assert_rows(matches.select("missing", "antecedent_detail", "rule_detail"), expected)
    assert ("lambdafunction" in physical_plan(matches)) == (length == 6)


@pytest.fixture
def events(spark):
    """500 sessions that each view and buy two families. All rows but the first share one user."""
    return spark.range(2_000).selectExpr(
        "string(id DIV 4) AS session_id",
        "if(id = 0, 'u-1', 'u-0') AS user_id",
        "if(id % 2 = 0, 'd-1', '') AS day_id",
        "id DIV 2 AS family_no",
        "if(id % 2 = 0, 'VIEW', 'SALE') AS event_type",
    )


def test_interactions_are_aggregated_across_partitions(events, small_tasks):
    interactions = browsing.interactions(events)
    assert get_max_shuffle_partitions(interactions) >= 20
    assert_rows(interactions, [(str(n // 2), n, True, True) for n in range(1_000)])


def test_segment_mining_prunes_unused_columns(spark, events, no_broadcast):
    users = spark.createDataFrame([("u-0", 1)], ["user_id", "segment"])
    wide_df = events.withColumn(
        "unused", raise_error("must not be read").cast("string")
    )
    assert segments.mine_rules_per_segment(wide_df, users).isEmpty()


def test_bloom_filter_is_smaller_than_key_set(spark):
    filtered = joins.bloom_filter_rows(
        spark.range(400_000), spark.range(200_000), ["id"]
    )
    assert spark.read.parquet(*filtered.inputFiles()).count() <= 1 << 16
    assert filtered.filter("id < 200000").count() == 200_000
    assert filtered.count() < 202_000


def test_session_conflicts_are_detected_across_partitions(events, small_tasks):
    conflicts = quality.session_conflicts(events)
    assert get_max_shuffle_partitions(conflicts) >= 60
    assert_rows(conflicts, [(str(n), 1 if n else 2, 1, 2, True) for n in range(500)])


def test_propensity_examples_are_aggregated_across_partitions(
    spark, events, tmp_path, small_tasks, monkeypatch
):
    log = events.drop("family_no").withColumn("products", lit("p-1,p-1"))
    catalog = spark.createDataFrame([("p-1", "f-1")], ["product_id", "family_id"])
    plans = capture_plans(propensity, monkeypatch)
    predictions = propensity.predict_purchase_propensity(log, catalog, 0, str(tmp_path))
    assert "REPARTITION_BY_NUM" in plans[0]
    assert_rows(predictions, [(str(n), 1, False, 0.5) for n in range(500)])


def test_pairs_with_infrequent_families_are_pruned_before_aggregation(spark, tmp_path):
    catalog = spark.createDataFrame([("p-1", "f-1")], ["product_id", "family_id"])
    job = PairRules(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", catalog)
    for table, rows in (
        (job.family_supports, [(None, 20), (1, 20), (2, 10), (3, 6)]),
        (job.pair_supports, [(1, 2, 10), (1, 3, 6)]),
    ):
        table.write(0, spark.createDataFrame(rows, table.schema))
    fold, row_counts = job.pair_supports.fold, []
    job.pair_supports = replace(
        table, fold=lambda df: row_counts.append(df.count()) or fold(df)
    )
    assert_rows(job.result(), [(1, 2, 10, 50.0), (2, 1, 10, 100.0)])
    assert row_counts == [1]


def test_item_lookup_does_not_shuffle_rule_arrays(spark, no_broadcast):
    rules = [([1, 2], [1, 2, 3, 4]), ([2, 5], [2, 5, 6])]
    anchored_rules = anchor_rules(
        spark.createDataFrame(rules, ["antecedent", "superset"])
    )
    items = spark.range(4).selectExpr("'u-1' AS user_id", "id AS item")
    matches = match_new_items(
        items.filter("item = 2"), items, ["user_id"], anchored_rules
    )
    assert_rows(
        matches.select("user_id", "antecedent", "missing"), [("u-1", [1, 2], [4])]
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", physical_plan(matches))
    assert exchanges and not any(
        "user_id" in node and "antecedent" in node for node in exchanges
    )


def test_basket_sizes_are_computed_across_partitions(events, small_tasks):
    profile = quality.basket_size_profile(events)
    assert get_max_shuffle_partitions(profile) >= 40
    expected = [("session", 2, 500), ("user", 1, 1), ("user", 1_000, 1)]
    assert_rows(profile.select("grain", "basket_size", "baskets"), expected)


@pytest.fixture
def gathered(monkeypatch) -> list[int]:
    """Record the largest partition size of each basket aggregation, targeting 100 rows per task."""
    max_sizes, as_arrays = [], baskets.as_arrays

    def as_arrays_spy(items, keys):
        max_sizes.append(
            max(n for _, n in items.groupBy(spark_partition_id()).count().collect())
        )
        return as_arrays(items, keys)

    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    monkeypatch.setattr(baskets, "has_small_input", lambda df: False)
    monkeypatch.setattr(baskets, "as_arrays", as_arrays_spy)
    return max_sizes


@pytest.fixture
def shop(spark, tmp_path) -> str:
    """500 synthetic sessions over ten days, each with families 1 and 2 and one unique family."""
    log = spark.range(10, 510, numPartitions=1).selectExpr(
        "concat('d-', id % 10) AS day_id",
        "string(id) AS session_id",
        "concat('p-1,p-2,p-', id) AS products",
    )
    catalog = spark.range(510).selectExpr(
        "'p-' || id AS product_id", "'f-' || id AS family_id"
    )
    log.write.parquet(f"{tmp_path}/shop_log.parquet")
    catalog.write.parquet(f"{tmp_path}/product_catalog.parquet")
    return str(tmp_path)


def test_duplicate_items_are_not_aggregated_in_one_partition(spark, gathered):
    items = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id < 5990, 0, nullif(id % 2, 0)) AS basket", "greatest(id, 5989) AS item"
    )
    packed = Baskets.pack(items, ["basket"])
    evens = list(range(5_990, 6_000, 2))
    odds = list(range(5_991, 6_000, 2))
    assert dict(packed.short.collect()) == {0: [5_989], 1: odds, None: evens}
    assert packed.long is None
    assert max(gathered) < 300


def test_validation_folds_are_aggregated_in_bounded_partitions(spark, shop, gathered):
    stability = validation.rule_stability_across_folds(spark, shop)
    assert_rows(stability, [(1, 2, 5, 5, 0.0), (2, 1, 5, 5, 0.0)])
    assert max(gathered) < 300


@pytest.mark.parametrize("huge", ["0", "NULL"])
def test_partitions_stay_bounded_with_one_skewed_group(spark, small_tasks, huge):
    df = spark.range(4_000).selectExpr(f"if(id < 2000, {huge}, id) AS key")
    counts = groups.aggregate_high_cardinality(df, ["key"], count("*"))
    assert_rows(counts, df.groupBy("key").count())
    assert_rows(groups.aggregate_high_cardinality(df, ["key"]), df.distinct())
    assert (
        max(n for _, n in counts.groupBy(spark_partition_id()).count().collect()) < 300
    )


def test_supports_of_both_splits_use_bounded_partitions(
    spark, shop, gathered, monkeypatch
):
    monkeypatch.setattr(groups, "has_small_input", lambda df: False)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    plans = capture_plans(baskets, monkeypatch)
    assert_rows(validation.validate_on_holdout(spark, shop), [(2, 2, 2, 0.0)])
    assert max(gathered) < 300
    (support_plan,) = (plan for plan in plans if "AS support" in plan)
    assert re.search(r"item#\w+, \d+\), REPARTITION_BY_NUM", support_plan)


def test_heavy_pairs_read_catalog_in_bounded_partitions(
    spark, shop, gathered, monkeypatch
):
    monkeypatch.setattr(groups, "has_small_input", lambda df: False)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    expected = [
        (1, 2, 500),
        *((family, n, 1) for family in (1, 2) for n in range(10, 510)),
    ]
    assert_rows(estimates.approx_heavy_pairs(spark, shop), expected)
    assert max(gathered) < 300

    catalog = spark.read.parquet(f"{shop}/product_catalog.parquet")
    lookup_df = family_numbers(catalog.union(catalog))
    assert_rows(lookup_df, [(f"p-{n}", n) for n in range(510)])
    assert (
        max(n for _, n in lookup_df.groupBy(spark_partition_id()).count().collect())
        < 300
    )


def test_candidate_pairs_are_counted_across_partitions(spark, small_tasks, monkeypatch):
    df = spark.range(4_000).selectExpr("id DIV 2 AS basket", "id AS family_no")
    plans = capture_plans(partners, monkeypatch)
    candidates = partners.prefix_pairs(Baskets.of(df, "basket"), 1, Fraction(1, 10))
    assert re.search(r"size#\w+, \d+\), REPARTITION_BY_NUM", plans[0])
    assert get_max_shuffle_partitions(candidates) >= 20
    assert_rows(candidates, [(n, n + 1, 1, 1, 1) for n in range(0, 4_000, 2)])


def test_trends_count_items_once_and_look_up_only_frequent_items(
    spark, shop, monkeypatch
):
    pair_rules = evaluation.pair_rules
    support_row_counts = []

    def pair_rules_spy(pairs, supports, scope):
        support_row_counts.append(supports.count())
        return pair_rules(pairs, supports, scope)

    monkeypatch.setattr(evaluation, "pair_rules", pair_rules_spy)
    plans = capture_plans(baskets, monkeypatch)
    weeks = [(0, None), (1, 100.0)]
    expected = [
        (week, a, 3 - a, 100.0, previous) for week, previous in weeks for a in (1, 2)
    ]
    assert_rows(validation.weekly_rule_trends(spark, shop), expected)
    assert support_row_counts == [4]
    assert sum("AS support" in plan for plan in plans) == 1
