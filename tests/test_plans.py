"""Tests for physical plan properties that determine job scalability."""

import re

from cartwise.jobs import ingest
from cartwise.operators import joins
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import (
    anchor_rules,
    match_rules,
    candidate_rules_for_items,
)
from cartwise.operators.merging import read_state_for_keys
from cartwise.operators.mining import Level
from cartwise.operators.preparation import bought_items, session_items
from cartwise.operators.rule_sets import distinct_rules
from cartwise.plans.inputs import Shop
from cartwise.sources.batches import BatchTable, keep_latest
from cartwise.sources.scratch import materialize
from cartwise.sources.tables import save
from tests.comparison import assert_rows, physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", physical_plan(df), re.MULTILINE))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data):
    shop = Shop(spark, tiny_data)
    sessions_plan = physical_plan(session_items(shop.log(), shop.catalog()))
    assert "ReadSchema: struct<session_id:string,products:string>" in sessions_plan
    assert "ReadSchema: struct<product_id:string,family_id:string>" in sessions_plan

    sales_plan = physical_plan(bought_items(shop.log(), shop.catalog()))
    assert re.search(r"PushedFilters: .*\(event_type,SALE\)", sales_plan)
    assert re.search(
        r"PushedFilters: .*\(rule_set,baseline\)", physical_plan(shop.rules())
    )


def test_mining_level_shuffles_only_partial_counts(spark, tiny_data):
    level = Level.first(Shop(spark, tiny_data).session_baskets(), 7)
    for _ in range(2):
        level = level.extend(materialize(level.candidates), 7)
        assert count_shuffles(level.candidates) == 1
        assert "partial_count" in physical_plan(level.candidates)


def test_matching_small_rule_set_does_not_shuffle_baskets(spark, tiny_data):
    shop = Shop(spark, tiny_data)
    histories = Baskets.of(shop.owned(), "user_id")
    assert count_shuffles(match_rules(histories, distinct_rules(shop.rules()))) == 0


def test_small_batch_avoids_full_scan_and_shuffle_of_stored_table(
    spark, tmp_path, no_broadcast, monkeypatch
):
    table = BatchTable(
        spark, f"{tmp_path}/a table", "key bigint, value bigint", keep_latest("key")
    )
    for batch_id in range(2):
        batch_df = spark.range(
            4_000 * batch_id, 4_000 * batch_id + 5_000, numPartitions=5
        )
        table.write(batch_id, batch_df.selectExpr("id AS key", f"{batch_id} AS value"))
    materialized = []
    monkeypatch.setattr(
        joins, "materialize", lambda df: materialized.append(df) or materialize(df)
    )

    state = read_state_for_keys(
        table, spark.createDataFrame([(7,), (4_500,)], ["key"]), ["key"], before=2
    )

    assert_rows(state, [(7, 0), (4_500, 1)])
    all_files = set(table.versions().inputFiles())
    (scan,) = (
        df for df in [*materialized, state] if all_files.intersection(df.inputFiles())
    )
    assert (len(all_files), len(all_files.intersection(scan.inputFiles()))) == (10, 3)
    assert count_shuffles(scan) == 0


def test_log_ingest_quarantines_lines_without_shuffle(
    spark, tiny_data, tmp_path, monkeypatch
):
    plans = {}

    def record_plan_and_save(df, path, *args):
        plans[path.rpartition("/")[2]] = physical_plan(df)
        return save(df, path, *args)

    monkeypatch.setattr(ingest, "save", record_plan_and_save)
    ingest.ingest_log_lines(Shop(spark, tiny_data).table("log_lines"), str(tmp_path))
    assert not re.search(r"\) Exchange|LeftAnti|split\(", plans["quarantine"])


def test_candidate_rules_require_new_item_in_antecedent(spark):
    rules = spark.createDataFrame(
        [([1], [1, 5]), ([1, 2], [1, 2, 6])], ["antecedent", "superset"]
    )
    new_items = spark.createDataFrame([("u-1", 2)], ["user_id", "item"])
    candidates = candidate_rules_for_items(new_items, ["user_id"], anchor_rules(rules))
    assert_rows(candidates.select("user_id", "antecedent"), [("u-1", [1, 2])])
