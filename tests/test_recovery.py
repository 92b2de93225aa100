"""Tests for batch job failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from cartwise.jobs.basket_tables import RefreshableBasketTable, WeeklyBasketTable
from cartwise.jobs.catalog_table import CatalogTable
from cartwise.jobs.history_table import HistoryTable
from cartwise.jobs.itemset_store import ItemsetStore
from cartwise.jobs.mining import mine_to_convergence
from cartwise.jobs.offer_table import OfferTable
from cartwise.jobs.recommendation import recommend_from_log
from cartwise.operators.mining import Level, MinSupport
from cartwise.plans.inputs import Shop
from cartwise.plans.recommendations import recommend_end_to_end
from cartwise.plans.streams import stream_view_to_sale
from cartwise.sources.stages import Stages
from cartwise.sources.tables import SCHEMAS, SchemaError
from tests.awkward_shop import write_tables
from tests.comparison import assert_rows
from tests.small_baskets import (
    collect_by_itemset,
    reference_frequent_itemsets,
    generate_random_baskets,
)

USER_FAMILY_SCHEMA = "user_id string, family_no long"
WEEKS = [date(2025, 3, day) for day in (3, 10, 17)]


def make_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    log = [
        ("d-0", "u-1", "a", "p-1,p-2", "SALE", make_timestamp(3)),
        ("d-0", "u-2", "b", "p-1,p-2,p-3", "SALE", make_timestamp(9)),
        ("d-0", "u-1", "a", "p-3", "VIEW", make_timestamp(10)),
        ("d-0", "u-1", "a", "p-1", "VIEW", make_timestamp(17)),
        ("d-14", "u-3", "c", "p-3", "SALE", make_timestamp(17)),
        ("d-14", "u-4", "d", "p-9", "SALE", make_timestamp(17)),
    ]
    catalog = [(f"p-{n}", f"f-{n}", None) for n in (1, 2, 3)]
    changes = [
        (1, "p-3", None, "DELETE", make_timestamp(4)),
        (2, "p-9", "f-9", "UPSERT", make_timestamp(4)),
    ]
    tables = {"shop_log": log, "product_catalog": catalog, "catalog_changes": changes}
    return Shop(spark, write_tables(str(tmp_path_factory.mktemp("shop")), tables))


def inject_stage_failure(monkeypatch, stage: str) -> None:
    original_table = Stages.table

    def patched_table(stages, name, schema, compute, *args):
        def compute_and_interrupt():
            compute()
            raise KeyboardInterrupt

        return original_table(
            stages,
            name,
            schema,
            compute_and_interrupt if name == stage else compute,
            *args,
        )

    monkeypatch.setattr(Stages, "table", patched_table)


def test_mining_resumes_after_last_completed_level(shop, tmp_path, monkeypatch):
    inputs = (
        shop.spark,
        shop.path("shop_log"),
        shop.path("product_catalog"),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_stage_failure(patch, "itemsets/k=3")
        mine_to_convergence(*inputs, MinSupport(2))
    committed_files = set(tmp_path.rglob("part-*"))
    extended_levels = []
    original_extend = Level.extend
    monkeypatch.setattr(
        Level,
        "extend",
        lambda *args: extended_levels.append(args[0].k) or original_extend(*args),
    )

    result = mine_to_convergence(*inputs, MinSupport(2))

    assert extended_levels == [2, 3]
    assert collect_by_itemset(result) == reference_frequent_itemsets(
        [{1, 2, 3}, {1, 2, 3}, {3}], [2, 1, 1]
    )
    assert any("itemsets/k=2" in str(file) for file in committed_files)
    assert all(file.exists() for file in committed_files)
    rules = shop.spark.read.parquet(f"{tmp_path}/rules")
    assert_rows(rules.groupBy("k").count(), [(2, 6), (3, 3)])
    with pytest.raises(ValueError, match="another folder"):
        mine_to_convergence(*inputs, MinSupport(3))


def test_pipeline_resumes_after_last_completed_stage(shop, tmp_path, monkeypatch):
    inputs = (
        shop.spark,
        shop.path("shop_log"),
        shop.path("product_catalog"),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_stage_failure(patch, "fired_rules")
        recommend_from_log(*inputs, MinSupport(2), max_k=2)
    committed_files = set(tmp_path.rglob("part-*"))

    result = recommend_from_log(*inputs, MinSupport(2), max_k=2)

    unpurchased = {"u-1": [3], "u-2": [], "u-3": [1, 2]}
    assert_rows(
        result, [(user, [1, 2, 3], items) for user, items in unpurchased.items()]
    )
    completed_stages = {file.relative_to(tmp_path).parts[0] for file in committed_files}
    assert completed_stages == {"baskets", "rules", "histories"}
    assert all(file.exists() for file in committed_files)


@pytest.mark.parametrize("analysis", [recommend_end_to_end, stream_view_to_sale])
def test_rerun_rejects_stale_output_after_log_grows(shop, tmp_path, analysis):
    log = shop.log().collect()
    analysis(
        shop.spark,
        write_tables(str(tmp_path), {"shop_log": log[:1]}),
        f"{tmp_path}/out",
    )
    with pytest.raises(ValueError, match="another folder"):
        analysis(
            shop.spark,
            write_tables(str(tmp_path), {"shop_log": log}),
            f"{tmp_path}/out",
        )


def test_pipeline_validates_schemas_before_processing(shop, tmp_path):
    with pytest.raises(SchemaError, match="family_id:string"):
        recommend_from_log(
            shop.spark, shop.path("shop_log"), shop.path("part"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_weekly_loads_are_resumable_and_idempotent(shop, tmp_path):
    WeeklyBasketTable(shop.spark, str(tmp_path)).load(
        shop.log().filter("arrived_at < '2025-03-10'"), shop.catalog()
    )
    first_week_files = set(tmp_path.rglob("part-*"))
    table = WeeklyBasketTable(shop.spark, str(tmp_path))
    table.load(shop.log(), shop.catalog())
    replayed_rows = [("a", [1]), ("c", [3])]
    table.merge(
        WEEKS[2], shop.spark.createDataFrame(replayed_rows, ["session_id", "families"])
    )

    assert table.finished_weeks() == WEEKS
    assert all(file.exists() for file in first_week_files)
    assert_rows(
        table.read(),
        [
            ("a", [1, 2, 3], WEEKS[0], WEEKS[1]),
            ("b", [1, 2, 3], WEEKS[0], WEEKS[0]),
            ("c", [3], WEEKS[2], WEEKS[2]),
        ],
    )


def test_weekly_load_accepts_late_rows_only_for_latest_week(shop, tmp_path):
    table = WeeklyBasketTable(shop.spark, str(tmp_path))
    table.load(shop.log().filter("arrived_at < '2025-03-04'"), shop.catalog())
    table.load(
        shop.log().filter("arrived_at BETWEEN '2025-03-04' AND '2025-03-11'"),
        shop.catalog(),
    )
    assert_rows(
        table.read(),
        [("a", [1, 2, 3], *WEEKS[:2]), ("b", [1, 2, 3], WEEKS[0], WEEKS[0])],
    )
    with pytest.raises(ValueError, match="has grown"):
        table.load(shop.log().union(shop.log()), shop.catalog())


def test_refresh_applies_inserts_updates_and_deletes_idempotently(shop, tmp_path):
    table = RefreshableBasketTable(shop.spark, str(tmp_path))
    table.load(shop.log(), shop.catalog())
    inputs = (shop.log(), shop.catalog(), shop.table("catalog_changes"))

    assert_rows(
        table.refresh(1, *inputs),
        [
            ("a", [1, 2], [], [3]),
            ("b", [1, 2], [], [3]),
            ("c", [], [], [3]),
            ("d", [9], [9], []),
        ],
    )
    assert table.refresh(2, *inputs).isEmpty()
    assert_rows(table.read(), [("a", [1, 2]), ("b", [1, 2]), ("d", [9])])


def test_catalog_merge_ignores_stale_changes(shop, tmp_path):
    table = CatalogTable(shop.spark, str(tmp_path))
    table.load(shop.catalog())
    newer = [
        (5, "p-1", "f-7", "UPSERT", make_timestamp(9)),
        (6, "p-2", None, "DELETE", make_timestamp(9)),
    ]
    older = [
        (4, "p-1", "f-8", "UPSERT", make_timestamp(9)),
        (7, "p-2", "f-8", "UPSERT", make_timestamp(8)),
    ]
    for batch_id, changes in enumerate([newer, older, newer], start=1):
        table.merge(
            batch_id, shop.spark.createDataFrame(changes, SCHEMAS["catalog_changes"])
        )

    assert_rows(table.read(), [("p-1", "f-7", 5), ("p-3", "f-3", None)])
    assert table.table.changes([2, 3]).isEmpty()


def test_history_merge_is_idempotent(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    table.load(spark.createDataFrame([("a", 2), ("b", 1)], USER_FAMILY_SCHEMA))
    for batch_id in (1, 2):
        table.merge(
            batch_id,
            spark.createDataFrame([("a", 1), ("b", 1), ("c", 3)], USER_FAMILY_SCHEMA),
        )
    assert_rows(
        table.read(),
        [
            ("a", [1, 2], 1, "updated"),
            ("b", [1], 0, "unchanged"),
            ("c", [3], 1, "inserted"),
        ],
    )


def test_publish_syncs_table_to_new_offers(spark, tmp_path):
    table = OfferTable(spark, str(tmp_path))
    table.publish(0, spark.createDataFrame([("a", 1), ("a", 2)], USER_FAMILY_SCHEMA))
    new_offers = spark.createDataFrame(
        [("a", 2), ("b", 1), ("b", 1)], USER_FAMILY_SCHEMA
    )

    assert_rows(table.publish(1, new_offers), [("a", 1, "removed"), ("b", 1, "added")])
    assert table.publish(2, new_offers).isEmpty()
    assert_rows(table.read(), new_offers.distinct())


def test_incremental_itemsets_match_full_recompute(spark, tmp_path):
    store = ItemsetStore(spark, str(tmp_path), MinSupport(3, one_in=12), max_k=2)
    transactions = generate_random_baskets(seed=8, count=110)
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    updates = spark.createDataFrame(rows[100:] + rows[:100:3], store.items.schema)
    store.apply(
        0, spark.createDataFrame(rows[1:150:3] + rows[2:150:3], store.items.schema)
    )
    store.apply(1, updates)
    store.apply(2, updates)

    assert collect_by_itemset(store.frequent(2)) == reference_frequent_itemsets(
        transactions, [10, 9]
    )
    assert {row.status for row in store.changes(1).collect()} >= {"added", "kept"}
    assert (
        store.changes(2)
        .filter("status != 'kept' OR old_support != new_support")
        .isEmpty()
    )

    store.items.write(3, updates)
    with pytest.raises(ValueError, match="cannot follow batch 3"):
        store.apply(4, updates)
