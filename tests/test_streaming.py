"""Crash recovery, micro-batch boundaries, late data and state eviction in streaming jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartwise.operators import baskets
from cartwise.operators.mining import MinSupport
from cartwise.operators.rule_sets import distinct_rules, scored_rules
from cartwise.plans.definitions import sql_definitions
from cartwise.plans.inputs import Shop
from cartwise.plans.streams import stream_view_to_sale
from cartwise.sources.tables import SCHEMAS
from cartwise.streaming.aggregates import (
    DailyFamilySupport,
    PurchaseHistory,
    SessionBaskets,
)
from cartwise.streaming.live_rules import RuleMonitor, SessionOffers
from cartwise.streaming.log_ingest import LogIngest
from cartwise.streaming.pair_rules import PairRules
from cartwise.streaming.view_to_sale import ViewToSale
from tests.awkward_shop import START, EdgeCaseShop, write_rows, write_tables
from tests.comparison import assert_matches_sql, assert_rows

JOBS = {
    "stream_session_recommendations": lambda shop, *args: SessionOffers(
        *args, shop.catalog(), distinct_rules(shop.rules())
    ),
    "stream_rule_monitor": lambda shop, *args: RuleMonitor(
        *args, shop.catalog(), scored_rules(shop.rules())
    ),
    "stream_pair_rules": lambda shop, *args: PairRules(*args, shop.catalog()),
    "stream_daily_family_support": lambda shop, *args: DailyFamilySupport(
        *args, shop.catalog()
    ),
    "stream_purchase_history": lambda shop, *args: PurchaseHistory(
        *args, shop.catalog()
    ),
    "stream_session_baskets": lambda shop, *args: SessionBaskets(*args, shop.catalog()),
    "stream_view_to_sale": lambda shop, *args: ViewToSale(*args),
    "stream_log_ingest": lambda shop, *args: LogIngest(*args),
}


def make_job_args(spark, base_dir: Path) -> tuple:
    (base_dir / "inbox").mkdir(parents=True, exist_ok=True)
    return spark, str(base_dir / "inbox"), str(base_dir / "job")


def process_batch(job, rows: list[tuple]) -> None:
    file = Path(job.inbox, f"delivery-{len(list(Path(job.inbox).iterdir()))}")
    if isinstance(job, LogIngest):
        file.write_bytes("".join(f"{row[-1]}\n" for row in rows).encode())
    else:
        write_rows(str(file), "shop_log", rows)
    job.catch_up()


def timestamp_after(**elapsed) -> datetime:
    return START + timedelta(**elapsed)


def make_event(
    products: str,
    event_type: str,
    arrived_at: datetime,
    day: int = 0,
    session: str = "s",
):
    return f"d-{day}", "u-1", session, products, event_type, arrived_at


@pytest.fixture
def catalog(spark):
    rows = [(f"p-{n}", f"f-{n}", None) for n in range(1, 5)]
    return spark.createDataFrame(rows, SCHEMAS["product_catalog"])


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    tables = EdgeCaseShop(seed=2).tables()
    shop = Shop(spark, write_tables(str(tmp_path), tables))
    log = sorted(tables["shop_log"], key=lambda row: row[-1])

    def crash_and_resume(name: str) -> None:
        rows = tables["log_lines"] if name == "stream_log_ingest" else log
        job = JOBS[name](shop, *make_job_args(spark, tmp_path / name))
        process_batch(job, rows[:400])
        process_batch(job, rows[400:800])
        # Simulate a crash after the second batch writes its output but before Spark commits it.
        commits = list(Path(job.path).glob("progress/*/commits/*1*"))
        assert commits
        for commit in commits:
            commit.unlink()

        resumed = JOBS[name](shop, *make_job_args(spark, tmp_path / name))
        resumed.catch_up()
        process_batch(resumed, rows[800:])
        assert_matches_sql(resumed.result(), sql_definitions()[name], shop.data_dir)

    with ThreadPoolExecutor(4) as pool:
        runs = {name: pool.submit(crash_and_resume, name) for name in JOBS}
    assert {
        name: run.exception() for name, run in runs.items() if run.exception()
    } == {}


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, tiny_data, tmp_path, monkeypatch
):
    original_link = ViewToSale._link

    def fail_second_batch(job, log, batch_id):
        if batch_id == 1:
            raise OSError("disk full")
        original_link(job, log, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ViewToSale, "_link", fail_second_batch)
        stream_view_to_sale(spark, tiny_data, str(tmp_path))
    first_batch_files = list(tmp_path.glob("job/links/changes/batch=0/part-*"))

    result = stream_view_to_sale(spark, tiny_data, str(tmp_path))

    assert first_batch_files and all(file.exists() for file in first_batch_files)
    assert_matches_sql(result, sql_definitions()["stream_view_to_sale"], tiny_data)


def test_closed_days_evict_state_and_reject_late_rows(spark, tmp_path, catalog):
    job = DailyFamilySupport(*make_job_args(spark, tmp_path), catalog)
    job.catch_up()
    assert job.result().isEmpty()
    process_batch(
        job,
        [make_event("p-1", "VIEW", timestamp_after(hours=1), day) for day in (0, 90)],
    )
    process_batch(job, [make_event("p-1", "VIEW", timestamp_after(hours=60), day=2)])
    late_event = make_event("p-2", "SALE", timestamp_after(hours=72))
    process_batch(
        job,
        [make_event("p-1", "SALE", timestamp_after(hours=71, minutes=59)), late_event],
    )
    process_batch(job, [make_event("p-1", "VIEW", timestamp_after(days=9), day=9)])
    process_batch(job, [make_event("p-1", "VIEW", timestamp_after(days=9), day=90)])

    assert_rows(job.result(), [(0, 1, 1, 1), (2, 1, 1, 0), (9, 1, 1, 0), (90, 1, 1, 0)])
    assert_rows(job.late_rows.read(), [late_event])
    state = spark.read.format("statestore").load(f"{job.path}/progress/counts")
    assert_rows(state.select("key.day_no"), [(9,), (90,)])


def test_sale_matches_view_with_same_timestamp_in_later_batch(spark, tmp_path):
    job = ViewToSale(*make_job_args(spark, tmp_path))
    viewed_at = timestamp_after(hours=1)
    sold_at = timestamp_after(hours=2)
    after_window = timestamp_after(hours=3, seconds=1)
    process_batch(
        job,
        [
            make_event("p-2", "VIEW", viewed_at),
            make_event("p-1,p-2,p-3", "SALE", sold_at),
        ],
    )
    process_batch(job, [make_event("p-1", "RETURN", sold_at)])
    process_batch(
        job,
        [make_event("p-1", "VIEW", sold_at), make_event("p-1", "SALE", after_window)],
    )
    process_batch(job, [make_event("p-4", "VIEW", timestamp_after(hours=9))])

    expected = [
        ("p-1", sold_at, sold_at),
        ("p-2", sold_at, viewed_at),
        ("p-3", sold_at, None),
    ]
    assert_rows(
        job.result().drop("session_id"), [*expected, ("p-1", after_window, None)]
    )
    buffered_views = spark.read.parquet(f"{job.path}/kept/*").filter("NOT is_sale")
    assert_rows(buffered_views.select("product_id"), [("p-4",)])
    with pytest.raises(StreamingQueryException, match="were delivered after"):
        process_batch(job, [make_event("p-4", "SALE", timestamp_after(hours=8))])


def test_events_with_same_timestamp_are_applied_together_across_batches(
    spark, tmp_path, catalog
):
    rules = spark.createDataFrame(
        [([1], [1, 2]), ([1], [1, 3])], ["antecedent", "superset"]
    )
    job = SessionOffers(*make_job_args(spark, tmp_path), catalog, rules)
    now = timestamp_after(hours=1)
    process_batch(
        job,
        [
            make_event("p-1", "VIEW", now),
            make_event("p-1", "VIEW", now, session="idle"),
        ],
    )
    process_batch(
        job,
        [
            make_event("p-2", "VIEW", now),
            make_event("p-3", "VIEW", timestamp_after(hours=2)),
        ],
    )

    assert_rows(job.result(), [("s", 3, now), ("idle", 2, now), ("idle", 3, now)])


def test_pairs_are_counted_once_when_basket_becomes_long(
    spark, tmp_path, catalog, monkeypatch
):
    monkeypatch.setattr(baskets, "SHORT_BASKET", 3)
    job = PairRules(*make_job_args(spark, tmp_path), catalog, MinSupport(1))
    for products in ("p-1,p-2,p-3", "p-1,p-2", "p-4"):
        process_batch(
            job,
            [
                make_event(products, "VIEW", START),
                make_event("p-1,p-2", "VIEW", START, session="t"),
            ],
        )

    assert_rows(job.long_baskets.read(), [("s",)])
    rules = job.result().filter("antecedent = 1")
    assert_rows(rules, [(1, 2, 2, 100.0), (1, 3, 1, 50.0), (1, 4, 1, 50.0)])


def test_malformed_lines_are_quarantined_with_source_file_name(spark, tmp_path):
    job = LogIngest(*make_job_args(spark, tmp_path))
    process_batch(job, [("d-01\tu\ts\tp-1\tVIEW",), ("junk",)])
    process_batch(job, [("d-1\tu\ts\tp-1\tVIEW\tsent again",)])

    assert_rows(job.result(), [(1, "u", "s", "p-1", "VIEW")])
    assert_rows(job.quarantine.read(), [("delivery-0", "junk")])
