"""File layouts, scratch space and updatable tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwise.functions.itemsets import parse_itemset
from cartwise.sources import batches, delimited, scratch
from cartwise.sources.batches import BatchTable, aggregate_by_key, keep_latest
from cartwise.sources.tables import save
from tests.comparison import assert_rows

# Synthetic values that incorrect quoting, escaping, trimming or null handling would corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"quoted"',
    "back\\slash",
    "#note",
    "é\r",
    "(x)",
]


def test_delimited_files_round_trip(spark, tmp_path):
    rows = [
        (first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ]
    df = spark.createDataFrame(rows, "user_id string, item_list string")
    delimited.HISTORIES.write(df, str(tmp_path))
    assert_rows(delimited.HISTORIES.read(spark, str(tmp_path)), rows)


def test_bracketed_files_round_trip(spark, tmp_path):
    rows = [(user, "f-1", "f-1 f-2") for user in EDGE_CASE_STRINGS if user]
    delimited.write_bracketed(spark.createDataFrame(rows), str(tmp_path))
    assert_rows(
        delimited.read_bracketed(spark, str(tmp_path), ["user", "given", "all"]), rows
    )


def test_write_rejects_values_with_line_breaks(spark, tmp_path):
    df = spark.createDataFrame(
        [("u-1\nu-2", "f-1")], "user_id string, item_list string"
    )
    with pytest.raises(Exception, match="user_id holds a line break"):
        delimited.HISTORIES.write(df, str(tmp_path))


@pytest.mark.parametrize("target", [".", "letters", "letters/notes.txt"])
def test_save_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    notes = tmp_path / "letters/notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(FileExistsError):
        save(spark.range(1), str(tmp_path / target))
    assert notes.read_text() == "keep me"


def test_save_fails_if_completed_output_contains_unrelated_file(spark, tmp_path):
    first_output = save(spark.range(1), str(tmp_path))
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    with pytest.raises(FileExistsError):
        save(spark.range(2), str(tmp_path))
    assert notes.read_text() == "keep me"
    assert_rows(first_output, [(0,)])


def test_save_overwrites_numbered_directories_only_with_success_marker(spark, tmp_path):
    (tmp_path / "2").mkdir()
    with pytest.raises(FileExistsError):
        save(spark.range(1), str(tmp_path))
    (tmp_path / "_SUCCESS").touch()
    assert_rows(save(spark.range(1), str(tmp_path)), [(0,)])


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_save_overwrites_incomplete_output(spark, tmp_path, partition_by):
    df = spark.range(2).withColumn("k", col("id"))
    save(df, str(tmp_path), partition_by)
    (tmp_path / "_SUCCESS").unlink()
    assert_rows(save(df.filter("id = 1"), str(tmp_path), partition_by), [(1, 1)])


def test_parse_itemset_handles_long_and_malformed_input(spark):
    items = list(range(20_000))
    texts = [
        (str(items[::-1]),),
        ("[2, 01, 2]",),
        ("[1]\n",),
        ("[1,2]",),
        ("[]",),
        (None,),
    ]
    parsed = spark.createDataFrame(texts, "text string").select(parse_itemset("text"))
    assert [itemset for (itemset,) in parsed.collect()] == [
        items,
        [1, 2],
        None,
        None,
        None,
        None,
    ]


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_files = get_input_files(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_files = get_input_files(scratch.materialize(spark.range(3)))
    assert outer_files[0].is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert all(file.exists() for file in outer_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_returns_latest_committed_record_per_key(spark, tmp_path):
    schema = "key int, value string, deleted boolean"
    table = BatchTable(spark, str(tmp_path), schema, keep_latest("key"))
    changes = [
        [(1, "old", False), (2, "old", False), (3, "old", False)],
        [(1, "new", False), (2, None, True)],
        [(3, "torn", False)],
    ]
    for batch_id, rows in enumerate(changes):
        table.write(batch_id, spark.createDataFrame(rows, table.schema))
    (tmp_path / "changes/batch=2/_SUCCESS").unlink()

    assert table.finished() == [0, 1]
    assert_rows(table.read().drop("deleted"), [(1, "new"), (3, "old")])
    assert_rows(table.read(before=1), changes[0])
    assert table.read(before=0).isEmpty()


def test_snapshots_and_replayed_batches_preserve_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_AFTER", 2)
    table = BatchTable(
        spark,
        str(tmp_path),
        "key int, n bigint",
        aggregate_by_key("key", n=F.sum),
        ["key"],
    )
    for batch_id in (0, 1, 1, 2, 2):
        table.write(batch_id, spark.createDataFrame([(7, 10**batch_id)], table.schema))

    assert_rows(table.read(), [(7, 111)])
    assert_rows(table.versions(), [(7, 11, 1), (7, 100, 2)])
    assert_rows(table.read(before=1), [(7, 1)])
