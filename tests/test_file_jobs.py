"""CLI tests for the file-based jobs, using synthetic input and hand-computed results."""

import json
from pathlib import Path

import pytest

from cartwise.cli import main
from cartwise.plans.recommendations import recommend_from_raw_files
from tests.awkward_shop import write_tables
from tests.comparison import assert_rows

CATALOG = ["p-1;f-10;boots", "p-2;f-20", "p-3;f-10", "p-4;f-30", "p-5;f-4 0", "p-6;f-1"]
LOG = [
    "d-0\tu-1\tu-1_0\tp-1,p-2\tSALE",
    "d-0\tu-1\tu-1_0\tp-1,p-2\tSALE",
    "d-0\tu-1\tu-1_0\tp-3,p-4\tSALE",
    "d-0\tu-2\tu-2_0\tp-1,p-2,p-4\tSALE",
    "d-1\tu-2\tu-2_1\tp-9\tSALE",
    "d-1\tu-2\tu-2_2\tp-5,p-6\tVIEW",
    "d-1\tu-3\tu-3_0\tp-2,p-4\tSALE",
    "d-1\tu-3\tu-3_0\tp-1\tVIEW",
    "d-2\tu-4\tu-4_0\tp-1\tSALE",
    "d-2\tu-4\tu-4_0\tp-6\tSALE",
    "d-2\tu-4\tu-4_1\tp-1,p-3\tSALE",
    "d-2\tu-5\tu-5_0\tp-2\tSALE",
]


def write(path: str, lines: list[str]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines))


def read_output_lines(output_dir: str) -> list[str]:
    part_files = Path(output_dir).rglob("part-*")
    return sorted(line for file in part_files for line in file.read_text().splitlines())


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands ``@name`` arguments to paths under ``tmp_path``."""
    monkeypatch.chdir(tmp_path)

    def run_command(command: str, status: int = 0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else captured.out and json.loads(captured.out)["malformed"]
        )

    return run_command


def test_jobs_run_end_to_end_from_raw_files_to_recommendations(run):
    write("catalog.txt", CATALOG)
    write("log.tsv", LOG)

    malformed_counts = run("prepare @catalog.txt @log.tsv @baskets --sales @sales")
    assert malformed_counts == {"catalog lines": 0, "log lines": 0}
    assert read_output_lines("baskets") == [
        "d-0,u-1,u-1_0,f-10;f-20;f-30,SALE",
        "d-0,u-2,u-2_0,f-10;f-20;f-30,SALE",
        "d-1,u-2,u-2_2,f-1;f-40,VIEW",
        "d-1,u-3,u-3_0,f-10;f-20;f-30,SALE",
        "d-2,u-4,u-4_0,f-1;f-10,SALE",
        "d-2,u-4,u-4_1,f-10,SALE",
        "d-2,u-5,u-5_0,f-20,SALE",
    ]

    run("merge-sessions @baskets @merged")
    assert read_output_lines("merged") == read_output_lines("baskets")

    run("mine @baskets @rules 4 3 family --strict")
    assert read_output_lines("rules/k=2") == [
        "[10];[10, 20];60.0",
        "[10];[10, 30];60.0",
        "[20];[10, 20];75.0",
        "[20];[20, 30];75.0",
        "[30];[10, 30];100.0",
        "[30];[20, 30];100.0",
    ]
    pairs = ["[10, 20]", "[10, 30]", "[20, 30]"]
    assert read_output_lines("rules/k=3") == [
        f"{pair};[10, 20, 30];100.0" for pair in pairs
    ]

    run("histories @sales @histories")
    assert read_output_lines("histories")[2:] == [
        "u-3,f-20 f-30",
        "u-4,f-1 f-10",
        "u-5,f-20",
    ]

    run("fire @rules @histories @fired")
    assert len(read_output_lines("fired")) == 9 + 9 + 5 + 2 + 2
    assert read_output_lines("fired")[-2:] == [
        "u-5,f-20,f-10 f-20",
        "u-5,f-20,f-20 f-30",
    ]

    run("consolidate @fired @recommended")
    assert read_output_lines("recommended") == [
        f"(u-{n},f-10 f-20 f-30)" for n in range(1, 6)
    ]

    run("fire @rules @histories @fired --bracketed")
    assert read_output_lines("fired")[-2:] == [
        "(u-5,f-20,f-10 f-20)",
        "(u-5,f-20,f-20 f-30)",
    ]
    run("consolidate @fired @new --bracketed --owned @histories")
    assert read_output_lines("new") == [
        "(u-1,)",
        "(u-2,)",
        "(u-3,f-10)",
        "(u-4,f-20 f-30)",
        "(u-5,f-10 f-30)",
    ]


def test_file_pipeline_counts_only_each_users_own_purchases(spark, tmp_path):
    log = [f"d-0	browser	visit-{n}	p-1,p-2	VIEW" for n in range(7)] + [
        "d-0	window shopper	a	p-4	SALE",
        "d-0	window shopper	a	p-1	VIEW",
        "d-0	night owl	b	p-4	VIEW",
        "d-1	night owl	b	p-1	SALE",
        "d-0	guest	c	p-4	SALE",
        "d-0	signed in	c	p-2	SALE",
        'd-0	smith,"j" (2)	d	p-1	SALE',
    ]
    tables = {
        "log_lines": [(line_id, "log", line) for line_id, line in enumerate(log)],
        "catalog_lines": list(enumerate(CATALOG)),
    }
    result = recommend_from_raw_files(spark, write_tables(str(tmp_path), tables))
    buyers = ["night owl", "signed in", 'smith,"j" (2)']
    assert_rows(result, [(user, ["f-10", "f-20"]) for user in buyers])


@pytest.mark.parametrize("line", ["", "d-0,u-1,s,f-1", "d-0,u-1,s,f-1,SALE,more"])
def test_strict_mode_fails_on_wrong_field_count(run, line):
    write("in", ["d-0,u-1,s,f-1,SALE", line])
    for command in (
        "mine @in @out 3 1 family",
        "histories @in @out",
        "merge-sessions @in @out",
    ):
        assert "malformed" in run(f"{command} --strict", status=1)


def test_fire_and_consolidate_report_malformed_line_counts(run):
    write(
        "rules", ["[1];[1, 2];50.0", "[1];[1, 3]", "[1];[1, 4];5;6", "[1;[1, 5];5", ""]
    )
    write("histories", ["u-1,f-1", "u-2", "u-3,f-1,f-2"])
    assert run("fire @rules @histories @fired") == {"rules": 4, "histories": 2}
    write("fired/part-more", ["u-2,f-1", ",f-1,f-1 f-2", "u-3,f-1,f-1 f-2,x"])
    assert run("consolidate @fired @out") == {"fired rules": 3}
    assert read_output_lines("out") == ["(u-1,f-1 f-2)"]


def test_product_rules_fire_for_product_histories(run, spark, tmp_path):
    write("log.tsv", [*LOG, "too short"])
    assert run("recommend-products @log.tsv @out --min-support 3") == {"log lines": 1}
    assert sorted(level.name for level in Path("out/rules").glob("[0-9k]*")) == [
        "2",
        "3",
    ]
    table = spark.read.parquet(f"{tmp_path}/out/rule_table/table")
    assert_rows(
        table.groupBy("rule_set", "k").count(), [("products", 2, 6), ("products", 3, 3)]
    )
    unpurchased = [[], [], [1], [2, 4], [1, 4]]
    expected = [
        (f"u-{n}", [1, 2, 4], items) for n, items in enumerate(unpurchased, start=1)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/recommendations"), expected)

    write("sales", ["d-0,u-9,s,p-4;p-77,SALE"])
    run("histories @sales @histories")
    run("fire @out/rules @histories @fired --items product")
    assert read_output_lines("fired") == ["u-9,4,1 4", "u-9,4,2 4"]


def test_product_rules_can_be_filtered_and_rerun_overwrites_all_levels(run):
    write("log.tsv", [*LOG, "too short"])
    assert run("mine @log.tsv @rules 4 3 product") == {"log lines": 1}
    assert "[1, 2];[1, 2, 4];100.0" in read_output_lines("rules/k=3")

    run("mine @log.tsv @rules 3 3 product --event-types SALE --min-confidence 66.6")
    assert read_output_lines("rules") == [
        "[1];[1, 2];66.66666666666666",
        "[1];[1, 4];66.66666666666666",
        "[2];[2, 4];75.0",
        "[4];[1, 4];66.66666666666666",
        "[4];[2, 4];100.0",
    ]


def test_compare_ignores_item_order_and_directory_layout(run, spark, tmp_path):
    write(
        "a/2/rules",
        ["[1];[1, 2];60.0", "[2];[1, 2];75.0", "[3];[1, 3];10.0", "[3];[1, 3;1.0"],
    )
    write("b/all.csv", ["[1];[2, 1];50.0", "[2];[1, 2];80.0"])
    assert run("compare @a @b @total") == {"first rules": 1, "second rules": 0}
    assert_rows(spark.read.parquet(f"{tmp_path}/total"), [(2, 15.0)])


def test_malformed_lines_are_counted_when_output_is_empty(run):
    write("catalog.txt", ["p-1", ";f-1", "p-2; "])
    write("log.tsv", ["", "d-0\tu-1\t\tp-1\tSALE", LOG[0]])
    assert run("prepare @catalog.txt @log.tsv @baskets") == {
        "catalog lines": 3,
        "log lines": 2,
    }
    assert read_output_lines("baskets") == []


@pytest.mark.parametrize(
    "command",
    [
        "prepare @junk @junk @out",
        "mine @junk @out 3 1 family",
        "mine @junk @out 3 1 product",
        "fire @junk @junk @out",
        "consolidate @junk @out",
        "compare @junk @junk @out",
        "ingest-log @junk @out",
        "recommend-products @junk @out",
    ],
)
def test_strict_mode_fails_before_modifying_output(run, command):
    write("junk", ["no record at all"])
    write("out/part-0", ["earlier result"])
    assert "malformed" in run(f"{command} --strict", status=1)
    assert [path.name for path in Path("out").iterdir()] == ["part-0"]


@pytest.mark.parametrize("output", ["shop", "shop/baskets", "shop/baskets/merged"])
def test_rejects_output_path_overlapping_input(run, output):
    write("shop/baskets/part-0", ["d-0,u-1,s,f-1,SALE"])
    assert "overlaps the input" in run(
        f"merge-sessions @shop/baskets @{output}", status=1
    )
    assert read_output_lines("shop") == ["d-0,u-1,s,f-1,SALE"]


def test_log_ingest_partitions_by_day_and_is_idempotent(run, spark, tmp_path):
    write("logs/monday.tsv", [*LOG, "d-x\tu-1\ts\tp-1\tSALE"])
    run("ingest-log @logs @log")
    run("ingest-log @logs @log")

    assert sorted(partition.name for partition in Path("log/table").glob("day*")) == [
        f"day_no={day}" for day in range(3)
    ]
    assert spark.read.parquet(f"{tmp_path}/log/table").count() == len(set(LOG))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/log/quarantine").drop("line_id"),
        [
            ("monday.tsv", LOG[0], "repeat"),
            ("monday.tsv", "d-x\tu-1\ts\tp-1\tSALE", "bad_day"),
        ],
    )


def test_catalog_and_rule_ingest_record_quarantine_reasons(run, spark, tmp_path):
    write("catalog.txt", ["p-1;f-1", "p-1", " p-1;f-1", "p-1;F-1"])
    rules = [
        "[1];[2, 1];5",
        "[1;[1, 2];5",
        "[1];[1, 2, 3];5",
        "[3];[1, 2];5",
        "[1];[1, 2];101",
    ]
    write("files/rule_set=old/k=2/rules", rules)
    write("files/3/rules", ["[1, 2];[1, 2, 3];5", "[1, 2];[1, 2, 3];5;6"])
    run("ingest-catalog @catalog.txt @catalog")
    run("ingest-rules @files @rules --rule-set new")

    def read_quarantine_reasons(name: str) -> list[str]:
        quarantine = spark.read.parquet(f"{tmp_path}/{name}/quarantine")
        return sorted(row.reason for row in quarantine.collect())

    assert read_quarantine_reasons("catalog") == ["bad_family", "bad_product", "short"]
    expected = [
        "bad_confidence",
        "bad_fields",
        "bad_list",
        "not_one_step",
        "wrong_level",
    ]
    assert read_quarantine_reasons("rules") == expected
    assert Path("rules/table/rule_set=new/k=3").is_dir()
    assert Path("rules/table/rule_set=old/k=2").is_dir()


def test_analyses_can_be_listed_and_saved(run, spark, tiny_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "session_conflicts: Sessions that" in capsys.readouterr().out
    run(f"run frequent_itemsets {tiny_data} @itemsets")
    assert not spark.read.parquet(f"{tmp_path}/itemsets/result").isEmpty()
    assert len(list(Path("itemsets/published").glob("k=*"))) == 4
