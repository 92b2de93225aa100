"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import pytest

from cartwise.llm import decontamination, queries
from tests.comparison import assert_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_no_python_udfs,
    make_documents,
    random_text,
    read_records,
    table,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school, while {1} walks {3} {4} to the market. If {0} walks {2} more "
    "{4}, how much further than {1} did {0} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Anna", "3", "five", "miles")
ARITHMETIC_EXPRESSION = "12 + 15 * 3 - 7 / 2 + 81 - 4 * 6 + 19"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "which river flows through the capital"),
    (3, ARITHMETIC_EXPRESSION),
    (4, None),
    (5, "a b"),
]
BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("route", ["spark", "no_broadcast"])
def test_detects_verbatim_and_reparameterised_questions(spark, request, route):
    request.getfixturevalue(route)
    variant = QUESTION_TEMPLATE.format("Eve", "Joe", "4", "6", "km")
    inconsistent = variant.replace("If Eve walks 4", "If Kim walks 9").replace(
        "did Eve", "did Sam"
    )
    cases = [
        (f"{random_text(1, 120)} {ORIGINAL_QUESTION} {random_text(2, 40)}", (1, 0)),
        (QUESTION_TEMPLATE.format("Mary Ann", "Иван", "1,200.5", "7", "km"), (1, 5)),
        (
            QUESTION_TEMPLATE.format("Eve", "Joe", "forty-two", "sixteen", "yards"),
            (1, 5),
        ),
        (ORIGINAL_QUESTION.upper().replace(" ", " | "), (1, 0)),
        (ORIGINAL_QUESTION.title(), (1, 0)),
        ("word " * 30_000 + " ".join(ORIGINAL_QUESTION.split()[6:22]), (1, 0)),
        ("Say which river flows through the capital.", (2, 0)),
        (f"compute {ARITHMETIC_EXPRESSION} now", (3, 0)),
        (
            ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("If")]
            + inconsistent[inconsistent.index("If") :],
            (1, 5),
        ),
        (inconsistent, None),
        (" ".join(ORIGINAL_QUESTION.split()[:9]), None),
        ("1 2 3 4 5 6 7 8 9 10 a b", None),
        *((text, None) for text in ODD_TEXTS),
    ]
    docs = make_documents(spark, [text for text, _ in cases])
    leaks = decontamination.find_leaks(
        docs, table(spark, BENCHMARK_ITEMS * 2, BENCHMARK_SCHEMA)
    )
    expected = [(doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak]
    assert_rows(leaks.select("doc_id", "item_id", "changed_slots"), expected)
    assert_no_python_udfs(leaks)


def test_handles_ties_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, ORIGINAL_QUESTION, "old", 7)] * 2 + [
        (1, random_text(1, 30), "old", 7)
    ] * 2
    docs = table(spark, rows, "doc_id long, text string, item_id string, identity int")
    leaks = decontamination.find_leaks(
        docs,
        table(
            spark, [(9, ORIGINAL_QUESTION), (8, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA
        ),
    )
    flagged = decontamination.flag_leaks(docs, leaks).drop("text")
    assert_rows(flagged, [(None, 8, 7, True, 2, 1.0), (1, None, 7, False, 0, 0.0)] * 2)
    assert_rows(decontamination.drop_leaks(docs, leaks), rows[2:])


def test_boilerplate_matches_are_deduplicated_across_documents(spark):
    boilerplate = "pick the best answer to the question that follows below"
    items = [(n, f"{boilerplate} qq{random_text(n, 20)}") for n in range(40)]
    texts = [
        f"{random_text(100 + n, n)} {boilerplate} {random_text(-n - 900, 9)}"
        for n in range(300)
    ]
    docs = make_documents(
        spark,
        [*texts, items[7][1], f"{random_text(99, 200)} {items[7][1]}", items[8][1]],
    )
    benchmark = table(spark, items, BENCHMARK_SCHEMA)

    matches, members = decontamination.find_window_matches(
        docs, benchmark, decontamination.WINDOW_TOKENS
    )
    assert members.count() == 303
    assert_rows(
        matches.select("representative.doc_id").distinct(), [(0,), (300,), (302,)]
    )
    leaks = decontamination.find_leaks(docs, benchmark)
    assert_rows(leaks.select("doc_id", "item_id"), [(300, 7), (301, 7), (302, 8)])


def test_empty_inputs_produce_no_leaks(spark):
    docs = make_documents(spark, [ORIGINAL_QUESTION])
    benchmark = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert decontamination.find_leaks(docs.limit(0), benchmark).isEmpty()
    assert decontamination.find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_contamination_flags_match_substring_search(spark, sample_data):
    items = [item["text"].casefold() for item in read_records(sample_data, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in doc["text"].casefold() for item in items))
        for doc in read_records(sample_data, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample_data).select("doc_id", "contaminated"),
        expected,
    )
