import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cartwise.llm import quality, queries
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_no_python_udfs,
    make_documents,
    random_text,
    read_records,
    table,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = re.findall(quality.WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(quality.WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_binomial_cdf(successes: int, trials: int, p: float) -> float:
    outcomes = range(successes + 1)
    return sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in outcomes)


def test_quality_metrics_match_reference(spark):
    rng = Random(3)
    parts = ["a ", "b ", "a ", "b\n", "\n", " \n", "#\t", "😀\r\n"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=size)) for size in range(120)]
    metrics = quality.add_quality_metrics(make_documents(spark, texts))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(metrics.select("doc_id", *COUNT_COLUMNS), expected)
    assert_no_python_udfs(metrics)
    assert "Exchange" not in physical_plan(metrics)


def test_binomial_cdf_and_upper_bound_match_reference(spark):
    cases = table(spark, [(0, 59), (3, 200), (40, 1_000), (10, 10)], "k long, n long")
    k, n = col("k"), col("n")
    cdf_col = quality.binomial_cdf(k, n, lit(0.05))
    bound_col = quality.clopper_pearson_upper_bound(k, n, 0.01)
    for successes, trials, probability, upper_bound in cases.select(
        k, n, cdf_col, bound_col
    ).collect():
        assert probability == pytest.approx(
            reference_binomial_cdf(successes, trials, 0.05), rel=1e-9
        )
        expected = 1.0 if successes == trials else 0.01
        assert reference_binomial_cdf(successes, trials, upper_bound) == pytest.approx(
            expected, rel=1e-5
        )


def test_cutoffs_are_calibrated_per_stratum(spark):
    cases = [("prose", 0, 1)] * 150 + [("prose", 20, 0)] * 40
    cases += (
        [("markup", 20, 1)] * 30 + [("markup", 0, 1)] * 120 + [("markup", 20, 0)] * 90
    )
    cases += [("markup", 60, 0)] * 10
    cases += [(None, 0, 1)] * 60 + [("rare", 0, 1)] * 60 + [(None, 20, 0)]
    rows = [
        (n, lang, random_text(n, 40) + "#" * n_symbols, label)
        for n, (lang, n_symbols, label) in enumerate(cases)
    ]
    docs = table(spark, rows, "doc_id long, lang string, text string, quality int")
    metrics = quality.add_quality_metrics(docs)
    cutoffs = quality.calibrate(metrics, docs)
    assert {row.stratum.lang for row in cutoffs.collect() if row.pooled} == {
        None,
        "rare",
    }

    result = quality.apply_cutoffs(metrics, cutoffs).collect()
    rejected = {(row.lang, row.n_symbols) for row in result if not row.kept}
    assert rejected == {("prose", 20), ("markup", 60), (None, 20)}
    assert all(row.risk_bound <= 0.05 for row in result)


def test_falls_back_to_base_rules_with_insufficient_labels(spark):
    noisy_text = random_text(1, 40) + "#" * 90
    rows = [(n, None, random_text(2, 40), "old", 7) for n in range(200)]
    rows += [(None, "en", noisy_text, "old", 7)] * 2 + [(200, None, None, "old", 7)]
    schema = "doc_id long, lang string, text string, kept string, stratum int"
    metrics = quality.add_quality_metrics(table(spark, rows, schema))
    labels = table(
        spark, [(n, 1) for n in range(200)] + [(0, None)], "doc_id long, quality int"
    )
    cutoffs = quality.calibrate(metrics, labels)
    assert cutoffs.isEmpty(), "copies of one text are one piece of evidence"
    result = quality.apply_cutoffs(metrics, cutoffs).select(
        "kept", "stratum", "risk_bound"
    )
    assert Counter(result.collect()) == {(True, 7, None): 202, (False, 7, None): 1}

    empty = metrics.limit(0)
    assert quality.apply_cutoffs(
        empty, quality.calibrate(empty, labels.limit(0))
    ).isEmpty()


def test_quality_rules_on_sample_documents(spark, sample_data):
    rows = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_data).collect()
    }
    for doc in read_records(sample_data, "documents"):
        assert tuple(
            rows[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_records(sample_data, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
