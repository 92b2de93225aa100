"""All credentials here are synthetic test data and grant no access."""

import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from cartwise.llm import crf, queries, secret_scan
from cartwise.llm.secret_examples import generate_synthetic_examples
from cartwise.llm.secret_tagger import tokenize
from tests.llm.corpus import (
    ODD_TEXTS,
    values_by_id,
    make_documents,
    random_text,
    read_records,
    table,
)

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        *ODD_TEXTS,
        *(
            f"{random_text(n, 12).capitalize()}, {random_text(n + 500, 9)}."
            for n in range(300)
        ),
    ]
    return secret_scan.train_tagger(make_documents(spark, texts))


def find_secrets(text: str, tagger) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in secret_scan.find_secret_spans(text, tagger)
    ]


def test_crf_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        model = crf.LinearChainCrf(np.empty(0), rng.normal(size=(3, 3)))
        emissions = rng.normal(size=(200, 3)) * 2 + [4, 0, 0]
        assert model.best_tags(emissions).tolist() == model.viterbi(emissions)

        short_emissions = rng.normal(size=(4, 3))
        scores = {
            path: short_emissions[range(4), path].sum()
            + sum(model.transitions[pair] for pair in pairwise([0, *path, 0]))
            for path in product(crf.TAGS, repeat=4)
        }
        assert tuple(model.best_tags(short_emissions)) == max(scores, key=scores.get)


def test_regex_patterns_detect_secrets():
    text = f"😀 API_KEY' :  '{HEX}' token=short passwd=AKIA{'Q' * 16} AKIA123"
    text += f" {'f' * 23} to\N{KELVIN SIGN}en=abcdefg"
    spans = [
        (kind, text[start:end])
        for kind, start, end in secret_scan.find_pattern_spans(text)
    ]
    access_key = f"AKIA{'Q' * 16}"
    assert spans == [
        ("assign", HEX),
        ("assign", access_key),
        ("access", access_key),
        ("hex", HEX),
    ]


@pytest.mark.parametrize(
    "setting, secret",
    [
        ("Authorization: Bearer {} and so on", "q8Zr2LmX0vB7nT4kWd9sYh3C"),
        ("connect to postgres://admin:{}@db.example.com/shop today", "Walrus4821"),
        ("she pasted {} into the chat", "ghp_" + "a1B2c3D4e5F6" * 3),
        ("the password is {} for now", "tulip9034"),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, setting, secret):
    assert find_secrets(setting.format(secret), tagger) == [("tagged", secret)]


def test_no_false_positives_on_source_code(tagger):
    code = "__all__ = ['HTTPServer']\n# ---------\nrows = df.mapInPandas(f)  # a == b → `c`\n"
    assert (
        find_secrets(code, tagger)
        == find_secrets("incomprehensibilities " * 50, tagger)
        == []
    )


def test_held_out_accuracy(tagger):
    expected, predicted = set(), set()
    for text, spans in generate_synthetic_examples(
        600, [random_text(n, 20) for n in range(900, 950)], seed=77
    ):
        expected.update((text, span) for span in spans)
        predicted.update((text, span) for span in tagger.spans(text))
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


@pytest.mark.parametrize("shift", range(8))
def test_tokens_are_not_split_at_chunk_boundaries(shift):
    tokens = ["-"] * shift + ["  abc", "_", "\n!"] * 20_000
    assert list(tokenize("".join(tokens) + "  ")) == tokens


def test_tagging_long_text_has_bounded_memory_overhead(tagger):
    secret = "q8Zr2LmX0vB7nT4kWd9sYh3C"
    text = (
        f"{random_text(1, 1_000)} " * 200 + f"Authorization: Bearer {secret} and so on"
    )
    tracemalloc.start()
    spans = find_secrets(text, tagger)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [("tagged", secret)]
    assert peak_bytes / len(text) < 25


def test_scan_and_redact_handle_edge_cases(spark, tagger):
    texts = [*ODD_TEXTS, "word " * 50_000 + HEX]
    spans = values_by_id(
        secret_scan.scan_secrets(make_documents(spark, texts), tagger), "secrets"
    )
    assert spans == [[]] * len(ODD_TEXTS) + [[("hex", 250_000, 250_032)]]

    rows = [(None, f'é token = "{HEX}" and {HEX}', 1)] * 2 + [(1, None, 1), (2, "", 1)]
    docs = table(spark, rows, "doc_id long, text string, secrets int")
    redacted = [(None, 'é token = "[SECRET]" and [SECRET]', 1)] * 2 + rows[2:]
    assert secret_scan.redact_secrets(docs, tagger).collect() == redacted
    empty = docs.limit(0)
    assert secret_scan.scan_secrets(empty, secret_scan.train_tagger(empty)).isEmpty()


def test_secret_spans_on_sample_documents(spark, sample_data):
    rows = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_data).collect()
    }
    for doc in read_records(sample_data, "documents"):
        assignments = re.finditer(r'(?i)token = "(\w+)"', doc["text"])
        spans = [((m.start(), m.end(1)), "assign") for m in assignments]
        spans += [(m.span(), "hex") for m in re.finditer("[0-9a-f]{24,}", doc["text"])]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for (start, end), kind in sorted(spans)
        )
        assert (
            rows[doc["doc_id"]].base_sha256 == sha256(serialized.encode()).hexdigest()
        )
        assert rows[doc["doc_id"]].spans == serialized


def test_assignment_span_can_include_variable_name(tagger):
    spans = secret_scan.find_secret_spans(
        f"😀 Token = '{HEX}'", tagger, with_names=True
    )
    assert spans == [("assign", 2, 43), ("hex", 11, 43)]
