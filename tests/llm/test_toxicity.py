"""The insults and their obfuscated variants are synthetic test data."""

from collections import Counter
from zlib import crc32

import pytest

from cartwise.llm import queries, toxicity
from cartwise.llm.lexicon import Lexicon, fold
from tests.llm.corpus import (
    ODD_TEXTS,
    values_by_id,
    make_documents,
    random_text,
    read_records,
    table,
)

LEXICON = Lexicon(
    {"idiot": 6.0, "loser": 6.0, "trash": 6.0, "stupid*": 6.0}, ["trash can"]
)


@pytest.mark.parametrize(
    "text",
    "IDIOT!! 1d10t id!ot іdіоt ｉｄｉｏｔ id\u200biot «1o$er» loser$$$ stupidly".split(),
)
def test_detects_obfuscated_terms(text):
    assert LEXICON.score(f"you {text}") == LEXICON.score("you idiot")
    assert LEXICON.score(text)[1] == 1


def test_uppercase_greek_homoglyphs_are_normalized_only_in_latin_words():
    assert fold("TRAS\u0397 \u039dast\u03a5") == fold("trash nasty")
    assert fold("ΝΙΚΗ") == fold("νικη")


@pytest.mark.parametrize(
    "text", ["closer", "idiotype", "the TRASH-can", "room 10537", ""]
)
def test_ignores_benign_words_and_exception_phrases(text):
    assert LEXICON.score(text) == (pytest.approx(0.018, abs=0.001), 0)


def test_exception_masks_only_its_span_and_score_decreases_with_length():
    assert LEXICON.hits(fold("trash in a trash can")) == [(0, 5, "trash")]
    assert (
        LEXICON.score("idiot")[0]
        > 0.7
        > LEXICON.score(f"idiot {random_text(1, 500)}")[0]
    )


def test_scoring_and_filtering_handle_edge_cases(spark):
    texts = [*ODD_TEXTS, "fine " * 50_000 + "idiot " * 5_000]
    scored = toxicity.score_toxicity(make_documents(spark, texts), LEXICON)
    assert values_by_id(scored, "predicted") == [0] * len(ODD_TEXTS) + [1]

    rows = [(None, None, "old", 1)] * 2 + [(2, "idiot", "old", 1)]
    docs = table(spark, rows, "doc_id long, text string, score string, row int")
    assert toxicity.drop_toxic(docs, LEXICON).collect() == rows[:2]
    assert toxicity.drop_toxic(docs.limit(0), LEXICON).isEmpty()


def test_learns_terms_stems_and_exceptions(spark):
    def make_text(seed: int, phrase: str) -> str:
        return f"{random_text(seed, 30)} {phrase} {random_text(-seed - 1000, 30)}"

    rows = [(n, make_text(n, f"trash {random_text(n, 1)} trash"), 1) for n in range(30)]
    rows += [
        (n, make_text(n, f"zwyx{random_text(n, 1)} zwyx{random_text(n + 500, 1)}"), 1)
        for n in range(30, 60)
    ]
    rows += [
        (n, make_text(n, "trash can" if n < 75 else ""), 0) for n in range(60, 300)
    ]
    rows += [(300, None, 0), (301, "", 1), (302, "unlabelled", None)]
    docs = table(spark, rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs, docs)
    assert "trash can" in lexicon.exceptions
    scores = [
        lexicon.score(make_text(900, phrase))[0]
        for phrase in ("tr4sh, trash", "zwyxa zwyxo")
    ]
    assert min(scores) > 0.7 > lexicon.score(make_text(900, "trash can, trash can"))[0]
    assert toxicity.learn_lexicon(docs, docs.limit(0)).weights == {}


def test_held_out_accuracy_on_sample_documents(spark, sample_data):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_data).collect()
    }
    assert all(
        row.held_out == (crc32(str(n).encode()) % 3 == 1) for n, row in rows.items()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_records(sample_data, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.predicted) for label, row in labeled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
