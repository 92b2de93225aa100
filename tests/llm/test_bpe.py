from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwise.llm import bpe, queries
from cartwise.llm.vocabularies import get_tokenizer_path
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpus import ODD_TEXTS, make_documents, read_records, table


@pytest.fixture(scope="module")
def own() -> bpe.WordBpe:
    return bpe.WordBpe(get_tokenizer_path(queries.BPE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(queries.BPE_VOCABULARY))


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=400)
@given(st.text() | st.text("aeinorst!.'o ", max_size=60))
def test_token_ids_match_reference_tokenizer(own, library, text):
    assert own.encode(text.encode()).tolist() == round_trip(library, text)[0]


def test_merges_ties_left_to_right_and_skips_unreachable_tokens():
    vocab = dict(enumerate(["a", "b", "aa", "ab", "aab"]))
    encoder = bpe.PrefixEncoder(vocab, [(0, 0, 2), (0, 1, 3), (0, 3, 4)])
    assert encoder.encode("aaaaa") == [2, 2, 0]
    assert encoder.encode("aab") == [2, 1]


def test_handles_edge_case_texts_and_special_tokens(spark, own, library):
    texts = [*ODD_TEXTS, "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 2024!!!'ll"]
    result = bpe.decode(bpe.encode(make_documents(spark, texts), own), own)
    expected = [
        (doc_id, *round_trip(library, text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(result.drop("text"), expected)
    assert physical_plan(result).count("ArrowEvalPython (") == 1


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, own):
    docs = table(
        spark,
        [(None, "A", "old", 1)] * 2,
        "doc_id long, text string, ids string, decoded int",
    )
    assert (
        bpe.decode(bpe.encode(docs, own), own).collect()
        == [(None, "A", [320], "a</w>")] * 2
    )
    assert bpe.encode(docs.limit(0), own).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark, own):
    df = table(spark, [([320, None, -1, 10**6, 321],), (None,)], "ids array<int>")
    assert [row.decoded for row in bpe.decode(df, own).collect()] == ["a</w> b</w>", ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(get_tokenizer_path(queries.PIECE_VOCABULARY))


def test_document_digests_match_reference_tokenizer(spark, tiny_data, library):
    expected = []
    for doc in read_records(tiny_data, "documents"):
        ids, decoded = round_trip(library, doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, tiny_data), expected)
