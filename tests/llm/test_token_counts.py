from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cartwise.llm import queries
from cartwise.llm.token_counts import WordPieces, count_tokens
from tests.comparison import physical_plan
from tests.llm.corpus import (
    ODD_TEXTS,
    values_by_id,
    make_documents,
    random_text,
    read_records,
    table,
)

WORDS = st.text("abc", min_size=1, max_size=12).map(str.encode)
PIECES = st.sets(st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=25)


def count_greedy_tokens(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int | None:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return None
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@given(PIECES, PIECES, st.lists(WORDS, max_size=20))
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieces(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.pieces_in(word) == count_greedy_tokens(
            word, initial_pieces, continuation_pieces
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = sorted(
        {*"abdefgiknoprstuvx,!", *random_text(1, 200).split(), "again", "東"}
    )
    tokens = ["[UNK]", *pieces, *(f"##{piece}" for piece in pieces)]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "pieces.json"))

    texts = [
        *ODD_TEXTS[:-2],
        "x" * 300,
        ODD_TEXTS[-1],
        random_text(2, 300).replace("a ", "a, "),
    ]
    result = count_tokens(
        make_documents(spark, texts), WordPieces.from_file(tmp_path / "pieces.json")
    )
    expected = [tokenizer.encode(text or "").ids for text in texts]
    assert values_by_id(result, "n_tokens") == [len(ids) for ids in expected]
    assert values_by_id(result, "n_unknown") == [ids.count(0) for ids in expected]
    assert "Exchange" not in physical_plan(result)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    pieces = WordPieces([b"un"], [b"do"])
    schema = "doc_id long, text string, n_tokens string, fields int"
    docs = table(spark, [(None, "undo redo", "old", 7)] * 2, schema)
    assert count_tokens(docs, pieces).collect() == [(None, "undo redo", 3, 7, 2, 1)] * 2
    assert count_tokens(docs.limit(0), pieces).collect() == []


def test_byte_level_vocabulary_produces_no_unknown_tokens(spark, tiny_data):
    rows = queries.token_counts(spark, tiny_data).collect()
    byte_lengths = {
        doc["doc_id"]: len(doc["text"].encode())
        for doc in read_records(tiny_data, "documents")
    }
    assert len(rows) == len(byte_lengths)
    assert all(
        r.n_unknown == 0 and 0 < r.n_words <= r.n_tokens <= byte_lengths[r.doc_id]
        for r in rows
    )
