"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node for the suffix
that remains after popping the longest matching tokens, and each node stores how many are popped
(Song et al., "Fast WordPiece Tokenization", 2021). Matching never backtracks over a word's bytes.
"""

from collections import deque
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame

from cartwise.llm.columns import to_utf8_bytes, with_fields
from cartwise.llm.tasks import BoundedCache, make_column_udf, broadcast_model
from cartwise.llm.vocabularies import read_tokenizer, token_bytes

# A word is a run of characters without whitespace or punctuation, or a single punctuation mark.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_START, _CONTINUE, _NOWHERE = 0, 1, -1
# Word, token and unknown counts are packed into bit fields of this width and summed together.
_FIELD_BITS = 32


class WordPieces:
    """A longest-match automaton over word-initial and continuation tokens."""

    def __init__(
        self, initial_tokens: Iterable[bytes], continuation_tokens: Iterable[bytes]
    ):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, token) for token in initial_tokens}
        terminal_nodes |= {
            self._insert(_CONTINUE, token) for token in continuation_tokens
        }
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)
        self._chunk_counts = BoundedCache(self._count_chunk)

    @classmethod
    def from_file(cls, path: str) -> "WordPieces":
        """Load a WordPiece or byte-level BPE ``tokenizer.json``. Matching is case-sensitive.

        In a byte-level vocabulary, single bytes and tokens with a leading space are word-initial.
        """
        model = read_tokenizer(path)["model"]
        if model["type"] == "WordPiece":
            prefix = model["continuing_subword_prefix"].encode()
            tokens = [token.encode() for token in model["vocab"]]
            return cls(
                tokens, [t[len(prefix) :] for t in tokens if t.startswith(prefix)]
            )
        if model["type"] != "BPE" or model.get("end_of_word_suffix"):
            raise ValueError(
                f"{path} does not tell pieces that start a word from the others"
            )
        tokens = [token_bytes(token) for token in model["vocab"]]
        initial_tokens = [
            t.removeprefix(b" ") for t in tokens if t.startswith(b" ") or len(t) == 1
        ]
        return cls(initial_tokens, [t for t in tokens if not t.startswith(b" ")])

    def _insert(self, node: int, token: bytes) -> int:
        for byte in token:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._fall(parent, byte)
                )
                self._failure[node], self._popped[node] = link

    def _fall(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches. Return (next node, popped token count)."""
        n_popped = 0
        while (target := self._failure[node]) != _NOWHERE:
            n_popped += self._popped[node]
            if byte in self._children[target]:
                return self._children[target][byte], n_popped
            node = target
        return _NOWHERE, 0

    def pieces_in(self, word: bytes) -> int | None:
        """Return the token count of a non-empty word, or None if greedy matching fails."""
        children = self._children
        node = _START
        n_tokens = 0
        for byte in word:
            if byte in children[node]:
                node = children[node][byte]
                continue
            node, n_popped = self._fall(node, byte)
            if node == _NOWHERE:
                return None
            n_tokens += n_popped
        while node not in (_CONTINUE, _NOWHERE):
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return n_tokens if node == _CONTINUE else None

    def _count_chunk(self, chunk: bytes) -> int:
        text = chunk.decode(errors="replace")
        words = [text] if text.isalnum() else _WORD.findall(text)
        token_counts = [self.pieces_in(word.encode()) for word in words]
        n_unknown = token_counts.count(None)
        return (
            len(words) << _FIELD_BITS | sum(filter(None, token_counts)) + n_unknown
        ) << _FIELD_BITS | n_unknown

    def counts(self, text: bytes) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts of a UTF-8 text."""
        packed = sum(map(self._chunk_counts.__getitem__, text.split()))
        high_bits, n_unknown = divmod(packed, 1 << _FIELD_BITS)
        return *divmod(high_bits, 1 << _FIELD_BITS), n_unknown


def count_tokens(
    docs: DataFrame, tokenizer: WordPieces, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Null and empty texts have zero
    counts, and texts and words are never truncated. Duplicate rows get identical counts, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    count_udf = make_column_udf(
        docs.sparkSession,
        lambda raw: broadcast_tokenizer.value.counts(raw),
        "n_words long, n_tokens long, n_unknown long",
    )
    return with_fields(docs, count_udf(to_utf8_bytes(text_col)))
