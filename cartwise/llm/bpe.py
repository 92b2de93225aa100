"""Byte-pair encoding (BPE) by dynamic programming over the prefixes of each word.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
i.e. re-encodes to the same two tokens. An Aho-Corasick automaton lists the tokens ending at each
position, and exactly one is compatible with the last token of the preceding prefix. Storing that
token for every prefix and backtracking yields the same ids as iterative merging, in linear time.
"""

import re
from array import array
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, concat_ws, get, lit, split, transform
from tokenizers import Regex, normalizers, pre_tokenizers

from cartwise.llm.columns import to_utf8_bytes
from cartwise.llm.tasks import (
    MEMO_ENTRIES,
    BoundedCache,
    make_column_udf,
    broadcast_model,
)
from cartwise.llm.vocabularies import read_tokenizer, token_bytes

_SYMBOL_RANK = -1
_NO_MERGE_RANK = float("inf")
_LAST_LATIN = "\u024f"


class PrefixEncoder:
    """Encodes symbol strings, given each token's symbols and the merges in rank order."""

    def __init__(
        self, token_symbols: Mapping[int, str], merges: Iterable[tuple[int, int, int]]
    ):
        self._ranks = {
            token: _SYMBOL_RANK for token, s in token_symbols.items() if len(s) == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[tuple[int, int], int] = {}
        known_tokens = set(self._ranks)
        for rank, (left, right, token) in enumerate(merges):
            if (
                left not in known_tokens
                or right not in known_tokens
                or token in known_tokens
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            known_tokens.add(token)
            pair = left, right
            # Skip unreachable tokens, whose parts are never adjacent during encoding.
            if left in self._ranks and right in self._ranks and self._stay_apart(pair):
                self._ranks[token], self._parts[token], self._merge_ranks[pair] = (
                    rank,
                    pair,
                    rank,
                )

        self._lengths = {token: len(token_symbols[token]) for token in self._ranks}
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._ranks:
            self._suffixes.add_word(token_symbols[token], token)
        self._suffixes.make_automaton()
        self._compatible = BoundedCache(self._stay_apart, MEMO_ENTRIES // 2)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check that no earlier merge crosses the token boundary by undoing merges in reverse."""
        (left, right), rank_limit = pair, _NO_MERGE_RANK
        while self._merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            if left_rank > right_rank:
                left, rank_limit = self._parts[left][1], left_rank
            elif right_rank == _SYMBOL_RANK:
                return True
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right = self._parts[right][0]
                rank_limit = right_rank + 1
        return False

    def encode(self, symbols: str) -> list[int]:
        lengths = self._lengths
        compatible = self._compatible
        last_tokens: list[int] = []
        for end, token in self._suffixes.iter(symbols):
            if end == len(last_tokens):
                prev_end = end - lengths[token]
                if prev_end < 0 or compatible[last_tokens[prev_end], token]:
                    last_tokens.append(token)
        tokens, end = [], len(symbols) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return tokens[::-1]


def _bytes_to_symbols(raw: bytes, ends_word: bool) -> str:
    """Map each byte to a character, adding 256 to a word's last byte to mark the end of the word."""
    return raw[:-1].decode("latin-1") + chr(raw[-1] + 256 * ends_word)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _get_step_types(config: dict | None, key: str) -> list[str]:
    return [step["type"] for step in (config or {}).get(key, [])]


class WordBpe:
    """A lower-casing byte-level BPE tokenizer with end-of-word suffixes, from ``tokenizer.json``."""

    def __init__(self, path: str):
        config = read_tokenizer(path)
        model = config["model"]
        word_suffix = model.get("end_of_word_suffix")
        if not (
            word_suffix
            and _get_step_types(config["normalizer"], "normalizers")
            == ["NFC", "Replace", "Lowercase"]
            and _get_step_types(config["pre_tokenizer"], "pretokenizers")
            == ["Split", "ByteLevel"]
            and config["decoder"] is None
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )

        vocab = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = {
            token_id: token for token, token_id in {**vocab, **special_tokens}.items()
        }
        token_symbols = {
            token_id: _bytes_to_symbols(
                token_bytes(token.removesuffix(word_suffix)),
                token.endswith(word_suffix),
            )
            for token, token_id in vocab.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = PrefixEncoder(
            token_symbols, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        self._special_ids = {
            token.encode(): _pack_ids([token_id])
            for token, token_id in special_tokens.items()
        }
        special_patterns = map(
            re.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._around_special = re.compile(
            b"(%s)" % (b"|".join(special_patterns) or b"(?!)")
        )
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_word = regex.compile(pattern)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._chunk_ids = BoundedCache(self._encode_chunk)

    def _encode_word(self, word: str) -> bytes:
        return _pack_ids(self._encoder.encode(_bytes_to_symbols(word.encode(), True)))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if max(text) > _LAST_LATIN:
            # Unicode versions differ outside the Latin range, so use the tables in `tokenizers`.
            words = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(text)
            )
            return b"".join(self._encode_word(word) for word, _ in words)
        lowered = text.lower()
        words = [lowered] if lowered.isalpha() else self._latin_word.findall(lowered)
        if words == [text]:
            return self._encode_word(text)
        # Each word is also a valid chunk, so words and chunks share one cache.
        return b"".join([self._chunk_ids[word.encode()] for word in words])

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids chunk by chunk, since no token spans whitespace."""
        parts = (
            self._special_ids.get(part)
            or b"".join(map(self._chunk_ids.__getitem__, part.split()))
            for part in self._around_special.split(text)
        )
        return np.frombuffer(b"".join(parts), np.int32)


def encode(docs: DataFrame, tokenizer: WordBpe, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column with each document's token ids, without a shuffle.

    No special tokens are inserted and there is no truncation or padding; special tokens already in
    the text map to their ids. Null and empty texts produce empty arrays. Duplicate rows are encoded
    identically, empty input produces empty output, and an existing ``ids`` column is overwritten.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    encode_udf = make_column_udf(
        docs.sparkSession,
        lambda raw: broadcast_tokenizer.value.encode(raw),
        "array<int>",
    )
    return docs.withColumn("ids", encode_udf(to_utf8_bytes(text_col)))


def decode(df: DataFrame, tokenizer: WordBpe, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the raw vocabulary tokens joined by spaces.

    Null and unknown ids are skipped, a null array produces an empty string, and an existing
    ``decoded`` column is overwritten. This runs in the JVM.
    """
    vocab_size = max(tokenizer.tokens) + 1
    vocab_text = " ".join(
        tokenizer.tokens.get(token_id, "") for token_id in range(vocab_size)
    )
    vocab = split(lit(vocab_text), " ")
    tokens = transform(ids_col, lambda token_id: get(vocab, token_id))
    if len(tokenizer.tokens) < vocab_size:
        tokens = array_remove(tokens, "")
    return df.withColumn("decoded", concat_ws(" ", tokens))
