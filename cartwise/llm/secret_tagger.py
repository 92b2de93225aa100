"""BIO (begin, inside, outside) token tagging for secret detection."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from cartwise.llm import crf
from cartwise.llm.secret_examples import Example
from cartwise.llm.tasks import BoundedCache

# Relative positions of the context tokens used for shape and word features.
SHAPE_OFFSETS = (-2, -1, 0, 1)
WORD_OFFSETS = (-5, -4, -3, -2, -1, 0, 1)
MIN_WORD_COUNT = 8
MIN_SECRET_CHARS = 6
FILE_KINDS = PROSE, SETTINGS, CODE = range(3)

# An alphanumeric run or any other single character, including leading whitespace.
_TOKEN = re.compile(r"\s*(?:[^\W_]+|\S)")
# Text is tokenized in blocks to bound memory use. Each block extends to a token boundary.
_BLOCK = re.compile(rf"(?s).{{1,65536}}(?:{_TOKEN.pattern})?")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Minimum average part length of a compound identifier. Random strings split into shorter parts.
_NAME_PART_CHARS = 3.5
_SETTING = re.compile(r"""[\s"-]{0,20}[\w.-]{1,80}"? ?[:=]""")
_MARGIN = max(map(abs, SHAPE_OFFSETS + WORD_OFFSETS))
_SHAPE_BITS = 20


def tokenize(text: str) -> Iterator[str]:
    blocks = _BLOCK.finditer(text.rstrip())
    return chain.from_iterable(_TOKEN.findall(block[0]) for block in blocks)


def shape_of(token: str) -> tuple[int, str, int]:
    """Return a token's leading whitespace type, character class and length bucket."""
    stripped = token.lstrip()
    spacing = (len(stripped) < len(token)) + ("\n" in token)
    if stripped.isalpha() and (
        stripped.islower() or stripped.istitle() or not stripped.isascii()
    ):
        kind = "word"
    elif stripped.isalpha() and stripped.isupper():
        kind = "upper"
    elif stripped.isdigit():
        kind = "digits"
    elif not stripped.isalnum():
        kind = stripped if stripped in string.punctuation else "sign"
    elif _HEX.fullmatch(stripped):
        kind = "hex"
    elif len(stripped) < _NAME_PART_CHARS * len(
        _NAME_PART.findall(stripped.rstrip(string.digits))
    ):
        kind = "mixed"
    else:
        kind = "numbered" if stripped[-1].isdigit() else "compound"
    return spacing, kind, min(len(stripped).bit_length(), 6)


def detect_file_kind(text: str) -> int:
    lines = text.rstrip().split("\n")
    if 2 * sum(line.endswith((";", "{", "}")) for line in lines) >= len(lines):
        return CODE
    return (
        SETTINGS
        if 2 * sum(map(bool, map(_SETTING.match, lines))) >= len(lines)
        else PROSE
    )


class SecretTagger:
    """A conditional random field (CRF) trained on texts labelled with secret spans."""

    def __init__(self, examples: Iterable[Example]):
        tokenized = [(text, list(tokenize(text)), spans) for text, spans in examples]
        all_tokens = [token for _, tokens, _ in tokenized for token in tokens]
        word_counts = Counter(token.lstrip().lower() for token in all_tokens)
        vocabulary = sorted(
            word for word, count in word_counts.items() if count >= MIN_WORD_COUNT
        )
        # Id 0 is reserved for padding and id 1 for out-of-vocabulary values.
        self._words = {word: word_id for word_id, word in enumerate(vocabulary, 2)}
        self._shapes = {
            s: shape_id
            for shape_id, s in enumerate(sorted({*map(shape_of, {*all_tokens})}), 2)
        }
        self._stride = max(len(self._words), len(self._shapes)) + 2
        self._codes = BoundedCache(self._code)
        sequences = [
            (np.stack(list(self._features(text))), _spans_to_tags(tokens, spans))
            for text, tokens, spans in tokenized
        ]
        n_templates = len(SHAPE_OFFSETS) + len(WORD_OFFSETS) + len(FILE_KINDS)
        # Whitespace ends a secret, so a run of unusual words is never tagged as a single secret.
        spaced_shape_ids = [
            shape_id for (spacing, *_), shape_id in self._shapes.items() if spacing
        ]
        never_inside = [
            kind * self._stride + shape_id
            for kind in FILE_KINDS
            for shape_id in spaced_shape_ids
        ]
        self.model = crf.train(sequences, n_templates * self._stride, never_inside)
        self._codes.clear()

    def _code(self, token: str) -> int:
        word_id = self._words.get(token.lstrip().lower(), 1)
        return word_id << _SHAPE_BITS | self._shapes.get(shape_of(token), 1)

    def _features(self, text: str) -> Iterator[np.ndarray]:
        """Yield feature ids per template: context shapes, context words and shape by file kind."""
        codes = np.fromiter(map(self._codes.__getitem__, tokenize(text)), np.intp)
        words, shapes = np.zeros((2, len(codes) + 2 * _MARGIN), np.int32)
        words[_MARGIN:-_MARGIN], shapes[_MARGIN:-_MARGIN] = np.divmod(
            codes, 1 << _SHAPE_BITS
        )
        context = [(shapes, offset) for offset in SHAPE_OFFSETS]
        context += [(words, offset) for offset in WORD_OFFSETS]
        templates = [
            *enumerate(context, len(FILE_KINDS)),
            (detect_file_kind(text), (shapes, 0)),
        ]
        for template, (values, offset) in templates:
            yield values[
                _MARGIN + offset : _MARGIN + offset + len(codes)
            ] + template * self._stride

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return (start, end) in code points for each secret in the most likely tag sequence."""
        tags = self.model.best_tags(self.model.emissions(self._features(text)))
        secret_indices = np.flatnonzero(tags != crf.OUTSIDE)
        if not len(secret_indices):
            return []
        token_offsets = np.fromiter(
            chain([0], map(len, tokenize(text))), np.intp
        ).cumsum()
        spans = []
        for index in secret_indices:
            token_start, end = token_offsets[index : index + 2].tolist()
            extends_span = (
                tags[index] == crf.INSIDE and spans and spans[-1][1] == token_start
            )
            start = (
                spans.pop()[0]
                if extends_span
                else end - len(text[token_start:end].lstrip())
            )
            spans.append((start, end))
        return [(start, end) for start, end in spans if end - start >= MIN_SECRET_CHARS]


def _spans_to_tags(tokens: list[str], spans: list[tuple[int, int]]) -> np.ndarray:
    end_offsets = np.cumsum([len(token) for token in tokens])
    tags = np.full(len(tokens), crf.OUTSIDE)
    for start, end in spans:
        first, last = np.searchsorted(end_offsets, (start + 1, end))
        for index in range(first, last + 1):
            tags[index] = (
                crf.BEGIN
                if index == first or tokens[index][0].isspace()
                else crf.INSIDE
            )
    return tags
