"""Weighted lexicon matching with an Aho-Corasick automaton on normalized, deobfuscated text."""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Added to the word count so that a single match does not dominate the score of a short text.
LENGTH_PRIOR = 100

# Maps lowercase Cyrillic, Greek and phonetic letters to their Latin homoglyphs.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһԛԝӏ", "abekmhopctyxijsdhqwl")),
    **dict(zip("αβγεηικμνορτυχω", "abyenikmvoptuxw")),
    **dict(zip("ɑɡɩɪʟᴏᴜ", "agiilou")),
}
# Uppercase Greek letters whose Latin homoglyph differs from that of their lowercase form.
CAPITAL_HOMOGLYPHS = dict(zip("ΖΗΝΥ", "ZHNY"))
# Leetspeak substitutions. "1" can mean "i" or "l", so both letters are normalized to "i".
SUBSTITUTES = str.maketrans("0134578@$!", "oieastbasi")

_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_CAPITAL_AMID_LATIN = re.compile(
    f"[{''.join(CAPITAL_HOMOGLYPHS)}](?:(?<=[A-Za-z].)|(?=[A-Za-z]))"
)
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!]+")
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_ASCII_FOLD_TABLE = bytes.maketrans(b"l" + _SEPARATORS, b"i" + b" " * len(_SEPARATORS))


def _replace_homoglyph(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    return HOMOGLYPHS.get(match[0], match[0]) if category[0] in "LMN" else " "


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak, skipping standalone numbers and stripping word-final punctuation."""
    if run.string[run.end()].isalpha():
        return run[0].translate(SUBSTITUTES)
    if run.string[run.start() - 1].isalpha():
        return run[0].rstrip("@$!").translate(SUBSTITUTES)
    return run[0]


def fold(text: str) -> str:
    """Normalize case, homoglyphs, leetspeak and word separators, and drop invisible characters."""
    normalized = unicodedata.normalize("NFKC", f" {text} ")
    folded = _CAPITAL_AMID_LATIN.sub(
        lambda match: CAPITAL_HOMOGLYPHS[match[0]], normalized
    ).casefold()
    folded = _SUBSTITUTE_RUN.sub(
        _decode_leetspeak, _NON_LATIN.sub(_replace_homoglyph, folded)
    )
    return b" ".join(folded.encode().translate(_ASCII_FOLD_TABLE).split()).decode()


def length_factor(folded: str) -> float:
    """Return the length normalization factor applied to each match in a folded text."""
    return LENGTH_PRIOR / (LENGTH_PRIOR + folded.count(" ") + 1)


class Lexicon:
    """Weighted terms with an allowlist of phrases (``exceptions``) in which matches are ignored.

    A term is a word or phrase. A trailing ``*`` makes it a prefix match.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = (),
        bias: float = -4.0,
    ):
        self.weights = dict(weights)
        self.exceptions = sorted(exceptions)
        self.bias = bias
        self._automaton = ahocorasick.Automaton()
        entries = [
            *((term, term) for term in weights),
            *((e, None) for e in self.exceptions),
        ]
        for phrase, term in entries:
            pattern = f" {fold(phrase)}" + ("" if phrase.endswith("*") else " ")
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (len(pattern), len(pattern.strip()), term)
                )
        self._automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[int, int, str]]:
        """Return (start, end, term) for each match in a folded text not covered by exceptions."""
        if not len(self._automaton):
            return []
        matches, allowed_offsets = [], set()
        for end_index, (padded_length, length, term) in self._automaton.iter(
            f" {folded} "
        ):
            start = end_index + 1 - padded_length
            if term is None:
                allowed_offsets.update(range(start, start + length))
            else:
                matches.append((start, start + length, term))
        return [
            hit for hit in matches if not allowed_offsets.issuperset(range(*hit[:2]))
        ]

    def score(self, text: str) -> tuple[float, int]:
        """Return the toxicity probability of a text and its hit count."""
        folded = fold(text)
        hits = self.hits(folded)
        weighted_sum = sum(self.weights[term] for *_, term in hits) * length_factor(
            folded
        )
        return (1 + math.tanh((self.bias + weighted_sum) / 2)) / 2, len(
            {start for start, *_ in hits}
        )
