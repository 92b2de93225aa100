"""Secret detection and redaction using regex patterns, supplemented by a trained tagger."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    regexp_extract_all,
    xxhash64,
)

from cartwise.llm.columns import bounded_sample, to_utf8_bytes, text_or_empty
from cartwise.llm.secret_examples import Example, generate_synthetic_examples
from cartwise.llm.secret_tagger import SecretTagger
from cartwise.llm.tasks import make_column_udf, broadcast_model

MAX_LINES = 1_000
SYNTHETIC_EXAMPLE_COUNT = 5_000
LINE_CHARS = 100
PLACEHOLDER = "[SECRET]"

KINDS = ("assign", "access", "hex", "tagged")
_SECRET_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# Entries are (kind, pattern, minimum secret length). Group 1 captures the secret.
_PATTERNS = (
    ("assign", _SECRET_ASSIGNMENT, 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f][0-9a-f]{23,})"), 24),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, with_names: bool = False) -> list[Span]:
    """Find credential assignments, cloud access keys and long hexadecimal strings.

    If ``with_names`` is true, an assignment's span starts at the name instead of the value.
    """
    has_assignment = ":" in text or "=" in text
    return [
        Span(kind, *match.span(0 if with_names else 1))
        for kind, pattern, min_length in _PATTERNS
        if has_assignment or pattern is not _SECRET_ASSIGNMENT
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def find_secret_spans(
    text: str, tagger: SecretTagger, with_names: bool = False
) -> list[Span]:
    """Return regex spans plus tagger spans they do not fully cover, sorted by start and kind."""
    spans = find_pattern_spans(text, with_names)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        Span("tagged", *span)
        for span in tagger.spans(text)
        if 0 in covered[slice(*span)]
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def train_tagger(
    docs: DataFrame, labelled: Iterable[Example] = (), max_lines: int = MAX_LINES
) -> SecretTagger:
    """Train a secret tagger using background text sampled from ``docs``.

    Up to ``max_lines`` short lines are sampled by hash and weakly labelled with the regex patterns.
    The training set combines the matching lines, synthetic credentials embedded in the other lines,
    and any ``labelled`` examples. An empty corpus still produces a working tagger.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), col("doc_id"), max_lines)
    chunks = regexp_extract_all(
        text_or_empty("text"), lit(rf"(?<!\S)\S.{{0,{LINE_CHARS}}}(?!\S)"), 0
    )
    unique_lines = (
        sample.select(explode_outer(chunks).alias("line")).dropna().distinct()
    )
    lines = [
        row.line
        for row in unique_lines.orderBy(xxhash64("line")).limit(max_lines).collect()
    ]
    weak_examples = [
        (line, [span[1:] for span in find_pattern_spans(line)]) for line in lines
    ]
    synthetic = generate_synthetic_examples(
        SYNTHETIC_EXAMPLE_COUNT, [line for line, spans in weak_examples if not spans]
    )
    return SecretTagger(
        [*labelled, *(example for example in weak_examples if example[1]), *synthetic]
    )


def scan_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_col: str = "text",
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's kind, start and exclusive end in code points.

    The full text is scanned, without a shuffle. Spans of different kinds may overlap; those with
    the same start follow the order of `KINDS`. Null and empty texts have no spans. Duplicate rows
    get the same result, empty input gives empty output, and an existing ``secrets`` column is
    overwritten. If ``with_names`` is true, an assignment's span starts at the name instead of the
    value.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    scan_udf = make_column_udf(
        docs.sparkSession,
        lambda raw: find_secret_spans(
            raw.decode(errors="replace"), broadcast_tagger.value, with_names
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", scan_udf(to_utf8_bytes(text_col)))


def redact_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans.

    Texts without secrets, including nulls, are unchanged.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact_text(raw: bytes) -> str | None:
        text = raw.decode(errors="replace")
        clean_parts, offset = [], 0
        for _, start, end in find_secret_spans(text, broadcast_tagger.value):
            if start >= offset:
                clean_parts.append(text[offset:start])
            offset = max(offset, end)
        return placeholder.join([*clean_parts, text[offset:]]) if clean_parts else None

    redact_udf = make_column_udf(docs.sparkSession, redact_text, "string")
    return docs.withColumn(
        text_col, coalesce(redact_udf(to_utf8_bytes(text_col)), text_col)
    )
