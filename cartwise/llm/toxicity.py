"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode_outer, log, struct, when
from xxhash import xxh32_intdigest

from cartwise.llm.columns import bounded_sample, to_utf8_bytes, with_fields
from cartwise.llm.lexicon import Lexicon, fold, length_factor
from cartwise.llm.tasks import make_column_udf, broadcast_model
from cartwise.operators.joins import lookup_join
from cartwise.sources.scratch import materialize, materialized

THRESHOLD = 0.7
MAX_EXAMPLES = 10_000
MAX_TERMS = 3_000

STEM_LENGTHS = range(4, 9)
# Candidate terms must occur in this many toxic examples, with this lift over their clean rate.
MIN_TOXIC_EXAMPLES = 2
MIN_LIFT = 2.0
# A phrase becomes an exception if it occurs in this many clean examples and no toxic ones.
MIN_CLEAN_EXAMPLES = 5
COPY_SHINGLE_WORDS = 5

# The further a term's log-likelihood ratio falls below this value, the more it is regularized.
FULL_EVIDENCE = 8.0
L1_PENALTY = 0.005
L2_PENALTY = 0.003
STEPS = 600


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, ``n_hits`` and ``predicted`` (1 if score >= ``threshold``) without a shuffle.

    Each text is scored as a whole. Null and empty texts score the same as texts with no matches.
    Duplicate rows get identical scores, empty input gives empty output, and existing columns with
    the output names are overwritten.
    """
    broadcast_lexicon = broadcast_model(docs.sparkSession, lexicon)
    score_udf = make_column_udf(
        docs.sparkSession,
        lambda raw: broadcast_lexicon.value.score(raw.decode(errors="replace")),
        "score double, n_hits long",
    )
    scored = with_fields(docs, score_udf(to_utf8_bytes(text_col)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input columns unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(packed, lexicon, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn a lexicon from ``docs`` and the binary ``toxic`` column of ``labels``.

    Samples up to ``max_examples`` labelled documents by a hash of ``doc_id`` and removes
    near-duplicates. Spark selects the ``max_terms`` most discriminative words and stems, and adds
    surrounding phrases that occur only in clean texts to ``exceptions``. Term weights are then
    fitted by non-negative logistic regression. With no toxic examples, the lexicon is empty and
    rejects nothing.
    """
    with materialized(_prepare_examples(docs, labels, max_examples)) as examples:
        terms = _select_toxic_terms(examples, max_terms)
        if not terms:
            return Lexicon({}, exceptions)
        phrases = {
            *exceptions,
            *_find_benign_phrases(examples, Lexicon(terms), max_terms),
        }
        weights, bias = _fit_weights(examples, Lexicon(terms, phrases))
    return Lexicon(
        {t: float(w) for t, w in zip(terms, weights) if w > 0}, phrases, bias
    )


def _prepare_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = materialize(bounded_sample(valid_labels, col("doc_id"), limit))
    normalize_udf = make_column_udf(
        docs.sparkSession, _normalize_with_dedup_key, "folded string, copy_key long"
    )
    labelled = lookup_join(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
    normalized = with_fields(labelled, normalize_udf(to_utf8_bytes("text")))
    return normalized.groupBy("copy_key", "toxic").agg(F.min("folded").alias("folded"))


def _normalize_with_dedup_key(raw: bytes) -> tuple[str, int]:
    """Return the normalized text and its MinHash key, which near-duplicates usually share."""
    normalized = fold(raw.decode(errors="replace"))
    words = normalized.encode().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(COPY_SHINGLE_WORDS, len(words))))
    )
    return normalized, min(map(xxh32_intdigest, map(b" ".join, shingles)), default=0)


def _select_toxic_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the top toxic words and stems by log-likelihood ratio, with confidence capped at 1."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    stems_sql = ", ".join(
        f"if(length(w) >= {n}, left(w, {n}) || '*', w)" for n in STEM_LENGTHS
    )
    terms_sql = f"flatten(transform(array_distinct(split(folded, ' ')), w -> array(w, {stems_sql})))"
    doc_terms = examples.selectExpr(
        "toxic", f"explode_outer(array_distinct({terms_sql})) AS term"
    )
    counts = doc_terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    toxic_freq = col("toxic")
    clean_freq = col("all") - col("toxic")
    lift = (toxic_freq / (n_toxic + 1)) / ((clean_freq + 0.5) / (n_clean + 1))
    candidates = counts.filter(f"term != '' AND toxic >= {MIN_TOXIC_EXAMPLES}").filter(
        lift >= MIN_LIFT
    )

    def compute_class_llr(observed: Column, class_size: int) -> Column:
        expected = col("all") * (class_size + 0.5) / (n_toxic + n_clean + 1)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    llr = (
        compute_class_llr(toxic_freq, n_toxic) + compute_class_llr(clean_freq, n_clean)
    ).alias("evidence")
    top_terms = (
        candidates.select("term", llr).orderBy(desc("evidence"), "term").limit(limit)
    )
    return {term: min(1.0, llr / FULL_EVIDENCE) for term, llr in top_terms.collect()}


def _find_benign_phrases(
    examples: DataFrame, lexicon: Lexicon, limit: int
) -> list[str]:
    broadcast_lexicon = broadcast_model(examples.sparkSession, lexicon)

    def extract_context_phrases(normalized: str) -> list[str]:
        padded, phrases = f"{normalized} ", set()
        for start, end, _ in broadcast_lexicon.value.hits(normalized):
            end = padded.index(" ", end)
            if start:
                phrases.add(padded[padded.rfind(" ", 0, start - 1) + 1 : end])
            if end < len(normalized):
                phrases.add(padded[start : padded.index(" ", end + 1)])
        return list(phrases)

    context_udf = make_column_udf(
        examples.sparkSession, extract_context_phrases, "array<string>"
    )
    doc_phrases = examples.select(
        "toxic", explode_outer(context_udf("folded")).alias("phrase")
    ).dropna()
    counts = doc_phrases.groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    benign = counts.filter(f"toxic = 0 AND all >= {MIN_CLEAN_EXAMPLES}")
    return [
        row.phrase
        for row in benign.orderBy(desc("all"), "phrase").limit(limit).collect()
    ]


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, float]:
    """Fit a multiplier for each term weight, collecting a sparse feature matrix to the driver."""
    broadcast_lexicon = broadcast_model(examples.sparkSession, lexicon)
    term_to_index = {term: index for index, term in enumerate(lexicon.weights)}

    def extract_features(normalized: str) -> tuple[list[int], list[float]]:
        counts = Counter(
            term_to_index[term] for *_, term in broadcast_lexicon.value.hits(normalized)
        )
        factor = length_factor(normalized)
        return list(counts), [count * factor for count in counts.values()]

    features_udf = make_column_udf(
        examples.sparkSession,
        extract_features,
        "terms array<int>, values array<double>",
    )
    table = with_fields(examples, features_udf("folded")).drop("folded").toArrow()
    table = table.sort_by([("copy_key", "ascending"), ("toxic", "ascending")])
    term_indices, values = (
        table[name].combine_chunks() for name in ("terms", "values")
    )
    row_indices = term_indices.value_parent_indices().to_numpy()
    term_indices = term_indices.flatten().to_numpy()
    confidence = np.array(list(lexicon.weights.values()))
    values = values.flatten().to_numpy() * confidence[term_indices]
    coefficients, bias = _fit_regression(
        row_indices, term_indices, values, table["toxic"].to_numpy(), len(term_to_index)
    )
    return coefficients * confidence, bias


def _fit_regression(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit by accelerated projected gradient descent, with step sizes from curvature bounds."""
    row_sums = 1 + np.bincount(row_indices, values, len(labels))
    curvature = (
        np.append(
            np.bincount(term_indices, values * row_sums[row_indices], n_terms),
            row_sums.sum(),
        )
        / 4
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(STEPS):
        logits = lookahead[-1] + np.bincount(
            row_indices, values * lookahead[term_indices], len(labels)
        )
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        loss_gradient = np.bincount(term_indices, values * errors[row_indices], n_terms)
        gradient = np.append(
            loss_gradient + L1_PENALTY + L2_PENALTY * lookahead[:-1], errors.sum()
        )
        updated = lookahead - gradient / (curvature + L2_PENALTY)
        updated[:-1] = np.maximum(updated[:-1], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], float(weights[-1])
