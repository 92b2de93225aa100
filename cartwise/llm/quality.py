"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Fixed base rules reject texts that are too short or too repetitive. The other rules are tightened
together over a grid of strictness levels (the ``rung`` column). On labelled documents, an exact
binomial test certifies the levels that reject at most a given fraction of a stratum's good documents
(Angelopoulos et al., "Learn then Test", 2021). Levels are nested, so testing them from loose to
strict needs no multiple-testing correction; a Bonferroni correction is applied across strata.
Everything here runs in the JVM.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartwise.llm.columns import let, text_or_empty, with_fields
from cartwise.operators.groups import top_per_group
from cartwise.operators.joins import lookup_join, unique_column_name
from cartwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STRICTNESS_LEVELS = 50
_BISECTIONS = 30
_POSITION_MASK = (1 << 30) - 1


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``count / per`` exceeds a cutoff from ``loosest`` to ``strictest``."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        return self.loosest - level * (
            (self.loosest - self.strictest) / STRICTNESS_LEVELS
        )

    def first_rung(self) -> Column:
        """Return the loosest level that rejects a row, or ``STRICTNESS_LEVELS + 1`` if none."""
        ratio = coalesce(try_divide(self.count, self.per), lit(0.0))
        level = (
            floor(
                (self.loosest - ratio)
                / (self.loosest - self.strictest)
                * STRICTNESS_LEVELS
            )
            + 1
        )
        return least(greatest(level, lit(0)), lit(STRICTNESS_LEVELS + 1)).cast("int")


RULES = (
    Rule("symbols", "n_symbols", "n_words", loosest=1.0, strictest=0.02),
    Rule("capitals", "n_capitals", "word_chars", loosest=0.8, strictest=0.1),
    Rule("non_letters", "n_non_letters", "word_chars", loosest=0.8, strictest=0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", loosest=0.8, strictest=0.2),
    Rule("word_length", "word_chars", "n_words", loosest=30.0, strictest=10.0),
)


def _filter_duplicates_by_key(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def keep_duplicates(items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(items, index - 1)), key(get(items, index + 1))
            )

        return F.filter(items, is_duplicate)

    return let(sorted_items, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Hashes are sorted first, with positions packed into their low bits, so only a few candidate
    n-grams need a string comparison.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def hash_with_position(start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK) + start

    def to_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(sequence(lit(0), size(words) - WINDOW_WORDS), hash_with_position)
    candidates = _filter_duplicates_by_key(
        sort_array(hashes), lambda h: h.bitwiseAND(~_POSITION_MASK)
    )
    starts = transform(candidates, lambda h: h.bitwiseAND(_POSITION_MASK).cast("int"))
    duplicates = _filter_duplicates_by_key(
        sort_array(transform(starts, to_struct)), lambda x: x["text"]
    )
    total = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > WINDOW_WORDS, total).otherwise(0)


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metrics used by the rules, ``text_hash`` and ``base_failed``, without a shuffle.

    Metrics cover the full text, with lengths in code points. Null and empty texts have zero counts
    and fail the base rules. Existing columns with the same names are overwritten.
    """
    text = text_or_empty(text_col)

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "text_hash": xxhash64(text),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    fields = let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )
    failure_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_fields(docs, fields).withColumn("base_failed", expr(failure_expr))


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact P(X <= ``successes``), summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k * probability / (1 - probability))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * log1p(-probability)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), successes), initial, add_term)["total"]
    return exp(when(successes > 0, log_cdf).otherwise(log_p_zero))


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Find by bisection the success probability at which P(X <= ``successes``) is ``alpha``."""

    def bisect(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(lit(0.5), step)
        return when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(_BISECTIONS)), lit(1.0), bisect)


def _stratum_key(strata: Sequence[str]) -> Column:
    """Build a null-safe struct key, so that null values form their own stratum."""
    return struct(*strata)


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select a strictness level (``rung``) and its ``cutoffs`` for each certifiable ``stratum``.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 or 0. The cutoff grid is fixed in advance, so
    all labels are held-out data. With probability ``confidence``, jointly across strata, the
    rejection rate among good texts that pass the base rules is at most ``risk_bound``, which is at
    most ``max_false_rejection``. Strata with too few labels to certify this are ``pooled`` and share
    one guarantee. The certified level with the fewest errors on the labels is selected, with ties
    going to the looser level. Duplicate texts count once and are good if any copy is labelled good.
    Null labels are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection rate and the confidence must lie between 0 and 1"
        )
    reject_level = array_min(array(*(rule.first_rung() for rule in rules)))
    candidates = metrics.filter("NOT base_failed").select(
        "doc_id",
        "text_hash",
        _stratum_key(strata).alias("stratum"),
        reject_level.alias("rung"),
    )
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    texts = (
        candidates.join(valid_labels, "doc_id")
        .groupBy("stratum", "rung", "text_hash")
        .agg(F.max("good").alias("good"))
    )
    agg_exprs = [F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")]
    histogram = materialize(texts.groupBy("stratum", "rung").agg(*agg_exprs))

    alpha = (1 - confidence) / max(1, histogram.select("stratum").distinct().count())
    min_samples = math.log(alpha) / math.log1p(-max_false_rejection)
    is_pooled = F.sum("good").over(Window.partitionBy("stratum")) < min_samples
    pool = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("stratum")
    )
    histogram = histogram.withColumn("pool", pool)

    best_levels = _select_best_certified_level(histogram, max_false_rejection, alpha)
    cutoffs = struct(*(rule.cutoff(col("rung")).alias(rule.name) for rule in rules))
    stratum_pools = histogram.select("stratum", "pool").distinct()
    stats_cols = ["n_good", "good_rejected", "bad_rejected", "risk_bound"]
    return lookup_join(stratum_pools, materialize(best_levels), ["pool"]).select(
        "stratum", "pool.pooled", "rung", cutoffs.alias("cutoffs"), *stats_cols
    )


def _select_best_certified_level(
    histogram: DataFrame, max_risk: float, alpha: float
) -> DataFrame:
    """Select the certified strictness level with the fewest errors for each pool.

    A pool has one row per level, so window partitions stay small regardless of the label count.
    """
    level_grid = (
        histogram.select("pool")
        .distinct()
        .selectExpr(
            "pool",
            f"explode(sequence(0, {STRICTNESS_LEVELS})) AS rung",
            "0L AS good",
            "0L AS bad",
        )
    )
    level_counts = (
        histogram.drop("stratum")
        .unionByName(level_grid)
        .groupBy("pool", "rung")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    pool_window = Window.partitionBy("pool")
    cumulative_window = pool_window.orderBy("rung")
    rejection_counts = level_counts.select(
        "pool",
        "rung",
        F.sum("good").over(pool_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    false_rejects = col("good_rejected")
    trials = col("n_good")
    is_certified = when(
        false_rejects < trials * max_risk,
        binomial_cdf(false_rejects, trials, lit(max_risk)) <= alpha,
    )
    order_by = [false_rejects - col("bad_rejected"), "rung"]
    best = top_per_group(rejection_counts.filter(is_certified), ["pool"], order_by, 1)
    return best.withColumn(
        "risk_bound", clopper_pearson_upper_bound(false_rejects, trials, alpha)
    )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and the stratum's ``risk_bound`` to each row of ``metrics``.

    A ratio equal to its cutoff passes. A stratum without certified cutoffs uses only the base rules
    and has a null bound. Duplicate rows get the same result, empty input gives empty output, and
    existing columns with the same names are overwritten.
    """
    join_key = unique_column_name("stratum", metrics)
    level_col = unique_column_name("chosen", metrics)
    lookup = cutoffs.select("stratum", struct("rung", "risk_bound")).toDF(
        join_key, level_col
    )
    joined = lookup_join(
        metrics.withColumn(join_key, _stratum_key(strata)), lookup, [join_key], "left"
    )
    checks = [
        when(r.first_rung() <= col(level_col)["rung"], lit(r.name)) for r in rules
    ]
    failed_rules = array_compact(array(*checks))
    output_cols = {
        "kept": ~col("base_failed") & (size(failed_rules) == 0),
        "failed_rules": failed_rules,
        "risk_bound": col(level_col)["risk_bound"],
    }
    return joined.withColumns(output_cols).drop(join_key, level_col)
