"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Both sides are normalised to templates, with a typed placeholder in each such slot. Sliding token
windows of the document and item templates are joined on a hash key. Matches with the same item and
offset form an alignment, which counts only if its slot values are consistent: the same value
wherever the item repeats one, and different values elsewhere. Verbatim matches always count.
Documents with identical matching windows are deduplicated, so each group is aligned only once.
Everything here runs in the JVM.
"""

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    initcap,
    inline_outer,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartwise.llm.columns import let, text_or_empty
from cartwise.operators.groups import top_per_group
from cartwise.operators.joins import lookup_join, bloom_filter_rows, unique_column_name
from cartwise.sources.scratch import materialize

WINDOW_TOKENS = 8
# Shorter items are indistinguishable from ordinary text.
MIN_ITEM_TOKENS = 4
# A leak must match this many of an item's tokens, or this fraction of them for a short item.
MIN_MATCHED_TOKENS = 13
MIN_COVERAGE = 0.8
MIN_CONSISTENCY = 0.8

ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
ROUND_NUMBERS = "zero dozen hundred thousand million billion".split()
NUMBER_WORDS = [
    *ONES,
    *TEENS,
    *TENS,
    *ROUND_NUMBERS,
    *map("-".join, product(TENS, ONES)),
]
# Units of length, mass, volume, time, money and speed. The words also match with a plural s.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso
""".split()
UNIT_FORMS = (
    "inch inches foot feet mm cm m km ft mg g kg lb lbs oz ml l yen mph kph".split()
)
# Words that are capitalised at the start of a question but are not names.
SENTENCE_OPENERS = """
    After And Because Before But Can Did Does Each How If In Is Later On Since So Suppose The Then
    Today What When Where Which While Who Why Yesterday
""".split()

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]{0,40}+"
_OPENER = f"(?:{'|'.join(SENTENCE_OPENERS)})"
# A name is up to three capitalised words. Longer runs are headings and are kept as plain words.
_NAME = (
    rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_OPENER}(?!\p{{L}}))"
    rf"(?:(?<!\p{{Lu}}\p{{Ll}}{{1,20}} )|(?<={_OPENER} ))"
    rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}+(?! {_CAPITALISED})"
)
_OPEN, _CLOSE = "\x02", "\x03"
# A hyphen ends a word, except in a number like twenty-one.
_WORD = rf"[\p{{L}}\p{{M}}]++(?:-(?<=\b(?:{'|'.join(TENS)})-)(?:{'|'.join(ONES)})\b)?+"
_TOKEN = rf"{_WORD}|{_OPEN}[\p{{L}}\p{{M}} ]++{_CLOSE}|\d++(?:[.,]\d++){{0,8}}+"

# Explode windows one block at a time to avoid copying the whole document into every row.
_BLOCK_WINDOWS = 128
# Composite key for a document paired with one variant of an item.
_PAIR_KEY = ["representative", "item_id", "form", "length"]


def tokenize(text: Column) -> Column:
    """Split text into lowercase words, numbers and marked names, dropping punctuation and symbols."""
    marked_text = lower(regexp_replace(text, _NAME, f"{_OPEN}$0{_CLOSE}"))
    return regexp_extract_all(replace(marked_text, lit("ß"), lit("ss")), lit(_TOKEN), 0)


def to_template(tokens: Column) -> Column:
    """Replace each number, name and unit token with a typed placeholder."""
    units = [*UNIT_FORMS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]

    def normalize_token(token: Column) -> Column:
        # In code point order, the name marker sorts before digits, and digits before letters.
        placeholder = when(token < "0", NAME).when(
            (token < "A") | token.isin(NUMBER_WORDS), NUMBER
        )
        return placeholder.when(token.isin(units), UNIT).otherwise(token)

    return transform(tokens, normalize_token)


def _build_windows(texts: DataFrame, widths: Column, window: int) -> DataFrame:
    """Return one row per window of ``text``, with its position, ``tokens``, ``template`` and ``key``.

    The key is a hash of the window's template. Templates that are mostly placeholders are not
    selective enough, so those windows hash their literal tokens instead.
    """

    def split_into_blocks(tokens: Column) -> Column:
        def build_block(block_start: Column) -> Column:
            block_tokens = F.slice(tokens, block_start + 1, _BLOCK_WINDOWS + window - 1)
            return struct(block_start.alias("first"), block_tokens.alias("tokens"))

        return transform(
            sequence(lit(0), size(tokens), lit(_BLOCK_WINDOWS)), build_block
        )

    id_cols = texts.drop("text").columns
    blocks = texts.select(
        *id_cols, inline_outer(let(tokenize(text_or_empty("text")), split_into_blocks))
    )
    blocks = blocks.withColumn("template", to_template(col("tokens")))
    with_width = blocks.withColumn("width", explode_outer(widths))
    max_offset = least(size("tokens") - col("width"), lit(_BLOCK_WINDOWS - 1))
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset))
    windows = with_width.withColumn("start", explode_outer(offsets))

    def get_elements(col_name: str) -> list[Column]:
        return [
            expr(f"if({i} < width, {col_name}[start + {i}], '')") for i in range(window)
        ]

    n_slots = reduce(
        add, (token.startswith("<").cast("int") for token in get_elements("template"))
    )
    token_hash, template_hash = (
        xxhash64(*get_elements(name)) for name in ("tokens", "template")
    )
    key = when(3 * n_slots > 2 * col("width"), token_hash).otherwise(template_hash)
    return windows.filter("start IS NOT NULL").withColumn("key", key)


def _window_columns(prefix: str) -> list[Column]:
    """Return a window's position and content columns. Slicing is deferred until after Bloom filtering."""
    return [
        expr(f"first + start AS {prefix}_position"),
        expr(f"slice(tokens, start + 1, width) AS {prefix}_tokens"),
        expr(f"slice(template, start + 1, width) AS {prefix}_template"),
    ]


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item and its case and punctuation variants, whose detected names differ."""
    text = text_or_empty("text")
    unpunctuated = regexp_replace(text, r"[^\p{L}\p{M}\d]+", " ")
    variants = array_distinct(array(text, lower(text), unpunctuated, initcap(text)))
    items = benchmark.select("item_id", explode(variants).alias("text")).distinct()
    with_length = items.withColumns(
        {"form": xxhash64("text"), "length": size(tokenize(text))}
    )
    eligible_items = with_length.filter(col("length") >= min(MIN_ITEM_TOKENS, window))
    windows = _build_windows(
        eligible_items, array(least("length", lit(window))), window
    )
    return windows.select(
        "key", "item_id", "form", "length", "width", *_window_columns("item")
    )


def _assign_representatives(matched_windows: DataFrame) -> DataFrame:
    """Map each ``document`` to the smallest id with the same windows at the same relative offsets.

    Such documents leak the same items, so a phrase common to many documents and many items is
    joined to those items once per group rather than once per document.
    """
    origins = matched_windows.groupBy("document").agg(
        F.min("doc_position").alias("origin")
    )
    hash_cols = ["doc_tokens", "doc_template", col("doc_position") - col("origin")]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(28)")) for seed in range(2)
    )
    with_origin = lookup_join(matched_windows, origins, ["document"])
    digests = materialize(
        with_origin.groupBy("document").agg(array(*hash_sums).alias("digest"))
    )
    representatives = digests.groupBy("digest").agg(
        F.min("document").alias("representative")
    )
    return materialize(lookup_join(digests, representatives, ["digest"]).drop("digest"))


def find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return window matches between items and representatives, and each document's representative.

    Ids are wrapped in a struct to make the joins null-safe.
    """
    item_windows = materialize(_build_item_windows(benchmark, window))
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [window]
    doc_windows = _build_windows(docs.select("doc_id", "text"), lit(widths), window)
    columns = ["key", struct("doc_id").alias("document"), *_window_columns("doc")]
    candidates = materialize(
        bloom_filter_rows(doc_windows, item_windows, ["key"]).select(columns)
    )
    matched_windows = lookup_join(candidates, item_windows, ["key"], "left_semi")

    doc_groups = _assign_representatives(matched_windows)
    deduped = lookup_join(
        matched_windows,
        doc_groups.filter("document = representative"),
        ["document"],
        "left_semi",
    )
    matches = lookup_join(
        deduped.withColumnRenamed("document", "representative"), item_windows, ["key"]
    )
    return matches.filter("doc_template = item_template"), doc_groups


def _compute_alignments(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Compute the matched item ``positions`` and one-to-one slot consistency for each offset.

    An alignment has at most one window per item position, which bounds the collected arrays.
    """
    slot_values_sql = """filter(arrays_zip(item_template, item_tokens, doc_tokens),
                         slot -> startswith(slot.item_template, '<'))"""
    positions_sql = "sequence(item_position, item_position + width - 1)"
    offset = col("doc_position") - col("item_position")
    alignments = matches.groupBy(*_PAIR_KEY, offset.alias("offset")).agg(
        expr(f"collect_set({positions_sql}) AS windows"),
        expr(
            f"collect_set({positions_sql}) FILTER (WHERE item_tokens = doc_tokens) AS verbatim"
        ),
        expr(f"array_distinct(flatten(collect_set({slot_values_sql}))) AS slots"),
    )
    distinct_counts = (
        size(array_distinct(f"slots.{side}_tokens")) for side in ("item", "doc")
    )
    consistency = coalesce(try_divide(least(*distinct_counts), size("slots")), lit(1.0))
    n_changed = size(
        F.filter("slots", lambda slot: slot["item_tokens"] != slot["doc_tokens"])
    )
    valid_windows = when(consistency >= min_consistency, col("windows")).otherwise(
        col("verbatim")
    )
    positions = array_distinct(flatten(valid_windows))
    return alignments.withColumns(
        dict(positions=positions, consistency=consistency, changed=n_changed)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched_tokens: int = MIN_MATCHED_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``.

    ``matched_tokens`` and ``coverage`` measure how much of the item was found, ``changed_slots`` how
    many of its values were replaced, and ``slot_consistency`` how consistently. Texts are searched
    in full; only windows that pass a Bloom filter of the benchmark are shuffled. Null and empty
    texts match nothing, on either side. Rows with the same id, including null, count as one
    document or item. Empty input returns no rows, and extra columns are ignored.
    """
    window_matches, doc_groups = find_window_matches(docs, benchmark, window)
    positions = _compute_alignments(window_matches, min_consistency).withColumn(
        "position", explode("positions")
    )
    matches = positions.groupBy(*_PAIR_KEY).agg(
        count_distinct("position").alias("matched_tokens"),
        F.max("changed").alias("changed_slots"),
        F.min("consistency").alias("slot_consistency"),
    )
    matches = matches.withColumn("coverage", col("matched_tokens") / col("length"))
    is_leak = (col("matched_tokens") >= min_matched_tokens) | (
        col("coverage") >= min_coverage
    )
    order_by = [desc("coverage"), "changed_slots", "form"]
    best_matches = top_per_group(
        matches.filter(is_leak), ["representative", "item_id"], order_by, 1
    )
    result_cols = [
        "item_id",
        "matched_tokens",
        "coverage",
        "changed_slots",
        "slot_consistency",
    ]
    leaks = materialize(best_matches.select("representative", *result_cols))
    return lookup_join(doc_groups, leaks, ["representative"]).select(
        "document.doc_id", *result_cols
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``coverage`` of the top leak.

    The top leak has the highest coverage, with ties broken by the smallest ``item_id``. All rows
    are kept, and existing columns with these names are overwritten.
    """
    join_key = unique_column_name("identity", docs)
    summary_col = unique_column_name("found", docs)
    summary = struct(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_summaries = leaks.groupBy(struct("doc_id").alias(join_key)).agg(
        summary.alias(summary_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, struct("doc_id")), doc_summaries, [join_key], "left"
    )
    result_cols = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": coalesce(col(summary_col)["n_items"], lit(0)),
        "item_id": col(summary_col)["item_id"],
        "coverage": coalesce(col(summary_col)["coverage"], lit(0.0)),
    }
    return joined.withColumns(result_cols).drop(join_key, summary_col)


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove contaminated documents, preserving the input columns."""
    join_key = unique_column_name("identity", docs)
    null_safe_id = struct("doc_id").alias(join_key)
    contaminated_ids = materialize(leaks.select(null_safe_id).distinct())
    return lookup_join(
        docs.select("*", null_safe_id), contaminated_ids, [join_key], "left_anti"
    ).drop(join_key)
