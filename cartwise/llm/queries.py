"""Queries that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartwise.llm import (
    bpe,
    decontamination,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from cartwise.llm.html_extraction import extract_main_text
from cartwise.llm.lexicon import Lexicon
from cartwise.llm.surrogates import pseudonymize
from cartwise.llm.tables import read_table
from cartwise.llm.token_counts import WordPieces, count_tokens
from cartwise.llm.vocabularies import get_tokenizer_path
from cartwise.sources.scratch import materialize, scratch_path

PIECE_VOCABULARY = "byte_bpe_50k.json"
BPE_VOCABULARY = "word_bpe_49k.json"
SURROGATE_KEY_SETTING = "spark.cartwise.surrogate.secret"
# This key is public, so use it only for testing.
TRIAL_SURROGATE_KEY = "cartwise trial key"


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    tokenizer = WordPieces.from_file(
        get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.drop("host").withColumn("n_chars", length("text").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs certified for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(quality.add_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate(metrics, read_table(spark, data_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    status_cols = [
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    ]
    evaluated = quality.apply_cutoffs(metrics, cutoffs)
    return evaluated.select("doc_id", *metric_cols, *status_cols, "risk_bound")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, deduplicate payloads, and read the records back."""
    crawl_dir = scratch_path(spark, "crawl")
    output = output or scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), crawl_dir)
    warc.deduplicate(spark, crawl_dir, output)
    records = warc.resolve_revisits(warc.read_records(spark, output))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_leaks(docs.select("doc_id"), leaks)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.train_tagger(docs), with_names=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    pattern_kinds = ("assign", "access", "hex")
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = bpe.WordBpe(get_tokenizer_path(BPE_VOCABULARY, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return expressions for ``n_tokens`` and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_holdout() -> Column:
    """Return a predicate selecting the third of the documents held out for testing."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def learn_training_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Learn the toxicity lexicon from the labelled ``docs``, excluding the holdout set."""
    return toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity probability of each document."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, learn_training_lexicon(spark, docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "n_hits"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    n_replaced = size("replacements").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced)
