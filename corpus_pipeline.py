"""Pipeline that converts raw documents into token ids for training.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so losing an executor requires recomputing at most the current stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length

from cartwise.llm import bpe, decontamination, queries, secret_scan, simhash, toxicity
from cartwise.llm.tables import SCHEMAS, read_table
from cartwise.llm.vocabularies import get_tokenizer_path
from cartwise.session import build_session
from cartwise.sources.scratch import scratch_path, scratch_scope
from cartwise.sources.stages import Stages
from cartwise.sources.tables import table_path

ENCODED_SCHEMA = (
    "doc_id bigint, lang string, source string, ids array<int>, n_tokens bigint, "
    "ids_sha256 string, decoded_sha256 string"
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.learn_training_lexicon(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for non-null text."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.train_tagger(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids``, with digests of the ids and of the decoded text."""
    tokenizer = bpe.WordBpe(get_tokenizer_path(queries.BPE_VOCABULARY))
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "lang", "source", "ids", *queries.round_trip_digests()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``, writing each result to ``output/<stage>``.

    Rerunning with the same output directory skips completed stages. The run fails if the existing
    output was built from different input files.
    """
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    checkpoints = Stages(spark, output or scratch_path(spark, "corpus"), input_paths)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        schema = ENCODED_SCHEMA if stage is encode else SCHEMAS["documents"]
        with scratch_scope(spark):
            docs = checkpoints.table(name, schema, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="gets one table per stage")
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.output)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
