"""The insults and the credential are synthetic test data."""

from tokenizers import Tokenizer

import corpus_pipeline
from cartwise.llm import queries
from cartwise.llm.tables import SCHEMAS
from cartwise.llm.vocabularies import get_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.corpus import random_text, table


def write_corpus(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = random_text(999, 25)
    secret = "9f8e7d6c" * 5
    clean = {n: random_text(n, 60) for n in range(10, 110)} | {
        110: None,
        111: random_text(111, 20_000),
    }
    toxic = {
        n: f"{random_text(n, 40)} idiot {random_text(n + 1_000, 9)} idiot"
        for n in range(200, 230)
    }
    duplicate_or_contaminated = {
        300: clean[10],
        301: f"{clean[111]} end",
        302: "",
        303: f"{random_text(303, 50)} {question}",
    }
    texts = (
        clean
        | toxic
        | duplicate_or_contaminated
        | {304: f'{random_text(304, 50)} token = "{secret}"'}
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, None, "web", len(text or "")) for n, text in texts.items()
        ],
        labels=[(n, None, int(n in toxic)) for n in [*clean, *toxic]],
        benchmark=[(1, question)],
    )
    result = corpus_pipeline.run(spark, data_dir, output=f"{tmp_path}/out")

    expected_texts = clean | {304: texts[304].replace(secret, "[SECRET]")}
    redacted = [
        (n, text, None, "web", len(text or "")) for n, text in expected_texts.items()
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/secrets"), redacted)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BPE_VOCABULARY))
    token_ids = [
        (n, tokenizer.encode(text or "").ids) for n, text in expected_texts.items()
    ]
    assert_rows(result.select("doc_id", "ids"), token_ids)
    row_counts = [
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert row_counts == [107, 104, 103, 103, 103]

    part_files = set(tmp_path.glob("out/*/part-*"))
    assert corpus_pipeline.run(
        spark, data_dir, output=f"{tmp_path}/out"
    ).count() == len(expected_texts)
    assert set(tmp_path.glob("out/*/part-*")) == part_files


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
