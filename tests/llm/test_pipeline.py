"""End-to-end pipeline tests. The toxic phrase, credential and benchmark item are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import documents, make_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = make_text("item", 30)
CLEAN_DOCS = [(n, make_text(n, 80)) for n in range(100)]
CLEAN_DOCS += [
    (300, None),
    (301, ""),
    (302, make_text(302, 20_000)),
    (None, "no id"),
    *[(303, "a")] * 2,
]
TOXIC_DOCS = [
    (n, f"{make_text(n, 60)} zorgling quux zorgling") for n in range(100, 130)
]
DUPLICATE_DOCS = [(200, make_text(7, 80)), (201, f"{make_text(8, 80)} and more")]
CONTAMINATED_DOCS = [(210, f"{make_text(210, 40)} {BENCHMARK_ITEM}")]
SECRET_DOCS = [(220, "set password=notARealPassword1 here")]


@pytest.fixture(scope="module")
def docs(spark):
    df = documents(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + SECRET_DOCS,
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


def write_corpus(spark, corpus_dir, docs):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.range(120).selectExpr("id AS doc_id", "int(id >= 100) AS toxic")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(
    spark, docs, tmp_path, byte_tokenizer
):
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs), tmp_path / "out"
    )
    final_rows = [*CLEAN_DOCS, (220, "set password=[REDACTED] here")]
    expected_by_stage = {
        "toxicity": CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + SECRET_DOCS,
        "near_duplicates": CLEAN_DOCS + CONTAMINATED_DOCS + SECRET_DOCS,
        "decontamination": CLEAN_DOCS + SECRET_DOCS,
        "secrets": final_rows,
    }
    for name, rows in expected_by_stage.items():
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_output.dtypes == docs.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
        ]
        assert_same_rows(
            collect_rows(stage_output, "doc_id", "text", "n_chars"), expected
        )

    pieces = packed.orderBy("piece").select("doc_id", "piece", "ids").collect()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert sum(piece.piece == 0 for piece in pieces) == len(final_rows)
    for doc_id, text in final_rows:
        ids = b"".join(
            {
                piece.piece: piece.ids for piece in pieces if piece.doc_id == doc_id
            }.values()
        )
        assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == (text or "")


def test_empty_corpus_produces_empty_output(spark, docs, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs.limit(0)))
        )
        == []
    )
