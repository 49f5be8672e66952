"""Convert raw documents into packed training sequences using the `tillworks.llm` operators.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the labels
and benchmark tables. Every stage except the last preserves all columns of `docs`, regardless of
their names. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillworks.llm.corpus import read_documents, read_table
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.packing import chunk_documents, pack_pieces
from tillworks.llm.queries import PACKING_TOKENIZER
from tillworks.llm.secret_scan import label_credentials, learn_formats, redact_secrets
from tillworks.llm.tokens import resolve_tokenizer_path
from tillworks.llm.toxicity import drop_toxic, fit_toxicity
from tillworks.session import build_session
from tillworks.sources.scratch import resolve_output_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled examples.

    Each row is scored on its text alone, and a score of exactly 0.5 counts as toxic. Null and empty
    texts are treated like texts with no informative words. If there are no toxic examples, all rows
    are kept.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(examples, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Null and blank texts are never duplicates, and rows with a null id are kept. Rows sharing an id
    are treated as one document and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts in either table never match. Rows sharing an id, including a null id, are
    kept or dropped together. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials using predefined patterns and formats learned from the input documents.

    No rows are dropped. Rows without secrets, including those with null text, are left unchanged.
    """
    return redact_secrets(docs, learn_formats(label_credentials(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk of token ids a sequence and offset.

    All rows are packed, including duplicates and rows with a null id. A null or empty text becomes
    a single EOS token. Chunks of equal length are placed in id order. Other columns are dropped.
    """
    packed_df = pack_pieces(
        chunk_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    position_cols = ["sequence_id", "offset"]
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's `documents` table and return the packed chunks.

    Each stage's output is written to `<output_dir>/<stage>` and read back as the next one's input.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir, options.output_dir)
