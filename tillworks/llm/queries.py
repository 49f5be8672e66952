"""Queries that run each operator with production settings on the full tables of a corpus folder.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`. Jobs that write files
accept an `output_dir`, which defaults to a new subfolder of the cluster's shared folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from tillworks.llm import secret_scan, toxicity
from tillworks.llm.corpus import cv_fold, join_by_id, read_documents, read_table
from tillworks.llm.decontamination import flag_contamination
from tillworks.llm.jaccard import jaccard_components
from tillworks.llm.kneser_ney import train_language_model
from tillworks.llm.language import fit_language_tagger, identify_language
from tillworks.llm.packing import chunk_documents, pack_pieces
from tillworks.llm.quality import classify_quality
from tillworks.llm.token_files import TokenFiles, write_token_files
from tillworks.llm.tokens import resolve_tokenizer_path
from tillworks.llm.warc_reader import read_warc, resolve_revisits
from tillworks.llm.warc_writer import PAGE_ID_HEADER, write_warc
from tillworks.sources.scratch import (
    freeing_shuffles,
    materialize,
    resolve_output_folder,
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 1


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = chunk_documents(read_documents(spark, corpus_dir), tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_file_round_trip(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to indexed token files, read each back by key and return its checksum."""
    with freeing_shuffles(spark):
        token_files = write_token_files(
            read_table(spark, corpus_dir, "documents"),
            resolve_output_folder(spark, output_dir, "token-files"),
            resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir),
            TOKEN_FILE_END_ID,
        )
    tokens_df = TokenFiles.open(token_files.folder).read(spark)
    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def warc_round_trip(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC and return record types and resolved payload metadata."""
    folder = resolve_output_folder(spark, output_dir, "warc")
    with freeing_shuffles(spark):
        write_warc(read_table(spark, corpus_dir, "pages"), folder)
    records = read_warc(spark, folder).select(
        col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "headers"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(materialize(records), "page_id", *payload_columns).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return flag_contamination(read_documents(spark, corpus_dir), benchmark)


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_components(read_documents(spark, corpus_dir))


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect credentials in each document, using formats learned from the regex matches.

    Spans are formatted as `kind:start:end`. `base_sha256` is the hash of the regex spans only.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    docs = read_documents(spark, corpus_dir)
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs))
    return secret_scan.scan_secrets(docs, formats).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        count_spans(secret_scan.LEARNED),
        array_max("secrets.log_odds").alias("best_log_odds"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of one of five folds."""
    docs = read_documents(spark, corpus_dir)
    held_out = cv_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("toxicity.terms", " ").alias("evidence_terms"),
        to_json("toxicity.neighbours").alias("evidence_examples"),
    )


def perplexity_quality(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on those labelled as high quality."""
    labels = read_table(spark, corpus_dir, "labels").dropna(subset="doc_id")
    trusted_ids = labels.filter(col("quality") == 1).select(
        "doc_id", lit(True).alias("trusted")
    )
    texts = read_documents(spark, corpus_dir).select("doc_id", "lang", "text")
    docs = join_by_id(texts, trusted_ids.distinct(), "left")
    folder = resolve_output_folder(spark, output_dir, "language-model")
    model = train_language_model(docs.filter("trusted"), folder)
    return classify_quality(docs, model, trained_on=col("trusted"))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out one of four folds from training."""
    docs = read_documents(spark, corpus_dir)
    held_out = cv_fold(4) == 2
    return identify_language(docs, fit_language_tagger(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.segments").alias("n_segments"),
    )
