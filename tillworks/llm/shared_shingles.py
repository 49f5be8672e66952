"""Reduce shingle sets to their shared shingles, preserving every overlap that could yield a match.

Every step is either an aggregation with a map-side combine or a join whose skewed keys Spark
splits, so a shingle or text can safely appear in any fraction of the documents.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import to_list_array, lengths_to_offsets
from tillworks.llm.corpus import join_by_id, text_or_empty
from tillworks.llm.shingles import shingle_sets
from tillworks.llm.tasks import Columns, map_texts
from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize

# The prefilter samples this multiple of the fraction of a set that must be unique to prune it.
PREFILTER_MARGIN = 1.4


def fingerprint_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return one (doc_id, size, digest, check) row per doc_id.

    Identical shingle sets have the same size, digest and check.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = shingle_sets(batch["text"], width)
        return (
            batch["doc_id"],
            batch["version"],
            np.diff(offsets),
            *_compute_set_digests(hashes, offsets).T,
        )

    schema = "doc_id long, version long, size long, digest long, check long"
    min_version_set = min_by(struct("size", "digest", "check"), "version").alias("set")
    fingerprints = map_texts(_with_version(docs), fingerprint_batch, schema)
    return fingerprints.groupBy("doc_id").agg(min_version_set).select("doc_id", "set.*")


def filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Filter the distinct `sets`, pruning those that provably cannot reach `threshold`.

    A set cannot match any other if more than 1 - threshold of its shingles are unique to it. For
    original text, counting within a fixed part of the hash range is enough to prove this. Sets
    are kept whenever the check is inconclusive.
    """
    hash_cutoff = min(PREFILTER_MARGIN * float(1 - threshold), 1) * 2**16

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = shingle_sets(batch["text"], width)
        sampled = (hashes & 0xFFFF) < hash_cutoff
        return _compute_set_digests(hashes, offsets)[:, 0], to_list_array(
            hashes[sampled], lengths_to_offsets(sampled)[offsets]
        )

    unique_counts = (
        map_texts(
            _with_version(docs).select("text"),
            sample_shingles,
            "digest long, shingles array<long>",
        )
        .select("digest", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
        .filter(col("digest") == col("last"))
        .groupBy("digest")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    is_candidate = (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )
    return (
        sets.withColumn("namesakes", count("*").over(Window.partitionBy("digest")))
        .join(unique_counts, "digest", "left")
        .filter(is_candidate | (col("namesakes") > 1))
        .select(sets.columns)
    )


def find_shared_tokens(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, token, holders, weight) rows for shingles found in at least two `sets`.

    Shingles that occur in exactly the same sets are collapsed into one token, weighted by their
    count. A copied passage of any length therefore becomes a single token, and the intersection
    size of two sets is the total weight of their common tokens.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], to_list_array(*shingle_sets(batch["text"], width))

    texts = (
        join_by_id(_with_version(docs), sets.select("doc_id"), "left_semi")
        .groupBy("doc_id")
        .agg(min_by("text", "version").alias("text"))
    )
    shingles = materialize(
        map_texts(texts, extract_shingles, "doc_id long, shingles array<long>")
    )
    postings = shingles.select("doc_id", explode("shingles").alias("shingle"))
    tokens = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("token"))
        .filter(col("holders") > 1)
    )
    return (
        skew_join(postings.hint("merge"), tokens, ["shingle"])
        .groupBy("doc_id", "token", "holders")
        .agg(count("*").alias("weight"))
    )


def _with_version(docs: DataFrame) -> DataFrame:
    """Drop null doc_ids and add `version`, a text hash used as a tie-breaker for duplicate ids."""
    text = text_or_empty()
    valid_docs = docs.filter(isnotnull("doc_id"))
    return valid_docs.select(
        "doc_id", xxhash64(text).alias("version"), text.alias("text")
    )


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest per set, as two int64 columns."""
    digests = (
        xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
