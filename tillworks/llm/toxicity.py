"""A k-nearest-neighbour toxicity classifier that returns the labelled neighbours as evidence.

Texts are TF-IDF vectors over all words and stems in the examples, each weighted by the probability
that it indicates abuse. Without those weights, topic and language would dominate similarity, since
abuse is usually a few words in a long text. The remaining words increase the vector norm, so one
isolated term in a long text yields low similarity to every example. Long texts are also scored in
overlapping passages, as their length would otherwise dilute any amount of abuse.

Neighbours come from an exact cosine search (`block_max`). Each casts a similarity-weighted vote for
its label, and Platt scaling, fitted on leave-one-out votes, converts the sum to a probability.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    isnotnull,
    struct,
    tanh,
    xxhash64,
)

from tillworks.functions.frames import union_all
from tillworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillworks.llm.block_max import BlockMaxIndex
from tillworks.llm.corpus import join_by_id
from tillworks.llm.shingles import shingle_sets
from tillworks.llm.storage import FileBroadcast
from tillworks.llm.tasks import Columns, map_texts, make_text_udf
from tillworks.llm.words import Words
from tillworks.sources.scratch import materialize, scratch_scope

EXAMPLES_PER_CLASS = 10_000
NEIGHBOURS = 9
THRESHOLD = 0.5

STEM_LENGTH = 5
PASSAGE_WORDS = 512

# Likelihood ratio: an abusive term is assumed to be this many times as frequent in toxic examples
# as in clean ones, and any other term equally frequent. The prior is about 1 abusive term in 1,800.
LEANING = 8.0
PRIOR_LOG_ODDS = -7.5

NEWTON_STEPS = 100
TOXICITY_SCHEMA = (
    "score double, vote double, terms array<string>, "
    "neighbours array<struct<doc_id long, toxic int, cosine double>>"
)


@dataclass(frozen=True)
class TermWeights:
    """Terms, their inverse document frequencies, and their probabilities of indicating abuse.

    Stems are marked with a trailing asterisk.
    """

    terms: pa.Array
    idf: np.ndarray
    chances: np.ndarray

    @property
    def telling(self) -> np.ndarray:
        """Mask of the terms that are more likely abusive than not, which are shown as evidence."""
        return self.chances > 0.5

    def counts(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return (text index, term index, frequency) arrays for the in-vocabulary terms."""
        return _count_term_frequencies(
            offsets_to_row_indices(words.offsets),
            words.places_in(self.terms)[words.codes],
        )

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's normalized sparse vector as ragged (terms, weights, offsets)."""
        return self.vectors_of(Words.of_letters(texts))

    def vectors_of(
        self, words: Words, probs: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Compute `vectors` for tokenized texts. `probs` overrides `chances` per (text, term).

        Term frequencies are log-scaled. To the extent that a token is not abusive, it contributes
        to the norm with weight 1 and matches nothing.
        """
        words = _with_stems(words)
        (text_idx, terms, counts), lengths = self.counts(words), np.diff(words.offsets)
        probs = self.chances[terms] if probs is None else probs
        weights = (1 + np.log(counts)) * self.idf[terms] * np.sqrt(probs)
        norms = np.sqrt(
            lengths + np.bincount(text_idx, weights**2 - probs * counts, len(lengths))
        )
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(lengths)))
        return terms, weights / norms[text_idx], offsets


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, their ids and labels, and the vote-to-probability calibration."""

    weights: TermWeights
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted vote, from -1 (all clean exact matches) to 1 (all toxic ones).

        Cosines are squared so that a few close examples in a language outweigh many distant ones.
        """
        return float(cosines**2 @ (2 * self.labels[examples] - 1)) / self.neighbours

    def nearest(
        self, vectors: tuple[np.ndarray, ...], k: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Return (`k` nearest examples, cosine similarities, query terms) for each vector."""
        terms, weights, offsets = vectors
        empty = terms[:0], weights[:0]
        return [
            (
                *(
                    self.index.search(terms[lo:hi], weights[lo:hi], k)
                    if lo < hi
                    else empty
                ),
                terms[lo:hi],
            )
            for lo, hi in pairwise(offsets.tolist())
        ]

    def judge(self, texts: pa.Array) -> Columns:
        """Return TOXICITY_SCHEMA columns, using the full text or passage with the highest vote."""
        passages, offsets = _with_passages(Words.of_letters(texts))
        nearest = self.nearest(self.weights.vectors_of(passages), self.neighbours)
        votes = np.array(
            [self.vote(examples, cosines) for examples, cosines, _ in nearest]
        )
        max_vote_idx = [
            start + votes[start:end].argmax()
            for start, end in pairwise(offsets.tolist())
        ]
        votes, (examples, cosines, terms) = votes[max_vote_idx], zip(
            *(nearest[i] for i in max_vote_idx)
        )
        neighbour_idx = np.concatenate(examples)
        is_abusive = self.weights.telling
        terms = [text_terms[is_abusive[text_terms]] for text_terms in terms]
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[neighbour_idx],
                self.labels[neighbour_idx],
                np.concatenate(cosines),
            ],
            ["doc_id", "toxic", "cosine"],
        )
        evidence_terms = self.weights.terms.take(np.concatenate(terms))
        return (
            _logistic(self.intercept + self.slope * _signed_sqrt(votes)),
            votes,
            to_list_array(evidence_terms, lengths_to_offsets(list(map(len, terms)))),
            to_list_array(neighbours, lengths_to_offsets(list(map(len, examples)))),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    num_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit the model on at most `examples_per_class` documents per class, sampled by id hash.

    `labels` has columns (doc_id, toxic). Rows with a null id or a label other than 0 or 1 are
    skipped, and an id with both labels is toxic. Exact duplicates and most near-duplicates are
    removed, or their incidental words would appear toxic. Without any toxic examples, every text
    scores below 0.5.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sampled = union_all(
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    with scratch_scope():
        examples = materialize(
            _deduplicate_examples(
                join_by_id(docs.select("doc_id", "text"), sampled, "inner")
            )
        )
        class_sizes = _class_sizes(examples)
        weights, usage_counts = _fit_term_weights(examples, class_sizes)
        model = _build_knn_model(examples, weights, num_neighbours)
        votes = _leave_one_out_votes(model, examples, usage_counts, class_sizes)
        return _calibrate_model(
            model, votes, _class_sizes(valid_labels) / np.maximum(class_sizes, 1)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct column with the `score` (0 to 1), the `vote`, and the evidence.

    A text longer than PASSAGE_WORDS words gets the result of its highest-scoring passage, unless
    the full text scores higher. Passages overlap by half and cover the entire text.

    The evidence is the text's likely abusive `terms` and its `neighbours`, nearest first. Ties are
    broken deterministically. A text that shares no term with the examples, such as a null or empty
    one, has no neighbours and a vote of 0. Each row is scored independently, using only its text.
    An existing `toxicity` column is replaced, and other columns are preserved.
    """
    return docs.withColumn("toxicity", _toxicity_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_toxicity` score is below `threshold`."""
    return docs.filter(_toxicity_column(docs, model)["score"] < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast = FileBroadcast(docs.sparkSession, model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast.value.judge(texts), TOXICITY_SCHEMA
    )
    return score_udf("text")


def _with_passages(words: Words) -> tuple[Words, np.ndarray]:
    """Return each full text followed by its passages if it is long, plus per-text row offsets."""
    lengths = np.diff(words.offsets)
    stride = PASSAGE_WORDS // 2
    offsets = lengths_to_offsets(
        1 + np.where(lengths > PASSAGE_WORDS, (lengths - 1) // stride, 0)
    )
    text_idx = offsets_to_row_indices(offsets)
    passage_idx = np.arange(len(text_idx)) - offsets[text_idx] - 1
    # Align the last passage with the end of the text so that it is as long as the others.
    starts = np.where(
        passage_idx < 0,
        0,
        np.minimum(passage_idx * stride, lengths[text_idx] - PASSAGE_WORDS),
    )
    sizes = np.where(passage_idx < 0, lengths[text_idx], PASSAGE_WORDS)
    codes = words.codes[concat_ranges(words.offsets[text_idx] + starts, sizes)]
    return Words(words.vocabulary, codes, lengths_to_offsets(sizes)), offsets


def _deduplicate_words(words: Words) -> Words:
    text_idx, codes, _ = _count_term_frequencies(
        offsets_to_row_indices(words.offsets), words.codes
    )
    return Words(
        words.vocabulary,
        codes,
        np.searchsorted(text_idx, np.arange(len(words.offsets))),
    )


def _with_stems(words: Words) -> Words:
    vocabulary = words.vocabulary.cast(pa.string())
    stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH)
    with_stems = pc.binary_join_element_wise(vocabulary, " ", stems, "*", "")
    has_stem = pc.greater_equal(pc.utf8_length(vocabulary), STEM_LENGTH)
    return words.respelled(pc.if_else(has_stem, with_stems, vocabulary))


def _count_term_frequencies(
    text_idx: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the occurrences of each (text, term) pair, ignoring negative term indices."""
    pairs, counts = np.unique(
        (text_idx[terms >= 0] << 32) | terms[terms >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _class_sizes(labelled: DataFrame) -> np.ndarray:
    counts = dict(labelled.groupBy("toxic").count().collect())
    return np.array([counts.get(0, 0), counts.get(1, 0)])


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by label and minimum shingle hash."""

    def min_shingle_hash(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts)
        return [np.where(np.diff(offsets) > 0, np.append(hashes, 0)[offsets[:-1]], 0)]

    minhash_udf = make_text_udf(examples.sparkSession, min_shingle_hash, "shingle long")
    return (
        examples.withColumn("shingle", minhash_udf("text")["shingle"])
        .groupBy("toxic", "shingle")
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("toxic", "first.*")
    )


def _term_usage_counts(form_counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each example's share of a term's clean uses, toxic uses and toxic document frequency.

    A stem counts one extra use each time the example's number of distinct word forms with that stem
    doubles, which helps detect a family of related insults from few examples.
    """
    counts = 1 + np.rint(np.log2(form_counts)).astype(np.int64)
    return np.array([counts * (1 - labels), counts * labels, labels])


def _log_odds(
    clean: Column | np.ndarray, toxic: Column | np.ndarray, class_sizes: np.ndarray
) -> Column | np.ndarray:
    """Return the posterior log-odds that a term is abusive, given its clean and toxic counts."""
    clean_size, toxic_size = np.maximum(class_sizes, 1).tolist()
    log_ratio_per_use = math.log(
        (clean_size + toxic_size) / (clean_size + LEANING * toxic_size)
    )
    return (
        PRIOR_LOG_ODDS + toxic * math.log(LEANING) + (clean + toxic) * log_ratio_per_use
    )


def _chances(usage_counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each term's probability of being abusive.

    A term found in only one toxic example counts as one toxic use, regardless of its word forms.
    """
    clean, toxic, toxic_doc_freq = usage_counts
    return _logistic(
        _log_odds(
            clean, np.where(toxic_doc_freq > 1, toxic, toxic_doc_freq), class_sizes
        )
    )


def _fit_term_weights(
    examples: DataFrame, class_sizes: np.ndarray
) -> tuple[TermWeights, np.ndarray]:
    """Fit term weights on the examples and return them with the summed `_term_usage_counts`."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = _with_stems(_deduplicate_words(Words.of_letters(batch["text"])))
        text_idx, terms, form_counts = _count_term_frequencies(
            offsets_to_row_indices(words.offsets), words.codes
        )
        contributions = (
            *_term_usage_counts(form_counts, batch["toxic"].to_numpy()[text_idx]),
            None,
        )
        sums = (
            np.bincount(terms, weights, len(words.vocabulary))
            for weights in contributions
        )
        return words.vocabulary, *(column.astype(np.int64) for column in sums)

    schema = "term string, clean long, toxic long, toxic_holders long, holders long"
    partial_counts = map_texts(examples, count_terms, schema)
    # Drop common words: their probability is exactly 0 in floating point, so they add nothing.
    has_weight = tanh(_log_odds(col("clean"), col("toxic"), class_sizes) / 2) > -1
    table = (
        partial_counts.groupBy("term")
        .agg(
            *(
                F.sum(name).cast("int").alias(name)
                for name in partial_counts.columns[1:]
            )
        )
        .filter(has_weight)
        .toArrow()
        .sort_by("term")
    )
    *usage_counts, doc_freq = (
        table[name].to_numpy() for name in partial_counts.columns[1:]
    )
    usage_counts = np.array(usage_counts)
    idf = np.log((class_sizes.sum() + 1) / doc_freq)
    return (
        TermWeights(
            table["term"].combine_chunks(), idf, _chances(usage_counts, class_sizes)
        ),
        usage_counts,
    )


def _build_knn_model(
    examples: DataFrame, weights: TermWeights, num_neighbours: int
) -> ToxicityModel:
    def vectorize(batch: pa.RecordBatch) -> Columns:
        terms, values, offsets = weights.vectors(batch["text"])
        return (
            batch["doc_id"],
            batch["toxic"],
            *(to_list_array(x, offsets) for x in (terms, values)),
        )

    schema = "doc_id long, toxic int, terms array<int>, weights array<double>"
    # Cluster examples into blocks by highest-weighted term to keep the block-max bounds tight.
    top_entry = array_max(arrays_zip("weights", "terms"))
    table = (
        map_texts(examples, vectorize, schema)
        .withColumns(
            {"main_term": top_entry["terms"], "main_weight": top_entry["weights"]}
        )
        .toArrow()
        .sort_by(
            [(name, "ascending") for name in ("main_term", "main_weight", "doc_id")]
        )
    )
    index = BlockMaxIndex.build(
        pc.list_flatten(table["terms"]).to_numpy(),
        pc.list_flatten(table["weights"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
        len(weights.terms),
    )
    ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    return ToxicityModel(weights, index, ids, labels, num_neighbours)


def _leave_one_out_votes(
    model: ToxicityModel,
    examples: DataFrame,
    usage_counts: np.ndarray,
    class_sizes: np.ndarray,
) -> list[tuple[float, int]]:
    """Return each example's (vote, label), excluding it from neighbours and term probabilities."""
    broadcast = FileBroadcast(examples.sparkSession, (model, usage_counts))

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        (model, usage_counts), words, votes = (
            broadcast.value,
            Words.of_letters(batch["text"]),
            [],
        )
        text_idx, terms, form_counts = model.weights.counts(
            _with_stems(_deduplicate_words(words))
        )
        probs = _chances(
            usage_counts[:, terms]
            - _term_usage_counts(form_counts, batch["toxic"].to_numpy()[text_idx]),
            class_sizes,
        )
        _, weights, offsets = model.weights.vectors_of(words, probs)
        # The index uses probabilities fitted on all examples, so rescale the query to compensate.
        weights *= np.sqrt(
            probs / np.maximum(model.weights.chances[terms], np.finfo(float).tiny)
        )
        nearest = model.nearest((terms, weights, offsets), model.neighbours + 1)
        for doc_id, (neighbour_idx, cosines, _) in zip(
            batch["doc_id"].to_pylist(), nearest
        ):
            non_self = np.flatnonzero(model.example_ids[neighbour_idx] != doc_id)[
                : model.neighbours
            ]
            votes.append(model.vote(neighbour_idx[non_self], cosines[non_self]))
        return votes, batch["toxic"]

    return sorted(
        map_texts(examples, compute_votes, "vote double, toxic int").collect()
    )


def _calibrate_model(
    model: ToxicityModel,
    labelled_votes: list[tuple[float, int]],
    class_weights: np.ndarray,
) -> ToxicityModel:
    """Fit Platt scaling on (vote, label) pairs, weighting class `n` by `class_weights[n]`."""
    # Two pseudo-examples, one clean and one toxic, keep the curve well-defined and increasing.
    votes, labels = np.array([*labelled_votes, (0.0, 0), (1.0, 1)]).T
    sample_weights = np.append(class_weights[labels[:-2].astype(int)], [1, 1])
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )

    design = np.column_stack([np.ones_like(votes), _signed_sqrt(votes)])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = _logistic(design @ coefficients)
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (sample_weights * (targets - probs)))
        coefficients += step / max(np.abs(step).max() / 2, 1)
    return replace(model, intercept=coefficients[0], slope=coefficients[1])


def _signed_sqrt(votes: np.ndarray) -> np.ndarray:
    """Apply a signed square root to spread out near-zero votes, where the decision boundary is."""
    return np.sign(votes) * np.sqrt(np.abs(votes))


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
