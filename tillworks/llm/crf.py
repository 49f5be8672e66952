"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4

# Feature 0 is used for padding, and its weights stay 0.
NO_FEATURE = 0

EPOCHS = 4
MIN_STEPS = 60
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class Features:
    """Hashed features of distinct words. Word n has `ids[:, offsets[n]:offsets[n + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon_entries: np.ndarray) -> "Features":
        """Hash each word's character n-grams and affixes up to length 4, and its lexicon entry."""
        marked_text = "".join(f"<{word}>" for word in words.to_pylist())
        code_points = np.frombuffer(marked_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        word_ids = offsets_to_row_indices(offsets)
        positions = np.arange(len(code_points))
        is_word_start = positions == offsets[word_ids]
        remaining = offsets[word_ids + 1] - positions

        # With boundary markers, prefixes and suffixes are just the n-grams at each end of a word.
        ids = np.zeros((MAX_NGRAM_LENGTH + 2, len(code_points)), np.int32)
        ngram_hashes = 0
        for length in range(1, MAX_NGRAM_LENGTH + 2):
            ngram_hashes = splitmix64(ngram_hashes + np.roll(code_points, 1 - length))
            mask = (length <= MAX_NGRAM_LENGTH) | is_word_start | (remaining == length)
            ids[length] = np.where(
                mask & (remaining >= length), _hash_to_feature(ngram_hashes), NO_FEATURE
            )
        ids[0, is_word_start] = _hash_to_feature(splitmix64(lexicon_entries, seed=1))
        return cls(ids, offsets)


@dataclass(frozen=True)
class Sequences:
    """Sequences of word indices into `features`. Sequence n is `codes[offsets[n]:offsets[n + 1]]`."""

    features: Features
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, label) and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Return the emission score of each label at each position."""
        features = sequences.features
        char_scores = sum(self.weights.take(ids, axis=0) for ids in features.ids)
        return np.add.reduceat(char_scores, features.offsets[:-1]).take(
            sequences.codes, axis=0
        )

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return the probability of each label at each position, given the full sequence."""
        return forward_backward(
            self.emissions(sequences), sequences.offsets, self.transitions
        )[0]


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position marginals and expected transition counts."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    edge_potentials = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    forward = _forward_messages(potentials, offsets, edge_potentials)
    backward = _forward_messages(
        potentials[::-1], offsets[-1] - offsets[::-1], edge_potentials.T
    )[::-1]
    forward *= potentials
    marginals = _normalize_rows(forward * backward)

    source = forward[:-1]
    target = (backward * potentials)[1:]
    same_sequence = np.diff(offsets_to_row_indices(offsets)) == 0
    scale = same_sequence / np.einsum("ij,ij->i", source @ edge_potentials, target)
    return marginals, edge_potentials * ((source.T * scale) @ target)


def fit_crf(
    batches: Sequence[tuple[Sequences, np.ndarray]], num_labels: int
) -> LinearChainCRF:
    """Fit a CRF to (sequences, labels) batches, maximising regularised likelihood with AdaGrad."""
    weights = np.zeros((1 << FEATURE_BITS, num_labels), np.float32)
    model = LinearChainCRF(weights, np.zeros((num_labels, num_labels)))
    accumulators = [
        np.full_like(model.weights, 1e-2),
        np.full_like(model.transitions, 1e-2),
    ]
    for step in range(max(EPOCHS * len(batches), MIN_STEPS) if batches else 0):
        gradients = _compute_gradients(model, *batches[step % len(batches)])
        for params, gradient, acc in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            gradient -= WEIGHT_DECAY * params
            acc += gradient**2
            params += LEARNING_RATE * gradient / np.sqrt(acc)
        model.weights[NO_FEATURE] = 0
    return model


def _compute_gradients(
    model: LinearChainCRF, sequences: Sequences, labels: np.ndarray
) -> tuple:
    """Return the feature and transition gradients: observed minus expected counts."""
    features = sequences.features
    num_labels = len(model.transitions)
    marginals, expected_counts = forward_backward(
        model.emissions(sequences), sequences.offsets, model.transitions
    )
    errors = np.eye(num_labels)[labels] - marginals
    has_feature = features.ids != NO_FEATURE
    ids = features.ids[has_feature]
    word_ids = offsets_to_row_indices(features.offsets)[has_feature.nonzero()[1]]
    feature_grad = np.empty_like(model.weights)
    for label in range(num_labels):
        word_errors = np.bincount(
            sequences.codes, errors[:, label], len(features.offsets) - 1
        )
        feature_grad[:, label] = np.bincount(
            ids, word_errors[word_ids], len(feature_grad)
        )

    transition_ids = (labels[:-1] * num_labels + labels[1:])[
        np.diff(offsets_to_row_indices(sequences.offsets)) == 0
    ]
    return (
        feature_grad,
        np.bincount(transition_ids, minlength=num_labels**2).reshape(num_labels, -1)
        - expected_counts,
    )


def _forward_messages(
    potentials: np.ndarray, offsets: np.ndarray, edge_potentials: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, normalised to sum to 1.

    All sequences are processed together. They are packed in time-major order, longest first, so
    the active sequences at each time step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    order = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + offsets_to_row_indices(step_offsets)

    packed = potentials.take(order, axis=0)
    incoming = np.full_like(packed, 1 / len(edge_potentials))
    edges_with_sums = np.column_stack([edge_potentials, edge_potentials.sum(axis=1)])
    for prev_start, (start, end) in zip(
        step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
    ):
        prev_step = slice(prev_start, prev_start + end - start)
        outgoing = (incoming[prev_step] * packed[prev_step]) @ edges_with_sums
        np.divide(outgoing[:, :-1], outgoing[:, -1:], out=incoming[start:end])
    messages = np.empty_like(incoming)
    messages[order] = incoming
    return messages


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.einsum("ij->i", rows)[:, None]


def _hash_to_feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)
