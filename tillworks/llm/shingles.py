"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from tillworks.llm.words import Words

WIDTH = 5


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a ragged array (hashes, offsets).

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    vocab = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(starts[:-1], counts)
    offsets = lengths_to_offsets(counts)
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    hashes = splitmix64(
        sum(padded[shingle_starts + i] * factors[i] for i in range(width))
    ).view(np.int64)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
