"""N-gram counts, range-partitioned into shards by n-gram hash.

An n-gram's key is a 63-bit hash of its word hashes. Tasks exchange key-sorted tables as compressed
blocks, one per shard, which are much smaller than one Spark row per n-gram. The context and suffix
cannot be recovered from a key, so during training a table's last rows hold the word hashes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillworks.llm.arrays import splitmix64

# Row indices of a count table. COUNT is the n-gram's own count. The rest describe it as a context:
# the total count of its continuations, and how many of them have a count of 1, 2, or 3+.
KEY, COUNT, TOTAL, ONCE, TWICE, MORE = range(6)
TABLE_ROWS = 6

MERGE_THRESHOLD = 1 << 19


def hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    """Compute the key for each column of word hashes. A unigram's key is its word hash."""
    keys = word_hashes[0]
    for next_hashes in word_hashes[1:]:
        keys = (splitmix64(keys) >> 1).view(np.int64) ^ next_hashes
    return keys


def pack(table: np.ndarray) -> bytes:
    """Split rows of non-negative integers into byte planes and compress them."""
    widths = [(int(row.max(initial=1)).bit_length() + 7) // 8 for row in table]
    raw_bytes = (
        np.ascontiguousarray(table, "<i8").view(np.uint8).reshape(*table.shape, 8)
    )
    planes = (
        np.ascontiguousarray(row[:, :width].T) for row, width in zip(raw_bytes, widths)
    )
    return bytes([len(widths), *widths]) + zstandard.compress(b"".join(planes), 1)


def unpack(block: bytes) -> np.ndarray:
    widths = block[1 : block[0] + 1]
    payload = block[block[0] + 1 :]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    raw_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    indices = (
        (row, byte_index)
        for row, width in enumerate(widths)
        for byte_index in range(width)
    )
    for (row, byte_index), plane in zip(indices, planes):
        raw_bytes[row, :, byte_index] = plane
    return raw_bytes.view("<i8")[:, :, 0]


def pack_sorted(table: np.ndarray) -> bytes:
    """Compress a table sorted by ascending key with `pack`, delta-encoding the keys."""
    first_key = int(table[KEY, :1].sum())
    deltas = np.diff(table[KEY], prepend=first_key)
    return first_key.to_bytes(8, "little") + pack(np.vstack([deltas, table[1:]]))


def unpack_sorted(block: bytes) -> np.ndarray:
    table = unpack(block[8:])
    table[KEY, :1] = int.from_bytes(block[:8], "little")
    np.cumsum(table[KEY], out=table[KEY])
    return table


def pack_with_words(table: np.ndarray, n_words: int) -> bytes:
    """Compress a table without its keys, dictionary-encoding the last `n_words` rows of hashes."""
    encoded = pa.array(table[-n_words:].ravel()).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().reshape(n_words, -1)
    header = np.append(len(hashes), hashes).astype("<i8").tobytes()
    return header + pack(np.vstack([table[1:-n_words], codes]))


def unpack_with_words(block: bytes, n_words: int) -> np.ndarray:
    hashes = np.frombuffer(block, "<i8", int.from_bytes(block[:8], "little"), 8)
    rows = unpack(block[8 + hashes.nbytes :])
    word_hashes = hashes[rows[-n_words:]]
    return np.vstack([hash_ngrams(word_hashes), rows[:-n_words], word_hashes])


def shard_ranges(keys: np.ndarray, shards: int) -> list[slice]:
    """Return each shard's slice of the sorted `keys`. Keys in a narrow range compress well."""
    starts = np.searchsorted(keys, [(shard << 63) // shards for shard in range(shards)])
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(keys)])]


def iter_shard_slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Yield (shard, slice) for each non-empty shard of the sorted `keys`, in shard order."""
    return (
        (n, span)
        for n, span in enumerate(shard_ranges(keys, shards))
        if span.stop > span.start
    )


def summed(tables: Iterable[np.ndarray], n_words: int = 0) -> np.ndarray:
    """Sum one or more tables by key. Memory scales with the number of distinct keys.

    The last `n_words` rows hold the word hashes for each key and are preserved, not summed.
    """
    pending, size, limit = [], 0, MERGE_THRESHOLD
    for table in tables:
        pending.append(table)
        size += table.shape[1]
        if size > limit:
            pending = [_merge_tables(pending, n_words)]
            size = pending[0].shape[1]
            limit = size + max(size // 2, MERGE_THRESHOLD)
    return _merge_tables(pending, n_words)


def lookup_counts(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up `keys` and return all non-key rows of the table, with 0 for missing keys."""
    if not table.shape[1]:
        return np.zeros((len(table) - 1, len(keys)), np.int64)
    indices = np.minimum(np.searchsorted(table[KEY], keys), table.shape[1] - 1)
    return table[1:].take(indices, axis=1) * (table[KEY, indices] == keys)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute `argsort` by packing indices into the keys' low bits, as a plain sort is much faster.

    If this truncates the keys, a stable sort, which is fast on nearly sorted data, fixes the order.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = keys >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    reordered_keys = keys[order]
    if (reordered_keys[1:] >= reordered_keys[:-1]).all():
        return order
    return order[np.argsort(reordered_keys, kind="stable")]


def _merge_tables(tables: list[np.ndarray], n_words: int) -> np.ndarray:
    keys = np.concatenate([table[KEY] for table in tables])
    order = fast_argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    merged = np.empty((len(tables[0]), len(group_starts)), np.int64)
    unique_indices = order[group_starts]
    merged[KEY] = keys[unique_indices]
    for row in range(1, len(merged) - n_words):
        merged[row] = np.add.reduceat(
            np.concatenate([t[row] for t in tables])[order], group_starts
        )
    for row in range(-n_words, 0):
        merged[row] = np.concatenate([t[row] for t in tables])[unique_indices]
    return merged
