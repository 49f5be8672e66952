"""A minimal perfect hash index over 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit (the number of
set bits before it), so n keys map exactly to slots 0 to n - 1. Unknown keys can also map to a slot,
so each slot stores a fingerprint, a bijective hash of the key that rules out false positives.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import splitmix64, lengths_to_offsets

MAGIC = b"TWMPH001"
BITS_PER_KEY = 2
FINGERPRINT_SEED = 1 << 16

LOCATION_DTYPE = np.dtype([("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class KeyIndex:
    """Maps each key to a LOCATION_DTYPE record.

    The bit array for level `n` is `words[level_offsets[n]:level_offsets[n + 1]]`.
    """

    level_offsets: np.ndarray
    words: np.ndarray
    bits_before: np.ndarray
    fingerprints: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, locations: np.ndarray) -> "KeyIndex":
        """Build an index over distinct `keys`. The result does not depend on their order."""
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("keys must be distinct")
        levels, remaining = [], keys
        while len(remaining):
            bit_count = 64 * -(-BITS_PER_KEY * len(remaining) // 64)
            bits = _bit_positions(remaining, len(levels), bit_count)
            collision_free = np.bincount(bits, minlength=bit_count) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            remaining = remaining[~collision_free[bits]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        index = cls(
            lengths_to_offsets(np.array([len(level) for level in levels], np.int64)),
            words,
            lengths_to_offsets(np.bitwise_count(words))[:-1],
            np.empty(len(keys), "<u8"),
            np.empty(len(keys), LOCATION_DTYPE),
        )
        slots = index._slots(keys)
        index.fingerprints[slots], index.places[slots] = (
            splitmix64(keys, FINGERPRINT_SEED),
            locations,
        )
        return index

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a membership mask for `keys` and the locations of the keys that are present."""
        slots = self._slots(keys)
        present = slots >= 0
        present[present] = self.fingerprints[slots[present]] == splitmix64(
            keys[present], FINGERPRINT_SEED
        )
        return present, self.places[slots[present]]

    def to_bytes(self) -> bytes:
        """Serialize as MAGIC, the five array lengths, then the arrays. All numbers are 8 bytes."""
        arrays = list(vars(self).values())
        lengths = np.array([len(array) for array in arrays], "<i8")
        return b"".join(
            [MAGIC, lengths.tobytes(), *(array.tobytes() for array in arrays)]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "KeyIndex":
        """Deserialize the output of `to_bytes` as a zero-copy view."""
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a key index")
        dtypes = ["<i8", "<u8", "<i8", "<u8", LOCATION_DTYPE]
        lengths = np.frombuffer(content, "<i8", len(dtypes), len(MAGIC))
        arrays, offset = [], len(MAGIC) + lengths.nbytes
        for dtype, length in zip(dtypes, lengths):
            arrays.append(np.frombuffer(content, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, word_count in enumerate(np.diff(self.level_offsets).tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, 64 * word_count), 64
            )
            word += self.level_offsets[level]
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            hit = (self.words[word] & bit_mask) != 0
            rank = self.bits_before[word] + np.bitwise_count(
                self.words[word] & (bit_mask - 1)
            )
            slots[pending[hit]], pending = rank[hit], pending[~hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, bit_count: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(bit_count)).astype(np.int64)
