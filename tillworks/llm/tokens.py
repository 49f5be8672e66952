"""Encode text with a `tokenizers` file. Token ids are little-endian unsigned 32-bit integers."""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    to_binary_array,
    to_utf8_bytes,
    lengths_to_offsets,
    take_rows,
)
from tillworks.llm.tasks import chunk_ranges_by_size

ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 16 << 20
TEXT_BYTES_PER_BATCH = 3 << 19
BYTES_PER_CALL = 32 << 10

PUNCTUATION = '!"#$%&()*,.:;?'

# Covers the whitespace and punctuation cases that tokenizers split differently.
PROBE_TEXT = "It's one of the 2,048  tests.\nNext:\n\n\tcafé \n (x)  　 y!\r\nend. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer file that is read on the driver and broadcast once to each executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def vocabulary_size(self) -> int:
        return Tokenizer.from_str(self._definition.value).get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged id array, adding no special tokens except a final `end_id`."""
        encoder = _load_encoder(self._definition.value)
        id_chunks = []
        lengths = []
        for start, end in chunk_ranges_by_size(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
        ):
            ids, offsets = encoder.encode(texts[start:end])
            id_chunks.append(np.insert(ids, offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(lengths))


class CachingEncoder:
    """Produces the same ids as the tokenizer, using a cache to encode each distinct word once.

    This is only correct if no token spans the end of a word and the whitespace or punctuation after
    it. If the tokenizer fails this check on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._reused = np.zeros(0, bool)
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)
        self._by_word = True
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [*added_tokens, *(f"etc{mark}" for mark in PUNCTUATION), PROBE_TEXT]
        )
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids. `texts` must not contain nulls."""
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_idx = self._learn(words.dictionary)[words.indices.to_numpy()]
        ids, word_offsets = take_rows(self._ids, self._offsets, cache_idx)
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget_rare_words()
        # Hashing the input words and probing with the cached ones keeps the hash table small.
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)

        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start, end in chunk_ranges_by_size(
            pc.binary_length(new_words).to_numpy(), BYTES_PER_CALL
        ):
            chunk = new_words[start:end].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._reused = np.append(
            self._reused | (input_idx >= 0), np.zeros(len(new_words), bool)
        )
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_idx

    def _forget_rare_words(self) -> None:
        """Evict words with no cache hit since the last eviction, keeping at most half the cache."""
        retained_idx = np.flatnonzero(self._reused)[: len(self._words) // 2]
        self._words, self._reused = self._words.take(retained_idx), np.zeros(
            len(retained_idx), bool
        )
        self._ids, self._offsets = take_rows(self._ids, self._offsets, retained_idx)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(Tokenizer.from_str(definition))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces or line feeds after definite non-whitespace, and punctuation after a letter."""
    candidates = np.flatnonzero(data <= ord(max(PUNCTUATION)))
    current, prev1, prev2, prev3 = (
        data.take(candidates - n, mode="clip") for n in range(4)
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    starts_whitespace = _is_one_of(current, " \n") & (prev1 > 0x20) & ~maybe_whitespace
    return candidates[
        starts_whitespace
        | (_is_one_of(current, PUNCTUATION) & _is_one_of(prev1, string.ascii_letters))
    ]


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).take(data)
