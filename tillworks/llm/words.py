"""Tokenize text batches, dictionary-encoded so string operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import lengths_to_offsets, take_rows

# Matches everything except letters and the combining marks that follow a letter.
NOT_LETTERS = r"[^\pL\pM]+\pM*|^\pM+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts. The words of text `n` are `vocabulary[codes[offsets[n]:offsets[n + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(pc.binary_length(tokens.values), 0)
        nonempty_prefix_sum = lengths_to_offsets(
            is_nonempty.to_numpy(zero_copy_only=False)
        )
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        offsets = nonempty_prefix_sum[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split each text into lowercase alphabetic tokens."""
        return cls.split(texts).lowered_and_replaced(NOT_LETTERS, " ")

    def lowered_and_replaced(self, pattern: str, replacement: str) -> "Words":
        """Lowercase each word, replace matches of an RE2 pattern, and re-split on whitespace."""
        lowercased = pc.utf8_lower(self.vocabulary)
        return self.respelled(
            pc.replace_substring_regex(lowercased, pattern, replacement)
        )

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary word to the zero or more tokens of its entry in `replacements`."""
        tokens = Words.split(replacements)
        codes, token_offsets = take_rows(tokens.codes, tokens.offsets, self.codes)
        return Words(tokens.vocabulary, codes, token_offsets[self.offsets])

    def places_in(self, value_set: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary word in `value_set`, or -1 if it is absent."""
        return pc.index_in(self.vocabulary, value_set).fill_null(-1).to_numpy()
