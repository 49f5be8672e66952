import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillworks.llm import queries, tokens
from tillworks.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)

FRAGMENTS = [*" \n\t\r\x85\xa0 　'sa1.éрΣ́😀", "  ", "'re", "the", "<|endoftext|>"]


def reference_packing(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop(0))
        if paired_length := next(
            (n for n in large_lengths if sequence_lengths[-1] + n <= capacity), None
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity),
            default=None,
        )
        if best_fit is None:
            sequence_lengths.append(length)
        else:
            sequence_lengths[sequence_lengths.index(best_fit)] += length
    return sorted(sequence_lengths)


def validate_sequence_lengths(placements):
    """Assert (sequence, offset, length) rows are contiguous and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_per_word_encoding_matches_full_text_encoding(request, monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    tokenizer = Tokenizer.from_file(request.getfixturevalue(name))
    encoder = tokens.CachingEncoder(tokenizer)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = tokens.CachingEncoder(tokenizer).encode(pa.array(["one\ntwo three"]))
    assert ids.tolist() == tokenizer.encode("one\ntwo three").ids


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_matches_reference(histogram):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + piece_index * run.length,
            run.length,
        )
        for run in plan_packing(histogram, 30)
        for sequence_index, piece_index in (
            divmod(n, run.per_sequence) for n in range(run.pieces)
        )
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validate_sequence_lengths(placements) == reference_packing(
        list(Counter(histogram).elements()), 30
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) + 1 for length in range(1, 2049)}
    runs = plan_packing(histogram, 2048)
    assert len(runs) < 20_000 and sum(run.pieces for run in runs) == sum(
        histogram.values()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, byte_tokenizer):
    rows = [*enumerate([*EDGE_CASE_TEXTS, make_text(1, 20_000), "x" + " x" * 62])]
    rows += [(None, "no id"), (50, "twice"), (50, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    packed = pack_pieces(
        chunk_documents(docs, byte_tokenizer, capacity=64), capacity=64
    )
    sequences = dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))
    actual = Counter(
        (
            doc_id,
            piece,
            start,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, piece, start, length, _, sequence_id, offset in collect_rows(packed)
    )

    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -64)})
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected.update((doc_id, n, a, ids[a:b].tobytes()) for n, (a, b) in spans)
    assert actual == expected and max(map(len, sequences.values())) == 4 * 64


def test_handles_empty_input_and_rejects_oversized_pieces(spark, byte_tokenizer):
    assert (
        collect_rows(pack_pieces(chunk_documents(documents(spark, []), byte_tokenizer)))
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_sample_corpus_is_packed_globally(
    spark, sample_dir, sample_texts, byte_tokenizer
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encodings = tokenizer.encode_batch_fast(list(sample_texts.values()))
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    sequence_lengths = validate_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert sum(sequence_lengths) == sum(map(len, ids.values()))
    assert sequence_lengths == reference_packing(
        [piece.length for piece in pieces], 2048
    )
