import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillworks.llm import queries
from tillworks.llm.perfect_hash import LOCATION_DTYPE, KeyIndex
from tillworks.llm.token_files import TokenReader, write_token_files

KEYS = st.integers(-(2**63), 2**63 - 1)


def build_key_index(keys):
    locations = np.zeros(len(keys), LOCATION_DTYPE)
    locations["offset"] = np.arange(len(keys))
    return KeyIndex.from_bytes(
        KeyIndex.build(np.array(keys, np.int64), locations).to_bytes()
    )


def expected_rows(tokenizer_path, texts):
    """Return the expected (doc_id, start, n_tokens, ids) rows for texts keyed by doc_id."""
    keys = sorted(texts)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [texts[k] or "" for k in keys]
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (key, start, len(ids), ids.tobytes())
        for key, start, ids in zip(keys, starts, token_ids)
    ]


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_index_finds_exactly_the_indexed_keys(keys, extra_keys):
    lookup_keys = keys + extra_keys
    present, locations = build_key_index(keys).find(np.array(lookup_keys, np.int64))
    assert present.tolist() == [key in keys for key in lookup_keys]
    assert locations["offset"].tolist() == [
        keys.index(key) for key in lookup_keys if key in keys
    ]


def test_perfect_hash_is_minimal_and_uses_under_four_bits_per_key():
    index = build_key_index(range(0, 200_000, 2))
    assert len(index.places) == 100_000 and index.words.nbytes * 8 < 4 * 100_000
    present, locations = index.find(np.arange(200_000))
    assert present.tolist() == [True, False] * 100_000
    assert locations["offset"].tolist() == list(range(100_000))
    with pytest.raises(ValueError, match="distinct"):
        build_key_index([3, 3])


def test_edge_cases_round_trip_via_scan_key_lookup_and_raw_shards(
    spark, word_tokenizer, tmp_path
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_text(0, 20_000),
                *(make_text(n, n) for n in range(150)),
            ]
        )
    )
    texts |= {-(2**63): "lowest", 2**63 - 1: "highest", 500: "first"}
    rows = [*texts.items(), (None, "no key"), (500, "first"), (500, "second")]
    output_dir = tmp_path / "token files 100%"
    docs = with_conflicting_columns(documents(spark, rows))
    limits = {"tokens_per_shard": 900, "keys_per_bucket": 9}
    files = write_token_files(docs, output_dir, word_tokenizer, 1, **limits)

    expected = expected_rows(word_tokenizer, texts)
    assert sorted(collect_rows(files.read(spark))) == expected
    shards = sorted((output_dir / "shards").iterdir())
    raw = np.frombuffer(b"".join(shard.read_bytes() for shard in shards), "<u2")
    assert len(shards) > 8 and raw.astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )

    lookup_df = documents(spark, [(7, ""), (7, ""), (9, ""), (499, ""), (None, "")])
    assert sorted(collect_rows(files.fetch(lookup_df))) == [
        row for row in expected if row[0] in (7, 9)
    ]
    reader = TokenReader(output_dir)
    assert all(reader[key].tobytes() == ids for key, _, _, ids in expected)
    with pytest.raises(KeyError):
        reader[499]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, word_tokenizer, 1)


def test_empty_table_produces_readable_output(spark, word_tokenizer, tmp_path):
    files = write_token_files(documents(spark, []), tmp_path, word_tokenizer, 1)
    assert (
        collect_rows(files.read(spark))
        == collect_rows(files.fetch(documents(spark, ["x"])))
        == []
    )


def test_sample_corpus_round_trips(spark, sample_dir, sample_texts, word_tokenizer):
    rows = expected_rows(word_tokenizer, sample_texts)
    expected = [(*row, zlib.crc32(ids)) for *row, ids in rows]
    assert (
        sorted(collect_rows(queries.token_file_round_trip(spark, sample_dir)))
        == expected
    )
