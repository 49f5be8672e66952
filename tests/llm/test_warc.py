import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import make_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tillworks.llm import queries
from tillworks.llm.warc_format import format_record, parse_record
from tillworks.llm.warc_reader import BrokenArchiveError, read_warc
from tillworks.llm.warc_writer import write_warc

# Synthetic pages. One embeds full WARC records; another, a header with an oversized Content-Length.
NESTED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"inner", False
).decode()
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/ x\r\nWARC-Type: revisit", "<p>same</p>"),
    (5, None, "<p>same</p>"),
    (2, "http://c.example/", None),
    (3, "http://d.example/", ""),
    (4, "http://e.example/é", f"\r\n\r\n{NESTED_RECORD * 40}"),
    (6, "http://f.example/", "WARC/1.1\r\nContent-Length: 999999\r\n\r\n\x00é😀"),
    (7, "http://g.example/", make_text(1, 30_000)),
    (8, "http://h.example/", "twice"),
    (8, "http://h.example/", "twice"),
    (None, "http://i.example/", "twice"),
]


def make_pages_table(rows):
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def expected_rows(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max(
            key or 0
            for key, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def test_edge_case_and_sample_pages_round_trip_with_revisits(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    pages = PAGES + [
        (page["page_id"] + 100, page["url"], page["html"]) for page in sample
    ]
    pq.write_table(make_pages_table(pages), tmp_path / "pages.parquet")
    assert_same_rows(
        collect_rows(queries.warc_round_trip(spark, tmp_path)), expected_rows(pages)
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_small_splits_read_every_record_once(spark, tmp_path, compressed):
    pages = with_conflicting_columns(
        spark.createDataFrame(make_pages_table(PAGES))
    ).coalesce(1)
    archives = write_warc(pages, tmp_path, 12, compressed, bytes_per_archive=5000)
    assert archives.count() > 1
    records = collect_rows(
        read_warc(spark, tmp_path, split_bytes=700), "record_type", "payload"
    )
    assert_same_rows(
        records, [("response", (html or "").encode()) for *_, html in PAGES]
    )


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_archive_nested_in_payload_is_not_parsed_as_records(spark, tmp_path, suffix):
    def encode_record(block):
        record = format_record({"WARC-Type": "resource"}, block, False)
        return gzip.compress(record, compresslevel=0) if suffix == "warc.gz" else record

    blocks = [
        b"first",
        encode_record(b"nested") * 30,
        *(b"%d" % n for n in range(40)),
        encode_record(b"last"),
    ]
    (tmp_path / f"nested.{suffix}").write_bytes(b"".join(map(encode_record, blocks)))
    records_df = read_warc(spark, tmp_path, split_bytes=150).orderBy("offset")
    assert collect_rows(records_df, "payload") == [(block,) for block in blocks]


def test_truncated_archive_raises_if_strict_else_returns_intact_records(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    record = format_record({"WARC-Type": "resource"}, b"kept", True)
    (tmp_path / "cut.warc.gz").write_bytes(record + record[:-9])
    with pytest.raises(
        BrokenArchiveError, match=f"byte {len(record)} of .*cut.warc.gz"
    ):
        read_warc(spark, tmp_path)
    assert collect_rows(read_warc(spark, tmp_path, strict=False), "payload") == [
        (b"kept",)
    ]


def test_parses_folded_and_mixed_case_headers():
    raw_record = b"WARC/1.0\r\nNote: a\r\n\tb\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    record = parse_record(raw_record, compressed=False)
    assert record == ({"note": "a b", "content-length": "2"}, b"hi")


def test_empty_table_round_trips(spark, tmp_path):
    pq.write_table(make_pages_table([]), tmp_path / "pages.parquet")
    assert collect_rows(queries.warc_round_trip(spark, tmp_path)) == []
