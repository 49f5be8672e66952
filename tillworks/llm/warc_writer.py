"""Write web pages to WARC archives, deduplicating identical payloads."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct

from tillworks.llm.storage import create_file, resolve_empty_folder
from tillworks.llm.tasks import Columns, iter_rows, map_batches
from tillworks.llm.warc_format import REVISIT_PROFILE, format_record, payload_digest
from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"
BYTES_PER_ARCHIVE = 1 << 30

ARCHIVES_SCHEMA = "path string, records long, bytes long"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
    bytes_per_archive: int = BYTES_PER_ARCHIVE,
) -> DataFrame:
    """Write (page_id, url, html) rows to WARC files and return (path, records, bytes) per file.

    `output_dir` must be new or empty. The payload is the UTF-8 encoded html. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest page_id becomes the response
    record and the rest become revisits of it. Records are dated `captured_at` (default: now).

    Every row produces a record. Null html becomes an empty payload, and a null url becomes
    `urn:page:<id>`. Whitespace and control characters in a url are percent-encoded. A null page_id
    sorts lowest, and duplicates of a response's row are also written as responses. Empty input
    produces no archives. Other columns are ignored.
    """
    location = resolve_empty_folder(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(str(location), date, compressed, bytes_per_archive)

    payload = coalesce("html", lit("")).cast("binary")
    payload_hash = sha2(payload, 256).alias("key")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), payload_hash
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("key", "original.*")
        .toDF("key", "original_id", "original_url")
    )
    with_originals = skew_join(hashed_pages, materialize(originals), ["key"], "left")
    # Sort so that a retried task rolls over to a new file at the same records.
    sorted_pages = with_originals.sortWithinPartitions("page_id", "url", "key").drop(
        "key"
    )
    archives = materialize(map_batches(sorted_pages, writer.write, ARCHIVES_SCHEMA))
    (location / "_SUCCESS").create_text("")
    return archives


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    compressed: bool
    bytes_per_archive: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        part_id = TaskContext.get().partitionId()
        ext = ".warc.gz" if self.compressed else ".warc"
        records = (self._record(*row) for row in iter_rows(batches))
        for file_index, first_record in enumerate(records):
            path = f"{self.folder}/pages-{part_id:06d}-{file_index:05d}{ext}"
            count = 0
            size = 0
            with create_file(path) as file:
                for record in chain([first_record], records):
                    count, size = count + 1, size + file.write(record)
                    if size >= self.bytes_per_archive:
                        break
            yield [path], [count], [size]

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
        original_url: str | None,
    ) -> bytes:
        digest = payload_digest(payload)
        is_response = original_id in (None, page_id)
        headers = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _target(page_id, url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            PAGE_ID_HEADER: page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        if is_response:
            return format_record(headers, http_headers + payload, self.compressed)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
            "WARC-Refers-To-Target-URI": _target(original_id, original_url),
            "WARC-Refers-To-Date": self.date,
        }
        return format_record(headers, http_headers, self.compressed)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _target(page_id: int | None, url: str | None) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]",
        lambda match: quote(match[0]),
        url or f"urn:page:{page_id}",
    )
