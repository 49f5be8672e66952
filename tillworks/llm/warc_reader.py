"""Read WARC archives of any size in parallel splits, using boundary-chain verification.

Within a split, a real record is indistinguishable from one embedded in a payload, such as a nested
archive. Tasks therefore emit candidate records, each with the start offset of its successor. Only
candidates reachable from the start of the file are real records. Reachability is computed by
pointer jumping: each task compresses every candidate's chain to a single hop out of the split, then
self-joins double the hop distance across splits. The number of iterations is logarithmic in the
split count of the largest file.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillworks.llm import warc_format
from tillworks.llm.storage import open_file
from tillworks.llm.tasks import SLICE_BYTES, Columns, iter_rows, map_batches
from tillworks.scaling.joins import skew_join
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize, drop_scratch_tables

SPLIT_BYTES = 32 << 20

CANDIDATES_SCHEMA = (
    "path string, size long, split_end long, offset long, successor long, exit long"
)
RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, "
    "headers map<string, string>, payload binary, payload_digest string"
)


class BrokenArchiveError(ValueError):
    """Raised when the record chain from the start of a file ends before EOF."""


def read_warc(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `input_dir`, one RECORDS_SCHEMA row per record.

    Keys in `headers` are lowercase. `payload` is the record's own payload (empty for a revisit),
    and `payload_digest` is computed from it. Empty files and directories produce no rows.
    A truncated or corrupt file raises BrokenArchiveError if `strict` is set; otherwise the records
    before the corruption are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(
            str(input_dir), pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        .select("path", col("length").alias("size"))
        .filter(col("size") > 0)
    )
    split_starts = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = files.withColumn("offset", split_starts).withColumn(
        "split_end", least(col("offset") + split_bytes, "size")
    )
    entries = reachable_entries(
        materialize(
            map_batches(
                _repartition_splits(splits), _scan_candidates, CANDIDATES_SCHEMA
            )
        )
    )
    if strict:
        _validate_archives_complete(files, entries)
    return map_batches(_repartition_splits(entries), _read_records, RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct holding `columns` from the response each revisit refers to.

    The struct is null for other record types and for revisits whose response is not in `records`.
    """
    responses = (
        records.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("_refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
        .dropna(subset="_refers_to")
    )
    refers_to = when(col("record_type") == "revisit", col("headers")["warc-refers-to"])
    keyed = records.drop("original").withColumn("_refers_to", refers_to)
    revisits = skew_join(
        keyed.filter(isnotnull("_refers_to")), responses, ["_refers_to"], "left"
    )
    other_records = keyed.filter(isnull("_refers_to"))
    return revisits.unionByName(other_records, allowMissingColumns=True).drop(
        "_refers_to"
    )


def reachable_entries(candidates: DataFrame) -> DataFrame:
    """Return each split's entry point: its first candidate reachable from the start of the file."""
    keys = ["path", "offset"]
    roots = candidates.filter(col("offset") == 0).select(keys)
    exits = (
        candidates.filter(col("exit") < col("size")).select("path", "exit").toDF(*keys)
    )
    entries = materialize(
        candidates.join(roots.union(exits).distinct(), keys, "left_semi")
    )

    # After n iterations, `reached` marks a chain's first 2**n entries and `hop` points 2**n ahead.
    hop = when(col("exit") < col("size"), col("exit"))
    prev_table = entries
    chain = entries.withColumns({"hop": hop, "reached": col("offset") == 0})
    while not chain.filter((col("offset") == 0) & isnotnull("hop")).isEmpty():
        targets = (
            chain.filter("reached")
            .select("path", "hop", lit(True))
            .toDF(*keys, "landed")
        )
        next_hops = chain.select(*keys, "hop").toDF("path", "hop", "next_hop")
        joined = chain.join(targets, keys, "left").join(
            next_hops, ["path", "hop"], "left"
        )
        reached = col("reached") | isnotnull("landed")
        chain = materialize(
            joined.withColumns({"hop": col("next_hop"), "reached": reached}).select(
                chain.columns
            )
        )
        drop_scratch_tables(prev_table)
        prev_table = chain
    return chain.filter("reached").select(entries.columns)


class _Split:
    """A buffered byte range of an open archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, path: str, size: int, start: int, end: int):
        self._file = file
        self._size = size
        self._start = start
        self._end = end
        self._compressed = path.endswith(".gz")
        self._data = file.read_at(
            min(end + warc_format.FIRST_READ_BYTES, size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for each candidate record starting in this split."""
        magic = warc_format.GZIP_MAGIC if self._compressed else warc_format.RECORD_MAGIC
        for match in re.finditer(re.escape(magic), self._data):
            offset = self._start + match.start()
            if offset < self._end and (successor := self._successor(offset)):
                yield offset, successor

    def records(self) -> Iterator[tuple[int, warc_format.Record]]:
        """Yield (offset, record) for each record starting in this split.

        Assumes the split begins on a record boundary.
        """
        offset = self._start
        while offset < self._end and (successor := self._successor(offset)):
            raw_record = self._read(offset, successor - offset)
            yield offset, warc_format.parse_record(raw_record, self._compressed)
            offset = successor

    def _successor(self, offset: int) -> int | None:
        find_end = (
            warc_format.gzip_record_end
            if self._compressed
            else warc_format.plain_record_end
        )
        return find_end(self._read, offset)

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if buffer_offset + length <= len(self._data):
            return self._data[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)


def _repartition_splits(splits: DataFrame) -> DataFrame:
    ranges = splits.select("path", "size", "offset", "split_end")
    return ranges.repartition(shuffle_partitions(splits.sparkSession), "path", "offset")


def _scan_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for path, size, start, end in iter_rows(batches):
        with open_file(path) as file:
            candidates = list(_Split(file, path, size, start, end).candidates())
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        split_columns = ([value] * len(candidates) for value in (path, size, end))
        yield *split_columns, offsets, successors, _find_exit_offsets(
            offsets, successors
        )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    next_index = np.searchsorted(offsets, successors)
    has_next = np.append(offsets, -1)[next_index] == successors
    last_index = np.where(has_next, next_index, np.arange(len(offsets)))
    for _ in range(len(offsets).bit_length()):
        last_index = last_index[last_index]
    return successors[last_index]


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path, size, start, end in iter_rows(batches):
        with open_file(path) as file:
            for offset, (headers, payload) in _Split(
                file, path, size, start, end
            ).records():
                header_values = map(
                    headers.get, ("warc-type", "warc-record-id", "warc-target-uri")
                )
                digest = warc_format.payload_digest(payload)
                rows.append(
                    (
                        path,
                        offset,
                        *header_values,
                        list(headers.items()),
                        payload,
                        digest,
                    )
                )
                buffered_bytes += len(payload) + warc_format.FIRST_READ_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    yield list(zip(*rows))


def _validate_archives_complete(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("end"))
    corrupt = (
        files.join(chain_ends, "path", "left")
        .fillna({"end": 0})
        .filter("end < size")
        .first()
    )
    if corrupt:
        raise BrokenArchiveError(f"no record at byte {corrupt.end} of {corrupt.path}")
