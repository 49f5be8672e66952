"""Store a tokenized corpus as raw token id files, with constant-time document lookup by key.

shards/<shard>.ids    little-endian token ids without any framing; read in file name order,
                      the shards hold all documents by ascending doc_id
index/<bucket>.mph    a minimal perfect hash index from doc_id to shard, offset and length;
                      a key's bucket is its XXH64 modulo the number of buckets
contents.parquet      the same document locations as a table, used to list the keys
shards.parquet        for each shard, the total token count of all preceding shards
manifest.json         the token id dtype and the number of buckets; written last
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import to_binary_array, to_utf8_bytes, lengths_to_offsets
from tillworks.llm.corpus import text_or_empty
from tillworks.llm.perfect_hash import LOCATION_DTYPE, KeyIndex
from tillworks.llm.storage import create_file, resolve_empty_folder, open_file
from tillworks.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    equal_value_ranges,
    chunk_ranges_by_size,
)
from tillworks.llm.tokens import ID_TYPE, SharedTokenizer
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import SlicedWindow, sum_before
from tillworks.session import shuffle_partitions

TOKENS_PER_SHARD = 1 << 28
KEYS_PER_BUCKET = 1 << 16

# A shard id is the writing task's partition id followed by a per-task counter of this many bits.
SHARD_COUNTER_BITS = 32
SPARK_HASH_SEED = 42

DOC_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
SHARD_STARTS_SCHEMA = "shard long, start long"


@dataclass(frozen=True)
class TokenFiles:
    """A folder written by `write_token_files`."""

    folder: str
    id_type: str
    buckets: int

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(str(folder), **json.loads(manifest.read()))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same schema as `fetch`."""
        return self.fetch(
            spark.read.schema(DOC_LOCATIONS_SCHEMA).parquet(
                f"{self.folder}/contents.parquet"
            )
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one row (doc_id, start, n_tokens, ids) per distinct stored doc_id in `keys`.

        `start` is the document's global token offset, and `ids` holds little-endian unsigned
        32-bit integers. Only the index buckets and byte ranges for the requested keys are read.
        """
        spark = keys.sparkSession
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        by_bucket = distinct_keys.withColumn(
            "bucket", _bucket(self.buckets)
        ).repartition("bucket")
        locations = map_batches(
            by_bucket.sortWithinPartitions("bucket"), self._locate, DOC_LOCATIONS_SCHEMA
        )
        shard_starts = spark.read.schema(SHARD_STARTS_SCHEMA).parquet(
            f"{self.folder}/shards.parquet"
        )
        slice_id = floor(col("offset") * ID_TYPE.itemsize / SLICE_BYTES)
        sorted_locations = (
            skew_join(locations, shard_starts, ["shard"], "left")
            .repartition(shuffle_partitions(spark), "shard", slice_id)
            .sortWithinPartitions("shard", "offset")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(sorted_locations, self._load, schema)

    def index(self, bucket: int) -> KeyIndex:
        with open_file(_index_path(self.folder, bucket)) as file:
            return KeyIndex.from_bytes(file.read())

    def ids_at(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the token ids in the given shard ranges, coalescing contiguous reads."""
        itemsize = np.dtype(self.id_type).itemsize
        output_offsets = lengths_to_offsets(lengths)
        with open_file(_shard_path(self.folder, shard)) as file:
            content = b"".join(
                file.read_at(
                    itemsize * (output_offsets[end] - output_offsets[start]),
                    itemsize * offsets[start],
                )
                for start, end in equal_value_ranges(offsets - output_offsets[:-1])
            )
        return np.frombuffer(content, self.id_type, output_offsets[-1]).astype(ID_TYPE)

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        load_index = lru_cache(maxsize=1)(self.index)
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            buckets = batch["bucket"].to_numpy()
            for start, end in equal_value_ranges(buckets):
                found, locations = load_index(buckets[start]).find(keys[start:end])
                yield keys[start:end][found], *(
                    locations[name] for name in LOCATION_DTYPE.names
                )

    def _load(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for run_start, run_end in equal_value_ranges(batch["shard"].to_numpy()):
                shard_rows = batch[run_start:run_end]
                for start, end in chunk_ranges_by_size(
                    shard_rows["n_tokens"].to_numpy() * ID_TYPE.itemsize
                ):
                    columns = map(np.asarray, shard_rows[start:end].columns)
                    keys, shards, offsets, lengths, shard_starts = columns
                    ids = self.ids_at(shards[0], offsets, lengths)
                    yield keys, shard_starts + offsets, lengths, to_binary_array(
                        ids, lengths_to_offsets(lengths)
                    )


class TokenReader:
    """Spark-free reader for training data loaders: `reader[doc_id]` returns the token ids."""

    def __init__(self, folder: str, cached_buckets: int = 64):
        self._files = TokenFiles.open(folder)
        self._index_of = lru_cache(cached_buckets)(self._files.index)

    def __getitem__(self, doc_id: int) -> np.ndarray:
        key = np.array([doc_id], "<i8")
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(key.tobytes(), SPARK_HASH_SEED), signed=True
        )
        found, locations = self._index_of(key_hash % self._files.buckets).find(key)
        if not found[0]:
            raise KeyError(doc_id)
        return self._files.ids_at(
            locations["shard"][0], locations["offset"], locations["n_tokens"]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> TokenFiles:
    """Tokenize whole documents, append `end_id` to each, and write to a new or empty `folder`.

    Token ids take two bytes if the vocabulary fits, otherwise four. No document spans two shards.

    A null or empty text is stored as just `end_id`. Rows with a null doc_id are dropped. Rows are
    deduplicated by doc_id, keeping the text that sorts first. An empty input produces a valid
    folder with no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = resolve_empty_folder(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    id_type = "<u2" if max(tokenizer.vocabulary_size() - 1, end_id) < 1 << 16 else "<u4"
    writer = _ShardWriter(str(output_dir), tokenizer, end_id, id_type, tokens_per_shard)

    sorted_docs = (
        docs.filter(isnotnull("doc_id"))
        .select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, writer.write, DOC_LOCATIONS_SCHEMA).write.parquet(
        f"{output_dir}/contents.parquet"
    )
    locations = spark.read.schema(DOC_LOCATIONS_SCHEMA).parquet(
        f"{output_dir}/contents.parquet"
    )

    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_starts = SlicedWindow(locations, [], ["shard"]).scan(
        shard_sizes, start=sum_before("n_tokens")
    )
    shard_starts.write.parquet(f"{output_dir}/shards.parquet")

    manifest = {"id_type": id_type, "buckets": locations.count() // keys_per_bucket + 1}
    _write_index(locations, str(output_dir), manifest["buckets"])
    (output_dir / "manifest.json").create_text(json.dumps(manifest))
    return TokenFiles(str(output_dir), **manifest)


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    tokenizer: SharedTokenizer
    end_id: int
    id_type: str
    tokens_per_shard: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Write one partition's sorted documents to shards and yield their locations."""
        first_shard = TaskContext.get().partitionId() << SHARD_COUNTER_BITS
        for local_shard, chunks in groupby(self._encoded(batches), itemgetter(0)):
            shard = first_shard + local_shard
            tokens_written = 0
            with create_file(_shard_path(self.folder, shard)) as file:
                for _, keys, ids, lengths in chunks:
                    file.write(ids.astype(self.id_type))
                    offsets = tokens_written + lengths_to_offsets(lengths)[:-1]
                    yield keys, np.full(len(keys), shard), offsets, lengths
                    tokens_written += len(ids)

    def _encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Tokenize documents and yield chunks of (task-local shard number, keys, ids, lengths)."""
        token_count = 0
        for batch in _deduplicate_sorted_batches(batches):
            for start, end in chunk_ranges_by_size(
                np.diff(to_utf8_bytes(batch["text"])[1])
            ):
                ids, offsets = self.tokenizer.encode(
                    batch["text"][start:end], self.end_id
                )
                keys = batch["doc_id"][start:end]
                lengths = np.diff(offsets)
                local_shards = (token_count + offsets[:-1]) // self.tokens_per_shard
                for lo, hi in equal_value_ranges(local_shards):
                    yield int(local_shards[lo]), keys[lo:hi], ids[
                        offsets[lo] : offsets[hi]
                    ], lengths[lo:hi]
                token_count += len(ids)


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in filter(len, batches):
        keys = batch["doc_id"].to_numpy()
        yield batch.filter(np.r_[keys[0] != previous_key, keys[1:] != keys[:-1]])
        previous_key = keys[-1]


def _write_index(locations: DataFrame, folder: str, num_buckets: int) -> None:
    def write_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for bucket, entries in zip(batch["bucket"].to_pylist(), batch["entries"]):
                keys, *location_cols = (
                    column.to_numpy() for column in entries.values.flatten()
                )
                with create_file(_index_path(folder, bucket)) as file:
                    file.write(
                        KeyIndex.build(
                            keys, np.rec.fromarrays(location_cols, LOCATION_DTYPE)
                        ).to_bytes()
                    )
            yield [batch["bucket"]]

    spark = locations.sparkSession
    entries = locations.select(
        _bucket(num_buckets).alias("bucket"), struct("*").alias("entry")
    )
    # Write a file for empty buckets too, so that a missing file always indicates corruption.
    all_buckets = (
        entries.unionByName(
            spark.range(num_buckets).toDF("bucket"), allowMissingColumns=True
        )
        .groupBy("bucket")
        .agg(collect_list("entry").alias("entries"))
    )
    map_batches(all_buckets, write_buckets, "bucket long").count()


def _bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_buckets))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:016x}.ids"


def _index_path(folder: str, bucket: int) -> str:
    return f"{folder}/index/{bucket:08d}.mph"
