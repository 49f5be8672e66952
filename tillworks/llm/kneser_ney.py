"""Train an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Every n-gram in the training texts is counted, without pruning. Words are identified by hash, so the
vocabulary is never collected. One shuffle per order aggregates and writes the counts of each shard.
The aggregates also yield partial counts for the next lower order: continuation counts for suffixes
and totals for contexts. Tasks pre-aggregate before the shuffle and shards are keyed on the whole
n-gram, so frequent words or passages cannot cause skew.

The shuffles are several times larger than the input text, so a large corpus is counted in multiple
passes (the `turn` column). An n-gram is assigned to a pass by its second-to-last word, which all of
its suffixes except the unigram share. No continuation is therefore counted in two passes, and the
per-pass tables sum to the final counts.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillworks.llm import ngram_shards as counts
from tillworks.llm.arrays import lengths_to_offsets, concat_ranges
from tillworks.llm.ngram_shards import COUNT, KEY, TABLE_ROWS
from tillworks.llm.storage import create_file, resolve_empty_folder, open_file
from tillworks.llm.tasks import Columns, iter_rows, map_batches, map_texts
from tillworks.llm.words import Words
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import (
    freeing_shuffles,
    create_scratch_folder,
    scratch_scope,
)

ORDER = 3
TOKENS_PER_SHARD = 1 << 19
BYTES_PER_TOKEN = 6

# These settings do not affect the resulting counts.
TOKENS_PER_TURN = 1 << 22
MAX_TURNS = 12

START, END, FIRST_WORD = range(3)

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each run of non-alphanumeric characters is a separate token.
_PUNCTUATION = r"[^\pL\pM\pN]+"

_PARTIAL_COUNTS_SCHEMA = "shard int, block binary"


@dataclass(frozen=True)
class Tokens:
    """Concatenated texts as batch-local token `ids`, with the word hash for each id."""

    ids: np.ndarray
    hashes: np.ndarray

    @classmethod
    def encode(cls, texts: pa.Array, order: int) -> "Tokens":
        """Encode each text, prepending `order - 1` START tokens and appending END."""
        words = tokenize_texts(texts)
        lengths = np.diff(words.offsets)
        starts = lengths_to_offsets(lengths + order)
        ids = np.full(starts[-1], START)
        ids[concat_ranges(starts[:-1] + order - 1, lengths)] = words.codes + FIRST_WORD
        ids[starts[1:] - 1] = END
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        # The START and END markers contain a space, so they cannot collide with a word.
        token_bytes = [b" start", b" end", *vocabulary.tolist()]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        return cls(ids, (hashes >> 1).view(np.int64))

    def keys(self, length: int) -> np.ndarray:
        """Return the key of the `length`-gram ending at each position."""
        return counts.hash_ngrams(self.ngrams(length))

    def ngrams(self, length: int) -> np.ndarray:
        """Return one column per position with the word hashes of the `length`-gram ending there."""
        padded = self.hashes[np.append(np.full(length - 1, START), self.ids)]
        return np.lib.stride_tricks.sliding_window_view(padded, len(self.ids))


@dataclass(frozen=True)
class ShardFiles:
    """The stored count tables of a model: one file per n-gram length and shard."""

    folder: str
    shards: int

    def read(self, length: int, shard: int) -> np.ndarray:
        with open_file(self._path(length, shard)) as file:
            return counts.unpack_sorted(file.read())

    def write(self, length: int, shard: int, table: np.ndarray) -> None:
        with create_file(self._path(length, shard)) as file:
            file.write(counts.pack_sorted(table))

    def _path(self, length: int, shard: int) -> str:
        return f"{self.folder}/{length}-grams/range-{shard:08d}.counts"


@dataclass(frozen=True)
class LanguageModel:
    """`discounts[n - 1]` applies to n-grams. `root` has TOTAL to MORE for the empty context."""

    order: int
    vocabulary_size: int
    files: ShardFiles
    discounts: np.ndarray
    root: np.ndarray

    @classmethod
    def open(cls, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` saved to `folder`."""
        with open_file(f"{folder}/model.json") as file:
            metadata = json.loads(file.read())
        files = ShardFiles(str(folder), metadata["shards"])
        discounts = np.array(metadata["discounts"])
        root = np.array(metadata["root"])
        return cls(len(discounts), metadata["vocabulary_size"], files, discounts, root)


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into lowercase words and runs of punctuation."""
    return Words.split(texts).lowered_and_replaced(_PUNCTUATION, r" \0 ")


def train_language_model(
    docs: DataFrame, folder: str, order: int = ORDER
) -> LanguageModel:
    """Train on the `text` column of `docs` and save the model to a new or empty shared `folder`.

    The vocabulary includes every word in the texts. Null and blank texts contribute only an END
    token, and duplicate rows are counted each time. Empty input yields a uniform distribution.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    output_dir = resolve_empty_folder(spark, folder)
    with freeing_shuffles(spark), scratch_scope():
        passes, shards = _plan_passes_and_shards(texts)
        staging_dir = create_scratch_folder(spark)
        order_dirs = [create_scratch_folder(spark) for _ in range(order)]
        parts = [
            [ShardFiles(f"{path}/{pass_id}", shards) for pass_id in range(passes)]
            for path in order_dirs
        ]
        ngrams = _ngrams_by_pass(texts, order, passes)
        ngrams.write.parquet(str(staging_dir), mode="append", partitionBy="turn")
        for pass_id in range(passes):
            remaining = spark.read.schema(ngrams.schema).parquet(str(staging_dir))
            pass_files = [order_parts[pass_id] for order_parts in parts]
            _count_ngrams(
                remaining.filter(col("turn") == pass_id), pass_files, shards // passes
            )
            staging_dir.remove_partition("turn", pass_id)

        files = ShardFiles(str(output_dir), shards)
        order_stats = []
        for length, (order_parts, order_dir) in enumerate(zip(parts, order_dirs), 1):
            order_stats.append(
                _merge_and_write_counts(spark, order_parts, files, length)
            )
            order_dir.remove()

    n1, n2, *n3_plus, total_count = order_stats[0]
    metadata = {
        "shards": files.shards,
        "discounts": [estimate_discounts(*stats[:4]) for stats in order_stats],
        "root": [total_count, n1, n2, sum(n3_plus)],
        "vocabulary_size": max(n1 + n2 + sum(n3_plus) - 1, 0),
    }
    (output_dir / "model.json").create_text(json.dumps(metadata))
    return LanguageModel.open(str(output_dir))


def estimate_discounts(*histogram: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts of 1 to 4."""
    if not all(histogram):
        return FALLBACK_DISCOUNTS
    base = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = tuple(
        n - (n + 1) * base * histogram[n] / histogram[n - 1] for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def repartition_by_shard(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distribute shards evenly across partitions and sort each partition by shard."""
    partitioned = df.repartitionById(
        tasks or shuffle_partitions(df.sparkSession), "shard"
    )
    return partitioned.sortWithinPartitions("shard")


def _plan_passes_and_shards(texts: DataFrame) -> tuple[int, int]:
    """Choose pass and shard counts so that every task gets a shard and each shard fits in memory.

    The shard count is a multiple of the pass count.
    """
    tasks = shuffle_partitions(texts.sparkSession)
    tokens = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_TOKEN
    passes = min(tokens // TOKENS_PER_TURN + 1, MAX_TURNS)
    return passes, passes * -(-max(tasks, tokens // TOKENS_PER_SHARD + 1) // passes)


def _ngrams_by_pass(texts: DataFrame, order: int, passes: int) -> DataFrame:
    def count_highest_order(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens.encode(batch["text"], order)
        words = tokens.ngrams(order)[:, tokens.ids != START]
        table = np.vstack([counts.hash_ngrams(words), np.ones_like(words[0]), words])
        table = counts.summed([table], order)
        pass_ids = table[-min(order, 2)] % passes
        pass_tables = (
            table.compress(pass_ids == pass_id, axis=1) for pass_id in range(passes)
        )
        return [*range(passes)], [
            counts.pack_with_words(part, order) for part in pass_tables
        ]

    return map_texts(texts, count_highest_order, "turn int, block binary")


def _count_ngrams(ngrams: DataFrame, files: list[ShardFiles], shards: int) -> None:
    """Write one pass's counts for every order to `files`, shuffling into coarser `shards`."""
    order = len(files)

    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for (block,) in iter_rows(batches):
            yield list(
                zip(
                    *_pack_shard_blocks(
                        counts.unpack_with_words(block, order), order, shards
                    )
                )
            )

    partial_counts = map_batches(
        ngrams.select("block"), split_by_shard, _PARTIAL_COUNTS_SCHEMA
    )
    for length in range(order, 0, -1):
        partial_counts = _aggregate_ngram_order(
            partial_counts, files[length - 1], length, shards
        )
    # Trigger the writes. Unigrams produce no lower-order counts, so this collects no rows.
    partial_counts.collect()


def _aggregate_ngram_order(
    partial_counts: DataFrame, files: ShardFiles, length: int, shards: int
) -> DataFrame:
    """Sum and write the `length`-gram counts. Return partial counts for the next lower order."""
    spark = partial_counts.sparkSession
    files_per_shard = files.shards // shards

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
            tables = (
                counts.unpack_with_words(block, length) for _, block in rows if block
            )
            table = counts.summed(_tables_or_empty(tables, length), length)
            slices = counts.shard_ranges(table[KEY], files.shards)
            for file_shard in range(
                shard * files_per_shard, (shard + 1) * files_per_shard
            ):
                files.write(length, file_shard, table[:-length, slices[file_shard]])
            if length > 1:
                lower_order = counts.summed(
                    _lower_order_counts(table, length), length - 1
                )
                yield list(zip(*_pack_shard_blocks(lower_order, length - 1, shards)))

    # Write files for empty shards too, so that a missing file always indicates corruption.
    rows = partial_counts.unionByName(
        _all_shard_ids(spark, shards, 1), allowMissingColumns=True
    )
    tasks = min(shards, shuffle_partitions(spark))
    return map_batches(
        repartition_by_shard(rows, tasks), aggregate_partition, _PARTIAL_COUNTS_SCHEMA
    )


def _merge_and_write_counts(
    spark: SparkSession, parts: list[ShardFiles], files: ShardFiles, length: int
) -> list:
    """Merge `parts` into `files`. Return the counts-of-counts (1 to 4, 5+) and the total count."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for (shard,) in iter_rows(batches):
            tables = (part.read(length, shard) for part in parts)
            table = counts.summed(
                _tables_or_empty((table for table in tables if table.size), 0)
            )
            files.write(length, shard, table)
            histogram = np.bincount(np.minimum(table[COUNT], 5), minlength=6)[1:]
            yield np.arange(6), np.append(histogram, table[COUNT].sum())

    tasks = min(files.shards, 2 * spark.sparkContext.defaultParallelism)
    stats = map_batches(
        _all_shard_ids(spark, files.shards, tasks),
        merge_partition,
        "place long, n long",
    )
    return [total for _, total in sorted(stats.groupBy("place").sum("n").collect())]


def _all_shard_ids(spark: SparkSession, shards: int, tasks: int) -> DataFrame:
    return spark.range(shards, numPartitions=tasks).select(
        col("id").cast("int").alias("shard")
    )


def _tables_or_empty(tables: Iterator[np.ndarray], length: int) -> Iterator[np.ndarray]:
    yield next(tables, np.zeros((TABLE_ROWS + length, 0), np.int64))
    yield from tables


def _lower_order_counts(table: np.ndarray, length: int) -> Iterator[np.ndarray]:
    observed = table.compress(table[COUNT] > 0, axis=1)
    freq = observed[COUNT]
    suffix = observed[1 - length :]
    context = observed[-length:-1]
    zeros = np.zeros_like(freq)
    ones = np.ones_like(freq)
    yield np.array(
        [counts.hash_ngrams(suffix), ones, zeros, zeros, zeros, zeros, *suffix]
    )
    yield np.array(
        [
            counts.hash_ngrams(context),
            zeros,
            freq,
            freq == 1,
            freq == 2,
            freq > 2,
            *context,
        ]
    )


def _pack_shard_blocks(
    table: np.ndarray, length: int, shards: int
) -> list[tuple[int, bytes]]:
    parts = counts.iter_shard_slices(table[KEY], shards)
    return [
        (shard, counts.pack_with_words(table[:, span], length)) for shard, span in parts
    ]
