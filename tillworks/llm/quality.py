"""Document quality scoring by perplexity under a language model trained on trusted text.

Scoring is a join against the model's shards, so no task loads the whole model. Each slice of
documents sends lookup requests for its distinct n-grams to their shards, each shard looks up the
stored counts, and the responses are regrouped by slice. N-grams are deduplicated within a slice,
so frequent ones do not become hot keys.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillworks.functions.columns import is_true
from tillworks.functions.frames import union_all
from tillworks.llm import ngram_shards as counts
from tillworks.llm.kneser_ney import (
    END,
    START,
    LanguageModel,
    Tokens,
    repartition_by_shard,
)
from tillworks.llm.tasks import SLICE_BYTES, Columns, iter_rows, map_batches, map_texts
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import exact_quantiles
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import freeing_shuffles, materialize

KEEP_QUANTILE = 0.9

# The join shuffles several times the stored text size, so large corpora use multiple passes.
MAX_PASSES = 8
DOCUMENTS_PER_PASS = 30_000

# A message's `length` is its n-gram length, or one of these sentinels for pass-through slice data.
_LABELS, _HASHES, _IDS = -2, -1, 0
_MESSAGE_SCHEMA = "slice binary, shard int, length int, block binary"
_LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang": pa.string(), "trained_on": pa.bool_()}
)


def classify_quality(
    docs: DataFrame,
    model: LanguageModel,
    trained_on: Column | bool = False,
    keep_quantile: float = KEEP_QUANTILE,
) -> DataFrame:
    """Run `compute_perplexities` and add a per-language `threshold` and a `keep` flag.

    The threshold is the exact `keep_quantile` of the language's perplexities and is inclusive.
    A null lang forms its own group. Texts without tokens are not kept.
    """
    scored = materialize(compute_perplexities(docs, model, trained_on))
    quantiles = {"threshold": Fraction(keep_quantile).limit_denominator(1_000_000)}
    thresholds = materialize(exact_quantiles(scored, ["lang"], "perplexity", quantiles))
    keep = is_true(col("perplexity") <= col("threshold"))
    return skew_join(scored, thresholds, ["lang"], "left").withColumn("keep", keep)


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    trained_on: Column | bool = False,
    passes: int | None = None,
) -> DataFrame:
    """Return one (doc_id, lang, n_tokens, perplexity) row per input row (doc_id, text, lang).

    Perplexity covers all tokens plus the end-of-text marker, and is null for null or blank text.
    Rows are scored independently, regardless of doc_id, and other columns are ignored. The work is
    split into `passes` passes, which reduces peak shuffle storage without affecting the results.

    `trained_on` flags rows from the model's training set. Their tokens are scored leave-one-out,
    because the model would otherwise have memorized them and bias every quantile.
    """
    spark = docs.sparkSession
    scorer = _Scorer(spark.sparkContext.broadcast(model))
    df = docs.select(
        "doc_id", "lang", "text", is_true(lit(trained_on)).alias("trained_on")
    )
    passes = passes or min(df.count() // DOCUMENTS_PER_PASS + 1, MAX_PASSES)

    def score_pass(pass_index: int) -> DataFrame:
        # Sort so that a retried task produces the same slices, which in-flight responses refer to.
        pass_df = df.filter(pmod(xxhash64("doc_id"), lit(passes)) == pass_index)
        requests = map_texts(
            pass_df.sortWithinPartitions(*df.columns), scorer.ask, _MESSAGE_SCHEMA
        )
        responses = (
            map_batches(repartition_by_shard(requests), scorer.answer, _MESSAGE_SCHEMA)
            .repartition(shuffle_partitions(spark), "slice")
            .sortWithinPartitions("slice")
        )
        schema = "doc_id long, lang string, n_tokens long, perplexity double"
        return materialize(map_batches(responses, scorer.finish, schema))

    with freeing_shuffles(spark):
        return union_all(map(score_pass, range(passes)))


class _Scorer:
    """The executor-side join stages: build requests, look up counts and compute perplexities."""

    def __init__(self, model: Broadcast):
        self._model = model

    def ask(self, batch: pa.RecordBatch) -> Columns:
        model = self._model.value
        tokens = Tokens.encode(batch["text"], model.order)
        labels = batch.select(_LABEL_SCHEMA.names).cast(_LABEL_SCHEMA)
        payloads = {
            _LABELS: labels.serialize().to_pybytes(),
            _HASHES: counts.pack(tokens.hashes[None]),
            _IDS: counts.pack(tokens.ids[None]),
        }
        slice_hash = xxhash.xxh3_128(
            repr(labels.to_pydict()).encode() + payloads[_HASHES] + payloads[_IDS]
        )
        messages = [
            (slice_hash.intdigest() % model.files.shards, *entry)
            for entry in payloads.items()
        ]
        for length in range(1, model.order + 1):
            keys = np.sort(tokens.keys(length) if length > 1 else tokens.hashes)
            keys = keys[np.diff(keys, prepend=-1) > 0]
            for shard, key_range in counts.iter_shard_slices(keys, model.files.shards):
                messages.append(
                    (shard, length, counts.pack_sorted(keys[None, key_range]))
                )
        return [slice_hash.digest()] * len(messages), *zip(*messages)

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        model = self._model.value
        for shard, requests in groupby(iter_rows(batches), itemgetter(1)):
            tables = {n: model.files.read(n, shard) for n in range(1, model.order + 1)}
            responses, buffered_bytes = [], 0
            for slice_id, _, length, block in requests:
                if length in tables:
                    keys = counts.unpack_sorted(block)[counts.KEY]
                    block = counts.pack(counts.lookup_counts(tables[length], keys))
                responses.append((slice_id, shard, length, block))
                buffered_bytes += len(block)
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*responses))
                    responses, buffered_bytes = [], 0
            yield list(zip(*responses))

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, messages in groupby(iter_rows(batches), itemgetter(0)):
            # Slice ids are content hashes, so duplicate slices fall into the same group.
            blocks, num_copies = {}, 0
            for _, shard, length, block in messages:
                blocks[(length, shard) if length > 0 else length] = block
                num_copies += length == _LABELS
            ids, hashes = (counts.unpack(blocks[kind])[0] for kind in (_IDS, _HASHES))
            ends = np.flatnonzero(ids[ids != START] == END)
            num_targets = np.diff(ends, prepend=-1)
            labels = pa.ipc.read_record_batch(
                pa.py_buffer(blocks[_LABELS]), _LABEL_SCHEMA
            )
            trained_on = np.repeat(
                labels["trained_on"].to_numpy(zero_copy_only=False), num_targets
            )
            log_probs = np.log(self._chances(Tokens(ids, hashes), blocks, trained_on))
            mean_log_probs = (
                np.add.reduceat(log_probs, ends - num_targets + 1) / num_targets
            )
            perplexity = pa.array(np.exp(-mean_log_probs), mask=num_targets == 1)
            yield from [
                (labels["doc_id"], labels["lang"], num_targets - 1, perplexity)
            ] * num_copies

    def _chances(
        self, tokens: Tokens, blocks: dict, leave_out: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, backing off discounted mass to the next lower order."""
        model, ids = self._model.value, tokens.ids
        targets = np.flatnonzero(ids != START)

        def unpack_counts(length: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the count table for n-grams of `length` and each position's column index."""
            if not length:
                return np.append(0, model.root)[:, None], np.zeros_like(ids)
            keys, inverse = _unique_with_inverse(
                tokens.keys(length) if length > 1 else tokens.hashes
            )
            slices = list(counts.iter_shard_slices(keys, model.files.shards))
            # Highest-order n-grams are never contexts, but their empty shards have context rows.
            num_rows = 1 if length == model.order else None
            table = np.hstack(
                [counts.unpack(blocks[length, shard])[:num_rows] for shard, _ in slices]
            )
            return table, inverse if length > 1 else inverse[ids]

        probs = np.zeros(len(targets))
        backoff_weight = np.ones(len(targets))
        table, column = unpack_counts(model.order)
        for length in range(model.order, 0, -1):
            raw_count = table[0].take(column[targets])
            table, column = unpack_counts(length - 1)
            context, discounts = column[targets - 1], np.append(
                0, model.discounts[length - 1]
            )
            leave_out = leave_out & (raw_count > 0)
            count, total = raw_count - leave_out, table[1].take(context) - leave_out
            discount, raw_discount = (
                discounts.take(n, mode="clip") for n in (count, raw_count)
            )
            backoff_mass = (
                (discounts[1:] @ table[2:]).take(context) - raw_discount + discount
            )
            scale = backoff_weight / np.maximum(total, 1)
            probs += scale * (count - discount)
            backoff_weight = np.where(total > 0, scale * backoff_mass, backoff_weight)
            # Lower orders use continuation counts, which change only if this count drops to zero.
            leave_out &= count == 0
        # Spread the remaining mass uniformly over the vocabulary, end-of-text and the unknown word.
        return probs + backoff_weight / (model.vocabulary_size + 2)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    order = counts.fast_argsort(keys)
    sorted_keys = keys[order]
    inverse = np.empty_like(order)
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse
