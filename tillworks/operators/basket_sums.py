"""Repeated aggregation of values from articles to baskets and back, without reshuffling baskets.

Baskets are hash-partitioned into blocks once and cached as arrays. Articles are indexed and
partitioned into bands by index. On each pass, a band sends every block the values of that block's
articles and receives their partial sums. A hot article is therefore shuffled once per block rather
than once per basket.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tillworks.scaling.joins import skew_join, required_task_count
from tillworks.sources.scratch import materialize, drop_scratch_tables

# Baskets with more articles than this fall back to joins. The threshold does not affect results.
MAX_PACKED_BASKET = 1_000_000

# Number of packed array items that take up as much space as one row.
ITEMS_PER_ROW = 4

_PACKED_SCHEMA = "block int, band int, places binary, sizes binary, copies binary"
_VALUES_SCHEMA = "block int, band int, values binary"


def index_articles(products: DataFrame, bands: int) -> DataFrame:
    """Assign each article a unique, zero-based and nearly contiguous index in `number`."""
    band = pmod(xxhash64("article"), lit(bands))
    articles = products.select("article", band.alias("band")).dropna().distinct()
    offset = (
        row_number().over(Window.partitionBy("band").orderBy("article")).cast("long")
        - 1
    )
    return materialize(
        articles.select("article", (offset * bands + col("band")).alias("number"))
    )


@contextmanager
def basket_sums(
    items: DataFrame, bands: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that maps (article, share) rows to (article, inflow) rows.

    `items` has columns (basket, article, size, copies), where `article` is a zero-based, nearly
    contiguous index. An article's inflow is the sum of the share totals of its baskets, each
    weighted by `copies`.
    """
    is_packable = col("size") <= MAX_PACKED_BASKET
    block_count = required_task_count(
        items.sparkSession, items.count() // ITEMS_PER_ROW
    )
    packed = materialize(_pack_blocks(items.filter(is_packable), block_count, bands))
    blocks = packed.filter(isnull("band")).repartition(block_count, "block").persist()
    routes = packed.filter(isnotnull("band")).repartition(bands, "band").persist()
    all_packable = items.filter(~is_packable).isEmpty()

    def compute_inflows(shares: DataFrame) -> DataFrame:
        block_inflows = _inflows_via_blocks(shares, blocks, block_count, routes, bands)
        if all_packable:
            return block_inflows
        combined = block_inflows.unionByName(
            _inflows_via_joins(shares, items.filter(~is_packable))
        )
        return combined.groupBy("article").agg(F.sum("inflow").alias("inflow"))

    try:
        yield compute_inflows
    finally:
        blocks.unpersist()
        routes.unpersist()
        drop_scratch_tables(packed)


def _pack_blocks(items: DataFrame, block_count: int, bands: int) -> DataFrame:
    """Pack each block into one data row (null `band`) and one routing row per band it references.

    Routing rows hold the offsets of the block's distinct articles within their bands. The data row
    holds each item's index into those articles, ordered by basket, plus basket sizes and copies.
    """

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("basket")
        _, basket_starts, sizes = np.unique(
            rows["basket"].to_numpy(), True, return_counts=True
        )
        offset, band = np.divmod(rows["article"].to_numpy(), bands)
        article_keys, item_indices = np.unique(band << 32 | offset, return_inverse=True)
        band_ids, band_starts = np.unique(article_keys >> 32, return_index=True)
        index_arrays = [
            item_indices,
            *np.split(article_keys & 0xFFFFFFFF, band_starts[1:]),
        ]
        null_padding = [None] * len(band_ids)
        columns = {
            "block": pa.repeat(rows["block"][0], len(index_arrays)),
            "band": pa.array([None, *band_ids.tolist()], pa.int32()),
            "places": [indices.astype("<i4").tobytes() for indices in index_arrays],
            "sizes": [sizes.astype("<i4").tobytes(), *null_padding],
            "copies": [
                rows["copies"].to_numpy()[basket_starts].astype("<i8").tobytes(),
                *null_padding,
            ],
        }
        return pa.table(columns)

    block = pmod(xxhash64("basket"), lit(block_count)).cast("int").alias("block")
    partitioned = items.select(block, "basket", "article", "copies").repartitionById(
        block_count, "block"
    )
    return partitioned.groupBy("block").applyInArrow(pack_block, _PACKED_SCHEMA)


def _inflows_via_blocks(
    shares: DataFrame,
    blocks: DataFrame,
    block_count: int,
    routes: DataFrame,
    bands: int,
) -> DataFrame:
    def decode(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
        return [np.frombuffer(buffer, dtype) for buffer in column.to_pylist()]

    def build_messages(keys: pa.Table, chunks: list[np.ndarray]) -> pa.Table:
        values = pa.array(
            [chunk.astype("<f8").tobytes() for chunk in chunks], pa.binary()
        )
        return keys.select(["block", "band"]).append_column("values", values)

    def scatter_shares(band_shares: pa.Table, band_routes: pa.Table) -> pa.Table:
        values = np.bincount(
            band_shares["article"].to_numpy() // bands, band_shares["share"].to_numpy()
        )
        return build_messages(
            band_routes,
            [values[offsets] for offsets in decode(band_routes["places"], "<i4")],
        )

    def sum_block(messages: pa.Table, block: pa.Table) -> pa.Table:
        messages = messages.sort_by("band")
        chunks, (copies,) = decode(messages["values"], "<f8"), decode(
            block["copies"], "<i8"
        )
        (indices,), (sizes,) = decode(block["places"], "<i4"), decode(
            block["sizes"], "<i4"
        )
        basket_totals = np.add.reduceat(
            np.concatenate(chunks)[indices], np.cumsum(sizes) - sizes
        )
        article_sums = np.bincount(indices, np.repeat(basket_totals * copies, sizes))
        return build_messages(
            messages,
            np.split(article_sums, np.cumsum([len(chunk) for chunk in chunks])[:-1]),
        )

    def gather_inflows(messages: pa.Table, band_routes: pa.Table) -> pa.Table:
        offsets = np.concatenate(decode(band_routes.sort_by("block")["places"], "<i4"))
        values = np.concatenate(decode(messages.sort_by("block")["values"], "<f8"))
        unique_offsets = np.flatnonzero(np.bincount(offsets))
        articles = unique_offsets * bands + band_routes["band"][0].as_py()
        return pa.table(
            {
                "article": articles,
                "inflow": np.bincount(offsets, values)[unique_offsets],
            }
        )

    def cogroup_by(df: DataFrame, cached_df: DataFrame, key: str, partition_count: int):
        return (
            df.repartition(partition_count, key)
            .groupBy(key)
            .cogroup(cached_df.groupBy(key))
        )

    shares_with_band = shares.withColumn("band", (col("article") % bands).cast("int"))
    scattered = cogroup_by(shares_with_band, routes, "band", bands).applyInArrow(
        scatter_shares, _VALUES_SCHEMA
    )
    partial_sums = cogroup_by(scattered, blocks, "block", block_count).applyInArrow(
        sum_block, _VALUES_SCHEMA
    )
    return cogroup_by(partial_sums, routes, "band", bands).applyInArrow(
        gather_inflows, "article long, inflow double"
    )


def _inflows_via_joins(shares: DataFrame, items: DataFrame) -> DataFrame:
    basket_totals = (
        items.join(shares, "article")
        .groupBy("basket")
        .agg(F.sum("share").alias("total"))
    )
    inflow = (col("total") * col("copies")).alias("inflow")
    return skew_join(items, basket_totals, ["basket"], "left").select("article", inflow)
