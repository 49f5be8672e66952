"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Each distinct set is encoded as a count vector of its shared tokens (`shared_shingles`). The vectors
are indexed in one R-tree (`count_tree`), whose subtrees (tiles) are stored as rows of bounded size.
Spark joins the top level: two tiles are a candidate pair if they share one of their rarest tokens
(prefix filtering) and the overlap bound from their bounding boxes can reach the threshold. A task
then traverses both subtrees and verifies the remaining pairs. Every pair of sets belongs to exactly
one pair of tiles.

Tasks return link counts and a spanning forest instead of all pairs (`tile_join`). When a group of
near-duplicates spans several tiles, the members close to its core provably form a clique, so their
tiles need not be compared with each other. Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tillworks.llm.corpus import join_by_id
from tillworks.llm.count_tree import is_similar
from tillworks.llm.expressions import total
from tillworks.llm.shared_shingles import (
    fingerprint_sets,
    filter_candidate_sets,
    find_shared_tokens,
)
from tillworks.llm.shingles import WIDTH
from tillworks.llm.tile_join import find_similar_pairs, spanning_forests
from tillworks.scaling.components import connected_components
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import SlicedWindow, sum_before
from tillworks.scaling.pairs import pairs_within_groups
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import freeing_shuffles, materialize

THRESHOLD = 0.75

GROUPS = 32
POINTS_PER_TILE = 1 << 10
TOKENS_PER_TILE = 1 << 18

SET_KEY = ["size", "digest", "check"]


def jaccard_components(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id, n_links, representative_id) per document.

    Documents are linked if the Jaccard similarity of their `width`-word shingle sets is at least
    `threshold`, which must be in (0, 1]. `component_id` is the lowest id in the connected
    component, `n_links` is the number of directly linked documents, and `representative_id` is the
    lowest id with an identical shingle set.

    Null or blank texts have no shingles and no links. Rows with a null doc_id are dropped. Rows
    are deduplicated by doc_id, keeping the text with the lowest hash. Other columns are ignored.
    """
    min_jaccard = _as_fraction(threshold)
    with freeing_shuffles(docs.sparkSession):
        members, sets, points = _build_index(docs, width, min_jaccard)
        tiles = materialize(_build_tiles(_mark_cliques(points, min_jaccard)))
        edges = materialize(
            spanning_forests(
                _candidate_tile_pairs(tiles, min_jaccard), min_jaccard
            ).union(_clique_spanning_forests(tiles))
        )
        components = materialize(connected_components(edges.select("a", "b")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    component_ids = skew_join(components, min_ids, ["component"]).select(
        "node", "component_id"
    )
    link_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labeled_sets = (
        sets.withColumnRenamed("doc_id", "node")
        .join(component_ids, "node", "left")
        .join(link_counts, "node", "left")
    )
    return skew_join(members, labeled_sets, SET_KEY, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "node", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        coalesce("node", "doc_id").alias("representative_id"),
    )


def jaccard_pairs(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all links (low, high, overlap, similarity) between representatives of distinct sets.

    See `jaccard_components` for definitions and null and duplicate handling. Unlike that function,
    the output is quadratic in the size of a near-duplicate group.
    """
    min_jaccard = _as_fraction(threshold)
    with freeing_shuffles(docs.sparkSession):
        points = _build_index(docs, width, min_jaccard).points.withColumn(
            "in_clique", lit(False)
        )
        return find_similar_pairs(
            _candidate_tile_pairs(materialize(_build_tiles(points)), min_jaccard),
            min_jaccard,
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose doc_id is null or the lowest in its component."""
    components = jaccard_components(docs, width, threshold)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return join_by_id(docs, duplicate_ids, "left_anti")


class _ShingleIndex(NamedTuple):
    """The document-to-set mapping, the distinct sets, and the count vectors of candidate sets."""

    members: DataFrame
    sets: DataFrame
    points: DataFrame


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_index(docs: DataFrame, width: int, min_jaccard: Fraction) -> _ShingleIndex:
    members = materialize(fingerprint_sets(docs, width))
    sets = (
        members.filter(col("size") > 0)
        .groupBy(SET_KEY)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidate_sets = materialize(filter_candidate_sets(docs, sets, width, min_jaccard))
    tokens = find_shared_tokens(docs, candidate_sets, width).join(
        candidate_sets, "doc_id"
    )
    return _ShingleIndex(
        members, sets, materialize(_build_count_vectors(tokens, min_jaccard))
    )


def _build_count_vectors(tokens: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build a count vector for each set with enough shared tokens to reach the threshold.

    With tokens ordered from rare to common, a token's `reach` is the maximum overlap with a set
    that first matches on that token. Similar sets must therefore share a token in their `prefix`,
    the tokens whose reach meets the threshold. `home` is a token from the middle of the ordering,
    which near-duplicates tend to share, unlike chance matches and boilerplate. It is only used to
    partition sets into tiles.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("token")
    )
    max_overlap = col("reach")
    weight = col("weight")

    def meets_threshold(overlap: Column) -> Column:
        return overlap * min_jaccard.denominator >= col("size") * min_jaccard.numerator

    bucket = pmod("token", lit(GROUPS))
    counts = (
        F.sum(when(bucket == n, weight).otherwise(0)).cast("int") for n in range(GROUPS)
    )
    is_mid_frequency = meets_threshold(3 * max_overlap) & ~meets_threshold(
        max_overlap - weight
    )
    return (
        tokens.withColumn("reach", F.sum(weight).over(frequency_window))
        .groupBy("doc_id", "size", "copies")
        .agg(
            array(*counts).alias("counts"),
            collect_list(struct("token", "weight")).alias("tokens"),
            collect_list(when(meets_threshold(max_overlap), col("token"))).alias(
                "prefix"
            ),
            F.min(when(is_mid_frequency, col("token"))).alias("home"),
        )
        .filter(F.size("prefix") > 0)
    )


def _load() -> Column:
    """Return the tile capacity that a point uses, in tokens."""
    return greatest(F.size("tokens"), lit(TOKENS_PER_TILE // POINTS_PER_TILE))


def _mark_cliques(points: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Flag provably pairwise similar sets as `in_clique`, in `home` groups larger than one tile.

    A group's core is the tokens present in most of its sets. The overlap of two sets is at least
    the sum of their overlaps with the core, minus the core size. This bound is linear, so if each
    of two sets meets the threshold when paired with itself, the two also meet it as a pair.
    """
    home_stats = points.groupBy("home").agg(
        count("*").alias("sets"), F.sum(_load()).alias("load")
    )
    oversized = home_stats.filter(col("load") > TOKENS_PER_TILE)
    if oversized.isEmpty():
        return points.withColumn("in_clique", lit(False))

    point_key = ["home", "doc_id", "size"]
    tokens = skew_join(points, oversized, ["home"]).select(
        *point_key, "sets", inline("tokens")
    )
    token_counts = tokens.groupBy("home", "sets", "token", "weight").count()
    core_tokens = materialize(token_counts.filter(2 * col("count") > col("sets")))
    core_by_set = skew_join(
        tokens, core_tokens, ["home", "token"], "left_semi"
    ).groupBy(point_key)
    core_sizes = core_tokens.groupBy("home").agg(F.sum("weight").alias("core"))
    min_overlap = 2 * col("part") - col("core")
    size = col("size")
    clique_flags = skew_join(
        core_by_set.agg(F.sum("weight").alias("part")), core_sizes, ["home"], "left"
    ).select(
        "doc_id", is_similar(min_overlap, size, size, min_jaccard).alias("in_clique")
    )
    return points.join(materialize(clique_flags), "doc_id", "left").fillna(
        {"in_clique": False}
    )


def _build_tiles(points: DataFrame) -> DataFrame:
    """Split each `home` group, ordered by set size, into tiles with their points and bounding box.

    All tiles of a clique share one `unit`. Every other tile has its own.
    """
    partition_cols = ["home", "in_clique"]
    size_window = SlicedWindow(points, partition_cols, ["size", "doc_id"])
    with_running_load = size_window.scan(points, before=sum_before(_load()))
    tile_index = floor(col("before") / TOKENS_PER_TILE).alias("part")
    tiles = with_running_load.groupBy(*partition_cols, tile_index).agg(
        F.min("doc_id").alias("tile"),
        F.sum("copies").alias("documents"),
        F.min("size").alias("smallest"),
        array(*(F.max(col("counts")[n]) for n in range(GROUPS))).alias("corner"),
        array_distinct(flatten(collect_list("prefix"))).alias("prefix"),
        collect_list(struct("doc_id", "size", "copies", "counts", "tokens")).alias(
            "points"
        ),
    )
    unit_index = when(col("in_clique"), -1).otherwise(col("part"))
    return tiles.withColumn("unit", struct("home", unit_index.alias("part")))


def _clique_spanning_forests(tiles: DataFrame) -> DataFrame:
    """Derive the `spanning_forests` result between each clique's tiles without comparing them."""
    clique_tiles = tiles.filter("in_clique")
    cliques = (
        clique_tiles.groupBy("home")
        .agg(F.min("tile"), F.sum("documents"))
        .toDF("home", "b", "all")
    )
    cross_tile_links = col("all") - col("documents")
    return skew_join(clique_tiles, cliques, ["home"]).select(
        explode("points.doc_id"), "b", cross_tile_links
    )


def _candidate_tile_pairs(tiles: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the points to compare: single tiles, and candidate tile pairs from different units."""

    def join_tile_columns(pairs: DataFrame, key: str, *columns: str) -> DataFrame:
        for side in ("low", "high"):
            names = (f"{side}_{name}" for name in columns)
            pairs = skew_join(
                pairs, tiles.select(key, *columns).toDF(side, *names), [side]
            )
        return pairs

    postings = (
        tiles.select(explode("prefix"), "unit").toDF("group", "member").distinct()
    )
    sizes = (
        postings.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    unit_pairs = (
        pairs_within_groups(skew_join(postings, sizes, ["group"]))
        .select("low", "high")
        .distinct()
    )
    max_overlap = total(zip_with("low_corner", "high_corner", lambda a, b: least(a, b)))
    pairs = (
        join_tile_columns(unit_pairs, "unit", "tile", "corner", "smallest")
        .filter(
            is_similar(
                max_overlap, col("low_smallest"), col("high_smallest"), min_jaccard
            )
        )
        .select(col("low_tile").alias("low"), col("high_tile").alias("high"))
    )
    single_tiles = (
        tiles.filter(F.size("points") > 1)
        .select("tile", "points")
        .toDF("low", "low_points")
    )
    return (
        join_tile_columns(materialize(pairs), "tile", "points")
        .unionByName(single_tiles, allowMissingColumns=True)
        .repartition(shuffle_partitions(tiles.sparkSession), "low", "high")
        .select("low_points", "high_points")
    )
