"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize, drop_scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, component) for every node connected to another node.

    Each component is labelled with one of its node ids. Every iteration maps each node to its
    lowest-hash neighbour, shrinking the graph by a constant factor. Even long chains therefore
    converge in O(log n) iterations, and a high-degree node's edges are only aggregated or joined.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mappings.append(materialize(_lowest_neighbours(edges, seed)))
        contracted = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        edges, previous_edges = materialize(contracted), edges
        drop_scratch_tables(previous_edges)
    if not mappings:
        return edges.toDF("node", "component")

    # Later mappings are smaller, so compose them first.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    links = edges.filter(col("a") != col("b"))
    return links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        # The first iteration orders by id alone, collapsing any star centred on its lowest node.
        priority = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("id"))

    min_key = least(sort_key("a"), sort_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_key.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their component in `mapping`, keeping unmapped ids."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
