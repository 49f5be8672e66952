"""Pair generation for group members, using blocks of bounded size.

Callers should shrink their groups first, by blocking on a signature or handling oversized groups
separately. This module distributes the remaining work across tasks without dropping any pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tillworks.scaling.joins import skew_join
from tillworks.session import shuffle_partitions

BLOCK_SIZE = 128


def pairs_within_groups(members: DataFrame) -> DataFrame:
    """Given (group, size, member), return (group, low, high) for each distinct pair in a group.

    `size` is the group's member count or a bound on it. Members are hashed into blocks of about
    BLOCK_SIZE, and each pair of blocks is processed separately, so no task holds a large group.
    """
    replicated = members.filter(col("size") > 1).select(
        "group",
        "member",
        _member_block().alias("own"),
        _explode_blocks().alias("other"),
    )
    block = col("own")
    other_block = col("other")
    member = col("member")
    block_pairs = replicated.groupBy(
        "group",
        least(block, other_block).alias("row"),
        greatest(block, other_block).alias("column"),
    ).agg(
        collect_set(when(block <= other_block, member)).alias("in_row"),
        collect_set(when(block > other_block, member)).alias("in_column"),
    )
    later_members = F.slice("in_row", col("index") + 2, size("in_row"))
    partners = when(col("row") == col("column"), later_members).otherwise(
        col("in_column")
    )
    return (
        block_pairs.select("*", posexplode("in_row").alias("index", "one"))
        .select("group", "one", explode(partners).alias("partner"))
        .select("group", *_ordered_pair_columns())
    )


def pairs_across_linked_groups(links: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group `links` (group, other) into member pairs (low, high).

    `members` must hold distinct (group, size, member) rows. A group may link to itself, and extra
    columns in `links` are preserved. Work is partitioned by the other group and its block.
    """
    sizes = members.select(col("group").alias("other"), "size").distinct()
    left = members.select("group", col("member").alias("one"))
    right = members.select("group", _member_block(), "member").toDF(
        "other", "block", "partner"
    )
    replicated_left = (
        skew_join(skew_join(links, sizes, ["other"], "left"), left, ["group"], "left")
        .withColumn("block", _explode_blocks())
        .repartition(shuffle_partitions(members.sparkSession), "other", "block")
    )
    return (
        replicated_left.join(right, ["other", "block"])
        .filter((col("group") != col("other")) | (col("one") < col("partner")))
        .select(*_ordered_pair_columns(), *links.drop("group", "other").columns)
    )


def _block_count() -> Column:
    return ceil(col("size") / BLOCK_SIZE)


def _member_block() -> Column:
    return pmod(xxhash64("member"), _block_count())


def _explode_blocks() -> Column:
    return explode(sequence(lit(0), _block_count() - 1))


def _ordered_pair_columns() -> list[Column]:
    return [
        least("one", "partner").alias("low"),
        greatest("one", "partner").alias("high"),
    ]
