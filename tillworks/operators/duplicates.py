"""Duplicate detection for orders and for products listed under multiple articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    isnotnull,
    lit,
    sha2,
    struct,
    substring,
)

from tillworks.functions.text import normalize_name, strip_whitespace
from tillworks.scaling.close_texts import find_similar_texts
from tillworks.scaling.components import connected_components
from tillworks.scaling.joins import skew_join
from tillworks.scaling.pairs import pairs_across_linked_groups
from tillworks.sources.schema import ORDERS
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store


def duplicate_orders(store: Store) -> DataFrame:
    """Find orders with the same user, raw date, pickup point and contents as an earlier order.

    Contents are the total quantity per article. They are compared using a 240-bit digest that is
    XOR-aggregated row by row, which avoids collecting an order's lines in one place.
    """
    header_keys = ["user_id", "order_date", "point_id"]
    orders = store.table(ORDERS).filter(isnotnull("order_id") & isnotnull("user_id"))
    shared_headers = orders.groupBy(*header_keys).count().filter(col("count") > 1)
    candidates = materialize(
        skew_join(orders, shared_headers, header_keys, "left_semi").select(
            "order_id", *header_keys
        )
    )

    digest = sha2(concat_ws(":", "units", "article"), 256)
    digest_chunks = {
        f"word_{n}": conv(substring("digest", 15 * n + 1, 15), 16, 10).cast("long")
        for n in range(4)
    }
    content_hashes = (
        skew_join(store.order_items, candidates, ["order_id"], "left_semi")
        .groupBy("order_id", "article")
        .agg(F.sum("quantity").alias("units"))
        .select("order_id", digest.alias("digest"))
        .groupBy("order_id")
        .agg(*(bit_xor(chunk).alias(name) for name, chunk in digest_chunks.items()))
    )
    hashed_orders = materialize(candidates.join(content_hashes, "order_id"))

    dedup_keys = [*header_keys, *digest_chunks]
    duplicate_groups = (
        hashed_orders.groupBy(*dedup_keys)
        .agg(
            F.min("order_id").alias("original_order_id"), count("*").alias("group_size")
        )
        .filter(col("group_size") > 1)
    )
    return (
        skew_join(hashed_orders, duplicate_groups, dedup_keys)
        .filter(col("order_id") != col("original_order_id"))
        .select("order_id", "original_order_id", "user_id", "group_size")
    )


def duplicate_product_groups(store: Store) -> DataFrame:
    """Group products that are linked, directly or transitively, by a shared name or photo.

    Names are normalized and matched within a manufacturer. Photos match only if the file exists.
    Each product is linked only to the lowest article that shares its name or photo, so the number
    of edges grows linearly rather than quadratically.
    """
    products = store.products.filter(isnotnull("article"))
    names = products.select(
        "article", "manufacturer_id", normalize_name("product_name").alias("text")
    ).filter(isnotnull("manufacturer_id") & (col("text") != ""))
    photos = skew_join(
        products.select("article", strip_whitespace("photo").alias("text")).dropna(),
        store.photo_files.select(col("photo").alias("text")).distinct(),
        ["text"],
        "left_semi",
    )
    match_keys = ["manufacturer_id", "text"]
    attributes = names.unionByName(photos, allowMissingColumns=True)
    shared_keys = (
        attributes.groupBy(*match_keys)
        .agg(F.min("article").alias("b"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    edges = skew_join(attributes, shared_keys, match_keys).select(
        col("article").alias("a"), "b"
    )

    components = connected_components(edges).withColumnRenamed("node", "article")
    members = materialize(
        components.join(products.select("article", "stock"), "article")
    )
    groups = members.groupBy("component").agg(
        F.min("article").alias("group_article"),
        count("*").alias("group_size"),
        F.sum("stock").alias("group_stock"),
    )
    return skew_join(members, groups, ["component"], "left").select(
        "article", "group_article", "group_size", "group_stock"
    )


def similar_product_names(store: Store) -> DataFrame:
    """Find product pairs with names within edit distance 2, per manufacturer and category.

    Names are normalized and deduplicated before comparison.
    """
    name_keys = ["manufacturer_id", "category_id", "name"]
    products = materialize(
        store.products.withColumn("name", normalize_name("product_name"))
        .select("article", *name_keys)
        .dropna()
        .filter(col("name") != "")
    )
    distinct_names = materialize(
        products.groupBy(*name_keys).agg(
            F.min("article").alias("id"), count("*").alias("copies")
        )
    )
    exact_matches = distinct_names.filter(col("copies") > 1).select("id", "id", lit(0))
    blocking_key = struct("manufacturer_id", "category_id")
    texts = distinct_names.select(
        "id", blocking_key.alias("scope"), col("name").alias("text")
    )
    links = (
        find_similar_texts(texts)
        .union(exact_matches)
        .toDF("group", "other", "distance")
    )
    members = skew_join(products, distinct_names, name_keys, "left").select(
        "id", "copies", "article"
    )
    return pairs_across_linked_groups(
        links, members.toDF("group", "size", "member")
    ).select(
        col("low").alias("article_a"),
        col("high").alias("article_b"),
        col("distance").cast("long"),
    )
