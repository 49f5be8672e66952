"""Cluster clients by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    from_json,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillworks.operators.sales import purchases
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import SlicedWindow, count_before
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store


def client_clusters(store: Store, k: int = 8, seed: int = 1) -> DataFrame:
    """Assign clients to `k` clusters using k-means on their share of purchases per category.

    `distance` is the Euclidean distance from a client's profile to the cluster centroid (the
    unweighted mean of its profiles). Profiles are sparse, so cost scales with the number of
    purchases rather than the number of categories.
    """
    profiles = materialize(_build_client_profiles(store))
    if profiles.isEmpty():
        return profiles.select("user_id", "purchase_count").withColumns(
            {"cluster": lit(0).cast("long"), "distance": lit(0.0)}
        )
    vectors = profiles.withColumn(
        "features", _sparse_vector("profile", store.categories.count())
    )
    model = KMeans(k=k, seed=seed, predictionCol="cluster").fit(vectors)
    assignments = materialize(model.transform(vectors).drop("features"))
    shares = assignments.select(
        "user_id", "purchase_count", "cluster", inline("profile")
    )

    share, mean = col("share"), col("mean")
    centroids = (
        shares.groupBy("cluster", "index")
        .agg(F.sum(share).alias("total"))
        .join(assignments.groupBy("cluster").count(), "cluster")
        .select("cluster", "index", (col("total") / col("count")).alias("mean"))
    )
    # Squared distance is the centroid's squared norm, corrected for the profile's nonzero entries.
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(mean * mean).alias("from_nothing")
    )
    squared_distance = greatest(col("from_nothing") + col("correction"), lit(0.0))
    return (
        skew_join(shares, centroids, ["cluster", "index"], "left")
        .groupBy("user_id", "purchase_count", "cluster")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
        .join(broadcast(squared_norms), "cluster")
        .withColumn("distance", sqrt(squared_distance))
        .select("user_id", "purchase_count", col("cluster").cast("long"), "distance")
    )


def _build_client_profiles(store: Store) -> DataFrame:
    """Return each client's purchase count and (index, share) pairs over known categories."""
    ids = store.categories.select("category_id")
    category_indices = SlicedWindow(ids, [], ["category_id"]).scan(
        ids, index=count_before()
    )
    share = (col("count") / col("purchase_count")).alias("share")
    return (
        purchases(store)
        .groupBy("user_id", "category_id")
        .count()
        .join(category_indices, "category_id")
        .withColumn(
            "purchase_count", F.sum("count").over(Window.partitionBy("user_id"))
        )
        .groupBy("user_id", "purchase_count")
        .agg(array_sort(collect_list(struct("index", share))).alias("profile"))
    )


def _sparse_vector(entries_col: str, size: int) -> Column:
    """Build a sparse MLlib vector via JSON, since no other built-in function can create one."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col(entries_col)["index"].alias("indices"),
        col(entries_col)["share"].alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
