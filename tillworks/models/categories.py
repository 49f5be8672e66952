"""Predict a category for every product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

# Pseudo-count of counterexamples added to every feature when computing its confidence.
SMOOTHING_STRENGTH = 2


def category_prediction(store: Store) -> DataFrame:
    """Return each product's predicted category alongside its current one.

    Features are the words in the product name, the manufacturer, the supplier and the price bucket.
    Each predicts its most frequent category, and the most confident feature wins (a decision list).
    Weak features are not combined, since they would all favour the majority class. A product's own
    label is excluded from its counts (leave-one-out), so a wrong label cannot reinforce itself.
    """
    labels = store.categories.select("category_id", col("category_id").alias("label"))
    features_df = materialize(
        store.products.filter(isnotnull("article"))
        .join(labels, "category_id", "left")
        .select("article", "label", explode(_product_features()).alias("clue"))
    )
    # Leaving one label out can only promote the runner-up, so keep two categories per feature.
    votes = struct(col("count"), col("label").alias("category"))
    top_categories = (
        features_df.filter(isnotnull("label"))
        .groupBy("clue", "label")
        .count()
        .withColumn(
            "place", row_number().over(Window.partitionBy("clue").orderBy(votes.desc()))
        )
        .groupBy("clue")
        .agg(
            F.sum("count").alias("labelled"),
            F.max(votes).alias("leader"),
            F.max(when(col("place") == 2, votes)).alias("runner_up"),
        )
    )

    def exclude_own_label(name: str) -> Column:
        is_own_label = col(name)["category"].eqNullSafe(col("label"))
        return col(name).withField(
            "count", col(name)["count"] - is_own_label.cast("int")
        )

    best = greatest(exclude_own_label("leader"), exclude_own_label("runner_up"))
    support = col("labelled") - isnotnull("label").cast("int")
    prediction = struct(
        (best["count"] / (support + SMOOTHING_STRENGTH)).alias("confidence"),
        best["category"].alias("category"),
    )
    return (
        skew_join(features_df, top_categories, ["clue"], "left")
        .groupBy("article", "label")
        .agg(F.max(when(best["count"] > 0, prediction)).alias("surest"))
        .select(
            "article",
            col("label").alias("known_category_id"),
            col("surest.category").alias("predicted_category_id"),
            "surest.confidence",
        )
    )


def _product_features() -> Column:
    """Return a product's distinct features, including a constant so the array is never empty."""
    words = regexp_extract_all(lower("product_name"), lit(r"\p{L}{2,}"), 0)
    attrs = {
        "manufacturer": col("manufacturer_id"),
        "supplier": col("supplier_id"),
        "price": floor(log2("price")),
        "product": lit("any"),
    }
    prefixed = (
        concat(lit(f"{name}:"), value.cast("string")) for name, value in attrs.items()
    )
    return array_union(coalesce(words, array()), array_compact(array(*prefixed)))
