"""Product recommendations for clients."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    floor,
    getbit,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from tillworks.functions.columns import is_true, coalesce_zero
from tillworks.operators.sales import purchases
from tillworks.scaling.copies import replicate_rows
from tillworks.scaling.joins import broadcast_if_small, skew_join, required_task_count
from tillworks.scaling.ordering import SlicedWindow, count_before, sum_after, sum_before
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

POPULARITY_HALF_LIFE_DAYS = 90

# Weight of the store-wide prior in a client's affinities, as a number of purchased products.
STORE_WEIGHT = 4

# Number of top positions per ranking for which a client's purchases fit in a single bitmask.
FRONT_PLACES = 64


def product_recommendations(store: Store, before: date, n: int = 10) -> DataFrame:
    """Recommend `n` products bought only by others to each client with a purchase before `before`.

    A client's next purchase is modelled as coming either from one of their categories, in
    proportion to the products they bought in it, or from the whole store. The product is then
    chosen by recent popularity. The score is the resulting probability.

    Products are ranked once per category and once store-wide; `shelf` identifies the ranking. For
    a client who bought k products in a ranking, only its top n + k can reach their top n. Results
    are therefore exact, and the cost scales with purchases rather than clients times products.
    Most clients need only the top `FRONT_PLACES` of each ranking, so their candidates are
    generated and ranked without a shuffle.
    """
    prior_orders = store.dated_orders(last=before - timedelta(days=1))
    age_days = datediff(lit(before), F.max("order_date"))
    # Use integer weights so that sums, and therefore ranks, do not depend on row order.
    recency_weight = floor(1e6 * F.pow(0.5, age_days / POPULARITY_HALF_LIFE_DAYS)) + 1
    purchased = materialize(
        purchases(store, prior_orders)
        .groupBy("user_id", "article", "category_id")
        .agg(recency_weight.alias("freshness"))
    )
    # Each product belongs to its category's ranking and to the store-wide one (null `shelf`).
    ranking_keys = array_distinct(array("category_id", lit(None)))
    keyed_purchases = purchased.withColumn("shelf", explode(ranking_keys))

    rankings = materialize(
        _with_category_and_store_shares(
            materialize(_rank_by_popularity(keyed_purchases))
        )
    )
    top_ranked = rankings.filter(col("rank") < FRONT_PLACES)
    top_ranked = broadcast_if_small(top_ranked, top_ranked.count())
    affinities = materialize(_client_category_affinities(keyed_purchases, top_ranked))
    fits_top_ranks = col("most_taken") + n <= FRONT_PLACES

    unpurchased_ranks = (
        affinities.filter(fits_top_ranks)
        .repartition(
            required_task_count(store.spark, affinities.count() * n), "user_id"
        )
        .withColumn(
            "rank", explode(sequence(lit(0), col("taken_count") + max(n - 1, 0)))
        )
        .filter(getbit("taken", col("rank") % FRONT_PLACES) == 0)
    )
    fast_path_candidates = skew_join(unpurchased_ranks, top_ranked, ["shelf", "rank"])
    fallback_ranks = replicate_rows(
        affinities.filter(~fits_top_ranks), col("owned") + n, "rank"
    )
    fallback_candidates = (
        skew_join(fallback_ranks, rankings.hint("merge"), ["shelf", "rank"], "left")
        .dropna(subset="article")
        .join(purchased, ["user_id", "article"], "left_anti")
    )
    return _select_top_candidates(fast_path_candidates, n).unionByName(
        _select_top_candidates(fallback_candidates, n)
    )


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Score each client's candidates and keep the top `n`.

    Products in one of the client's categories are taken from that category's ranking, and all
    others from the store-wide ranking.
    """
    in_client_categories = is_true(array_contains("categories", col("category")))
    is_category_ranking = col("shelf") == col("category")
    category_score = coalesce_zero(
        when(is_category_ranking, col("taste") * col("category_share"))
    )
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "article")
    return (
        candidates.filter(
            when(isnull("shelf"), ~in_client_categories).otherwise(is_category_ranking)
        )
        .withColumn("score", category_score + col("store_taste") * col("store_share"))
        .withColumn("place", row_number().over(score_window))
        .filter(col("place") <= n)
        .select("user_id", col("place").cast("long"), "article", "score")
    )


def _rank_by_popularity(keyed_purchases: DataFrame) -> DataFrame:
    """Return each article's zero-based rank and popularity share within each `shelf`."""
    popularity = col("popularity")
    articles = materialize(
        keyed_purchases.groupBy("shelf", "article").agg(
            F.sum("freshness").alias("popularity")
        )
    )
    ranked = SlicedWindow(articles, ["shelf"], [-popularity, "article"]).scan(
        articles,
        rank=count_before(),
        ahead=sum_before(popularity),
        behind=sum_after(popularity),
    )
    share = popularity / (col("ahead") + popularity + col("behind"))
    return ranked.select("shelf", "rank", "article", share.alias("share"))


def _with_category_and_store_shares(rankings: DataFrame) -> DataFrame:
    """Add each article's category and its category-level and store-wide popularity shares."""
    is_store_wide = isnull("shelf")
    article_shares = rankings.groupBy("article").agg(
        F.max("shelf").alias("category"),
        F.max(when(~is_store_wide, col("share"))).alias("category_share"),
        F.max(when(is_store_wide, col("share"))).alias("store_share"),
    )
    return rankings.drop("share").join(article_shares, "article")


def _client_category_affinities(
    keyed_purchases: DataFrame, top_ranked: DataFrame
) -> DataFrame:
    """Return each client's product count per `shelf` and their probability of buying from it.

    `taken` is a bitmask of the ranks in `top_ranked` that the client has already purchased. The
    store-wide row also lists the client's `categories`.
    """
    is_store_wide = isnull("shelf")
    client_window = Window.partitionBy("user_id")
    weight = when(is_store_wide, STORE_WEIGHT).otherwise(col("owned"))
    rank_bit = call_function("shiftleft", lit(1).cast("long"), col("rank").cast("int"))
    article_ranks = top_ranked.select("shelf", "article", "rank")
    return (
        skew_join(keyed_purchases, article_ranks, ["shelf", "article"], "left")
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("owned"), coalesce_zero(bit_or(rank_bit)).alias("taken"))
        .withColumn("taken_count", bit_count("taken"))
        .withColumns(
            {
                "taste": weight / F.sum(weight).over(client_window),
                "store_taste": STORE_WEIGHT / F.sum(weight).over(client_window),
                "most_taken": F.max("taken_count").over(client_window),
                "categories": when(
                    is_store_wide, collect_list("shelf").over(client_window)
                ),
            }
        )
    )
