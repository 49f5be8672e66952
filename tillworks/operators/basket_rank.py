"""PageRank centrality of products in the co-purchase graph."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, lit, xxhash64

from tillworks.operators.basket_links import neighbour_counts
from tillworks.operators.basket_sums import basket_sums, index_articles
from tillworks.operators.baskets import basket_items
from tillworks.scaling.joins import skew_join, required_task_count
from tillworks.sources.scratch import materialize, drop_scratch_tables
from tillworks.sources.store import Store

DAMPING = 0.85
MAX_RANK_STEPS = 200

# Up to this size, processing duplicate baskets is cheaper than deduplicating them.
MAX_SMALL_BASKET_SIZE = 16

InflowFn = Callable[[DataFrame], DataFrame]


def copurchase_rank(store: Store, tolerance: float = 0.001) -> DataFrame:
    """Compute product PageRank with edges weighted by shared basket count; scores average 1.

    `strength` is an article's total edge weight and `neighbours` is its degree. Each score is
    within the relative `tolerance` of the exact solution.
    """
    bands = required_task_count(store.spark, store.products.count())
    article_index = index_articles(store.products, bands)
    items = _deduplicate_baskets(
        basket_items(store, article_index).filter(col("size") > 1)
    )
    copies = col("copies")
    articles = materialize(
        items.groupBy("article").agg(
            F.sum((col("size") - 1) * copies).alias("strength"),
            F.sum(copies).alias("baskets"),
        )
    )
    with basket_sums(items, bands) as compute_inflows:
        scores = _solve_rank(compute_inflows, articles, tolerance)
    ranked = scores.join(neighbour_counts(items), "article").withColumnRenamed(
        "article", "number"
    )
    return ranked.join(article_index, "number").select(
        "article", "neighbours", "strength", "score"
    )


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Deduplicate large baskets by a 128-bit hash of their articles, counting them in `copies`."""
    is_small = col("size") <= MAX_SMALL_BASKET_SIZE
    small_baskets = items.filter(is_small)
    large_baskets = items.filter(~is_small)
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "article")) for seed in range(2)
    }
    representatives = (
        large_baskets.groupBy("basket")
        .agg(*(digest.alias(name) for name, digest in digests.items()))
        .groupBy(*digests)
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    deduplicated = skew_join(large_baskets, representatives, ["basket"]).select(
        "basket", "article", "size", "copies"
    )
    return materialize(deduplicated).unionByName(
        small_baskets.withColumn("copies", lit(1))
    )


def _solve_rank(
    compute_inflows: InflowFn, articles: DataFrame, tolerance: float
) -> DataFrame:
    """Solve score = (1 - DAMPING) + DAMPING * inflow(score) with the conjugate gradient method.

    The graph is undirected, so the system is symmetric under the inner product weighted by
    1 / strength, and converges in far fewer steps than power iteration. A constant vector and the
    strength vector each solve it for a known right-hand side, which turns the residual into a
    bound on every score's relative error. That bound is the convergence criterion.
    """
    score, residual, direction, matvec, strength = map(
        col, ("score", "residual", "direction", "image", "strength")
    )

    def inner_product(left: Column, right: Column) -> Column:
        return F.sum(left * right / strength)

    # Scores proportional to strength equal their own inflow, so the initial residual is known.
    initial_score = strength / lit(articles.agg(avg(strength)).first()[0]).cast(
        "double"
    )
    state = articles.withColumns(
        {
            "score": initial_score,
            "residual": (1 - DAMPING) * (1 - initial_score),
            "direction": lit(0.0),
        }
    )
    prev_norm_sq = float("inf")
    min_share = 0.0
    stale_tables = []
    for _ in range(MAX_RANK_STEPS):
        residual_scale = (1 - DAMPING) * (1 + strength * max(min_share, 0.0)) / 2
        error_bound = F.max(F.abs(residual) / residual_scale)
        norm_sq, error = state.agg(
            inner_product(residual, residual), error_bound
        ).first()
        if error is None or error <= tolerance:
            return state.select(
                "article", "strength", (score + residual).alias("score")
            )

        state = state.withColumn(
            "direction", residual + direction * (norm_sq / prev_norm_sq)
        )
        state = materialize(
            _with_inflow(compute_inflows, state, direction)
            .withColumn("image", direction - DAMPING * col("inflow"))
            .drop("inflow")
        )
        drop_scratch_tables(*stale_tables)
        stale_tables = [state]
        curvature, min_share = state.agg(
            inner_product(direction, matvec), F.min(score / strength)
        ).first()
        step_size = norm_sq / curvature
        state = state.withColumns(
            {
                "score": score + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        prev_norm_sq = norm_sq
    raise ArithmeticError(f"the rank did not converge in {MAX_RANK_STEPS} steps")


def _with_inflow(
    compute_inflows: InflowFn, articles: DataFrame, value: Column
) -> DataFrame:
    """Add the `inflow` each article receives when all articles distribute `value` by edge weight.

    An article receives each of its baskets' totals minus its own contribution, so the edges are
    never materialized.
    """
    share = value / col("strength")
    gross_inflows = compute_inflows(articles.select("article", share.alias("share")))
    self_contribution = col("baskets") * share
    # Force a sort-merge join: the planner cannot estimate the inflow rows and might broadcast them.
    joined = articles.join(gross_inflows.hint("merge"), "article")
    return joined.withColumn("inflow", col("inflow") - self_contribution)
