"""Tests that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lower, upper, when

from tests.stores import entry, lines, order, product
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tillworks import Store, year_review
from tillworks.definitions import with_shared_ctes
from tillworks.models.cancellation import order_cancellation_risk
from tillworks.models.categories import category_prediction
from tillworks.models.clusters import client_clusters
from tillworks.models.demand import demand_forecast
from tillworks.models.pricing import clearance_discount_plan, price_elasticity
from tillworks.models.recommendations import product_recommendations
from tillworks.models.retention import repeat_purchase_prediction
from tillworks.plans import predictions

PURCHASES = "sales JOIN store_users USING (user_id) WHERE quantity > 0"


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def store_dir(request, data_dir, odd_dir):
    if request.param == "odd" and odd_dir is None:
        pytest.skip("TEST_DATA_DIR has no store named odd")
    return str(data_dir / request.param)


def exact(store_dir, query):
    return connect_duckdb(store_dir).sql(with_shared_ctes(query))


def assert_auc_and_calibration(df, score_col, label_col, least_area, most_bias):
    """Assert a minimum ROC AUC and a maximum gap between the mean score and the positive rate."""
    pdf = df.toPandas()
    n_pos = pdf[label_col].sum()
    n_neg = (~pdf[label_col]).sum()
    auc = (pdf[score_col].rank()[pdf[label_col]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert pdf[score_col].between(0, 1).all()
    assert auc >= least_area
    assert abs(pdf[score_col].mean() - pdf[label_col].mean()) <= most_bias


def validate_recommendations(spark, store_dir):
    """Validate each client's recommendations; return them with training and holdout purchases."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = f"SELECT user_id, article, order_date FROM {PURCHASES} AND order_date IS NOT NULL"
    for user, article, order_date in exact(store_dir, query).fetchall():
        (train if order_date < date(2025, 7, 1) else holdout)[user].add(article)
    candidates = set().union(*train.values())

    recs = defaultdict(list)
    for user, *rec in sorted(
        collect_rows(year_review.product_recommendations(spark, store_dir))
    ):
        recs[user].append(rec)
    assert recs.keys() <= train.keys()
    for user, purchased in train.items():
        expected_count = min(10, len(candidates) - len(purchased))
        articles = {article for _, article, _ in recs[user]}
        scores = [score for _, _, score in recs[user]]
        assert [rank for rank, _, _ in recs[user]] == list(range(1, expected_count + 1))
        assert (
            len(articles) == expected_count
            and articles <= candidates
            and not articles & purchased
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return recs, train, holdout


def test_forecast_beats_last_month_and_zero_baselines(spark, store_dir):
    pdf = year_review.demand_forecast(spark, store_dir).toPandas()
    abs_error = (pdf.forecast_units - pdf.actual_units).abs().sum()
    assert np.isfinite(pdf.forecast_units).all() and (pdf.forecast_units >= 0).all()
    assert abs_error < (pdf.baseline_units - pdf.actual_units).abs().sum()
    assert abs_error < pdf.actual_units.sum()


def test_forecast_is_robust_to_single_day_outlier(store_of):
    start = date(2025, 12, 2)
    store = store_of(
        products=[product("A")],
        store_orders=[
            order(f"O{age}", str(start - timedelta(age))) for age in range(1, 201)
        ],
        order_items=lines(
            *((f"O{age}", "A", 1) for age in [*range(1, 201), *[40] * 5000])
        ),
    )
    assert collect_rows(demand_forecast(store, start), "forecast_units") == [
        (pytest.approx(30, abs=1),)
    ]


def test_forecast_includes_actual_and_baseline_units(spark, messy_dir):
    query = """
        SELECT article,
            sum(if(order_date BETWEEN '2025-12-02' AND '2025-12-31', quantity, 0)) AS actual_units,
            sum(if(order_date BETWEEN '2025-11-02' AND '2025-12-01', quantity, 0)) AS baseline_units
        FROM sales WHERE quantity > 0 GROUP BY article HAVING min(order_date) < '2025-12-02'"""
    forecast_df = year_review.demand_forecast(spark, messy_dir).drop("forecast_units")
    assert_matches_sql(forecast_df, messy_dir, with_shared_ctes(query))


@pytest.mark.parametrize(
    "model, columns",
    [
        (demand_forecast, ["article", "forecast_units"]),
        (repeat_purchase_prediction, ["user_id", "probability"]),
        (product_recommendations, ["user_id", "place", "article", "score"]),
    ],
)
def test_future_and_undated_orders_do_not_leak_into_predictions(
    spark, sample_dir, model, columns
):
    store = Store.open(spark, sample_dir)
    past_only = store.with_tables(
        store_orders=store.dated_orders(last=date(2025, 9, 30))
    )
    actual, expected = (
        collect_rows(model(s, date(2025, 10, 1)), *columns) for s in (store, past_only)
    )
    assert_same_rows(actual, expected)


def test_recommendations_beat_popularity_baseline(spark, store_dir):
    recs, train, holdout = validate_recommendations(spark, store_dir)
    buyer_counts = Counter(
        article for purchased in train.values() for article in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda article: (-buyer_counts[article], article)
    )
    hits = baseline_hits = 0
    for user in train.keys() & holdout.keys():
        baseline_recs = [
            a for a in popular[: 10 + len(train[user])] if a not in train[user]
        ]
        baseline_hits += bool(holdout[user].intersection(baseline_recs[:10]))
        hits += any(article in holdout[user] for _, article, _ in recs[user])
    assert hits > baseline_hits


@pytest.mark.parametrize("store", ["small_dir", "messy_dir"])
def test_recommends_fewer_only_when_candidates_are_exhausted(
    spark, request, monkeypatch, store
):
    monkeypatch.setattr("tillworks.scaling.copies.STRETCH", 4)
    validate_recommendations(spark, request.getfixturevalue(store))


def test_recommendations_do_not_depend_on_category_rank_cutoff(
    spark, sample_dir, monkeypatch
):
    store = Store.open(spark, sample_dir)
    cutoff_date = date(2025, 7, 1)
    expected = collect_rows(product_recommendations(store, cutoff_date))
    monkeypatch.setattr("tillworks.models.recommendations.FRONT_PLACES", 4)
    assert sorted(collect_rows(product_recommendations(store, cutoff_date))) == sorted(
        expected
    )


def test_scores_combine_all_client_categories_with_global_popularity(store_of):
    categories = {f"{letter}{n}": ord(letter) for letter in "abcde" for n in range(4)}
    purchases = {
        1: ["a0", "a1", "b0", "b1", "c0", "c1", "d0"],
        2: [*categories],
        3: ["d3", "e1"],
    }
    store = store_of(
        store_users=[(user, "Клиент", f"login{user}") for user in purchases],
        products=[product(article, category_id=c) for article, c in categories.items()],
        store_orders=[order(f"O{user}", user_id=user) for user in purchases],
        order_items=lines(
            *((f"O{user}", a, 1) for user, items in purchases.items() for a in items)
        ),
    )
    buyer_counts = Counter(article for items in purchases.values() for article in items)

    def compute_score(article):
        same_category = [other for other in categories if other[0] == article[0]]
        affinity = len(set(same_category) & set(purchases[1])) / sum(
            buyer_counts[a] for a in same_category
        )
        return (
            buyer_counts[article]
            * (affinity + 4 / buyer_counts.total())
            / (len(purchases[1]) + 4)
        )

    top_articles = sorted(
        categories.keys() - purchases[1],
        key=lambda a: (-round(compute_score(a), 12), a),
    )[:10]
    actual_df = product_recommendations(store, date(2025, 7, 1)).where("user_id = 1")
    assert {"d3", "e1"} <= set(top_articles)
    assert_same_rows(
        collect_rows(actual_df, "article", "score"),
        [(a, compute_score(a)) for a in top_articles],
    )


def test_repeat_purchase_auc_and_calibration(spark, store_dir):
    predictions_df = year_review.repeat_purchase_prediction(spark, store_dir)
    assert_auc_and_calibration(
        predictions_df, "probability", "returned", least_area=0.8, most_bias=0.08
    )


def test_every_existing_client_is_scored_and_correctly_labelled(spark, messy_dir):
    query = """
        SELECT user_id, bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-29') AS returned
        FROM typed_orders JOIN store_users USING (user_id)
        GROUP BY user_id HAVING min(order_date) < '2025-10-01'"""
    predictions_df = year_review.repeat_purchase_prediction(spark, messy_dir)
    scored_df = predictions_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_matches_sql(scored_df, messy_dir, with_shared_ctes(query))


def test_cancellation_risk_auc_and_calibration(spark, store_dir):
    predictions_df = year_review.order_cancellation_risk(spark, store_dir)
    assert_auc_and_calibration(
        predictions_df, "risk", "cancelled", least_area=0.65, most_bias=0.04
    )


def test_scored_order_status_does_not_leak_into_cancellation_risk(messy, messy_dir):
    start = date(2025, 7, 1)
    scored_df = order_cancellation_risk(messy, start)
    query = """
        SELECT order_id, status_name = 'Отменён' AS cancelled
        FROM typed_orders JOIN statuses USING (status_id)
        WHERE order_id IS NOT NULL AND order_date >= '2025-07-01'"""
    assert_matches_sql(scored_df.drop("risk"), messy_dir, with_shared_ctes(query))

    status = col("status_id")
    swapped = when((col("order_date") >= start) & (status <= 3), 4 - status).otherwise(
        status
    )
    modified_store = messy.with_tables(
        store_orders=messy.orders.withColumn("status_id", swapped)
    )
    rescored_df = order_cancellation_risk(modified_store, start)
    assert_same_rows(
        collect_rows(scored_df, "order_id", "risk"),
        collect_rows(rescored_df, "order_id", "risk"),
    )


def test_models_handle_small_training_sets(small):
    risks = collect_rows(order_cancellation_risk(small, date(2025, 4, 1)), "risk")
    probabilities = collect_rows(
        repeat_purchase_prediction(small, date(2025, 5, 1), days=30), "probability"
    )
    assert (len(risks), len(probabilities)) == (4, 5)
    assert all(0 <= value <= 1 for (value,) in risks + probabilities)


def test_category_prediction_meets_accuracy_threshold(spark, store_dir):
    pdf = predictions.category_prediction(spark, store_dir).toPandas()
    labelled_pdf = pdf.dropna(subset="known_category_id")
    assert pdf.article.is_unique and pdf.confidence.between(0, 1).all()
    assert pdf.predicted_category_id.isin(labelled_pdf.known_category_id).all()
    assert (
        labelled_pdf.predicted_category_id == labelled_pdf.known_category_id
    ).mean() >= 0.6


def test_category_prediction_ignores_own_label_and_name_case(messy):
    def predict(label, case_fn):
        category_id = when(col("article") == "A5", label).otherwise(col("category_id"))
        products_df = messy.products.withColumns(
            {"category_id": category_id, "product_name": case_fn("product_name")}
        )
        predictions_df = category_prediction(messy.with_tables(products=products_df))
        return collect_rows(
            predictions_df.where("article = 'A5'"),
            "predicted_category_id",
            "confidence",
        )

    unlabelled = predict(None, upper)
    assert None not in unlabelled[0]
    assert all(predict(label, lower) == unlabelled for label in (1, 2, 4))


def test_clusters_are_compact_with_correct_centroid_distances(spark, store_dir):
    clusters_df = predictions.client_clusters(spark, store_dir)
    pdf = clusters_df.toPandas().set_index("user_id").sort_index()
    query = f"""
        SELECT user_id, category_id, count(*) AS n FROM {PURCHASES}
        AND category_id IN (SELECT category_id FROM categories) GROUP BY ALL"""
    counts = (
        exact(store_dir, query)
        .df()
        .pivot(index="user_id", columns="category_id")
        .fillna(0)
    )
    assert pdf.purchase_count.to_dict() == counts.sum(axis=1).to_dict()

    features = counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True)
    labels = pdf.cluster.to_numpy()
    assert set(labels) == set(range(8))
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(8)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(pdf)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (pdf.distance**2).sum() <= 0.85 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_fewer_clients_than_clusters(spark, small_dir):
    clusters_df = predictions.client_clusters(spark, small_dir)
    assert sorted(collect_rows(clusters_df, "user_id", "distance")) == [
        (n, 0.0) for n in range(1, 6)
    ]


def test_clustering_scales_to_thousands_of_categories(store_of):
    store = store_of(
        categories=[(7 * n, "Разное") for n in range(5000)],
        store_users=[(n, "Клиент", f"login{n}") for n in range(20)],
        products=[product(f"A{n}", category_id=7 * n) for n in range(5000)],
        store_orders=[order(f"O{n}", user_id=n) for n in range(20)],
        order_items=lines(
            *(
                (f"O{n}", f"A{a}", 1)
                for n in range(20)
                for a in [n, *[4998 + n % 2] * 9]
            )
        ),
    )
    users, clusters, distances = zip(
        *collect_rows(client_clusters(store, k=2).drop("purchase_count"))
    )
    parity_cluster_pairs = {
        (user % 2, cluster) for user, cluster in zip(users, clusters)
    }
    assert len(parity_cluster_pairs) == len(set(clusters)) == 2
    assert distances == pytest.approx([0.1 * (9 / 10) ** 0.5] * 20)


def test_elasticity_is_regression_slope_and_requires_two_distinct_price_ratios(
    store_of,
):
    def make_price_log(log_id, article, old_price, new_price):
        return entry(
            log_id,
            article,
            f"Цена: {old_price} → {new_price}\n",
            datetime(2025, 2, 1, 9),
        )

    units_before_after = {"A": (16, 4), "B": (3, 12), "C": (5, 6), "D": (5, 9)}
    store = store_of(
        products=[
            product(a, category_id=1 if a in "AB" else 2) for a in units_before_after
        ],
        store_orders=[order("O0", "2025-01-04"), order("O1", "2025-03-01")],
        order_items=lines(
            *(
                (f"O{n}", a, units[n])
                for a, units in units_before_after.items()
                for n in (0, 1)
            )
        ),
        product_logs=[
            make_price_log(1, "A", "10.0", "20.0"),
            make_price_log(2, "B", "10.0", "5.0"),
            make_price_log(3, "C", "0.1", "0.3"),
            make_price_log(4, "D", "1.0", "3.0"),
        ],
    )
    assert_same_rows(
        collect_rows(price_elasticity(store)), [(1, 2, -2.0), (2, 2, None)]
    )


def test_clearance_plan_matches_exhaustive_grid_search(store_of):
    # Values are (stock, units sold in the last year, current discount).
    slow_movers = {f"unsold {stock}": (stock, 0, 0) for stock in (1, 6, 40, 400)}
    slow_movers |= {
        "slow": (400, 100, 0),
        "mountain": (50_000, 100, 12),
        "marked down": (30, 10, 63),
    }
    inventory = slow_movers | {"sells well": (90, 100, 0), "sold out": (0, 0, 0)}
    store = store_of(
        products=[
            product(a, stock=stock, discount=pct)
            for a, (stock, _, pct) in inventory.items()
        ],
        store_orders=[order("O1", "2025-11-11")],
        order_items=lines(
            *(("O1", a, sold) for a, (_, sold, _) in inventory.items() if sold)
        ),
    )

    def find_best_discount(stock, sold, current):
        candidates = []
        for discount in [
            current,
            *(step for step in range(0, 91, 5) if step > current),
        ]:
            demand = (
                (sold + 1) * 300 / 365 * np.exp((discount - current) / (100 - current))
            )
            unsold = max(stock - demand, 0.0)
            holding_cost = unsold * 100 * 0.15 * np.log(1 + unsold / (sold + 1) / 2)
            candidates.append(
                (
                    holding_cost - (stock - unsold) * (100 - discount),
                    discount,
                    float(unsold),
                )
            )
        return min(candidates)[1:]

    plan_df = clearance_discount_plan(store, date(2025, 12, 31), horizon_days=300)
    actual = collect_rows(plan_df, "article", "proposed_discount", "stock_left")
    assert_same_rows(
        actual,
        [
            (article, *find_best_discount(*args))
            for article, args in slow_movers.items()
        ],
    )
    low_pct, mid_pct, high_pct = (
        find_best_discount(stock, 0, 0)[0] for stock in (6, 40, 400)
    )
    assert 0 < low_pct < mid_pct < high_pct


def test_clearance_plan_never_raises_prices_or_oversells(spark, sample_dir):
    plan_pdf = year_review.clearance_discount_plan(spark, sample_dir).toPandas()
    assert plan_pdf.article.is_unique and "clear" in set(plan_pdf.action)
    assert (plan_pdf.proposed_discount >= plan_pdf.current_discount).all()
    assert plan_pdf.expected_units.between(
        plan_pdf.units_as_priced, plan_pdf.stock
    ).all()
    assert (
        (plan_pdf.action == "clear") == (plan_pdf.expected_units == plan_pdf.stock)
    ).all()
