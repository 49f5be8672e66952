"""Example-based tests for the analyses with the most error-prone business rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.stores import NOON, entry, lines, order, product
from tests.support import collect_rows
from tillworks.operators import audit, clients, inventory, pickup, revenue

FEBRUARY = datetime(2025, 2, 1, 9)
MARCH = datetime(2025, 3, 1, 9)

# The second entry simulates clock skew, so timestamp order differs from log ID order.
TWO_PRICE_RISES = [
    entry(1, "A", "Цена: 80.0 → 100.0\n", MARCH),
    entry(2, "A", "заметка\nЦена: 50.0 → 80.0\nСкидка: None → 5\n", FEBRUARY),
]


def make_delivery_order(order_id, order_date, delivery_date):
    return order(
        order_id, order_date, delivery_date=delivery_date, point_id=1, receive_code=777
    )


def test_price_periods_are_contiguous_and_ordered_by_timestamp(store_of):
    periods = audit.price_history(store_of(product_logs=TWO_PRICE_RISES).product_logs)
    assert sorted(collect_rows(periods)) == [
        ("A", 0, 50, None, FEBRUARY),
        ("A", 1, 80, FEBRUARY, MARCH),
        ("A", 2, 100, MARCH, None),
    ]


def test_sale_on_price_change_date_uses_new_price(store_of):
    days = ["2025-01-31", "2025-02-01", "2025-03-01"]
    store = store_of(
        products=[product("A")],
        product_logs=TWO_PRICE_RISES,
        store_orders=[order(day, day) for day in days],
        order_items=lines(*((day, "A", 1) for day in days)),
    )
    assert sorted(collect_rows(revenue.revenue_at_historical_prices(store))) == [
        ("2025-01", 100, 50, 1),
        ("2025-02", 100, 80, 1),
        ("2025-03", 100, 100, 0),
    ]


def test_catalog_as_of_reverts_by_log_id_restores_nulls_and_drops_later_inserts(
    store_of,
):
    store = store_of(
        products=[product("A", discount=5), product("B")],
        product_logs=[*TWO_PRICE_RISES, entry(3, "B", action="Добавление")],
    )
    assert collect_rows(audit.catalog_as_of(store, FEBRUARY)) == [
        ("A", 80, None, 10, None)
    ]


def test_merges_duplicate_log_entries_only_within_one_minute(store_of):
    def make_user_entry(log_id, seconds):
        return entry(log_id, time=NOON + timedelta(seconds=seconds), user="Анна")

    store = store_of(
        product_logs=[
            entry(1),
            make_user_entry(2, 60),
            entry(3),
            make_user_entry(4, 61),
        ]
    )
    merged_df = audit.audit_merge_double_entries(store.product_logs)
    assert sorted(collect_rows(merged_df, "log_id", "merged_log_id", "user_name")) == [
        (1, 2, "Анна"),
        (3, None, "admin"),
        (4, None, "Анна"),
    ]


def test_abc_class_ends_exactly_at_threshold(store_of):
    units = {"A": 80, "B": 15, "C": 5, "returned": -1}
    store = store_of(
        products=[product(article) for article in units],
        store_orders=[order("O1")],
        order_items=lines(
            *(("O1", article, quantity) for article, quantity in units.items())
        ),
    )
    classes = revenue.product_abc_classes(store)
    assert sorted(collect_rows(classes, "article", "abc_class")) == [
        ("A", "A"),
        ("B", "B"),
        ("C", "C"),
    ]


def test_allocates_stock_fifo_with_undated_orders_last(store_of):
    order_dates = {"undated": "", "second": "2025-01-02", "first": "2025-01-01"}
    store = store_of(
        statuses=[(1, "Новый")],
        products=[product("A", stock=6)],
        store_orders=[
            order(order_id, day, status_id=1) for order_id, day in order_dates.items()
        ],
        order_items=lines(*((order_id, "A", 4) for order_id in order_dates)),
    )
    allocations = inventory.open_order_stock_allocation(store)
    assert sorted(collect_rows(allocations, "order_id", "allocated", "shortfall")) == [
        ("first", 4, 0),
        ("second", 2, 2),
        ("undated", 0, 4),
    ]


def test_stock_cover_ignores_sales_after_as_of_date(small):
    cover = inventory.stock_cover(small, date(2025, 4, 30), dead_after=60)
    assert sorted(collect_rows(cover))[:3] == [
        ("A1", 4, Decimal(200_000), 0, None, date(2025, 1, 20), True),
        ("A2", 5, Decimal(50_000), 15, 10.0, date(2025, 4, 25), False),
        ("A3", 0, 0, 31, 0.0, date(2025, 4, 20), False),
    ]


def test_tied_clients_get_equal_rfm_scores(small):
    scores = clients.client_rfm_scores(small, date(2025, 12, 31))
    assert sorted(
        collect_rows(scores, "user_id", "frequency_score", "spend_score")
    ) == [
        (1, 1, 5),
        (2, 1, 3),
        (3, 5, 2),
        (4, 1, 1),
        (5, 1, 4),
    ]


def test_pickup_codes_clash_when_date_ranges_share_an_endpoint(store_of):
    store = store_of(
        store_orders=[
            make_delivery_order("early", "2025-01-01", "2025-01-03"),
            make_delivery_order("middle", "2025-01-03", "2025-01-05"),
            make_delivery_order("late", "2025-01-05", "2025-01-05"),
            make_delivery_order("clear", "2025-01-06", "2025-01-09"),
        ]
    )
    clashes = dict(
        collect_rows(pickup.pickup_code_clashes(store), "order_id", "clash_count")
    )
    assert clashes == {"early": 1, "middle": 2, "late": 1}


def test_order_spanning_leap_year_is_in_progress_on_all_366_days(store_of):
    store = store_of(
        store_orders=[make_delivery_order("O1", "2023-06-01", "9999-12-31")]
    )
    assert sorted(collect_rows(pickup.pickup_point_daily_load(store, 2024))) == [
        (1, date(2024, 1, 1) + timedelta(days), 1, 0, 0) for days in range(366)
    ]
