"""Tests for the operators' physical plans when no table is small enough to broadcast."""

import re
from datetime import date

import pytest

from tests.stores import lines, order, product
from tests.support import LARGE_DATA_CONF, get_final_plan
from tillworks.operators import (
    catalog,
    changes,
    inventory,
    pickup,
    quality,
    reports,
    revenue,
)
from tillworks.operators.sales import daily_sales, order_sales, product_sales
from tillworks.session import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    with session_settings(spark, LARGE_DATA_CONF):
        yield lambda df: get_final_plan(df, capsys)


@pytest.fixture
def lopsided(store_of):
    """Build a skewed store: one article has a third of the lines, and one order another third."""
    num_rows = 6000
    return store_of(
        suppliers=[(1, "Север")],
        products=[product(f"A{n}", supplier_id=1) for n in range(num_rows)],
        store_orders=[order(f"O{n}") for n in range(num_rows)],
        order_items=lines(
            *(
                (f"O{n * (n % 3 != 0)}", f"A{n * (n % 3 != 1)}", n**4)
                for n in range(num_rows)
            )
        ),
    )


@pytest.mark.parametrize(
    "operator, hot_keys",
    [
        (order_sales, {"article"}),
        (product_sales, {"order_id"}),
        (daily_sales, {"order_id"}),
        (revenue.sales_line_facts, {"article", "order_id"}),
        (revenue.sales_cube, {"article", "order_id"}),
        (inventory.supplier_scorecard, {"article", "order_id"}),
    ],
)
def test_line_level_joins_split_skewed_partitions(
    plan_of, lopsided, operator, hot_keys
):
    skew_join_keys = re.findall(r"skew=true\) \[(\w+)#", plan_of(operator(lopsided)))
    assert set(skew_join_keys) >= hot_keys


@pytest.mark.parametrize(
    "operator",
    [
        reports.products_without_sales,
        reports.loyal_clients,
        reports.order_status_stats,
        reports.revenue_by_month,
        catalog.catalog_browse,
        catalog.manufacturer_name_search,
        quality.orphan_references,
        revenue.revenue_at_historical_prices,
        pickup.pickup_code_clashes,
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    plan_of, small, operator
):
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan_of(operator(small)))


def test_date_range_filter_is_pushed_down_for_string_dates(plan_of, small):
    plan = plan_of(reports.orders_in_period(small, date(2025, 1, 1), date(2025, 3, 31)))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    assert "LessThanOrEqual(order_date,2025-03-31)" in plan


def test_manufacturer_filter_is_pushed_down(plan_of, small):
    assert "EqualTo(manufacturer_id,2)" in plan_of(catalog.catalog(small, 2))


def test_sales_scans_prune_unused_columns(plan_of, small):
    plan = plan_of(reports.revenue_by_month(small))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,article:string,quantity:bigint",
        "article:string,price:decimal(18,2)",
        "order_id:string,order_date:string",
    }


def test_latest_change_uses_window_group_limit_before_shuffle(plan_of, messy):
    plan = plan_of(changes.proposed_versions(messy.product_changes))
    assert re.search("WindowGroupLimit.*Partial", plan)
