"""Sales datasets at each grain that the analyses need.

A sale is an order line whose order and product both exist. Lines have no price, so revenue is the
quantity times the current list price. Duplicate lines, returns (negative quantities) and orders in
any status are all included.

The aggregations here pre-aggregate lines before the second join, so that a hot key (a best seller
or a very large order) is reduced to one row. Unused columns are pruned from the scans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.money import amount
from tillworks.scaling.joins import BalancedGroups, balanced_join
from tillworks.sources.store import Store


def product_lines(store: Store, how: str = "inner") -> DataFrame:
    """Join order lines to products, spreading best sellers across tasks to avoid skew."""
    return balanced_join(
        store.order_items, store.products, "article", how, by="order_id"
    )


def priced_lines(store: Store) -> DataFrame:
    """Return order lines for known products, with product columns and line revenue."""
    return product_lines(store).withColumn("revenue", amount("quantity"))


def sale_lines(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Return every sale with its product and order columns, optionally restricted to `orders`."""
    return priced_lines(store).join(
        store.orders if orders is None else orders, "order_id"
    )


def order_sales(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Return orders that have a sale, with units and revenue, optionally restricted to `orders`."""
    by_order = BalancedGroups(store.order_items, "order_id")
    lines = priced_lines(store).withColumnRenamed("quantity", "units")
    totals = by_order.totals(lines, units=F.sum, revenue=F.sum)
    return by_order.join(totals, store.orders if orders is None else orders)


def client_sales(
    store: Store, sales: DataFrame, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Return users who have orders in `sales`, with each named column aggregated per user.

    Each task handles a bounded number of clients, and a high-volume client is split across tasks.
    Each aggregation must therefore also be valid over partial aggregates, as sum and max are.
    """
    by_client = BalancedGroups(store.orders, "user_id")
    client_totals = (
        by_client.subtotals(sales, **aggregations)
        .groupBy("user_id")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
    )
    return by_client.join(client_totals, store.users)


def product_sales(store: Store, how: str = "inner") -> DataFrame:
    """Return products with units and revenue. how='left' keeps unsold products, with nulls."""
    matched_lines = store.order_items.join(store.orders, "order_id", "left_semi")
    units = matched_lines.groupBy("article").agg(F.sum("quantity").alias("units"))
    return store.products.join(units, "article", how).withColumn(
        "revenue", amount("units")
    )


def daily_article_lines(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Return line count and units per article and order date, including unknown articles.

    An article has at most one row per day, so windows by article are safe even for best sellers.
    """
    dated_lines = store.order_items.join(
        store.dated_orders() if orders is None else orders, "order_id"
    )
    return dated_lines.groupBy("order_date", "article").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )


def daily_sales(store: Store) -> DataFrame:
    """Return line count, units sold and revenue per product and day."""
    daily_product_lines = daily_article_lines(store).join(store.products, "article")
    return daily_product_lines.select(
        "order_date", "article", "line_count", "units", amount("units").alias("revenue")
    )


def purchases(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Return sales with a positive quantity and a known user, optionally restricted to `orders`."""
    orders = store.orders if orders is None else orders
    client_orders = orders.join(store.users, "user_id", "left_semi")
    return sale_lines(store, client_orders).filter(col("quantity") > 0)
