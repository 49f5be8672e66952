"""Structured Streaming jobs over orders and order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import amount, spend_segment
from tillworks.operators.reports import BEST_SELLERS_LIMIT
from tillworks.operators.sales import priced_lines
from tillworks.scaling.joins import BalancedGroups
from tillworks.sources.schema import ORDERS
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store, parse_date_columns
from tillworks.sources.tables import StoredTable, get_or_create_keyed_table
from tillworks.streaming.runner import deduplicate_stream, start

LEADERBOARD_TABLE = "leaderboard"
CLIENTS_TABLE = "clients"
DAYS_TABLE = "days"


def maintain_leaderboard(
    order_lines: DataFrame,
    products: DataFrame,
    output_dir: str,
    n: int = BEST_SELLERS_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top `n` products by units sold in the `leaderboard` table.

    Each micro-batch re-ranks the previous leaderboard together with the updated articles. The
    totals table is scanned in full only when returns lower the top-`n` cutoff, since no other
    article can enter the leaderboard otherwise.
    """
    spark = order_lines.sparkSession
    price_table = _get_or_create_price_table(products, output_dir)
    totals_table = StoredTable(spark, f"{output_dir}/article_totals", key=["article"])
    leaderboard_table = StoredTable(spark, f"{output_dir}/{LEADERBOARD_TABLE}")
    leaderboard_table.create_empty(
        "place bigint, article string, product_name string, units bigint, "
        "revenue decimal(38,2), order_count bigint"
    )

    new_orders = deduplicate_stream(
        order_lines, ["article", "order_id"], "order_item_id"
    ).dropna()
    running_totals = (
        order_lines.select("article", "quantity")
        .dropna()
        .unionByName(new_orders, allowMissingColumns=True)
        .groupBy("article")
        .agg(F.sum("quantity").alias("units"), count("order_id").alias("order_count"))
    )

    sort_cols = [desc("units"), "article"]

    def rank_top_n(candidates: DataFrame) -> DataFrame:
        rank = row_number().over(Window.orderBy(*sort_cols)).cast("long")
        return candidates.orderBy(*sort_cols).limit(n).select(rank.alias("place"), "*")

    def get_cutoff_key(top_n: DataFrame) -> list[tuple]:
        """Return the sort key at rank `n`, or [] if absent. A larger key means a lower cutoff."""
        return [
            (-row.units, row.article)
            for row in top_n.filter(col("place") == n).collect()
        ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        priced = batch.join(
            price_table.read(matching=batch.select("article")), "article"
        )
        revenue = amount("units").alias("revenue")
        article_totals = priced.select(
            "article", "product_name", "units", revenue, "order_count"
        )
        updates = materialize(article_totals)
        totals_table.upsert(updates, batch_id)
        previous = leaderboard_table.read()
        top_n = rank_top_n(
            previous.drop("place").join(updates, "article", "left_anti").union(updates)
        )
        if (previous_key := get_cutoff_key(previous)) and get_cutoff_key(
            top_n
        ) > previous_key:
            top_n = rank_top_n(totals_table.read())
        leaderboard_table.replace(top_n, batch_id)

    return start(running_totals, output_dir, process_batch, every)


def maintain_client_segments(
    order_lines: DataFrame, store: Store, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each client's order count, revenue and segment in `clients`; `store` is static."""
    spark = order_lines.sparkSession
    price_table = _get_or_create_price_table(store.products, output_dir)
    client_orders = store.orders.join(store.users, "user_id", "left_semi").dropna(
        subset="order_id"
    )
    initial_orders = client_orders.select(
        "order_id", "user_id", lit(False).alias("counted")
    )
    orders_table = get_or_create_keyed_table(
        initial_orders, f"{output_dir}/client_orders", "order_id"
    )
    clients_table = StoredTable(
        spark, f"{output_dir}/{CLIENTS_TABLE}", key=["user_id"], found_by=["user_id"]
    )
    clients_table.create_empty(
        "user_id bigint, order_count bigint, revenue decimal(38,2), segment string"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        order_revenue = (
            _join_prices(batch, price_table)
            .groupBy("order_id")
            .agg(F.sum("revenue").alias("revenue"))
        )
        matched_orders = orders_table.read(matching=batch.select("order_id").distinct())
        affected_orders = materialize(order_revenue.join(matched_orders, "order_id"))
        deltas = affected_orders.groupBy("user_id").agg(
            count_if(~col("counted")).alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
        totals = clients_table.summed_with(deltas).withColumn(
            "segment", spend_segment("revenue")
        )
        # Upsert clients first: a retried batch must see the orders in their pre-batch state.
        clients_table.upsert(totals, batch_id)
        new_orders = affected_orders.filter(~col("counted")).drop("revenue")
        orders_table.upsert(new_orders.withColumn("counted", lit(True)), batch_id)

    return start(order_lines, output_dir, process_batch, every)


def maintain_daily_revenue(
    orders: DataFrame,
    order_lines: DataFrame,
    store: Store,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily order count, units and revenue in the `days` table; products are static.

    An order line may arrive before its order or long after it. A stream-stream join would keep
    every line in state indefinitely, so a ledger table stores one row per order instead: its date,
    once known, and its running totals. Each micro-batch applies its orders' deltas to `days`.
    """
    spark = order_lines.sparkSession
    price_table = _get_or_create_price_table(store.products, output_dir)
    ledger_table = StoredTable(
        spark, f"{output_dir}/order_ledger", key=["order_id"], found_by=["order_id"]
    )
    ledger_table.create_empty(
        "order_id string, order_date date, units bigint, revenue decimal(38,2)"
    )
    days_table = StoredTable(spark, f"{output_dir}/{DAYS_TABLE}", key=["order_date"])
    days_table.create_empty(
        "order_date date, order_count bigint, units bigint, revenue decimal(38,2)"
    )

    def aggregate_by_day(entries: DataFrame, sign: int) -> DataFrame:
        complete_entries = entries.dropna(subset=["order_date", "units"])
        return complete_entries.groupBy("order_date").agg(
            (count("*") * sign).alias("order_count"),
            (F.sum("units") * sign).alias("units"),
            (F.sum("revenue") * sign).alias("revenue"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sales = _join_prices(batch, price_table).withColumnRenamed("quantity", "units")
        order_dates = batch.select("order_id", "order_date").dropna()
        new_entries = order_dates.unionByName(sales, allowMissingColumns=True)
        by_order = BalancedGroups(batch, "order_id")
        old_state = materialize(ledger_table.read(matching=by_order.totals(batch)))
        entries = old_state.unionByName(new_entries)
        new_state = materialize(
            by_order.totals(entries, order_date=F.max, units=F.sum, revenue=F.sum)
        )
        deltas = aggregate_by_day(new_state, 1).unionByName(
            aggregate_by_day(old_state, -1)
        )
        # Upsert daily totals first: a retried batch must see the ledger in its pre-batch state.
        days_table.upsert(days_table.summed_with(deltas), batch_id)
        ledger_table.upsert(new_state, batch_id)

    events = (
        parse_date_columns(orders, ORDERS)
        .select("order_id", "order_date")
        .unionByName(
            order_lines.select("order_id", "article", "quantity"),
            allowMissingColumns=True,
        )
    )
    return start(events.filter(isnotnull("order_id")), output_dir, process_batch, every)


def _get_or_create_price_table(products: DataFrame, output_dir: str) -> StoredTable:
    """Get or create the stream's static price snapshot, keyed by article for per-batch lookups."""
    prices = products.select("article", "product_name", "price").dropna(
        subset="article"
    )
    return get_or_create_keyed_table(prices, f"{output_dir}/prices", "article")


def _join_prices(order_lines: DataFrame, price_table: StoredTable) -> DataFrame:
    products = price_table.read(matching=order_lines.select("article").distinct())
    batch_store = Store(order_lines.sparkSession).with_tables(
        order_items=order_lines, products=products
    )
    return priced_lines(batch_store).select("order_id", "quantity", "revenue")
