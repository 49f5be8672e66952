"""Daily product sales table, maintained incrementally by merging only new order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from tillworks.operators.sales import daily_sales
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.store import Store
from tillworks.sources.tables import StoredTable


class DailySales(StoredTable):
    """Persisted `daily_sales`. Its `position` is the high-water mark of merged order_item_ids.

    Line ids increase in insertion order, so the high-water mark separates new lines from merged
    ones, even when a line arrives late for an earlier day.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, key=["order_date", "article"], by_month_of="order_date"
        )
        self.create_empty(
            "order_date date, article string, line_count bigint, units bigint, "
            "revenue decimal(38,2)"
        )

    def merge(self, store: Store, through: int) -> None:
        """Idempotently merge new order lines with ids up to and including `through`."""
        if self.has_reached(through):
            return
        lines = self._unmerged(store).filter(col("order_item_id") <= through)
        new_sales = daily_sales(store.with_tables(order_items=lines))
        with scratch_scope():
            self.upsert(self.summed_with(new_sales), through)

    def catch_up(self, store: Store, increments: int = 1) -> None:
        """Merge all new order lines in roughly equal increments, committing each separately."""
        if increments < 1:
            raise ValueError("increments must be at least 1")
        probabilities = [n / increments for n in range(1, increments + 1)]
        upper_bounds, max_id = (
            self._unmerged(store)
            .agg(
                percentile_approx("order_item_id", probabilities, 100),
                F.max("order_item_id"),
            )
            .first()
        )
        if max_id is not None:
            for upper_bound in [*upper_bounds[:-1], max_id]:
                self.merge(store, min(upper_bound, max_id))

    def _unmerged(self, store: Store) -> DataFrame:
        lines = store.order_items
        return (
            lines
            if self.position is None
            else lines.filter(lines.order_item_id > self.position)
        )
