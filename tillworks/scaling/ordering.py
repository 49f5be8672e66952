"""Running totals, lag/lead lookups and exact quantiles over groups of any size.

A window function sends each group to one task, which does not scale to a global ordering or a hot
key. This module range-partitions the rows into slices at sampled boundaries. Each slice is windowed
independently, then combined with the rest of its group through a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import ColumnOrName, as_column, coalesce_zero
from tillworks.scaling.joins import skew_join
from tillworks.session import shuffle_partitions

BOUNDARIES_PER_SHUFFLE_PARTITION = 2
MIN_BOUNDARIES = 63
MAX_BOUNDARIES = 8_191

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows preceding or following the current row in its group."""

    value: Column
    summed: bool
    ahead: bool

    def over(
        self, name: str, group_by: Sequence[str], order_by: Sequence[Column]
    ) -> Column:
        """Return this aggregate of column `name` as a window expression."""
        sort_order = [column.desc() for column in order_by] if self.ahead else order_by
        window = Window.partitionBy(*group_by).orderBy(*sort_order)
        agg_expr = F.sum(name) if self.summed else last(name, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, name: str, order_by: Sequence[Column]) -> Column:
        """Aggregate column `name` over a whole slice."""
        if self.summed:
            return F.sum(name)
        sort_key = when(isnotnull(name), struct(*order_by))
        return min_by(name, sort_key) if self.ahead else max_by(name, sort_key)

    def combined(self, current_slice: str, other_slices: str) -> Column:
        if self.summed:
            return coalesce_zero(current_slice) + coalesce_zero(other_slices)
        return coalesce(current_slice, other_slices)


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return WindowAggregate(as_column(value), summed=True, ahead=False)


def sum_after(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over the following rows, defaulting to 0 if there are none."""
    return WindowAggregate(as_column(value), summed=True, ahead=True)


def count_before() -> WindowAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def last_before(value: ColumnOrName) -> WindowAggregate:
    """Select the last non-null `value` in the preceding rows."""
    return WindowAggregate(as_column(value), summed=False, ahead=False)


def first_after(value: ColumnOrName) -> WindowAggregate:
    """Select the first non-null `value` in the following rows."""
    return WindowAggregate(as_column(value), summed=False, ahead=True)


class SlicedWindow:
    """A window ordered ascending (nulls first) within groups, split into similarly sized slices.

    `order_by` must be unique within a group. If `group_by` is empty, the table is a single group.
    Boundaries are sampled eagerly from `reference_df`. They affect only load balancing, never the
    result, so it can be any cheap DataFrame whose group and sort keys resemble the input's.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ):
        self._groups = list(group_by)
        self._order = [as_column(column) for column in order_by]
        sort_key = struct(
            xxhash64(lit(0), *group_by).alias("group"),
            *(column.alias(f"order_{n}") for n, column in enumerate(self._order)),
        )
        self._slice = _slice_number(
            sort_key, *_sample_boundaries(reference_df.select(sort_key.alias("place")))
        )

    def scan(self, df: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate. `df` is read twice but shuffled only once."""
        slice_keys = [*self._groups, _SLICE_COLUMN]
        values = {name: agg.value for name, agg in aggs.items()}
        sliced = df.withColumns({_SLICE_COLUMN: self._slice, **values})

        # Only groups containing a boundary are sliced, so this has at most two rows per boundary.
        summary = (
            sliced.filter(isnotnull(_SLICE_COLUMN))
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.of_slice(name, self._order).alias(name)
                    for name, agg in aggs.items()
                )
            )
        )
        carryover = summary.select(
            *slice_keys,
            *(
                agg.over(name, self._groups, [col(_SLICE_COLUMN)]).alias(
                    f"_carried_{name}"
                )
                for name, agg in aggs.items()
            ),
        )
        windowed = sliced.withColumns(
            {
                name: agg.over(name, slice_keys, self._order)
                for name, agg in aggs.items()
            }
        )
        return skew_join(windowed, broadcast(carryover), slice_keys, "left").select(
            *df.columns,
            *(
                agg.combined(name, f"_carried_{name}").alias(name)
                for name, agg in aggs.items()
            ),
        )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group: the value at rank ceil(n * q) of n non-null values."""
    non_null_df = df.filter(isnotnull(column))
    counts = non_null_df.groupBy(*group_by, column).agg(count("*").alias("copies"))
    ranked = SlicedWindow(non_null_df, group_by, [column]).scan(
        counts, lower=sum_before("copies"), higher=sum_after("copies")
    )
    running_count = col("lower") + col("copies")
    return ranked.groupBy(*group_by).agg(
        *(
            quantile_of_counts(
                column, running_count, running_count + col("higher"), q
            ).alias(name)
            for name, q in quantiles.items()
        )
    )


def quantile_of_counts(
    column: str, running_count: Column, total: Column, q: Fraction
) -> Column:
    """Build an aggregate for the lowest value whose running count is at least `q` * `total`."""
    return F.min(
        when(running_count * q.denominator >= total * q.numerator, col(column))
    )


def _sample_boundaries(sort_keys: DataFrame) -> tuple[Column, int]:
    """Sample up to MAX_BOUNDARIES keys by hash and return a sorted array literal and its length."""
    num_partitions = shuffle_partitions(sort_keys.sparkSession)
    sample_size = min(
        max(num_partitions * BOUNDARIES_PER_SHUFFLE_PARTITION, MIN_BOUNDARIES),
        MAX_BOUNDARIES,
    )
    key_type = sort_keys.schema["place"].dataType
    fields = key_type.names
    key_hash = xxhash64(*fields)
    sampled = (
        sort_keys.select("place.*")
        .groupBy(pmod(key_hash, lit(sample_size)))
        .agg(*(min_by(name, key_hash).alias(name) for name in fields))
    )
    boundaries = (
        sampled.orderBy(*fields)
        .limit(sample_size)
        .select(to_json(struct(*fields)))
        .collect()
    )
    boundaries_json = "[" + ",".join(boundary for (boundary,) in boundaries) + "]"
    return from_json(lit(boundaries_json), ArrayType(key_type)), len(boundaries)


def _slice_number(
    sort_key: Column, all_boundaries: Column, num_boundaries: int
) -> Column:
    """Count the boundaries below `sort_key` by binary search; null if its group has no boundary.

    The search is a single expression that references the boundaries and the sort key once each.
    Unrolling it into chained columns would make optimizer time exponential in the number of steps.
    """
    steps = lit(
        [1 << bit for bit in reversed(range(max(num_boundaries.bit_length(), 1)))]
    )

    def binary_search(boundaries: Column, key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            candidate = index + step
            return when(
                try_element_at(boundaries, candidate) < key, candidate
            ).otherwise(index)

        def null_if_unsliced(index: Column) -> Column:
            adjacent_groups = [
                get(boundaries, index - 1)["group"],
                get(boundaries, index)["group"],
            ]
            return when(key["group"].isin(adjacent_groups), index)

        return aggregate(steps, lit(0), advance, null_if_unsliced)

    return zip_with(array(all_boundaries), array(sort_key), binary_search)[0]
