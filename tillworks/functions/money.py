"""Exact monetary arithmetic. Decimal sums are deterministic regardless of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_mod, when

from tillworks.functions.columns import ColumnOrName, as_column

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(38,2)"

# Spend segments in ascending order, and the revenue thresholds between them.
SEGMENTS = ("Эконом", "Стандарт", "Премиум", "VIP")
SEGMENT_BOUNDS = (10_000, 50_000, 150_000)


def amount(quantity: ColumnOrName, price: ColumnOrName = "price") -> Column:
    """Return quantity times price, cast to `AMOUNT_TYPE`."""
    return (as_column(quantity) * as_column(price)).cast(AMOUNT_TYPE)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to two decimal places, half away from zero; null if the denominator is 0.

    Decimal division already rounds to six places, so rounding again can give the wrong result.
    Subtracting the remainder first truncates the quotient to three places to avoid double rounding.
    """
    scaled = as_column(numerator).cast(AMOUNT_TYPE) * 1000
    divisor = as_column(denominator).cast(AMOUNT_TYPE)
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(AMOUNT_TYPE)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return rounded_ratio(as_column(part).cast(AMOUNT_TYPE) * 100, total)


def spend_segment(
    revenue: ColumnOrName, bounds: Sequence[int] = SEGMENT_BOUNDS
) -> Column:
    """Map revenue to a segment. Inclusive `bounds` are standard min, standard max, premium max."""
    revenue = as_column(revenue)
    economy, standard, premium, vip = SEGMENTS
    standard_min, standard_max, premium_max = bounds
    return (
        when(revenue < standard_min, economy)
        .when(revenue <= standard_max, standard)
        .when(revenue <= premium_max, premium)
        .otherwise(vip)
    )
