"""Business rules for products and validation of submitted product changes."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, isnull, lit, when

from tillworks.functions.columns import is_true

INSERT, UPDATE, DELETE = CHANGE_TYPES = ("insert", "update", "delete")

# Columns that must be non-null in an insert or update, in addition to `article`.
REQUIRED_COLUMNS = ("product_name", "price", "stock")

# Inclusive value ranges allowed by the product entry form.
VALUE_LIMITS = {
    "price": (0, 10_000_000),
    "discount": (0, 100),
    "stock": (0, 100_000),
    "warranty_months": (0, 120),
}

# A discount above this percentage is deep; stock below this many units is low.
DEEP_DISCOUNT_THRESHOLD = 15
LOW_STOCK_THRESHOLD = 5


def available_stock() -> Column:
    """Return the units available for sale, treating negative stock as 0."""
    return greatest("stock", lit(0))


def applied_discount() -> Column:
    """Return the discount percentage, or 0 if it is null or out of range."""
    discount = col("discount")
    return when(discount.between(*VALUE_LIMITS["discount"]), discount).otherwise(0)


def change_rejection_reason() -> Column:
    """Return the first rejection reason that requires no catalog lookup, or null if none."""
    return coalesce(
        *(when(is_invalid, reason) for reason, _, is_invalid in _change_checks()),
    )


def invalid_columns() -> Column:
    """Return a change's invalid column names, sorted and comma-separated; empty if none."""
    checks_by_column: dict[str, list[Column]] = {}
    for _, column, is_invalid in _change_checks():
        checks_by_column.setdefault(column, []).append(is_invalid)
    invalid_names = (
        when(reduce(operator.or_, checks_by_column[name]), name)
        for name in sorted(checks_by_column)
    )
    return concat_ws(",", *invalid_names)


def _change_checks() -> list[tuple[str, str, Column]]:
    """Return (reason, column, is_invalid) for each validation check, in order of precedence."""
    change_type = col("change_type")
    is_insert_or_update = change_type.isin(INSERT, UPDATE)
    return [
        ("unknown_type", "change_type", ~is_true(change_type.isin(*CHANGE_TYPES))),
        ("missing_value", "article", isnull("article")),
        *(
            ("missing_value", name, is_insert_or_update & isnull(name))
            for name in REQUIRED_COLUMNS
        ),
        *(
            ("out_of_range", name, is_insert_or_update & ~col(name).between(*limits))
            for name, limits in VALUE_LIMITS.items()
        ),
    ]
