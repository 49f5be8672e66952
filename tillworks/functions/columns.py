"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, inline, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce_zero(F.sum(when(condition, as_column(value))))


def explode_non_null(*structs: Column) -> Column:
    """Explode non-null structs into one row each, with their fields as columns."""
    return inline(array_compact(array(*structs)))
