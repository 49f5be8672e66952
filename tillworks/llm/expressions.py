"""Helpers for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may otherwise inline the column into a lambda and re-evaluate it per element.
    """
    return transform(array(value), body)[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
