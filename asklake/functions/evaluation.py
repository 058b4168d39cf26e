"""Helpers to avoid evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not inline it into later filters or lambdas."""
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    Unlike a column alias, the binding also holds inside lambdas and in pushed-down filters.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
