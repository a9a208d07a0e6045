"""Helpers that prevent repeated evaluation of expensive expressions.

A column expression referenced twice appears twice in the query plan, and Catalyst also inlines it into
every pushed-down predicate. For JSON parsing, this would multiply the cost of the entire job.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, transform_fn: Callable[[Column], Column]) -> Column:
    """Return `transform_fn(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda bound: transform_fn(bound))[0]


def once(**named_columns: Column) -> Column:
    """Wrap the named columns in a generator that blocks predicate pushdown on them. For use in a `select`."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in named_columns.items())))
    )
