"""General helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so without this an array that a
    lambda indexes into would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def collect_sorted(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate a group into an array of structs, sorted by their fields from left to right."""
    element = F.struct(*fields)
    return F.sort_array(
        F.collect_list(element if where is None else F.when(where, element))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of numbers from left to right, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def size_or_zero(values: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))
