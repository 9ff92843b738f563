"""Helpers that prevent repeated evaluation of expensive expressions.

Catalyst inlines an expression into every filter and lambda that uses it, so an entire file could be parsed
dozens of times per row. Lambda arguments and generator outputs act as optimization barriers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once no matter how often `fn` references it."""
    return transform(array(value), fn)[0]


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them."""
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))
