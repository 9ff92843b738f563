"""Predicates over multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, column_names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))
