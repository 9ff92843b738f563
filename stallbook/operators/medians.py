"""Exact medians without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from stallbook.operators.ordering import with_window_columns, sum_before, sum_overall
from stallbook.session import checkpointed


def build_ranked_histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, *partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct `value`, with its rank range in the group and any `partial_aggs`.

    Group the result by `keys` again and apply `histogram_median`; partial aggregates can be merged in the same step.
    """
    histogram = rows.groupBy(*keys, value.alias("value")).agg(
        count(value).alias("_times"), *partial_aggs
    )
    frequency = col("_times")
    rank_cols = {"_below": sum_before(frequency), "_size": sum_overall(frequency)}
    return with_window_columns(checkpointed(histogram), keys, ["value"], rank_cols)


def histogram_median() -> Column:
    """Return a median aggregate: the middle value, or the mean of the middle two. Nulls are ignored."""
    count_below = col("_below")
    frequency = col("_times")
    group_size = col("_size")
    is_middle = (2 * count_below <= group_size) & (
        group_size <= 2 * (count_below + frequency)
    )
    return avg(when(is_middle, col("value")))
