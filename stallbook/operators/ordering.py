"""Row numbering and ordered windows that never move an entire table or hot key into a single task.

Both range-partition the rows by their sort order and checkpoint them to keep partition IDs stable. Results
are computed within each partition, then combined across partitions using one summary row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from stallbook.operators.skew import HotKeys, find_hot_keys, is_hot
from stallbook.session import checkpointed

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return checkpointed(
        sorted_rows.withColumns({"_slice": spark_partition_id(), "_place": row_offset})
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add column `name` with consecutive row numbers, sorted by `order` and starting at `after + 1`."""
    partitioned = _range_partition(rows, order)
    partition_start = _partition_offset(partitioned, count("*"), after + 1)
    return partitioned.withColumn(name, partition_start + F.col("_place")).drop(
        "_slice", "_place"
    )


def assign_ranges(
    rows: DataFrame, order: Sequence[str], size: Column, name: str, after: int = 0
) -> DataFrame:
    """Allocate `size` consecutive numbers per row by `order`, from `after + 1`. Column `name` holds the range start."""
    partitioned = _range_partition(rows, order)
    local_offset = (
        F.sum(size).over(Window.partitionBy("_slice").orderBy("_place")) - size
    )
    partition_start = _partition_offset(partitioned, F.sum(size), after + 1)
    return partitioned.withColumn(name, partition_start + local_offset).drop(
        "_slice", "_place"
    )


def _partition_offset(partitioned: DataFrame, total: Column, start: int) -> Column:
    totals = dict(partitioned.groupBy("_slice").agg(total).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=start
    )
    return get(lit(np.fromiter(offsets, np.int64)), F.col("_slice"))


@dataclass(frozen=True)
class PartitionedWindowFunction:
    """A window function that can be computed one range partition at a time.

    `over` is applied both to a partition's rows and to a key's partition summaries. `summary` aggregates a
    partition, given its values and their order. `finish` combines the local and cross-partition results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    finish: Callable[[Column, Column], Column]


def previous(value: Column) -> PartitionedWindowFunction:
    """Build a lag function: `value` from the key's previous row, or null for its first row."""
    return _offset_window_function(value, lag, max_by)


def following(value: Column) -> PartitionedWindowFunction:
    """Build a lead function: `value` from the key's next row, or null for its last row."""
    return _offset_window_function(value, lead, min_by)


def _offset_window_function(
    value: Column, step: Callable, boundary_agg: Callable
) -> PartitionedWindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    return PartitionedWindowFunction(
        struct(value.alias("value")),
        over=lambda wrapped, window: step(wrapped).over(window),
        summary=boundary_agg,
        finish=lambda local, cross_partition: coalesce(local, cross_partition)["value"],
    )


def sum_before(value: Column) -> PartitionedWindowFunction:
    """Build a running sum of an integer or boolean over the key's preceding rows; 0 for its first row."""
    return PartitionedWindowFunction(
        value.cast("bigint"),
        over=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda col, order: F.sum(col),
        finish=lambda local, cross_partition: zeroifnull(local)
        + zeroifnull(cross_partition),
    )


def sum_overall(value: Column) -> PartitionedWindowFunction:
    """Build a sum of an integer or boolean over all rows of the key."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return PartitionedWindowFunction(
        value.cast("bigint"),
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*frame)),
        summary=lambda col, order: F.sum(col),
        finish=lambda local, cross_partition: coalesce(cross_partition, local),
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: dict[str, PartitionedWindowFunction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column per window function, partitioned by `keys` and sorted by `order`, which must not tie within a key.

    Hot keys are split across range partitions. All other keys use a regular window.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {
        name: func.finish(func.over(func.value, window), lit(None))
        for name, func in window_funcs.items()
    }
    if not hot:
        return rows.withColumns(window_cols)
    non_skewed = rows.filter(~is_hot(keys, hot)).withColumns(window_cols)
    return non_skewed.unionByName(
        _apply_windows_by_partition(
            rows.filter(is_hot(keys, hot)), keys, order, window_funcs
        )
    )


def _apply_windows_by_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: dict[str, PartitionedWindowFunction],
) -> DataFrame:
    partitioned = _range_partition(rows, [*keys, *order]).withColumn(
        "_key", struct(*keys)
    )
    summaries = partitioned.groupBy("_key", "_slice").agg(
        *[
            func.summary(func.value, F.col("_place")).alias(name)
            for name, func in window_funcs.items()
        ]
    )
    summary_window = Window.partitionBy("_key").orderBy("_slice")
    cross_partition = struct(
        *[
            func.over(F.col(name), summary_window).alias(name)
            for name, func in window_funcs.items()
        ]
    )
    # Safe to broadcast: rows are sorted by key, so there are at most (shuffle partitions + hot keys) summary rows.
    summary_lookup = broadcast(
        summaries.select("_key", "_slice", cross_partition.alias("_outside"))
    )
    local_window = Window.partitionBy("_key", "_slice").orderBy("_place")
    result_cols = [
        func.finish(func.over(func.value, local_window), F.col("_outside")[name]).alias(
            name
        )
        for name, func in window_funcs.items()
    ]
    return partitioned.join(summary_lookup, ["_key", "_slice"]).select(
        *rows.columns, *result_cols
    )
