"""Deduplication by key, and batch lookups against much larger tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    max_by,
    min_by,
    octet_length,
    struct,
    zeroifnull,
)

BROADCAST_BYTES = 64 * 1024 * 1024
_CELL_BYTES = 16


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full last row per key by `order`, plus any `extra_aggs`. Null keys are grouped like any other.

    This uses an aggregate instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _pick_row_per_key(max_by, rows, keys, order, extra_aggs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full first row per key by `order`. See `last_per_key`."""
    return _pick_row_per_key(min_by, rows, keys, order, extra_aggs)


def _pick_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row"), *extra_aggs
    )
    return deduped.select(*keys, "_row.*", *deduped.columns[len(keys) + 1 :])


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` to check whether it is small enough to broadcast.

    Spark often greatly overestimates the size of a derived table, and adaptive query execution learns the
    actual size only after it has shuffled the other side of the join.
    """
    return rows.agg(estimate_total_bytes(rows.columns)).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if its measured size fits; otherwise leave it to a regular shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the keys in `batch` if they can be broadcast, otherwise only to the range of its bigint keys.

    An outer or anti join from a batch to a table shuffles the whole table, however small the batch. After
    pruning, it shuffles only the matching rows. `batch` is scanned twice, so it should be cheap to read.
    """
    batch_keys = batch.select(*keys)
    bigint_cols = [name for name, dtype in batch_keys.dtypes if dtype == "bigint"]
    size_bytes, *ranges = batch_keys.agg(
        estimate_total_bytes(keys),
        *[struct(F.min(name), F.max(name)) for name in bigint_cols],
    ).first()
    # IDs increase over time, so filtering on a recent batch's range lets the scan skip the table's older files.
    for name, (min_value, max_value) in zip(bigint_cols, ranges):
        table = table.filter(col(name).between(min_value, max_value))
    # Deduplicating the keys costs a shuffle, so only try it when they are too large to broadcast as is.
    if size_bytes > BROADCAST_BYTES and not fits_broadcast(
        batch_keys := batch_keys.distinct()
    ):
        return table
    return table.join(broadcast(batch_keys), list(keys), "left_semi")


def estimate_total_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the total broadcast size of `columns` in bytes."""
    text = concat_ws("", *[col(name).cast("string") for name in columns])
    return zeroifnull(F.sum(octet_length(text) + _CELL_BYTES * len(columns)))
