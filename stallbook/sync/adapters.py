"""Adapters for user-supplied loaders and marketplace calls."""

import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stallbook.schemas import TEXT, record
from stallbook.session import register_pickle_by_value
from stallbook.sync.outcomes import (
    PLAIN_SUCCESS,
    SUCCESS_ACTIONS,
    action_columns,
    reply_outcome,
)

register_pickle_by_value(__name__)

Loader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Adapters:
    """The loaders and callbacks used by a sync. Without `upsert`, the sync is a dry run.

    load_local, load_remote: return a DataFrame of items. Without `load_remote`, the marketplace is treated as empty.
    upsert: called with each local item and, if it accepts a second argument, the matching remote item or None.
    delete: called with each remote-only item. Without it, a sync that calls `upsert` deletes nothing.

    Items are passed as dicts. A callback returns True or an action name, and raises on failure. Callbacks run on
    the executors and are repeated when Spark retries a task; use `push_changes` for non-idempotent calls.
    """

    load_local: Loader
    load_remote: Loader | None = None
    upsert: Callable[..., object] | None = None
    delete: Callable[[dict], object] | None = None

    def __post_init__(self):
        if self.delete and not self.upsert:
            raise ValueError("A delete adapter needs an upsert adapter")

    def names(self) -> dict[str, str | None]:
        """Return the name of the function configured for each adapter."""
        return {
            field.name: _get_callable_name(getattr(self, field.name))
            for field in fields(self)
        }


def _get_callable_name(func: Callable | None) -> str | None:
    func = getattr(func, "func", func)
    return None if func is None else getattr(func, "__name__", type(func).__name__)


def call_per_row(
    df: DataFrame, func: Callable[[dict], object], passthrough_columns: list[str]
) -> DataFrame:
    """Call `func` with each row as a dict, and return `passthrough_columns` plus `reply` and `error`.

    Exceptions are captured in the row's `error` column and do not affect other rows.
    """
    passthrough_types = {name: df.schema[name].dataType for name in passthrough_columns}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (call_for_batch(batch, func, passthrough_columns) for batch in batches)

    return df.mapInArrow(
        process_batches, record(**passthrough_types, reply=TEXT, error=TEXT)
    )


def call_for_batch(
    batch: pa.RecordBatch,
    func: Callable[[dict], object],
    passthrough_columns: list[str],
) -> pa.RecordBatch:
    """Call `func` on each row of a single Arrow batch within a task. See `call_per_row`."""

    def process_row(row: dict) -> tuple[str | None, str | None]:
        try:
            result = func(row)
        except Exception as error:
            return None, str(error)
        if result is True:
            return PLAIN_SUCCESS, None
        return (
            result if isinstance(result, str) and result in SUCCESS_ACTIONS else None
        ), None

    results = [process_row(row) for row in _to_pylist(batch.to_struct_array())]
    replies = pa.array([reply for reply, _ in results], pa.string())
    errors = pa.array([error for _, error in results], pa.string())
    return (
        batch.select(passthrough_columns)
        .append_column("reply", replies)
        .append_column("error", errors)
    )


def _to_pylist(column: pa.Array) -> list:
    """Equivalent to `column.to_pylist()`, but with vectorized string conversion, which is several times faster."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_struct(column.type) or not column.type.num_fields:
        return column.to_pylist()
    field_names = [field.name for field in column.type]
    rows = zip(*map(_to_pylist, column.flatten()))
    validity_mask = column.is_valid().to_numpy(zero_copy_only=False)
    return [
        dict(zip(field_names, row)) if is_valid else None
        for row, is_valid in zip(rows, validity_mask)
    ]


def execute_actions(pairs: DataFrame, adapters: Adapters) -> DataFrame:
    """Call the upsert or delete adapter for each local/remote pair, and return the results as action rows."""
    upsert, delete = adapters.upsert, adapters.delete
    accepts_remote = _accepts_two_args(upsert)

    def call_adapter(pair: dict) -> object:
        if pair["local"] is None:
            return delete(pair["remote"])
        return (
            upsert(pair["local"], pair["remote"])
            if accepts_remote
            else upsert(pair["local"])
        )

    calls = pairs.withColumns(
        {
            "call_kind": when(col("local").isNull(), "delete").otherwise("upsert"),
            "had_remote": col("remote").isNotNull(),
        }
    )
    results = call_per_row(calls, call_adapter, ["item_key", "call_kind", "had_remote"])
    names = adapters.names()
    return results.select(
        action_columns(
            col("item_key"), **reply_outcome(names["upsert"], names["delete"])
        )
    )


def _accepts_two_args(func: Callable) -> bool:
    try:
        inspect.signature(func).bind(None, None)
    except TypeError:
        return False
    return True
