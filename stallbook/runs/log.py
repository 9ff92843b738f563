"""The run log: a row is inserted when a run begins and updated when it ends."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stallbook.functions.times import format_utc_iso
from stallbook.schemas import RUN_EVENTS, SYNC_RUNS
from stallbook.sources.frames import create_single_row_df
from stallbook.sources.store import Store, Transaction, WriteResult


def _with_events(runs: DataFrame, events: DataFrame, how: str) -> DataFrame:
    """Apply events to runs, returning structs `stored` (the existing row, or null) and `run` (the updated row)."""

    def sort_key_for(kind: str) -> Column:
        return when(col("kind") == kind, struct("happened_at", "event_id"))

    events_by_run = events.groupBy(col("run_id").alias("id")).agg(
        min_by(struct("happened_at", "source"), sort_key_for("begin")).alias("begin"),
        max_by(
            struct("happened_at", "items_seen", "offers_seen", "notes"),
            sort_key_for("end"),
        ).alias("end"),
    )
    stored = col("stored")
    begin = col("begin")
    end = col("end")
    initial_values = {
        "id": col("id"),
        "started_at": format_utc_iso(begin["happened_at"]),
        "source": begin["source"],
    }
    initial_values |= {"items_seen": 0, "offers_seen": 0}
    new_run = struct(
        *[
            lit(initial_values.get(name)).cast(data_type).alias(name)
            for name, data_type in SYNC_RUNS.types().items()
        ]
    )
    started_run = coalesce(stored, new_run)
    ended_run = started_run.withField("ended_at", format_utc_iso(end["happened_at"]))
    for name in ("items_seen", "offers_seen", "notes"):
        ended_run = ended_run.withField(name, end[name])
    joined = runs.select("id", struct(*SYNC_RUNS.columns).alias("stored")).join(
        events_by_run, "id", how
    )
    known_runs = joined.filter(stored.isNotNull() | begin.isNotNull())
    return known_runs.select(
        stored, when(end.isNull(), started_run).otherwise(ended_run).alias("run")
    )


def get_current_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the run log with the events applied, without writing it.

    A new run is created from its earliest begin event, and a run's latest end event completes it. Duplicate
    events and end events for unknown runs are ignored.
    """
    return _with_events(runs, events, "full").select("run.*")


def record_events(store: Store, events: DataFrame) -> WriteResult:
    """Upsert the runs that the events start or change, creating the run log if it does not exist."""
    with store.transaction() as transaction:
        return _merge_events(transaction, events)


def begin_run(store: Store, source: str) -> int:
    """Record the start of a new run at the current time, and return its id."""
    with store.transaction() as transaction:
        run_id = transaction.highest_id(SYNC_RUNS) + 1
        _merge_events(transaction, _build_event(store, run_id, "begin", source=source))
    return run_id


def end_run(
    store: Store,
    run_id: int,
    items_seen: int = 0,
    offers_seen: int = 0,
    notes: str | None = None,
) -> None:
    """Record the end of a run at the current time."""
    record_events(
        store,
        _build_event(
            store,
            run_id,
            "end",
            items_seen=items_seen,
            offers_seen=offers_seen,
            notes=notes,
        ),
    )


def _build_event(store: Store, run_id: int, kind: str, **fields) -> DataFrame:
    now = datetime.now(UTC)
    return create_single_row_df(
        store.spark,
        RUN_EVENTS.schema,
        event_id=0,
        run_id=run_id,
        kind=kind,
        happened_at=now,
        **fields
    )


def _merge_events(transaction: Transaction, events: DataFrame) -> WriteResult:
    affected_runs = _with_events(transaction.read(SYNC_RUNS), events, "right")
    return transaction.merge(
        SYNC_RUNS, affected_runs.filter(~equal_null("run", "stored")).select("run.*")
    )
