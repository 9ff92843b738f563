"""Streaming monitors for marketplace call error rates and unfinished sync runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, window
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.times import seconds_between
from stallbook.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, Table, record
from stallbook.session import checkpointed
from stallbook.sources.store import Store
from stallbook.streaming.sink import start_upsert_stream, start_job

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

ERROR_RATES = Table(
    "push_error_rates",
    record(
        window_start=TIMESTAMP,
        call_kind=TEXT,
        calls=LONG,
        failures=LONG,
        failure_rate=DOUBLE,
    ),
    key=("window_start", "call_kind"),
)
COUNTED_RESULTS = Table("counted_results", record(result_id=LONG), key=("result_id",))
RUN_STATES = Table(
    "run_states",
    record(
        run_id=LONG,
        began_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        state=TEXT,
        duration_sec=LONG,
    ),
    key=("run_id",),
)


def watch_error_rates(
    store: Store, results: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the failure rate per call kind over sliding windows. Each result counts once, even if it arrives late.

    Processed IDs live in a table instead of streaming state, so each task can deduplicate before the shuffle.
    """

    def update_error_rates(batch: DataFrame) -> None:
        with store.transaction() as transaction:
            new_calls = transaction.append(
                COUNTED_RESULTS, transaction.unseen(COUNTED_RESULTS, batch)
            ).rows
            window_start = window("answered_at", WINDOW_LENGTH, WINDOW_SLIDE)[
                "start"
            ].alias("window_start")
            deltas = checkpointed(
                new_calls.groupBy(window_start, "call_kind").agg(
                    count("*"), count("error")
                )
            )
            key = list(ERROR_RATES.key)
            existing = (
                transaction.read(ERROR_RATES)
                .join(deltas, key, "left_semi")
                .drop("failure_rate")
            )
            totals = (
                existing.union(deltas)
                .groupBy(key)
                .agg(*[F.sum(name).alias(name) for name in ("calls", "failures")])
            )
            transaction.merge(
                ERROR_RATES,
                totals.withColumn("failure_rate", col("failures") / col("calls")),
            )

    calls = results.select("result_id", "answered_at", "call_kind", "error")
    return start_job(calls, store, COUNTED_RESULTS.name, update_error_rates, every)


def watch_runs(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each run's state from its earliest begin and latest end events, regardless of arrival order."""

    def get_event_time(kind: str) -> Column:
        return when(col("kind") == kind, col("happened_at"))

    state = (
        when(isnull("ended_at"), "open")
        .when(isnull("began_at"), "end_only")
        .otherwise("finished")
    )
    runs = (
        events.filter(col("kind").isin("begin", "end"))
        .groupBy("run_id")
        .agg(
            F.min(get_event_time("begin")).alias("began_at"),
            F.max(get_event_time("end")).alias("ended_at"),
        )
        .withColumns(
            {
                "state": state,
                "duration_sec": seconds_between("began_at", "ended_at").cast("bigint"),
            }
        )
    )
    return start_upsert_stream(runs, store, RUN_STATES, every)
