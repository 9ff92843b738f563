"""`foreachBatch` sinks that write micro-batches to a store.

Spark may replay the last batch after a restart. Every job here writes idempotently (using the ledger,
processed IDs, or totals that overwrite earlier ones), so each row takes effect exactly once.

No stream sets a watermark, because late data must never be dropped. State therefore grows with
the number of keys and should use the RocksDB state store, which `build_session` configures.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallbook.schemas import Table
from stallbook.session import cached
from stallbook.sources.frames import create_empty_df
from stallbook.sources.store import Store


def start_job(
    stream: DataFrame,
    store: Store,
    job_name: str,
    batch_handler: Callable[[DataFrame], object],
    every: str | None = None,
    even_if_empty: bool = False,
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch of new or updated rows, resuming from the `job_name` checkpoint.

    `every` is the trigger interval, such as "1 minute". If omitted, the job processes all available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count() or even_if_empty:
                # The union rebinds the batch to the store's session, because the streaming session has AQE disabled.
                batch_handler(create_empty_df(store.spark, batch.schema).union(batch))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{job_name}")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregates: DataFrame, store: Store, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a table after each micro-batch."""

    def upsert_batch(batch: DataFrame) -> None:
        with store.transaction() as transaction:
            transaction.merge(table, batch)

    return start_job(
        aggregates.select(table.columns), store, table.name, upsert_batch, every
    )
