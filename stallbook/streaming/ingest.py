"""Streaming imports and offer upserts. Each micro-batch runs the batch job, so the two modes can be mixed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallbook.imports.job import DEFAULT_IMPORT, ImportOptions, import_uploads
from stallbook.offers.job import upsert_responses
from stallbook.sources.landing import (
    to_export_files,
    watch_visible_files,
    with_unlisted_files,
)
from stallbook.sources.overlooked import read_unlisted_files
from stallbook.sources.store import Store
from stallbook.streaming.sink import start_job


def watch_uploads(
    store: Store,
    file_stream: DataFrame,
    every: str | None = None,
    options: ImportOptions = DEFAULT_IMPORT,
) -> StreamingQuery:
    """Import export files as they arrive. `file_stream` comes from `watch_files` or `to_export_files`.

    Spark skips already processed paths; the ledger also skips renamed duplicates and replayed batches.
    """

    def import_batch(batch: DataFrame) -> None:
        import_uploads(
            store,
            batch if "file_id" in batch.columns else to_export_files(batch),
            options,
        )

    return start_job(file_stream, store, _job_name(options), import_batch, every)


def watch_folder(
    store: Store,
    input_dir: str,
    every: str | None = None,
    options: ImportOptions = DEFAULT_IMPORT,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Import files as they arrive under a directory. Empty and hidden files are read at startup and on each batch."""
    job_name = _job_name(options)
    file_stream = watch_visible_files(store.spark, input_dir, files_per_batch)
    if (unlisted_files := read_unlisted_files(store.spark, input_dir)) is not None:
        import_uploads(store, to_export_files(unlisted_files), options)

    def import_batch(batch: DataFrame) -> None:
        import_uploads(
            store, to_export_files(with_unlisted_files(batch, input_dir)), options
        )

    return start_job(
        file_stream, store, job_name, import_batch, every, even_if_empty=True
    )


def _job_name(options: ImportOptions) -> str:
    if options.force:
        raise ValueError(
            "A stream cannot force: a replayed batch would be imported twice"
        )
    return f"import_{options.table.name}"


def watch_offers(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of responses into the offers table, tolerating duplicates and out-of-order arrival."""
    return start_job(
        responses, store, "offers", lambda batch: upsert_responses(store, batch), every
    )
