"""Import ledger that tracks processed files by content hash rather than file name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5

from stallbook.functions.times import format_run_time
from stallbook.imports.rows import FILE_ORDER
from stallbook.operators.keyed import first_per_key
from stallbook.operators.ordering import number_rows
from stallbook.schemas import IMPORT_LEDGER
from stallbook.sources.store import Snapshot, Store


def with_file_hash(uploads: DataFrame) -> DataFrame:
    """Add `file_hash`, the MD5 of the file's bytes, unless the column already exists."""
    return (
        uploads
        if "file_hash" in uploads.columns
        else uploads.withColumn("file_hash", md5("content"))
    )


def build_new_entries(
    snapshot: Snapshot, uploads: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build one entry for each file hash not yet in the ledger.

    File metadata comes from the first upload with that hash, and `file_no` numbers the entries in upload order.
    """
    deduplicated_uploads = first_per_key(
        with_file_hash(uploads).drop("content"), ["file_hash"], FILE_ORDER
    )
    new_uploads = deduplicated_uploads.join(
        snapshot.read(IMPORT_LEDGER).select("file_hash"), "file_hash", "left_anti"
    )
    return (
        number_rows(new_uploads, FILE_ORDER, "file_no")
        .withColumn("id", col("file_no") + snapshot.highest_id(IMPORT_LEDGER))
        .withColumn("imported_at", lit(format_run_time(run_time)))
    )


def record_uploads(
    store: Store, uploads: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Record new uploads in the ledger without importing them. Return the full ledger with an `is_new` flag."""
    with store.transaction() as transaction:
        existing_entries = transaction.read(IMPORT_LEDGER)
        new_entries = build_new_entries(transaction, uploads, run_time)
        write_result = transaction.append(
            IMPORT_LEDGER, new_entries.select(IMPORT_LEDGER.columns)
        )
    return existing_entries.withColumn("is_new", lit(False)).unionByName(
        write_result.rows.withColumn("is_new", lit(True))
    )
