"""Import job: insert records from new files into the listings table unless their business key already exists.

1. Hash the files and skip those already in the ledger before parsing anything.
2. Parse and cast the remaining files once, assigning each record a `position` in import order.
3. Select the records to insert using only keys and positions. ID ranges are allocated per bucket of consecutive
   records in a file, so the records are never sorted.
4. Join the full records to their buckets and commit them atomically with the quarantine and the ledger.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from stallbook.functions.conditions import not_null
from stallbook.imports.ledger import build_new_entries, with_file_hash
from stallbook.imports.rows import (
    BY_ROUTE,
    FILE_ORDER,
    ReadOptions,
    parse_listing_rows,
    fill_missing_sku,
)
from stallbook.operators.keyed import broadcast_if_small, prune_to_batch_keys
from stallbook.operators.ordering import assign_ranges, number_rows
from stallbook.schemas import (
    BOOLEAN,
    BUSINESS_KEY,
    IMPORT_LEDGER,
    LISTING_VALUES,
    LISTINGS,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    record,
)
from stallbook.session import checkpointed
from stallbook.sources.staging import staged
from stallbook.sources.store import (
    Snapshot,
    Store,
    Transaction,
    WriteResult,
    rebalance_partitions,
)

REJECTED_RECORDS = Table(
    "rejected_records",
    record(
        file_id=LONG, row_no=LONG, file_name=TEXT, file_hash=TEXT, cells=ArrayType(TEXT)
    ),
)
# The same table, with the metadata needed to reprocess a record: arrival time, file layout and import options.
QUARANTINE = Table(
    REJECTED_RECORDS.name,
    record(
        **REJECTED_RECORDS.types(),
        received_at=TIMESTAMP,
        headers=ArrayType(TEXT),
        route=TEXT,
        status_rule=TEXT,
        lenient_money=BOOLEAN,
        target=TEXT,
    ),
)

# Each file is held in a single column value under 2 GB, so its record count stays below this limit.
_POSITIONS_PER_FILE = 2**30
_POSITIONS_PER_BUCKET = 2**10


@dataclass(frozen=True)
class ImportOptions:
    """Import settings: target table, read options, whether to reprocess known files, and the ledger timestamp."""

    table: Table = LISTINGS
    reading: ReadOptions = BY_ROUTE
    force: bool = False
    run_time: datetime | None = None


DEFAULT_IMPORT = ImportOptions()


@dataclass(frozen=True)
class ImportPlan:
    """The changes an import would make. Files are parsed once, and everything else derives from `records`.

    ledger_entries: one entry per new file hash, with the `file_id` of its first upload.
    records: typed records from the files being imported, including rejected records.
    claims: insert candidates, holding the key and `position` of the first valid record per key and of every valid
        record without an item number. Those that could conflict with an existing listing are flagged `contested`.
    stored: existing listings whose keys may conflict with the candidates.
    """

    ledger_entries: DataFrame
    records: DataFrame
    claims: DataFrame
    stored: DataFrame

    def rejected(self) -> DataFrame:
        """Return the records to quarantine, with their file metadata and raw cells."""
        return self.records.filter("rejected").select("file_id", "row_no", "evidence.*")

    def keyed(self) -> DataFrame:
        """Return the valid records that have an item number and can therefore cause key conflicts."""
        return self.records.filter(~col("rejected") & not_null("market_item_id"))

    def stored_keys(self) -> DataFrame:
        """Return the business keys in `stored`, deduplicated to avoid hot keys on this side of a join."""
        return self.stored.select(*BUSINESS_KEY).distinct()

    def insertions(self) -> DataFrame:
        """Return the `position` and `file_id` of each candidate that does not conflict with an existing listing."""
        return _drop_conflicting_candidates(self.claims, self.stored)


@dataclass(frozen=True)
class ImportResult:
    """Result of a committed import. `inserted` holds the new listings with `file_id`, `row_no` and `former_id`."""

    plan: ImportPlan
    inserted: WriteResult
    rejected: WriteResult
    new_files: WriteResult


def plan_import(
    snapshot: Snapshot, uploads: DataFrame, options: ImportOptions = DEFAULT_IMPORT
) -> ImportPlan:
    """Plan an import by parsing only new files, or all files if `force` is set. No table is modified."""
    ledger_entries = build_new_entries(snapshot, uploads, options.run_time)
    # Landed files were already joined on path, so reusing that key avoids another shuffle.
    join_key = "path" if "path" in uploads.columns else "file_id"
    files = (
        number_rows(uploads.drop("content", "file_hash"), FILE_ORDER, "file_no")
        if options.force
        else ledger_entries
    )
    uploads_to_parse = with_file_hash(
        uploads.join(
            broadcast_if_small(files.select(join_key, "file_no")), join_key
        ).drop("path")
    )
    return plan_records(
        snapshot,
        ledger_entries,
        parse_listing_rows(uploads_to_parse, options.reading),
        options,
    )


def plan_records(
    snapshot: Snapshot,
    ledger_entries: DataFrame,
    typed_rows: DataFrame,
    options: ImportOptions = DEFAULT_IMPORT,
) -> ImportPlan:
    """Build an import plan from `ledger_entries` and `typed_rows`. Rows must include file metadata and `file_no`."""
    option_cols = lit(options.reading.lenient_money).alias("lenient_money"), lit(
        options.table.name
    ).alias("target")
    quarantine_payload = struct(
        "file_name",
        "file_hash",
        "cells",
        "received_at",
        "headers",
        "route",
        "status_rule",
        *option_cols,
    )
    records = staged(
        fill_missing_sku(typed_rows).select(
            (col("file_no") * _POSITIONS_PER_FILE + col("row_no")).alias("position"),
            "file_id",
            "row_no",
            col("id").alias("former_id"),
            *LISTING_VALUES,
            "rejected",
            when(col("rejected"), quarantine_payload).alias("evidence"),
        )
    )
    existing = snapshot.read(options.table)
    is_new_table = not snapshot.has(options.table)
    return ImportPlan(
        ledger_entries,
        records,
        *_get_candidates_and_existing(records, existing, is_new_table),
    )


def find_insertable_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `position` and `file_id` of valid, deduplicated records that have no key conflict in `existing`."""
    return _drop_conflicting_candidates(
        *_get_candidates_and_existing(records, existing)
    )


def _get_candidates_and_existing(
    records: DataFrame, existing: DataFrame, is_new_table: bool = False
) -> tuple[DataFrame, DataFrame]:
    candidates = _get_first_record_per_key(records)
    has_key = not_null(*BUSINESS_KEY)
    if is_new_table:
        # A new table needs no key lookup, so the candidates are read only once and need no checkpoint.
        candidates = candidates.withColumn("contested", lit(False))
    else:
        candidates = checkpointed(candidates).withColumn("contested", has_key)
    return candidates, prune_to_batch_keys(
        existing.filter(has_key), candidates.filter("contested"), BUSINESS_KEY
    )


def _drop_conflicting_candidates(
    candidates: DataFrame, existing: DataFrame
) -> DataFrame:
    may_conflict = col("contested")
    unmatched = candidates.filter(may_conflict).join(
        existing.select(*BUSINESS_KEY).distinct(), list(BUSINESS_KEY), "left_anti"
    )
    return unmatched.unionByName(candidates.filter(~may_conflict)).select(
        "position", "file_id"
    )


def _get_first_record_per_key(records: DataFrame) -> DataFrame:
    # Records with a null item number are never duplicates, so give each one its own group.
    null_key_discriminator = when(isnull("market_item_id"), col("position")).alias(
        "alone"
    )
    return (
        records.filter(~col("rejected"))
        .groupBy(*BUSINESS_KEY, null_key_discriminator)
        .agg(
            F.min("position").alias("position"),
            min_by("file_id", "position").alias("file_id"),
        )
        .drop("alone")
    )


def import_uploads(
    store: Store, uploads: DataFrame, options: ImportOptions = DEFAULT_IMPORT
) -> ImportResult:
    """Import uploads, creating the tables on first use. Existing listings are never modified.

    The listings, quarantine and ledger are committed atomically: a file is either fully imported and
    recorded in the ledger, or neither. Reruns and restarts therefore cannot create duplicates, even for
    records without a business key.
    """
    with store.transaction() as transaction:
        return commit_plan(
            transaction, plan_import(transaction, uploads, options), options.table
        )


def commit_plan(
    transaction: Transaction, plan: ImportPlan, table: Table = LISTINGS
) -> ImportResult:
    """Write a plan's new listings, quarantined records and ledger entries."""
    bucket = expr(f"position DIV {_POSITIONS_PER_BUCKET}").alias("stretch")
    bucket_offset = (col("position") % _POSITIONS_PER_BUCKET).cast("smallint")
    buckets = (
        plan.insertions()
        .groupBy(bucket)
        .agg(sort_array(collect_list(bucket_offset)).alias("places"))
    )
    buckets = assign_ranges(
        buckets,
        ["stretch"],
        size("places"),
        "first_id",
        after=transaction.highest_id(table),
    )
    bucketed_records = plan.records.select("*", bucket).join(
        broadcast_if_small(buckets), "stretch"
    )
    rank = array_position("places", bucket_offset)
    new_listings = bucketed_records.filter(rank > 0).withColumn(
        "id", col("first_id") + rank - 1
    )
    return ImportResult(
        plan,
        inserted=transaction.append(
            table,
            new_listings.select("file_id", "row_no", "former_id", *LISTINGS.columns),
        ),
        rejected=transaction.append(QUARANTINE, rebalance_partitions(plan.rejected())),
        new_files=transaction.append(
            IMPORT_LEDGER, plan.ledger_entries.select(IMPORT_LEDGER.columns)
        ),
    )
