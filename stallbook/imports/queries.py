"""Import jobs and reports over a data directory. Jobs write to a scratch store, never to the directory itself."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.imports import audits, layout
from stallbook.imports.job import (
    REJECTED_RECORDS,
    ImportOptions,
    import_uploads,
    plan_import,
)
from stallbook.imports.ledger import record_uploads
from stallbook.imports.orders import merge_orders
from stallbook.imports.quarantine import Repair, release_records, round_counts_down
from stallbook.imports.rows import AS_MARKETPLACE, parse_listing_rows
from stallbook.schemas import (
    EXPORT_FILES,
    IMPORT_LEDGER,
    LISTING_VALUES,
    LISTINGS,
    SALE_FIELDS,
)
from stallbook.sources.datasets import load, create_scratch_store

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

_ROW_COLUMNS = ("file_id", "row_no", *LISTING_VALUES, "rejected")


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploaded records as string cells."""
    return layout.parse_text_records(load(spark, data_dir, EXPORT_FILES))


def export_file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload by route and status rule."""
    return layout.classify_uploads(load(spark, data_dir, EXPORT_FILES))


def export_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from headers to listing fields for each upload."""
    return layout.build_header_mapping(load(spark, data_dir, EXPORT_FILES))


def unknown_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrecognized headers whose columns an import drops, with an upload count for each."""
    return layout.find_unknown_headers(load(spark, data_dir, EXPORT_FILES))


def marketplace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads as marketplace exports into typed, cleaned listing rows."""
    return parse_listing_rows(
        load(spark, data_dir, EXPORT_FILES), AS_MARKETPLACE
    ).select(*_ROW_COLUMNS)


def template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from uploads that use the listings table schema."""
    listing_rows = parse_listing_rows(load(spark, data_dir, EXPORT_FILES))
    return listing_rows.filter(col("route") == "template").select(*_ROW_COLUMNS)


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new uploads and return the inserted listings with their source file ID and row number."""
    store = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER)
    return import_uploads(
        store, load(spark, data_dir, EXPORT_FILES)
    ).inserted.rows.drop("former_id")


def seed_exports_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every upload as a marketplace export, even if already processed, and return outcome counts per file."""
    store = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER)
    uploads = load(spark, data_dir, EXPORT_FILES)
    result = import_uploads(
        store, uploads, ImportOptions(reading=AS_MARKETPLACE, force=True)
    )
    return audits.count_import_outcomes(uploads, result)


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each upload that an import would attempt to insert or reject."""
    return audits.dry_run(load(spark, data_dir, EXPORT_FILES))


def import_ledger_update(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Record new uploads in the ledger and return the updated ledger."""
    store = create_scratch_store(spark, data_dir, IMPORT_LEDGER)
    return record_uploads(store, load(spark, data_dir, EXPORT_FILES), run_time)


def import_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned import outcome and record counts for each upload."""
    snapshot = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER).snapshot()
    return audits.build_file_report(snapshot, load(spark, data_dir, EXPORT_FILES))


def import_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded records that an import ignores even though they differ from the existing listing."""
    snapshot = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER).snapshot()
    return audits.find_conflicts(
        plan_import(snapshot, load(spark, data_dir, EXPORT_FILES))
    )


def import_value_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where an import would silently coerce amounts to 0 or dates to null."""
    return audits.find_value_loss(load(spark, data_dir, EXPORT_FILES))


def import_recoverable_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts that require lenient parsing, per upload and field."""
    return audits.find_recoverable_amounts(load(spark, data_dir, EXPORT_FILES))


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new uploads and return the quarantined records with their raw cells."""
    store = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER)
    import_uploads(store, load(spark, data_dir, EXPORT_FILES))
    return store.read(REJECTED_RECORDS)


def release_quarantine(
    spark: SparkSession, data_dir: str, repair: Repair = round_counts_down
) -> DataFrame:
    """Import new uploads, repair invalid counts in quarantined records, and return each reprocessing outcome."""
    store = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER)
    import_uploads(store, load(spark, data_dir, EXPORT_FILES))
    return release_records(store, repair)


def merge_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark active listings as sold based on uploaded order reports, and return the recorded sales."""
    merge_result = merge_orders(
        create_scratch_store(spark, data_dir, LISTINGS),
        load(spark, data_dir, EXPORT_FILES),
    )
    return merge_result.rows.select("id", "file_id", "row_no", *SALE_FIELDS)
