"""Export listings to CSV and restore a table from an export.

Each export is written to a new subdirectory and becomes current when the next numbered pointer file is published
in `LATEST`. Pointers are written atomically and are immutable, so an interrupted export leaves the previous one
current. Previous exports are retained until their owner deletes them.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    desc,
    monotonically_increasing_id,
    regexp_extract,
    transform,
    when,
)

from stallbook.imports.job import ImportResult, commit_plan, plan_records
from stallbook.imports.layout import MISSING_TOKENS
from stallbook.imports.ledger import build_new_entries
from stallbook.imports.rows import map_template_records, cast_records
from stallbook.listings.search import with_net_profit
from stallbook.operators.keyed import broadcast_if_small
from stallbook.schemas import DOUBLE, LISTINGS, TEXT, record
from stallbook.sources.csv_files import read_csv, estimate_max_rows_per_file, write_csv
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.landing import to_export_files, read_visible_files
from stallbook.sources.store import Store

EXPORTED_LISTING = record(**LISTINGS.types(), net_profit=DOUBLE)

_POINTER_DIR = "LATEST"
# Spark part file names contain the task's partition number and a per-task file counter.
_PART_FILE_PATTERN = r"part-(\d+)-.*-c(\d+)\.csv\z"


def export_listings(listings: DataFrame, export_dir: str) -> str:
    """Write all listings with net profit, sorted by descending id across files, and return the export path."""
    name = f"listings-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    listings, fs = listings.select(LISTINGS.columns), HadoopFileSystem(
        listings.sparkSession
    )
    write_csv(
        with_net_profit(listings.orderBy(desc("id"))),
        f"{export_dir}/{name}",
        estimate_max_rows_per_file(listings),
    )
    fs.publish_text(
        _pointer_path(export_dir, _get_latest_pointer_number(fs, export_dir) + 1), name
    )
    return f"{export_dir}/{name}"


def get_latest_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the latest export's path. Raise FileNotFoundError if the pointer is missing, empty or dangling."""
    fs = HadoopFileSystem(spark)
    pointer_number = _get_latest_pointer_number(fs, export_dir)
    name = (
        fs.read_text(_pointer_path(export_dir, pointer_number))
        if pointer_number
        else ""
    )
    if not name or not fs.exists(f"{export_dir}/{name}"):
        raise FileNotFoundError(f"{export_dir}/{_POINTER_DIR} names no export")
    return f"{export_dir}/{name}"


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export. Empty strings are read as null; all other values round-trip unchanged."""
    return read_csv(spark, get_latest_export_path(spark, export_dir), EXPORTED_LISTING)


def restore_listings(store: Store, export_dir: str) -> ImportResult:
    """Import the latest export's files as templates, in the order they were written.

    The usual import rules apply: ids are reassigned, and listings are deduplicated by business key, keeping the highest
    original id. All files share one header, so Spark's CSV reader streams their records without shuffling whole files.
    """
    path = get_latest_export_path(store.spark, export_dir)
    part_numbers = [
        regexp_extract("path", _PART_FILE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    ]
    uploads = to_export_files(
        read_visible_files(store.spark, path), rank=array(*part_numbers)
    )
    with store.transaction() as transaction:
        entries = build_new_entries(transaction, uploads)
        new_files = entries.select(
            "file_name", "file_id", "file_no", "file_hash", "received_at"
        )
        records = _read_exported_records(store.spark, path).join(
            broadcast_if_small(new_files), "file_name"
        )
        return commit_plan(
            transaction, plan_records(transaction, entries, cast_records(records))
        )


def _read_exported_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported rows as template records. `row_no` increases within a file but may not start at 1."""
    headers = EXPORTED_LISTING.names
    records = read_csv(spark, path, record(**dict.fromkeys(headers, TEXT))).select(
        "_metadata.file_name",
        (monotonically_increasing_id() % 2**33 + 1).alias("row_no"),
        transform(
            array(*headers), lambda cell: when(~cell.isin(*MISSING_TOKENS), cell)
        ).alias("cells"),
    )
    return map_template_records(records, headers)


def _pointer_path(export_dir: str, pointer_number: int) -> str:
    return f"{export_dir}/{_POINTER_DIR}/{pointer_number:012d}"


def _get_latest_pointer_number(fs: HadoopFileSystem, export_dir: str) -> int:
    names = (
        path.rpartition("/")[2] for path in fs.children(f"{export_dir}/{_POINTER_DIR}")
    )
    return max((int(name) for name in names if name.isdigit()), default=0)
