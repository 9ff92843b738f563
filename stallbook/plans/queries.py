"""Multi-stage jobs over a data directory. Output goes to the shared directory; the input is never modified."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans import backup, nightly
from stallbook.schemas import EXPORT_FILES, IMPORT_LEDGER, LISTINGS
from stallbook.session import new_scratch_path
from stallbook.sources.datasets import load, create_scratch_store


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new uploads, repair statuses, remove duplicates, and return metrics by status."""
    store = create_scratch_store(spark, data_dir, LISTINGS, IMPORT_LEDGER)
    return nightly.refresh(store, load(spark, data_dir, EXPORT_FILES))


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listings with their net profit to CSV, and read the export back."""
    export_dir = new_scratch_path(spark, "export")
    backup.export_listings(load(spark, data_dir, LISTINGS), export_dir)
    return backup.read_export(spark, export_dir)


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings, restore them into an empty table, and return the rows with their former ids."""
    export_dir = new_scratch_path(spark, "export")
    backup.export_listings(load(spark, data_dir, LISTINGS), export_dir)
    restored = backup.restore_listings(
        create_scratch_store(spark, data_dir), export_dir
    )
    return restored.inserted.rows.select("former_id", *LISTINGS.columns)
