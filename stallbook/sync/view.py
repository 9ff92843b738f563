"""Listings view with a single `updated_at` column for incremental syncs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from stallbook.functions.text import first_non_empty, is_blank
from stallbook.schemas import LISTINGS
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.frames import create_empty_df
from stallbook.sources.store import Store

SYNC_VIEW = "listings_for_sync"
SAMPLE_SIZE = 5

_SYNCED_COLUMNS = (
    "id",
    "sku",
    "title",
    "status",
    "list_price",
    "sold_price",
    "market_item_id",
)


def select_sync_columns(listings: DataFrame) -> DataFrame:
    """Select the sync columns plus `updated_at`, the listing's first non-empty timestamp field, left unparsed."""
    updated_at = first_non_empty("last_updated", "sold_date", "list_date")
    return listings.select(*_SYNCED_COLUMNS, updated_at.alias("updated_at"))


def publish_view(listings: DataFrame, name: str = SYNC_VIEW) -> DataFrame:
    """Create or replace the temporary view and return it as a DataFrame."""
    select_sync_columns(listings).createOrReplaceTempView(name)
    return listings.sparkSession.table(name)


def create_view(store: Store) -> None:
    """Publish the view and write a marker file to the store so `restore_view` can recreate it in later sessions."""
    publish_view(store.snapshot().require(LISTINGS))
    HadoopFileSystem(store.spark).write_text(_view_marker_path(store), SYNC_VIEW)


def restore_view(store: Store) -> None:
    """Publish the view over the store's current listings if its marker file exists; otherwise drop the view."""
    if HadoopFileSystem(store.spark).exists(_view_marker_path(store)):
        publish_view(store.read(LISTINGS))
    else:
        store.spark.catalog.dropTempView(SYNC_VIEW)


def _view_marker_path(store: Store) -> str:
    return f"{store.root}/_views/{SYNC_VIEW}"


def profile_view(
    spark: SparkSession, recent_from: date, name: str = SYNC_VIEW
) -> DataFrame:
    """Return a one-row profile of a table or view: whether it exists, `updated_at` coverage and sample rows.

    `recent` is only a quick check: it compares `updated_at` as a string without parsing it. Missing
    columns are treated as all null.
    """
    exists = spark.catalog.tableExists(name)
    empty_df = select_sync_columns(create_empty_df(spark, LISTINGS.schema))
    df = spark.table(name) if exists else empty_df
    missing_columns = [
        (column, dtype)
        for column, dtype in empty_df.dtypes
        if column not in map(str.lower, df.columns)
    ]
    df = df.select(
        "*", *[lit(None).cast(dtype).alias(column) for column, dtype in missing_columns]
    )
    has_updated_at = ~is_blank("updated_at")
    first_rows = (
        df.filter(has_updated_at)
        .select("id", "sku", "updated_at")
        .orderBy("id")
        .limit(SAMPLE_SIZE)
    )
    samples = first_rows.agg(sort_array(collect_list(struct("*"))))
    counts = df.agg(
        count("*").alias("total_rows"),
        count_if(has_updated_at).alias("with_updated_at"),
        count_if(col("updated_at") >= recent_from.isoformat()).alias("recent"),
    )
    return counts.select(
        lit(exists).alias("view_exists"), "*", samples.scalar().alias("samples")
    )
