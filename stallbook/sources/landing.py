"""Read landing directories for uploads and downloads as one row per file.

Whole-file reads are limited to 2 GB per file. These readers never skip a file silently (see `overlooked`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    struct,
    substring_index,
    timestamp_seconds,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType

from stallbook.operators.keyed import broadcast_if_small
from stallbook.operators.ordering import number_rows
from stallbook.schemas import LONG, TEXT, TIMESTAMP, Table, record
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.overlooked import read_unlisted_files, require_no_hidden_files

_BINARY_FILE_SCHEMA = record(
    path=TEXT, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under `path`, including empty and hidden ones. A missing path raises FileNotFoundError."""
    return with_unlisted_files(read_visible_files(spark, path), path)


def with_unlisted_files(files_df: DataFrame, path: str) -> DataFrame:
    """Append the files at or under `path` that Spark's file listing omits."""
    unlisted_df = read_unlisted_files(files_df.sparkSession, path)
    return files_df if unlisted_df is None else files_df.union(unlisted_df)


def read_visible_files(spark: SparkSession, path: str) -> DataFrame:
    """Read only the files that Spark lists. Use for Spark-written directories, which have no hidden data files."""
    HadoopFileSystem(spark).require(path)
    return spark.read.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream non-empty files arriving under `folder`. Raises ValueError if it already contains hidden files."""
    stream_df = watch_visible_files(spark, folder, files_per_batch)
    require_no_hidden_files(spark, folder)
    return stream_df


def watch_visible_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files without the hidden-file check, for jobs that apply `with_unlisted_files` to their micro-batches."""
    return _build_stream_reader(spark, folder, files_per_batch).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )


def read_rows(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files under `path` with the table's schema. Hidden files raise ValueError."""
    HadoopFileSystem(spark).require(path)
    require_no_hidden_files(spark, path)
    return spark.read.load(
        path, file_format, table.schema, recursiveFileLookup=True, mode="FAILFAST"
    )


def watch_rows(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from files arriving under `folder`. This is the streaming equivalent of `read_rows`."""
    stream_df = _build_stream_reader(spark, folder, files_per_batch).load(
        folder, file_format, table.schema, mode="FAILFAST"
    )
    require_no_hidden_files(spark, folder)
    return stream_df


def _build_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    HadoopFileSystem(spark).require(folder)
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_export_files(files_df: DataFrame, rank: Column | None = None) -> DataFrame:
    """Convert landing files to `export_files` rows, numbered by modification time (or `rank`, if given), then path.

    Assigning IDs reads only the directory listing, not file content. The hash is computed before the join, so
    queries that need only hashes do not shuffle content. `path` is retained so a later join can reuse this shuffle.
    """
    metadata_df = files_df.select(
        "path", (col("modificationTime") if rank is None else rank).alias("rank")
    )
    file_ids_df = number_rows(metadata_df, ["rank", "path"], "file_id").select(
        "path", "file_id"
    )
    received_at = col("modificationTime") if rank is None else timestamp_seconds(lit(0))
    return (
        files_df.withColumn("file_hash", md5("content"))
        .join(broadcast_if_small(file_ids_df), "path")
        .select(
            "path",
            "file_hash",
            "file_id",
            substring_index("path", "/", -1).alias("file_name"),
            received_at.alias("received_at"),
            col("content").cast("string").alias("content"),
        )
    )


def to_inventory_reports(files_df: DataFrame) -> DataFrame:
    """Convert report files (batch or streaming) to `inventory_reports` rows, each marked as a completed task.

    An empty file represents a failed download and gets null content.
    """
    task = struct(lit("COMPLETED").alias("status"), col("path").alias("resultFileUrl"))
    return files_df.select(
        xxhash64("path").alias("report_id"),
        col("modificationTime").alias("fetched_at"),
        to_json(task).alias("task"),
        when(col("length") > 0, col("content").cast("string")).alias("content"),
    )
