"""Find files that Spark's readers silently skip: empty files and those with a path component starting with `_` or `.`.

Directories are listed breadth-first on the executors using PyArrow file systems.
"""

import logging
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_millis

from stallbook.session import checkpointed, register_pickle_by_value
from stallbook.sources.files import HadoopFileSystem

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

# Non-data entries: job markers, checksums, and files or directories that are still being written.
MARKER_FILE_PATTERN = r"_SUCCESS|_temporary|_spark_metadata|_draft-\w+|(_common)?_metadata|\.DS_Store|\..*\.crc|.*\._COPYING_"

_ENTRY_SCHEMA = (
    "path string, modified bigint, length bigint, is_folder boolean, is_hidden boolean"
)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it. Unlike `HadoopFileSystem`, this works on executors."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


def read_unlisted_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the empty and hidden files at or under `path`, or return None if none are found.

    The result has `path`, `modificationTime`, `length` and `content` columns. Files and directories
    matching `MARKER_FILE_PATTERN` are excluded.
    """
    root = HadoopFileSystem(spark).absolute(path)
    try:
        resolve_arrow_path(root)
    except (pa.ArrowException, OSError) as error:
        logger.error(
            "Cannot look for empty and hidden files in %s, so any there are not read: %s",
            root,
            error,
        )
        return None
    dirs_df = spark.range(1).select(
        lit(root).alias("path"), lit(False).alias("is_hidden")
    )
    file_dfs = []
    while True:
        entries_df = checkpointed(
            dirs_df.repartition("path").mapInArrow(_list_folders, _ENTRY_SCHEMA)
        )
        has_dirs, has_files = entries_df.agg(
            F.max("is_folder"), ~F.min("is_folder")
        ).first()
        file_dfs += [entries_df.filter("NOT is_folder")] if has_files else []
        if not has_dirs:
            break
        dirs_df = entries_df.filter("is_folder").select("path", "is_hidden")
    if not file_dfs:
        return None
    modification_time = timestamp_millis("modified").alias("modificationTime")
    unlisted_df = (
        reduce(DataFrame.union, file_dfs)
        .select("path", modification_time, "length")
        .repartition("path")
    )
    return unlisted_df.mapInArrow(
        _read_file_contents,
        "path string, modificationTime timestamp, length bigint, content binary",
    )


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise ValueError if Spark would skip any non-empty file at or under `path`."""
    if (unlisted_df := read_unlisted_files(spark, path)) is not None:
        count, example_path = (
            unlisted_df.filter("length > 0").agg(F.count("*"), F.min("path")).first()
        )
        if count:
            raise ValueError(
                f"Spark cannot read {count} files with a leading _ or . such as {example_path}; rename them"
            )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if entries := [
            entry
            for directory in batch.to_pylist()
            for entry in _list_entries(**directory)
        ]:
            yield pa.RecordBatch.from_pylist(entries)


def _list_entries(path: str, is_hidden: bool) -> Iterator[dict]:
    """Yield a directory's subdirectories and empty or hidden files, or `path` itself if it is such a file."""
    filesystem, fs_path = resolve_arrow_path(path)
    path_info = filesystem.get_file_info(fs_path)
    for entry in (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(fs_path))
    ):
        is_dir = entry.type == fs.FileType.Directory
        is_entry_hidden = is_hidden or _is_hidden_from_spark(entry.base_name)
        if (
            is_dir or entry.is_file and (is_entry_hidden or not entry.size)
        ) and not re.fullmatch(MARKER_FILE_PATTERN, entry.base_name):
            yield {
                "path": path if path_info.is_file else f"{path}/{entry.base_name}",
                "modified": (entry.mtime_ns or 0) // 10**6,
                "length": entry.size or 0,
                "is_folder": is_dir,
                "is_hidden": is_entry_hidden,
            }


def _is_hidden_from_spark(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            filesystem, fs_path = resolve_arrow_path(path)
            with filesystem.open_input_file(fs_path) as file:
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([file.read()], pa.binary())
                )
