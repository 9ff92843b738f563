"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither MERGE nor atomic overwrites. A job therefore only writes new directories, then
publishes a small commit manifest that lists each table's directories. A job that fails before committing
leaves the tables unchanged:

    <store>/listings/<random name>/              immutable output of a single write
    <store>/_commits/000000000007/tables.json    manifest of each table's directories

Updates are merge-on-read: only changed rows are written, and reads apply them with an anti join, so write
cost scales with the size of the change, not the table. Once the changed keys exceed the broadcast threshold,
the update rewrites the table instead, so reads never shuffle it. Files are never deleted from disk.
Manifests use relative paths for directories under the store root, so a copied store is independent of the original.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit
from pyspark.sql.types import StructType

from stallbook.operators import keyed
from stallbook.operators.keyed import (
    last_per_key,
    prune_to_batch_keys,
    estimate_total_bytes,
)
from stallbook.schemas import BOOLEAN, INT, Table, record
from stallbook.sources.buckets import read_buckets, write_buckets
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.frames import create_empty_df

logger = logging.getLogger(__name__)

# Once a table has this many change directories, the next merge first compacts them into one.
MAX_CHANGE_FOLDERS = 16


class ConcurrentWriteError(FileExistsError):
    """A concurrent job modified the same table. Nothing was committed, so the job can be retried."""


class WriteResult(NamedTuple):
    """The written rows, including any columns outside the table schema, and their count."""

    rows: DataFrame
    count: int


@dataclass
class _Folders:
    """A table's entry in a commit manifest.

    rows: directories of appended rows. If `buckets` is set, the first is bucketed by the table key.
    changes: directories of upserted and deleted rows, oldest first.
    changed_bytes: estimated size of the changed keys.
    highest_id: None for attached data that has not been scanned yet.
    """

    rows: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int | None = None
    changed_bytes: int = 0
    highest_id: int | None = field(default=0, compare=False)

    def with_paths(self, transform: Callable[[str], str]) -> "_Folders":
        return replace(
            self,
            rows=list(map(transform, self.rows)),
            changes=list(map(transform, self.changes)),
        )


class Snapshot:
    """A view of all tables in a store as of a single commit."""

    def __init__(self, spark: SparkSession, tables: dict[str, _Folders]):
        self.spark = spark
        self._tables = tables

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._tables

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        folders = self._tables.get(table.name, _Folders())
        dfs = self._appended(table, folders)
        if folders.changes:
            changed_keys = self._changes(table).select(*table.key)
            if 0 < folders.changed_bytes <= keyed.BROADCAST_BYTES:
                changed_keys = broadcast(changed_keys)
            unchanged_dfs = [
                df.join(changed_keys, list(table.key), "left_anti") for df in dfs
            ]
            dfs = [*unchanged_dfs, self._last_changes(table).filter(~col("_deleted"))]
        return reduce(DataFrame.union, [df.selectExpr(table.columns) for df in dfs])

    def require(self, table: Table) -> DataFrame:
        """Read the table, raising if it is missing so that, for example, a wrong store path does not look empty."""
        if not self.has(table):
            raise FileNotFoundError(f"The store has no table {table.name}")
        return self.read(table)

    def stored_columns(self, table: Table) -> list[str]:
        """Return the columns physically present in the table's oldest files. `read` fills the rest with nulls."""
        folders = self._tables.get(table.name, _Folders())
        return (
            self.spark.read.parquet(folders.rows[0]).columns
            if folders.rows
            else table.columns
        )

    def unseen(self, table: Table, log: DataFrame) -> DataFrame:
        """Deduplicate a log by key and drop keys already in the table. Entries sharing a key are assumed identical."""
        key_columns = list(table.key)
        deduplicated = log.dropDuplicates(key_columns)
        if not self.has(table):
            return deduplicated
        return deduplicated.join(
            prune_to_batch_keys(self.read(table).select(key_columns), log, key_columns),
            key_columns,
            "left_anti",
        )

    def highest_id(self, table: Table) -> int:
        """Return the table's `id` high-water mark, at least 0. IDs of deleted rows are not reused.

        Every commit records this value, so only newly attached data needs a scan.
        """
        folders = self._tables.get(table.name, _Folders())
        if folders.highest_id is None:
            folders.highest_id = (
                self._scan(table.schema, folders.rows + folders.changes)
                .agg(_max_id())
                .first()[0]
            )
        return folders.highest_id

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _appended(self, table: Table, folders: _Folders) -> list[DataFrame]:
        if not folders.buckets:
            return [self._scan(table.schema, folders.rows)]
        bucketed_path, *appended_paths = folders.rows
        bucketed = read_buckets(
            self.spark, bucketed_path, table.schema, table.key, folders.buckets
        )
        return [bucketed, self._scan(table.schema, appended_paths)]

    def _changes(self, table: Table) -> DataFrame:
        schema = record(**table.types(), _deleted=BOOLEAN, _change_no=INT)
        return self._scan(schema, self._tables[table.name].changes)

    def _last_changes(self, table: Table) -> DataFrame:
        changes = self._changes(table)
        if len(self._tables[table.name].changes) == 1:
            return changes
        return last_per_key(changes, table.key, ["_change_no"])


class Transaction(Snapshot):
    """A multi-table write transaction. Reads see the starting snapshot plus the transaction's own writes."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, _Folders]):
        super().__init__(spark, tables)
        self._root = root

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a new table without copying or modifying it."""
        if self.has(table):
            raise ValueError(f"Table {table.name} exists already")
        fs = HadoopFileSystem(self.spark)
        fs.require(path)
        self._tables[table.name] = _Folders(rows=[fs.absolute(path)], highest_id=None)

    def attach_all(self, source: Snapshot) -> None:
        """Shallow-clone all tables from another store without copying or modifying their data."""
        self._tables.update(deepcopy(source._tables))

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows, creating the table if needed. Their keys must never have existed in the table."""
        return self._write(table, rows, self._folders(table).rows)

    def merge(
        self, table: Table, rows: DataFrame, deleted: Column | None = None
    ) -> WriteResult:
        """Upsert rows by the table key, and delete those for which `deleted` is true.

        Keys in `rows` must be unique and non-null.
        """
        folders = self._folders(table)
        if len(folders.changes) >= MAX_CHANGE_FOLDERS:
            compacted = self._last_changes(table).withColumn("_change_no", lit(0))
            folders.changes, folders.changed_bytes = [], 0
            self._write(table, compacted, folders.changes)
        metadata_columns = {
            "_deleted": (
                lit(False) if deleted is None else coalesce(deleted, lit(False))
            ),
            "_change_no": lit(len(folders.changes)),
        }
        result = self._write(table, rows.withColumns(metadata_columns), folders.changes)
        if folders.changed_bytes > keyed.BROADCAST_BYTES and not folders.buckets:
            self.replace(table, self.read(table))
        return WriteResult(result.rows.drop(*metadata_columns), result.count)

    def delete(self, table: Table, keys: DataFrame) -> WriteResult:
        """Delete the rows with the given keys, which must be unique."""
        return self.merge(
            table, rebalance_partitions(keys.select(*table.key)), deleted=lit(True)
        )

    def replace(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> WriteResult:
        """Overwrite the table with `rows`, bucketing by the table key if a bucket count is given."""
        if buckets and not table.key:
            raise ValueError(f"Table {table.name} has no key to bucket by")
        folders = _Folders(highest_id=self.highest_id(table) if table.has_ids else 0)
        self._tables[table.name] = folders
        result = self._write(table, rows, folders.rows, buckets)
        folders.buckets = buckets if result.count else None
        return result

    def compact(self, table: Table, buckets: int | None = None) -> WriteResult:
        """Compact the table into one directory of well-sized files, so that reads are plain scans again.

        With `buckets`, reads never shuffle the compacted rows, regardless of later changes. The bucket
        count carries over to subsequent compactions.
        """
        df = self.require(table)
        buckets = buckets or self._folders(table).buckets
        return self.replace(table, df if buckets else rebalance_partitions(df), buckets)

    def _folders(self, table: Table) -> _Folders:
        return self._tables.setdefault(table.name, _Folders())

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        manifest_paths: list[str],
        buckets: int | None = None,
    ) -> WriteResult:
        path = f"{self._root}/{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        highest_id = _max_id() if table.has_ids else lit(0)
        key_bytes = (
            estimate_total_bytes(table.key)
            if manifest_paths is self._folders(table).changes
            else lit(0)
        )
        metric_exprs = (
            F.count("*").alias("rows"),
            highest_id.alias("highest_id"),
            key_bytes.alias("bytes"),
        )
        observed = rows.observe(observation, *metric_exprs)
        if buckets:
            write_buckets(observed, path, table.key, buckets)
        else:
            observed.write.parquet(path)
        metrics = observation.get
        folders = self._folders(table)
        logger.info("Wrote %d rows for %s", metrics["rows"], table.name)
        folders.changed_bytes += metrics["bytes"]
        if folders.highest_id is not None:
            folders.highest_id = max(folders.highest_id, metrics["highest_id"])
        paths = [path] if metrics["rows"] else []
        manifest_paths.extend(paths)
        return WriteResult(self._scan(rows.schema, paths), metrics["rows"])


class Store:
    """A directory of tables with optimistic concurrency: if jobs write the same table, the later commit fails.

    This requires a file system with atomic renames. On an object store, run only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.absolute(root)

    def version(self) -> int:
        """Return the latest commit version, using binary search because listing a long history is slow."""
        low, high = 0, 1
        while self._files.exists(self._commit_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._commit_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self._load(self.version()))

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit, or return an empty DataFrame if it does not exist yet."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its changes, if any, when the block exits without an error."""
        base_tables = self._load(self.version())
        staged_tables = deepcopy(base_tables)
        yield Transaction(self.spark, self.root, staged_tables)
        if changed := {
            name: folders
            for name, folders in staged_tables.items()
            if folders != base_tables.get(name)
        }:
            self._commit(base_tables, changed)

    def unused_folders(self) -> list[str]:
        """List table directories not referenced by the latest commit: superseded data and uncommitted writes.

        They can be deleted while no job is running.
        """
        tables = self._load(self.version())
        used = {
            path
            for folders in tables.values()
            for path in folders.rows + folders.changes
        }
        return [
            path
            for name in tables
            for path in self._files.children(f"{self.root}/{name}")
            if path not in used
        ]

    def _commit(
        self, base_tables: dict[str, _Folders], changed: dict[str, _Folders]
    ) -> None:
        while True:
            version = self.version()
            latest = self._load(version)
            if conflicts := [
                name for name in changed if latest.get(name) != base_tables.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"Another job has changed {', '.join(conflicts)} in {self.root}"
                )
            manifest = {
                name: asdict(folders.with_paths(self._relative))
                for name, folders in (latest | changed).items()
            }
            if self._files.claim(
                self._commit_path(version + 1),
                json.dumps(manifest, indent=2, sort_keys=True),
            ):
                logger.info("Committed version %d of %s", version + 1, self.root)
                return

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}/tables.json"

    def _load(self, version: int) -> dict[str, _Folders]:
        manifest = (
            json.loads(self._files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        return {
            name: _Folders(**folders).with_paths(self._absolute)
            for name, folders in manifest.items()
        }

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions so that a selective filter on a large scan does not write one small file per task."""
    return rows.hint("rebalance")


def _max_id() -> Column:
    return greatest(F.max("id"), lit(0))
