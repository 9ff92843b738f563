"""Run a sync: load and validate both sides, compare them or call the adapters, and write the artifacts."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from stallbook.schemas import TEXT, record
from stallbook.session import checkpointed
from stallbook.sources.frames import create_empty_df, create_single_row_df
from stallbook.sync.adapters import Adapters, Loader, execute_actions
from stallbook.sync.artifacts import RunFolder, Summary
from stallbook.sync.items import (
    COMPARED_FIELDS,
    KEY_COLUMNS,
    source_columns,
    existing_columns,
    require_key_column,
)
from stallbook.sync.outcomes import ACTION_SCHEMA, action_columns
from stallbook.sync.reconcile import index_items, join_indexes, planned_actions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """Options for a sync run.

    dry_run: never read or call the marketplace; every local key is skipped.
    offline: treat the marketplace as empty instead of reading it.
    deletes: delete items that exist only on the marketplace.
    since: a YYYY-MM-DD date; only local items changed at or after midnight UTC on that date are synced.
    summary_csv: output path for the one-row summary.
    key_columns: the columns that identify an item, in priority order.
    """

    dry_run: bool = False
    offline: bool = False
    deletes: bool = False
    since: str | None = None
    summary_csv: str | None = None
    key_columns: Sequence[str] = KEY_COLUMNS


MODES = {
    "dry_run": SyncOptions(dry_run=True),
    "offline": SyncOptions(offline=True),
    "online": SyncOptions(),
    "full": SyncOptions(deletes=True),
}


@dataclass(frozen=True)
class SyncRun:
    """The result of a sync run: its summary, the action rows written, and the output folder for both."""

    summary: Summary
    actions: DataFrame
    folder: str


class _LoadError(Exception):
    """Raised when one side of the sync cannot be read."""

    def __init__(self, side: str, cause: Exception):
        without_stack_trace = str(cause).strip().partition("\n\tat ")[0]
        super().__init__(without_stack_trace or type(cause).__name__)
        self.side = side

    def as_actions(self, spark: SparkSession) -> DataFrame:
        row = {
            "id": f"__{self.side}__",
            "action": "errors",
            "reason": f"{self.side}-load",
            "error": str(self),
        }
        return create_single_row_df(spark, ACTION_SCHEMA, **row)


def run_sync(
    spark: SparkSession,
    adapters: Adapters,
    log_dir: str,
    options: SyncOptions = MODES["dry_run"],
) -> SyncRun:
    """Run a sync, by default as a dry run. `summary.failed` indicates whether any action is an error.

    Both sides are fully read before the first action. If either fails to load, that error is the run's only
    action, so a broken source is never mistaken for items to add or delete.
    """
    started_at = datetime.now(UTC)
    folder = RunFolder(spark, log_dir, started_at)
    sync = _Sync(spark, adapters, options)
    try:
        sync.write_actions(folder)
    except _LoadError as error:
        logger.error("The %s items did not load: %s", error.side, error)
        # Use a new folder, since tasks from the failed attempt may still be writing to the old one.
        folder = RunFolder(spark, log_dir, started_at)
        folder.add_actions(error.as_actions(spark))
    summary = Summary(
        started_at, datetime.now(UTC), folder.counts, adapters.names(), *sync.local_rows
    )
    folder.write_summary(summary, options.summary_csv)
    logger.log(
        logging.ERROR if summary.failed else logging.INFO,
        "Sync ended: %s",
        summary.log_line(),
    )
    return SyncRun(summary, folder.read_actions(), folder.path)


class _Sync:
    """A single run. After the local read, `local_rows` holds the row counts before and after the `since` filter."""

    def __init__(self, spark: SparkSession, adapters: Adapters, options: SyncOptions):
        self._spark = spark
        self._adapters = adapters
        self._options = options
        self._indexes: dict[str, DataFrame] = {}
        self.local_rows: tuple[int, ...] = ()

    def write_actions(self, folder: RunFolder) -> None:
        """Compute and write the actions. Raise `_LoadError` if either side fails to load."""
        try:
            self._open(
                "local",
                self._adapters.load_local,
                _parse_since_date(self._options.since),
            )
            if not self._options.dry_run:
                self._open("remote", self._remote_items)
            local, observation = _observe_counts(self._indexes["local"])
            folder.add_actions(
                _dry_run_actions(local)
                if self._options.dry_run
                else self._reconciled(local)
            )
        except Exception:
            # Spark reads lazily, so a corrupt file only surfaces here. A successful run reads each side just once.
            self._read_each_side()
            raise
        self._note_local_rows(observation)
        if keyless := observation.get["keyless"]:
            folder.add_actions(
                self._spark.range(keyless).select(
                    action_columns("(unknown)", "skipped", "no-id-key")
                )
            )

    def _open(self, side: str, loader: Loader, since: date | None = None) -> None:
        key_columns = self._options.key_columns
        with _wrap_load_errors(side):
            items = loader()
            if not isinstance(items, DataFrame):
                raise TypeError(
                    f"The loader returned {type(items).__name__}, not a DataFrame"
                )
            # Row-number ids match no marketplace keys, so using them would delete every remote item.
            deletes = self._options.deletes and not self._options.dry_run
            require_key_column(
                source_columns(items) if deletes else items.columns, key_columns
            )
            self._indexes[side] = index_items(
                items, self._needed_fields(items), since, key_columns
            )

    def _remote_items(self) -> DataFrame:
        if self._adapters.load_remote and not self._options.offline:
            return self._adapters.load_remote()
        return create_empty_df(
            self._spark, record(**dict.fromkeys(self._options.key_columns, TEXT))
        )

    def _needed_fields(self, items: DataFrame) -> list[str]:
        if self._options.dry_run:
            return []
        if self._adapters.upsert:
            return [name for name in items.columns if name != "ordinal"]
        return existing_columns(items, COMPARED_FIELDS) or existing_columns(
            items, self._options.key_columns
        )

    def _reconciled(self, local: DataFrame) -> DataFrame:
        remote = self._indexes["remote"]
        deletes = self._options.deletes
        if self._adapters.upsert is None:
            return planned_actions(join_indexes(local, remote, deletes))
        # Checkpoint so that both sides are fully loaded before the first adapter call.
        joined = checkpointed(
            join_indexes(local, remote, deletes and self._adapters.delete is not None)
        )
        return execute_actions(joined, self._adapters)

    def _read_each_side(self) -> None:
        """Read each opened side separately, local first, to check whether it caused the failure."""
        for side, index in self._indexes.items():
            observed_df, observation = _observe_counts(index)
            with _wrap_load_errors(side):
                observed_df.write.save(format="noop", mode="append")
            if side == "local":
                self._note_local_rows(observation)

    def _note_local_rows(self, observation: Observation) -> None:
        metrics = observation.get
        self.local_rows = (metrics["rows"], metrics["kept"])
        logger.info("Local rows: %d, of which %d are synced", *self.local_rows)


@contextmanager
def _wrap_load_errors(side: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise _LoadError(side, error) from error


def _parse_since_date(text: str | None) -> date | None:
    try:
        return datetime.strptime(text, "%Y-%m-%d").date() if text else None
    except ValueError:
        logger.warning("The since date %r is not YYYY-MM-DD; nothing is filtered", text)
        return None


def _observe_counts(index: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the index with row count metrics attached, and the Observation that collects them when it is read."""
    observation = Observation()
    metrics = {
        "rows": "rows",
        "kept": "recent",
        "keyless": when(isnull("item_key"), col("recent")),
    }
    return (
        index.observe(
            observation,
            *[zeroifnull(F.sum(c)).alias(name) for name, c in metrics.items()],
        ),
        observation,
    )


def _dry_run_actions(local: DataFrame) -> DataFrame:
    keys = local.filter(col("item_key").isNotNull() & (col("recent") > 0))
    return keys.select(action_columns(col("item_key"), "skipped", "dry-run"))
