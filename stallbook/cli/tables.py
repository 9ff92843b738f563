"""Commands for managing store tables and running named queries on a data folder."""

import importlib
import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.cli.options import (
    INPUT,
    OUTPUT,
    STORE,
    CommandRegistry,
    write_or_preview,
    option,
)
from stallbook.imports.job import QUARANTINE
from stallbook.listings.edits import APPLIED_EDITS, REFUSED_EDITS, UNEDITED_LISTINGS
from stallbook.offers.job import APPLIED_RESPONSES, FAILED_RESPONSES, TRACED_OFFERS
from stallbook.sources.store import Store
from stallbook.streaming.kpis import LIVE_KPIS, LIVE_LISTINGS
from stallbook.streaming.monitors import COUNTED_RESULTS, ERROR_RATES, RUN_STATES
from stallbook.streaming.pending import PENDING_ACTIONS
from stallbook.sync.mirror import MIRROR
from stallbook.sync.outbox import LAST_PUSHES, OUTBOX

command = CommandRegistry()

TABLES = {
    table.name: table
    for table in (
        schemas.LISTINGS,
        schemas.IMPORT_LEDGER,
        schemas.SYNC_RUNS,
        QUARANTINE,
        APPLIED_EDITS,
        REFUSED_EDITS,
        UNEDITED_LISTINGS,
        TRACED_OFFERS,
        APPLIED_RESPONSES,
        FAILED_RESPONSES,
        MIRROR,
        OUTBOX,
        LAST_PUSHES,
        LIVE_KPIS,
        LIVE_LISTINGS,
        PENDING_ACTIONS,
        ERROR_RATES,
        COUNTED_RESULTS,
        RUN_STATES,
    )
}

_TABLE = option(
    "--table",
    f"one of {', '.join(TABLES)}, or another target of an import",
    required=True,
)
_QUERY_PACKAGES = (
    "imports",
    "listings",
    "models",
    "offers",
    "plans",
    "reports",
    "runs",
    "sync",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"stallbook.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_table(options: Namespace) -> schemas.Table:
    return TABLES.get(options.table) or schemas.LISTINGS.named(options.table)


@command(STORE, option("--table", "the table", choices=TABLES, required=True), INPUT)
def attach(spark: SparkSession, options: Namespace) -> None:
    """Create a table from existing Parquet data without copying it."""
    with Store(spark, options.store).transaction() as transaction:
        transaction.attach(_resolve_table(options), options.input)


@command(STORE, _TABLE, OUTPUT)
def show(spark: SparkSession, options: Namespace) -> None:
    """Preview a table or export it as Parquet."""
    write_or_preview(
        Store(spark, options.store).snapshot().require(_resolve_table(options)), options
    )


@command(
    STORE,
    _TABLE,
    option(
        "--buckets", "bucket the rows by their key, at about 1 GB per bucket", type=int
    ),
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table into a single folder to speed up reads after many changes."""
    with Store(spark, options.store).transaction() as transaction:
        print(
            f"rows={transaction.compact(_resolve_table(options), options.buckets).count}"
        )


@command(STORE)
def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List folders that are no longer referenced by any table, without deleting them."""
    for path in Store(spark, options.store).unused_folders():
        print(path)


def _format_query_list() -> str:
    return "\n".join(
        f"{name:26}{inspect.getdoc(query_fn)}"
        for name, query_fn in discover_queries().items()
    )


@command(
    option(
        "name", _format_query_list(), choices=sorted(discover_queries()), metavar="NAME"
    ),
    option(
        "--data",
        "a store, or a folder with one TABLE.parquet per input table",
        required=True,
    ),
    option(
        "--day",
        "the report day, since date or cutoff of a query that has one",
        type=date.fromisoformat,
    ),
    OUTPUT,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, model or job dry run on a data folder."""
    query_fn = discover_queries()[options.name]
    date_kwargs = {
        name: options.day
        for name, hint in query_fn.__annotations__.items()
        if hint is date and options.day
    }
    if options.day and not date_kwargs:
        raise ValueError(f"{options.name} takes no --day")
    write_or_preview(query_fn(spark, options.data, **date_kwargs), options)
