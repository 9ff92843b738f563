"""Commands for editing, repairing and searching listings."""

from argparse import Namespace

from pyspark.sql import SparkSession

from stallbook.cli.options import (
    INPUT,
    OUTPUT,
    ROW_FORMAT,
    STORE,
    CommandRegistry,
    write_or_preview,
    option,
    flag_option,
)
from stallbook.listings import edits, maintenance
from stallbook.listings import search as searching
from stallbook.listings.bulk import BULK_ACTIONS, BulkAction, apply_to_selection
from stallbook.listings.effects import ACTIONS
from stallbook.reports import dashboard
from stallbook.schemas import LISTING_EDITS, LISTINGS
from stallbook.sources.landing import read_rows
from stallbook.sources.store import Store

command = CommandRegistry()

_FILTER_OPTIONS = (
    option("--status", "statuses to keep", nargs="+", default=()),
    option("--category", "pattern to find in the category", default=""),
    option("--sku", "pattern to find in the SKU", default=""),
    flag_option("--literal", "take the patterns as plain text"),
)


def _build_filter(options: Namespace) -> searching.ListingFilter:
    return searching.ListingFilter(
        options.status, options.category, options.sku, options.literal
    )


def _print_edit_summary(result: edits.EditResult) -> None:
    print(
        *(
            f"{name}={write_result.count}"
            for name, write_result in vars(result).items()
            if write_result
        )
    )


@command(
    INPUT,
    ROW_FORMAT,
    STORE,
    option("--actions", "kinds of edit to apply", nargs="+", choices=ACTIONS),
)
def apply_edits(spark: SparkSession, options: Namespace) -> None:
    """Apply an edit log in event order."""
    edits_df = read_rows(spark, options.input, LISTING_EDITS, options.format)
    _print_edit_summary(
        edits.apply_edits(
            Store(spark, options.store), edits_df, options.actions or ACTIONS
        )
    )


@command(INPUT, ROW_FORMAT, STORE)
def apply_forms(spark: SparkSession, options: Namespace) -> None:
    """Apply form submissions from an edit log, rejecting any that would duplicate a business key."""
    edits_df = read_rows(spark, options.input, LISTING_EDITS, options.format)
    _print_edit_summary(edits.apply_forms(Store(spark, options.store), edits_df))


@command(INPUT, ROW_FORMAT, STORE)
def delete(spark: SparkSession, options: Namespace) -> None:
    """Delete listings whose id appears in the input's id column."""
    ids_df = read_rows(spark, options.input, LISTINGS, options.format)
    print(f"deleted={maintenance.delete_ids(Store(spark, options.store), ids_df)}")


@command(
    STORE,
    option(
        "--action", "what to do with the selection", choices=BULK_ACTIONS, required=True
    ),
    option(
        "--set", "the action's values", nargs="+", default=(), metavar="FIELD=VALUE"
    ),
    *_FILTER_OPTIONS,
    option("--ids", "file or folder whose column id narrows the selection"),
    ROW_FORMAT,
    flag_option(
        "--all",
        "select every listing; needed if there is neither a filter nor a list of ids",
    ),
)
def bulk(spark: SparkSession, options: Namespace) -> None:
    """Apply a bulk action (update metrics, mark sold, relist or delete) to all listings matching a filter."""
    if not (
        options.status or options.category or options.sku or options.ids or options.all
    ):
        raise ValueError("Give a filter, --ids or --all")
    action = BulkAction(
        options.action,
        _build_filter(options),
        dict(pair.split("=", 1) for pair in options.set),
    )
    ids_df = options.ids and read_rows(spark, options.ids, LISTINGS, options.format)
    print(
        f"selected={apply_to_selection(Store(spark, options.store), action, ids_df).count}"
    )


@command(STORE)
def fix_statuses(spark: SparkSession, options: Namespace) -> None:
    """Reset the status to listed for listings with no recorded sale."""
    print(f"repaired={maintenance.repair_statuses(Store(spark, options.store)).count}")


@command(STORE)
def dedupe(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate listings by item number and SKU, keeping the lowest id."""
    result = maintenance.remove_duplicates(Store(spark, options.store))
    print(f"removed={result.removed} remaining={result.remaining}")


@command(STORE, *_FILTER_OPTIONS, OUTPUT)
def search(spark: SparkSession, options: Namespace) -> None:
    """Search listings, sorted newest first."""
    matches_df = searching.search(
        Store(spark, options.store).snapshot().require(LISTINGS), _build_filter(options)
    )
    write_or_preview(
        matches_df if options.output else searching.format_for_display(matches_df),
        options,
    )


@command(STORE, *_FILTER_OPTIONS, OUTPUT)
def kpis(spark: SparkSession, options: Namespace) -> None:
    """Show dashboard KPIs for the listings matching a filter."""
    listings_df = Store(spark, options.store).snapshot().require(LISTINGS)
    write_or_preview(
        dashboard.kpis(listings_df, {"": _build_filter(options)}).drop("filter_name"),
        options,
    )
