"""Parse the remote (marketplace) side of a sync: inventory reports and their task responses."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zeroifnull,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.documents import parse_json_object
from stallbook.functions.numbers import loose_count, loose_number
from stallbook.functions.once import with_columns_no_pushdown
from stallbook.functions.text import blank_to_null, first_non_empty
from stallbook.operators.keyed import last_per_key
from stallbook.sources.delimited import Dialect, header_positions, exceeds_block_size

# Accepted header aliases for each inventory report field, in priority order.
REPORT_HEADERS = {
    "market_item_id": ("Item ID", "ItemId", "item_id", "market_item_id"),
    "sku": ("SKU", "Custom label"),
    "title": ("Title", "Item title"),
    "status": ("Status", "Listing Status", "Result"),
    "list_price": ("Price", "Current price", "BIN price", "Buy It Now price"),
    "sold_quantity": ("Sold quantity", "Quantity Sold", "Qty Sold"),
    "available_quantity": ("Available quantity", "Quantity Available", "Quantity"),
}

# Terminal states of a report task.
COMPLETED_STATES = ("COMPLETED", "COMPLETED_WITH_ERRORS")
FAILED_STATES = ("FAILED", "ABORTED")

REPORT_CSV = Dialect(delimiters=(",", "\t", ";"))

_NUMBERS = {
    "list_price": loose_number,
    "sold_quantity": loose_count,
    "available_quantity": loose_count,
}


class IncompleteReports(ValueError):
    """Some inventory reports were not downloaded, so the marketplace's side is not fully known."""


def _split_report_blocks(reports: DataFrame) -> DataFrame:
    downloaded = reports.select("report_id", "fetched_at", "content").filter(
        not_null("content")
    )
    return with_columns_no_pushdown(
        REPORT_CSV.blocks(downloaded, "report_id"),
        {"positions": _report_header_positions()},
    )


@cache
def _report_header_positions() -> Column:
    return header_positions("headers", list(REPORT_HEADERS.values()))


@cache
def _parse_block_records() -> Column:
    """Parse a block's records into arrays of field values, dropping records whose fields are all empty."""

    def extract_fields(cells: Column) -> Column:
        return transform(
            "positions", lambda position: blank_to_null(try_element_at(cells, position))
        )

    return F.filter(
        transform(REPORT_CSV.block_records, extract_fields),
        lambda fields: exists(fields, isnotnull),
    )


@cache
def _item_fields() -> dict[str, Column]:
    cells = {name: get("cells", index) for index, name in enumerate(REPORT_HEADERS)}
    numeric_fields = {name: parse(cells[name]) for name, parse in _NUMBERS.items()}
    return (
        cells
        | numeric_fields
        | {"item_key": coalesce(cells["market_item_id"], cells["sku"])}
    )


def _explode_items(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "*", posexplode(_parse_block_records()).alias("place", "cells")
    ).withColumns(_item_fields())


def report_items(reports: DataFrame) -> DataFrame:
    """Parse all records of batch or streaming reports into an item set; the highest `ordinal` per key is the latest."""
    ordinal = struct("fetched_at", "report_id", "block_no", "place")
    return _explode_items(_split_report_blocks(reports)).select(
        "item_key", *REPORT_HEADERS, ordinal.alias("ordinal")
    )


def parse_numbered_items(reports: DataFrame) -> DataFrame:
    """Return the non-empty records, numbered consecutively within each report as `row_no`.

    Only large reports span multiple blocks, so only those are read twice to compute per-block row offsets.
    """
    preceding_blocks = (
        Window.partitionBy("report_id")
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        _split_report_blocks(reports.filter(exceeds_block_size("content")))
        .select("report_id", "block_no", size(_parse_block_records()).alias("items"))
        .select(
            "report_id",
            "block_no",
            F.sum("items").over(preceding_blocks).alias("earlier"),
        )
    )
    row_no = zeroifnull("earlier") + col("place") + 1
    items = _explode_items(
        _split_report_blocks(reports).join(offsets, ["report_id", "block_no"], "left")
    )
    return items.select(
        "fetched_at", "report_id", row_no.alias("row_no"), "item_key", *REPORT_HEADERS
    )


def get_latest_items(reports: DataFrame) -> DataFrame:
    """Return the current remote state: the latest full record per key, with the key's record count in `records`."""
    keyed_items = parse_numbered_items(reports).filter(not_null("item_key"))
    order_by = ("fetched_at", "report_id", "row_no")
    return last_per_key(
        keyed_items, ["item_key"], order_by, F.count("*").alias("records")
    ).drop("fetched_at")


def with_task_results(reports: DataFrame) -> DataFrame:
    """Parse each report's task response and add `task_id`, `task_status`, `result_url` and `outcome`."""
    response_schema = (
        "taskId string, status string, resultFileUrl string, resultFileUrls variant"
    )
    response = col("reply")
    url = first_non_empty(
        response["resultFileUrl"],
        try_variant_get(response["resultFileUrls"], "$[0]", "string"),
    )
    outcome = (
        when(response.isNull(), "unreadable")
        .when(response["status"].isin(*FAILED_STATES), "failed")
        .when(
            response["status"].isin(*COMPLETED_STATES),
            when(url.isNull(), "no_url").otherwise("ready"),
        )
        .otherwise("unfinished")
    )
    results = {
        "task_id": response["taskId"],
        "task_status": response["status"],
        "result_url": url,
        "outcome": outcome,
    }
    return (
        with_columns_no_pushdown(
            reports, {"reply": parse_json_object("task", response_schema)}
        )
        .withColumns(results)
        .drop("reply")
    )


def require_complete(reports: DataFrame) -> DataFrame:
    """Return `reports` unchanged if all are ready and downloaded; otherwise raise `IncompleteReports`."""
    incomplete = with_task_results(reports).filter(
        (col("outcome") != "ready") | col("content").isNull()
    )
    count, example_id = incomplete.agg(F.count("*"), F.min("report_id")).first()
    if count:
        raise IncompleteReports(
            f"{count} inventory reports were not downloaded, such as report {example_id}"
        )
    return reports


def complete_report_items(reports: DataFrame) -> DataFrame:
    """Validate the reports with `require_complete`, then parse them with `report_items`."""
    return report_items(require_complete(reports))
