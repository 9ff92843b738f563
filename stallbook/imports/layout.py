"""Header-based file classification and column-to-field mapping for uploads."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrays_overlap,
    col,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    transform,
    try_element_at,
    when,
)

from stallbook.functions.text import folded, trimmed
from stallbook.schemas import LISTING_VALUES, LISTINGS
from stallbook.sources.delimited import Dialect, header_positions

# Marketplace export header aliases for each field, in priority order.
EXPORT_HEADERS = {
    "market_item_id": ("Item number", "Item ID", "ItemID"),
    "sku": ("Custom label (SKU)", "Custom label", "SKU"),
    "title": ("Title",),
    "condition": ("Condition",),
    "notes": ("Notes", "Private notes"),
    "category": (
        "Category",
        "Category Name",
        "Primary Category",
        "Market category 1 name",
    ),
    "status": ("Status", "Listing Status", "Result"),
    "item_url": ("Item URL", "URL", "View Item URL", "Item URL link"),
    "list_date": ("Start date", "Start time", "Creation Date"),
    "sold_date": ("Sale Date", "Paid On", "Order Date", "End Date", "End time"),
    "list_price": ("Current price", "Start price", "Price"),
    "bin_price": ("Auction Buy It Now price", "Buy It Now Price"),
    "sold_price": ("Sold Price", "Sold For", "Total price", "Price (total)"),
    "views": ("Views", "View Count"),
    "watchers": ("Watchers",),
    "bids": ("Bids",),
    "quantity": (
        "Available quantity",
        "Quantity",
        "Quantity Available",
        "Quantity Listed",
    ),
    "sold_qty": ("Sold quantity", "Quantity Sold", "Qty Sold"),
    "buyer_username": ("Buyer User ID", "Buyer Username", "Buyer ID", "Buyer"),
    "order_id": ("Order ID", "Sales Record Number", "Sales Record #", "Record number"),
    "shipping_cost_buyer": (
        "Shipping And Handling",
        "Shipping charged to buyer",
        "Postage and packaging - paid by buyer",
        "Shipping paid by buyer",
    ),
}

# An exact match on any of these headers identifies a file as a marketplace export.
MARKETPLACE_MARKERS = (
    "Title",
    "Custom label",
    "Custom label (SKU)",
    "Item number",
    "Item ID",
    "Listing Status",
)

# Inventory headers that identify an export without a status column as an active listings report.
ACTIVE_MARKERS = (
    "Sold quantity",
    "Quantity Sold",
    "Qty Sold",
    "Available quantity",
    "Quantity Available",
    "Quantity",
)

# Null markers written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

EXPORT_CSV = Dialect(missing=MISSING_TOKENS)

STATUS_RULES = ("active", "column", "inferred")


def _has_any(headers: Column | str, names) -> Column:
    return arrays_overlap(headers, lit(list(names)))


@cache
def route() -> Column:
    """Classify a file by its `headers` as marketplace, template (the listings schema) or unmapped."""
    return (
        when(_has_any("headers", MARKETPLACE_MARKERS), "marketplace")
        .when(_has_any("headers", LISTING_VALUES), "template")
        .otherwise("unmapped")
    )


@cache
def status_rule() -> Column:
    """Determine whether an export's statuses are all active, read from a column, or inferred."""
    trimmed_headers = transform("headers", trimmed)
    status_headers = EXPORT_HEADERS["status"]
    return (
        when(
            _has_any(trimmed_headers, ACTIVE_MARKERS)
            & ~_has_any(trimmed_headers, status_headers),
            "active",
        )
        .when(
            _has_any(transform("headers", folded), map(str.lower, status_headers)),
            "column",
        )
        .otherwise("inferred")
    )


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's headers, route and status rule."""
    return EXPORT_CSV.with_headers(uploads).select(
        "file_id", "headers", route().alias("route"), status_rule().alias("status_rule")
    )


def build_header_mapping(uploads: DataFrame) -> DataFrame:
    """Map the export fields present in each upload to their source header and column position."""
    positions = header_positions("headers", list(EXPORT_HEADERS.values()))
    positions_by_field = map_from_arrays(lit(list(EXPORT_HEADERS)), positions)
    return (
        EXPORT_CSV.with_headers(uploads)
        .select(
            "file_id", "headers", explode(positions_by_field).alias("field", "position")
        )
        .filter(col("position").isNotNull())
        .select(
            "file_id",
            "field",
            trimmed(try_element_at("headers", "position")).alias("header"),
            "position",
        )
    )


def find_unknown_headers(uploads: DataFrame) -> DataFrame:
    """Find unrecognized headers per route, with the file count and first file ID for each.

    Imports silently drop these columns, so this report helps catch schema drift, such as a renamed header, early.
    """
    aliases = [name.lower() for names in EXPORT_HEADERS.values() for name in names]
    is_known = when(
        col("route") == "marketplace", folded("header").isin(aliases)
    ).otherwise(col("header").isin(LISTINGS.columns))
    return (
        classify_uploads(uploads)
        .select("file_id", "route", explode(array_distinct("headers")).alias("header"))
        .filter(~is_known)
        .groupBy("route", "header")
        .agg(count("*").alias("files"), F.min("file_id").alias("first_file_id"))
    )


def parse_text_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads into records with one string cell per header, without type inference."""
    blocks = EXPORT_CSV.blocks(uploads, "file_id").withColumn("width", size("headers"))
    padding = array_repeat(lit(None).cast("string"), col("width") - size("cells"))
    aligned_cells = F.slice(concat("cells", padding), 1, col("width"))
    return EXPORT_CSV.records(blocks).select(
        "file_id", "row_no", aligned_cells.alias("cells")
    )
