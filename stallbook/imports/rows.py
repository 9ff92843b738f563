"""Parse uploaded marketplace exports and templates into typed listing rows in a single pass."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    transform,
    try_element_at,
    when,
)

from stallbook.functions.conditions import any_of
from stallbook.functions.numbers import (
    is_number,
    loose_number,
    parse_integer,
    strict_number,
    whole_number,
)
from stallbook.functions.once import with_columns_no_pushdown
from stallbook.functions.status import normalized_status
from stallbook.functions.times import export_date
from stallbook.imports import layout
from stallbook.imports.layout import EXPORT_CSV, EXPORT_HEADERS, STATUS_RULES
from stallbook.schemas import DOUBLE, LISTING_VALUES, LISTINGS, LONG
from stallbook.sources.delimited import header_positions

FILE_ORDER = ("received_at", "file_id")
RECORD_ORDER = (*FILE_ORDER, "row_no")

AMOUNT_COLUMNS = tuple(
    name
    for name, data_type in LISTINGS.types(*LISTING_VALUES).items()
    if data_type == DOUBLE
)
COUNT_COLUMNS = tuple(
    name
    for name, data_type in LISTINGS.types(*LISTING_VALUES).items()
    if data_type == LONG
)
DATE_COLUMNS = ("list_date", "sold_date")

# All fields that a header can map to, in the order of the `positions` array.
_FIELDS = tuple(dict.fromkeys([*LISTINGS.columns, *EXPORT_HEADERS]))


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing uploads.

    as_marketplace: parse every file as a marketplace export, regardless of its header.
    status_rule: one of `STATUS_RULES` to apply to all exports, e.g. for an order report with a Quantity column.
    lenient_money: parse formatted amounts such as `$1,200.00` instead of treating them as missing.
    """

    as_marketplace: bool = False
    status_rule: str | None = None
    lenient_money: bool = False

    def __post_init__(self):
        if self.status_rule not in (None, *STATUS_RULES):
            raise ValueError(
                f"status_rule must be one of {STATUS_RULES}, not {self.status_rule!r}"
            )


BY_ROUTE = ReadOptions()
AS_MARKETPLACE = ReadOptions(as_marketplace=True)


def parse_mapped_records(
    uploads: DataFrame, options: ReadOptions = BY_ROUTE
) -> DataFrame:
    """Return one row per record, keeping the upload's other columns. Use `field_cell` to read a field from `cells`.

    Headers are resolved per block, not per record. `mapped` is false for files with no usable header.
    """
    blocks = EXPORT_CSV.blocks(uploads, "file_id").withColumns(
        {
            "route": lit("marketplace") if options.as_marketplace else layout.route(),
            "status_rule": (
                lit(options.status_rule)
                if options.status_rule
                else layout.status_rule()
            ),
        }
    )
    resolved_blocks = with_columns_no_pushdown(
        blocks, {"positions": _field_positions(options.as_marketplace)}
    )
    is_mapped = (col("route") != "unmapped") & array_max("positions").isNotNull()
    return EXPORT_CSV.records(resolved_blocks.withColumn("mapped", is_mapped))


@cache
def field_cell(name: str) -> Column:
    """Return a field's raw text from a `parse_mapped_records` row, or null if the value or header is missing."""
    return try_element_at("cells", _field_position(name))


def parse_typed_records(
    uploads: DataFrame, options: ReadOptions = BY_ROUTE
) -> DataFrame:
    """Extend `parse_mapped_records` with typed listing columns and a `rejected` flag for non-integer counts.

    Exports are normalized: dates become ISO, statuses follow the file's rule and missing numbers become 0.
    Templates are not normalized. `id` is the id supplied by a template, which an import always discards.
    """
    return cast_records(parse_mapped_records(uploads, options), options.lenient_money)


def with_positions(records: DataFrame) -> DataFrame:
    """Add `positions`, as in `parse_mapped_records`, to records with `headers`, `route`, `status_rule` and `cells`."""
    return records.withColumn("positions", _field_positions(False))


def map_template_records(records: DataFrame, headers: list[str]) -> DataFrame:
    """Convert records whose `cells` share the same template `headers` to the `parse_mapped_records` format."""
    positions = [
        headers.index(name) + 1 if name in headers else None for name in _FIELDS
    ]
    constants = {
        "headers": headers,
        "positions": positions,
        "route": "template",
        "status_rule": "column",
    }
    return records.withColumns({name: lit(value) for name, value in constants.items()})


def cast_records(records: DataFrame, lenient_money: bool | Column = False) -> DataFrame:
    """Cast already mapped records to the `parse_typed_records` format."""
    fields = _typed_fields()
    if lenient_money is not False:
        for name in AMOUNT_COLUMNS:
            lenient_amount = when(
                lit(lenient_money) & ~is_number(field_cell(name)),
                loose_number(field_cell(name)),
            )
            fields = fields | {name: coalesce(lenient_amount, fields[name])}
    return records.withColumns(fields).withColumns(
        {"status": _derive_status(), "rejected": _has_invalid_count()}
    )


def bad_count_positions() -> Column:
    """Return the column positions of the invalid counts that cause a mapped record to be rejected."""
    is_invalid = {
        name: is_number(field_cell(name)) & isnull(whole_number(field_cell(name)))
        for name in COUNT_COLUMNS
    }
    return array(
        *[when(is_invalid[name], _field_position(name)) for name in COUNT_COLUMNS]
    )


def unmapped_field_defaults() -> dict[str, Column]:
    """Return defaults for fields the marketplace does not provide: 0 for seller-maintained numbers, otherwise null."""
    zeros = {
        name: 0
        for name in (*AMOUNT_COLUMNS, *COUNT_COLUMNS)
        if name not in EXPORT_HEADERS
    }
    return {
        name: lit(zeros.get(name)).cast(data_type)
        for name, data_type in LISTINGS.types(*LISTING_VALUES).items()
    }


def parse_listing_rows(
    uploads: DataFrame, options: ReadOptions = BY_ROUTE
) -> DataFrame:
    """Return typed records from files that have a usable header."""
    return parse_typed_records(uploads, options).filter("mapped")


def fill_missing_sku(df: DataFrame) -> DataFrame:
    """Replace null SKUs with '' so that records without a SKU can be deduplicated by item ID alone."""
    return df.withColumn("sku", coalesce("sku", lit("")))


@cache
def _is_export() -> Column:
    return col("route") == "marketplace"


@cache
def _field_positions(as_marketplace: bool) -> Column:
    """Return the column position of each of `_FIELDS`, matched by alias in exports and by exact name in templates."""
    if as_marketplace:
        return header_positions(
            "headers", [EXPORT_HEADERS.get(name, ()) for name in _FIELDS]
        )
    template_positions = transform(
        lit(list(_FIELDS)), lambda name: nullifzero(array_position("headers", name))
    )
    return when(_is_export(), _field_positions(True)).otherwise(
        template_positions.cast("array<int>")
    )


def _field_position(name: str) -> Column:
    return get("positions", _FIELDS.index(name))


@cache
def _typed_fields() -> dict[str, Column]:
    cells = {name: field_cell(name) for name in LISTINGS.columns}
    fields = cells | {"id": parse_integer(cells["id"])}
    for name in AMOUNT_COLUMNS:
        fields[name] = coalesce(strict_number(cells[name]), _default_number(name))
    for name in COUNT_COLUMNS:
        fields[name] = whole_number(cells[name], otherwise=_default_number(name))
    for name in DATE_COLUMNS:
        fields[name] = when(
            _is_export(), export_date(cells[name]).cast("string")
        ).otherwise(cells[name])
    return fields


def _default_number(name: str) -> Column:
    """Return 0 for an export if it has the field's column or the field is never exported, otherwise null."""
    return when(
        (
            _is_export() & isnotnull(_field_position(name))
            if name in EXPORT_HEADERS
            else _is_export()
        ),
        0,
    )


@cache
def _has_invalid_count() -> Column:
    return any_of(isnull(name) & is_number(field_cell(name)) for name in COUNT_COLUMNS)


@cache
def _derive_status() -> Column:
    return (
        when(~_is_export(), col("status"))
        .when(col("status_rule") == "active", "listed")
        .when(col("status_rule") == "column", normalized_status("status"))
        .when((col("sold_price") > 0) | col("sold_date").isNotNull(), "sold")
        .otherwise("listed")
    )
