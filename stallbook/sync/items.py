"""Load the local items for a sync and derive their keys and change timestamps.

An item set is any DataFrame with at least one of `KEY_COLUMNS`. Duplicate keys resolve to the row with
the highest `ordinal`, or to the last row read if that column is absent.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from stallbook.functions.text import first_non_empty
from stallbook.functions.times import epoch_time, item_time
from stallbook.operators.ordering import number_rows
from stallbook.schemas import ITEM_TIME_FIELDS, LISTINGS, TEXT, TIMESTAMP, record
from stallbook.sources.csv_files import read_csv_as_strings
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.frames import column_named, create_empty_df
from stallbook.sources.store import Snapshot
from stallbook.sync.view import select_sync_columns

logger = logging.getLogger(__name__)

# Candidate columns for the marketplace join key and for the item id, each in priority order.
KEY_COLUMNS = ("item_key", "market_item_id", "id", "sku", "itemid", "item_id")
ID_COLUMNS = ("id", "market_item_id", "item_id", "itemid")

COMPARED_FIELDS = ("sku", "title", "status", "list_price")

# Left in identifier columns by tools that stringify missing values.
_NULL_LITERAL = "None"
# Column metadata marking an `id` generated from row numbers because the source has no identifier column.
_ROW_NUMBERS = {"row_numbers": True}


def existing_columns(items: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `items`, matched case-insensitively."""
    columns = {name.lower() for name in items.columns}
    return [name for name in dict.fromkeys(names) if name.lower() in columns]


def require_key_column(
    columns: Iterable[str], key_columns: Sequence[str] = KEY_COLUMNS
) -> None:
    """Raise ValueError unless `columns` includes at least one key column."""
    if not {name.lower() for name in columns} & {name.lower() for name in key_columns}:
        raise ValueError(
            f"No identifying column: expected one of {', '.join(key_columns)}"
        )


def source_columns(items: DataFrame) -> list[str]:
    """Return the column names, excluding an `id` generated purely from row numbers."""
    return [field.name for field in items.schema if field.metadata != _ROW_NUMBERS]


def read_validated_listings(
    snapshot: Snapshot, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Read the listings and require a stored key column, for jobs that would treat keyless rows as deleted."""
    listings = snapshot.require(LISTINGS)
    require_key_column(
        snapshot.stored_columns(LISTINGS),
        existing_columns(listings, key_columns) or key_columns,
    )
    return listings


def _first_non_empty_string(items: DataFrame, names: Iterable[str]) -> Column:
    return first_non_empty(
        *[col(name).cast("string") for name in existing_columns(items, names)]
    )


def item_key(items: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Return the sync join key: the first non-empty key column, untrimmed, or null if there is none."""
    return _first_non_empty_string(items, key_columns)


def change_time(items: DataFrame) -> Column:
    """Return a (`time_field`, `changed_at`) struct for the first parseable time field, or null if there is none."""
    types = {field.name.lower(): field.dataType for field in items.schema}
    candidates = []
    for name in existing_columns(items, ITEM_TIME_FIELDS):
        if isinstance(types[name], TimestampType):
            timestamp = col(name)
        elif isinstance(types[name], NumericType):
            timestamp = epoch_time(col(name).cast("double"))
        else:
            timestamp = item_time(col(name).cast("string"))
        candidate = struct(lit(name).alias("time_field"), timestamp.alias("changed_at"))
        candidates.append(
            get(F.filter(array(candidate), lambda x: x["changed_at"].isNotNull()), 0)
        )
    return coalesce(
        *candidates, lit(None).cast(record(time_field=TEXT, changed_at=TIMESTAMP))
    )


def with_normalized_ids(items: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Set `id` to the first non-empty identifier, falling back to the SKU, then the row number by `order_by`.

    Also adds `id_source`, which records which of these was used, and the row number as `ordinal`.
    """
    identifier, sku = _id_candidates(items)
    id_source = (
        when(identifier.isNotNull(), "identifier")
        .when(sku.isNotNull(), "sku")
        .otherwise("position")
    )
    normalized_id = coalesce(identifier, sku, col("ordinal").cast("string"))
    return number_rows(items, order_by, "ordinal").withColumns(
        {"id_source": id_source, "id": normalized_id}
    )


def _id_candidates(items: DataFrame) -> list[Column]:
    return [
        nullif(_first_non_empty_string(items, names), lit(_NULL_LITERAL))
        for names in (ID_COLUMNS, ["sku"])
    ]


def listing_items(listings: DataFrame) -> DataFrame:
    """Convert listings to an item set in which duplicate keys resolve to the highest id."""
    return select_sync_columns(listings).withColumn("ordinal", col("id"))


def items_from_table(
    table: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Convert a table to an item set, selecting only its key, compared and time columns if it has any.

    Row order comes from a numeric `line_no`, falling back to a numeric `id`, then to read order.
    """
    names = existing_columns(
        table,
        map(
            str.lower, (*KEY_COLUMNS, *key_columns, *COMPARED_FIELDS, *ITEM_TIME_FIELDS)
        ),
    )
    numeric = {
        field.name.lower()
        for field in table.schema
        if isinstance(field.dataType, NumericType)
    }
    sort_key = next(
        (col(name) for name in ("line_no", "id") if name in numeric),
        monotonically_increasing_id(),
    )
    return _assign_ids(
        table.select(
            *map(column_named, names or table.columns), sort_key.alias("_order")
        )
    )


def read_csv_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as an item set of raw string values with lowercase column names.

    `path` may be a directory of part files with the same header, which are ordered by file name.
    """
    return _assign_ids(read_csv_as_strings(spark, path, "_order"))


def _assign_ids(df: DataFrame) -> DataFrame:
    """Assign ids like `with_normalized_ids` by `_order`, skipping the sort unless a row needs its row number."""
    natural_id = coalesce(*_id_candidates(df))
    id_columns = existing_columns(df, (*ID_COLUMNS, "sku"))
    if id_columns and df.drop("_order").filter(natural_id.isNull()).isEmpty():
        return df.withColumns({"id": natural_id, "ordinal": col("_order")}).drop(
            "_order"
        )
    numbered = with_normalized_ids(df, ["_order"]).drop("_order", "id_source")
    return numbered if id_columns else numbered.withMetadata("id", _ROW_NUMBERS)


def load_items(
    spark: SparkSession,
    csv_path: str | None = None,
    table_name: str | None = None,
    required: bool = False,
    key_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Load items from the CSV if it exists, falling back to the table or view, then to an empty DataFrame.

    With `required`, raise FileNotFoundError if neither source exists. Set it for any sync that deletes;
    otherwise a mistyped path would make every marketplace item look removed.
    """
    if csv_path and HadoopFileSystem(spark).exists(csv_path):
        return read_csv_items(spark, csv_path)
    if table_name and spark.catalog.tableExists(table_name):
        return items_from_table(spark.table(table_name), key_columns)
    message = f"Found no item source: CSV {csv_path!r}, table {table_name!r}"
    if required:
        raise FileNotFoundError(message)
    logger.warning(message)
    return create_empty_df(spark, record(id=TEXT))
