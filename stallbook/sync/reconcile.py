"""Reconcile local and remote items with one aggregation per side and one join that reuses their shuffles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from stallbook.functions.conditions import any_of, not_null
from stallbook.functions.numbers import loose_number, strict_number
from stallbook.functions.once import with_columns_no_pushdown
from stallbook.functions.status import normalized_status
from stallbook.functions.times import utc_midnight
from stallbook.schemas import TEXT
from stallbook.sources.frames import column_named
from stallbook.sync.items import (
    COMPARED_FIELDS,
    KEY_COLUMNS,
    change_time,
    item_key,
    listing_items,
)
from stallbook.sync.outcomes import action_columns, call_reason
from stallbook.sync.remote import report_items


def index_items(
    items: DataFrame,
    fields: Sequence[str],
    since: date | None = None,
    key_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Aggregate to one row per `item_key`, including null, with `rows` and `recent` counts and an `item` struct.

    `item` holds the `fields` of the last recent row, and is omitted if `fields` is empty. A key whose
    rows are all older than `since` stays in the index, so that it is not mistaken for a removed item.
    """
    is_recent = (
        lit(True)
        if since is None
        else change_time(items)["changed_at"] >= utc_midnight(since)
    )
    ordinal = (
        col("ordinal") if "ordinal" in items.columns else monotonically_increasing_id()
    )
    keyed_items = items.select(
        item_key(items, key_columns).alias("item_key"),
        struct(*map(column_named, fields)).alias("item"),
        is_recent.alias("is_recent"),
        ordinal.alias("ordinal"),
    )
    aggregates = [count("*").alias("rows"), count_if("is_recent").alias("recent")]
    if fields:
        aggregates.append(
            max_by("item", when(col("is_recent"), struct("ordinal"))).alias("item")
        )
    return keyed_items.groupBy("item_key").agg(*aggregates)


def join_indexes(
    local: DataFrame, remote: DataFrame, deletes: bool = True
) -> DataFrame:
    """Join two indexes on `item_key` into `local` and `remote` structs, with null for an unmatched side.

    Remote-only keys are included if `deletes` is set. Local keys with no recent rows are always excluded.
    """
    local = local.filter(not_null("item_key")).select(
        "item_key", "recent", col("item").alias("local")
    )
    remote = remote.filter(not_null("item_key")).select(
        "item_key", col("item").alias("remote")
    )
    joined = local.join(remote, "item_key", "full" if deletes else "left")
    return joined.filter(~col("recent").eqNullSafe(0)).drop("recent")


def build_listing_index(
    listings: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Index the listings by key, keeping the `id` and `fields` of the latest listing for each key."""
    return index_items(listing_items(listings), ["id", *fields])


def join_listings_to_reports(
    listings: DataFrame, reports: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Join the listing and inventory report indexes. All `fields` are shuffled, even if unused downstream."""
    return join_indexes(
        build_listing_index(listings, fields),
        index_items(report_items(reports), fields),
    )


def compared_values(joined: DataFrame, side: str) -> dict[str, Column]:
    """Return one side's compared fields, with status normalized, price numeric and null strings made empty."""
    types = {
        field.name.lower(): field.dataType for field in joined.schema[side].dataType
    }
    values = {}
    for name in filter(types.__contains__, COMPARED_FIELDS):
        value = col(side)[name]
        if name != "list_price":
            text = coalesce(value.cast("string"), lit(""))
            values[name] = normalized_status(text) if name == "status" else text
        elif types[name] == TEXT:
            values[name] = coalesce(strict_number(value), loose_number(value))
        else:
            values[name] = value.cast("double")
    return values


def field_diff_flags(joined: DataFrame) -> dict[str, Column]:
    """Return a null-safe inequality flag for each compared field present on both sides."""
    local = compared_values(joined, "local")
    remote = compared_values(joined, "remote")
    return {
        name: ~local[name].eqNullSafe(remote[name]) for name in local if name in remote
    }


def with_action(joined: DataFrame) -> DataFrame:
    """Add the `action` needed to bring the marketplace in sync: added, updated, skipped or deleted."""
    action = (
        when(col("local").isNull(), "deleted")
        .when(col("remote").isNull(), "added")
        .when(any_of(field_diff_flags(joined).values()), "updated")
        .otherwise("skipped")
    )
    return with_columns_no_pushdown(joined, {"action": action})


def planned_actions(joined: DataFrame) -> DataFrame:
    """Return the planned action rows without sending any requests."""
    action = col("action")
    return with_action(joined).select(
        action_columns(col("item_key"), action, call_reason(action == "deleted"))
    )
