"""Derive each listing's status history from the edit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, lit, when

from stallbook.functions.conditions import not_null
from stallbook.functions.text import blank_to_null
from stallbook.listings.effects import EDIT_ORDER
from stallbook.operators.ordering import (
    with_window_columns,
    following,
    previous,
    sum_before,
)
from stallbook.operators.skew import find_hot_keys
from stallbook.session import checkpointed


def build_status_history(listings: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing and status period, with its `version` and validity interval.

    A listing's history starts with its stored status and ends at its first delete.
    """
    action = col("action")
    new_status = (
        when(action == "edit", blank_to_null("form.status"))
        .when(action == "sold", "sold")
        .when(action == "relist", "listed")
        .otherwise("deleted")
    )
    events = edit_log.filter(action.isin("edit", "sold", "relist", "delete")).filter(
        not_null("listing_id")
    )
    events = events.select(
        "listing_id",
        *EDIT_ORDER,
        new_status.alias("status"),
        (action == "delete").alias("is_delete")
    )
    keys = ["listing_id"]
    hot_keys = find_hot_keys(events, keys)

    # Treat the stored status as an event with a null timestamp so that it sorts first.
    initial_statuses = listings.select(col("id").alias("listing_id"), "status")
    is_initial = col("edit_id").isNull()
    lookback_exprs = {
        "status_before": previous(col("status")),
        "starts_before": sum_before(is_initial),
        "deletes_before": sum_before(col("is_delete")),
    }
    timeline = initial_statuses.unionByName(events.distinct(), allowMissingColumns=True)
    listing_exists = (col("starts_before") > 0) & (col("deletes_before") == 0)
    changes = (
        with_window_columns(timeline, keys, EDIT_ORDER, lookback_exprs, hot_keys)
        .filter(is_initial | (listing_exists & ~equal_null("status", "status_before")))
        .select("listing_id", "status", *EDIT_ORDER)
    )

    period_exprs = {
        "earlier": sum_before(lit(1)),
        "valid_to": following(col("edited_at")),
    }
    # Checkpoint only with hot keys, where `changes` is read several times. Otherwise both windows share one shuffle.
    periods = with_window_columns(
        checkpointed(changes) if hot_keys else changes,
        keys,
        EDIT_ORDER,
        period_exprs,
        hot_keys,
    )
    return periods.select(
        "listing_id",
        (col("earlier") + 1).alias("version"),
        "status",
        col("edited_at").alias("valid_from"),
        "valid_to",
    )
