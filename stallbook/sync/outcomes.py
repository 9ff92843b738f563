"""Build action rows and map raw connector replies to one of the five actions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, lit, when

from stallbook.schemas import TEXT, record

SUCCESS_ACTIONS = ("added", "updated", "skipped", "deleted")
ACTIONS = (*SUCCESS_ACTIONS, "errors")

ACTION_SCHEMA = record(id=TEXT, action=TEXT, reason=TEXT, error=TEXT)

# Reply value for a call that succeeded without reporting a specific action.
PLAIN_SUCCESS = "true"


def action_columns(
    key: Column | str,
    action: Column | str,
    reason: Column | str,
    error: Column | str = "",
) -> list:
    """Return the columns of an action row. Strings are treated as literals, not column names."""
    return [
        lit(value).alias(name)
        for name, value in zip(ACTION_SCHEMA.names, (key, action, reason, error))
    ]


def call_reason(is_delete: Column) -> Column:
    """Return the `reason` value for a delete or upsert call."""
    return when(is_delete, "reconcile-delete").otherwise("upsert")


def reply_outcome(
    upsert_name: str = "upsert_remote_item", delete_name: str = "delete_remote_item"
) -> dict[str, Column]:
    """Derive `action`, `reason` and `error` from a call's `call_kind`, `had_remote`, `reply` and `error`.

    Any non-null error, even an empty one, marks the call as failed and sets the reason to the adapter function's
    name. A reply that is not recognized for its call kind counts as skipped.
    """
    reply = col("reply")
    failed = col("error").isNotNull()
    is_delete = col("call_kind") == "delete"
    action = (
        when(failed, "errors")
        .when(
            is_delete,
            when(reply.isin(PLAIN_SUCCESS, "deleted"), "deleted").otherwise("skipped"),
        )
        .when(
            reply == PLAIN_SUCCESS,
            when(col("had_remote"), "updated").otherwise("added"),
        )
        .when(reply.isin(*SUCCESS_ACTIONS), reply)
        .otherwise("skipped")
    )
    adapter_name = when(is_delete, delete_name).otherwise(upsert_name)
    return {
        "action": action,
        "reason": when(failed, adapter_name).otherwise(call_reason(is_delete)),
        "error": coalesce("error", lit("")),
    }


@cache
def action_counts() -> tuple[Column, ...]:
    """Return aggregate expressions that count the rows for each action."""
    return tuple(
        count(when(col("action") == action, 1)).alias(action) for action in ACTIONS
    )
