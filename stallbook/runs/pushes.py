"""Classify connector responses from previous runs and build the retry queue of failing items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stallbook.operators.keyed import last_per_key
from stallbook.operators.skew import find_hot_keys, salted_join
from stallbook.sync.outcomes import reply_outcome

_RESULT_ORDER = ("answered_at", "result_id")


def classify_outcomes(results: DataFrame) -> DataFrame:
    """Deduplicate push results and classify each as one of the five sync actions, with its reason and error."""
    outcomes = results.drop("answered_at").distinct().withColumns(reply_outcome())
    return outcomes.select(
        "result_id", "run_id", "item_key", "action", "reason", "error"
    )


def build_retry_queue(results: DataFrame) -> DataFrame:
    """Return items whose latest push failed, with the count and start time of their consecutive failures.

    These are all failures after the item's last success, so there is no need to sort each item's history.
    """
    sort_key = struct(*_RESULT_ORDER)
    failures = results.filter(col("error").isNotNull()).drop("had_remote", "reply")
    last_successes = (
        results.filter(col("error").isNull())
        .groupBy("item_key")
        .agg(F.max(sort_key).alias("success"))
    )
    joined = salted_join(
        failures.distinct(),
        last_successes,
        ["item_key"],
        "left",
        find_hot_keys(failures, ["item_key"]),
    )
    consecutive_failures = joined.filter(
        col("success").isNull() | (sort_key > col("success"))
    ).drop("success")
    aggs = count("*").alias("failures"), F.min("answered_at").alias("failing_since")
    queue = last_per_key(consecutive_failures, ["item_key"], _RESULT_ORDER, *aggs)
    return queue.select(
        "item_key", "failures", "failing_since", "run_id", "call_kind", "error"
    )
