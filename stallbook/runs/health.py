"""Sync run health metrics: completions, failures, durations and overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.times import item_time, seconds_between, to_utc_date
from stallbook.operators.medians import histogram_median, build_ranked_histogram
from stallbook.operators.ordering import with_window_columns, sum_before


def compute_daily_health(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute total, open and failed run counts and the exact median duration by UTC start date and source.

    Unparseable timestamps are treated as null, and a run that ends before it starts has no duration.
    """
    failed_run_ids = (
        results.filter(col("error").isNotNull())
        .select(col("run_id").alias("id"))
        .distinct()
    )
    enriched_runs = (
        runs.join(failed_run_ids.withColumn("failed", lit(True)), "id", "left")
        .withColumns({"start": item_time("started_at"), "end": item_time("ended_at")})
        .withColumns(
            {
                "run_day": to_utc_date("start"),
                "seconds": seconds_between("start", "end"),
            }
        )
    )
    aggs = {
        "runs": count("*"),
        "open_runs": count_if(col("end").isNull()),
        "failed_runs": count("failed"),
        "items_seen": F.sum(zeroifnull("items_seen")),
    }
    keys = ["run_day", "source"]
    duration = when(col("seconds") >= 0, col("seconds"))
    histogram = build_ranked_histogram(
        enriched_runs, keys, duration, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return histogram.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in aggs],
        histogram_median().alias("median_sec"),
        F.max("value").alias("max_sec"),
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find finished runs that started while others from the same source were `running`, risking duplicate pushes.

    Each run emits +1 at its start and -1 at its end, so a running sum (sweep line) replaces a self-join.
    When timestamps tie, end events sort first, followed by start events in id order.
    """
    parsed_runs = runs.withColumns(
        {"start": item_time("started_at"), "end": item_time("ended_at")}
    )
    deltas = [
        struct(col(name).alias("at"), lit(delta).alias("step"))
        for name, delta in (("start", 1), ("end", -1))
    ]
    events = parsed_runs.select(
        "id", "source", inline(when(col("start") < col("end"), array(*deltas)))
    )
    return (
        with_window_columns(
            events,
            ["source"],
            ["at", "step", "id"],
            {"running": sum_before(col("step"))},
        )
        .filter((col("step") > 0) & (col("running") > 0))
        .select(
            col("id").alias("run_id"), "source", col("at").alias("began_at"), "running"
        )
    )
