"""Inventory reports: sell-through, stock aging and daily open listings."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from stallbook.functions.money import money_sum
from stallbook.functions.status import has_status
from stallbook.functions.times import iso_date
from stallbook.operators.calendars import fill_missing_days
from stallbook.operators.medians import histogram_median, build_ranked_histogram

# Inclusive upper bound of each age band, in days. The oldest band is unbounded.
AGE_LIMITS = (30, 90, 180, 365)


def compute_sell_through(listings: DataFrame) -> DataFrame:
    """Compute status counts, sell-through rate, return rate and median days to sell by category and condition."""
    keys = ["category", "condition"]
    statuses = ("listed", "sold", "returned", "archived")
    days_to_sell = when(
        has_status("sold"), datediff(iso_date("sold_date"), iso_date("list_date"))
    )
    counts = [count_if(has_status(status)).alias(status) for status in statuses]
    with_days = listings.withColumn("days", days_to_sell)
    histogram = build_ranked_histogram(
        with_days, keys, when(col("days") >= 0, col("days")), *counts
    )
    totals = {status: F.sum(status) for status in statuses}
    return histogram.groupBy(keys).agg(
        *[totals[status].alias(status) for status in statuses],
        try_divide(totals["sold"], sum(totals.values())).alias("sell_through"),
        try_divide(totals["returned"], totals["sold"] + totals["returned"]).alias(
            "return_rate"
        ),
        histogram_median().alias("median_days"),
    )


def compute_stock_aging(listings: DataFrame, report_day: date) -> DataFrame:
    """Compute active listing counts, units and inventory value by category and age band as of `report_day`."""
    age = col("age")
    band = when(age.isNull() | (age < 0), "unknown")
    for previous_limit, limit in zip((-1, *AGE_LIMITS), AGE_LIMITS):
        band = band.when(age <= limit, f"{previous_limit + 1}-{limit}")
    return (
        listings.filter(has_status("listed"))
        .withColumn("age", datediff(lit(report_day), iso_date("list_date")))
        .groupBy("category", band.otherwise(f"over {AGE_LIMITS[-1]}").alias("age_band"))
        .agg(
            count("*").alias("listings"),
            F.sum(zeroifnull("quantity")).alias("units"),
            money_sum("list_price").alias("asking_total"),
            money_sum("cost_of_goods").alias("cost_total"),
        )
    )


def count_open_per_day(listings: DataFrame, report_day: date) -> DataFrame:
    """Count listings opened, closed and still open per category and day, through `report_day`.

    The open count is a running sum of open and close events, which avoids exploding listings into one row per day.
    """
    opened_on = col("opened_on")
    closed_on = col("closed_on")
    intervals = listings.filter(has_status("listed", "sold")).withColumns(
        {
            "opened_on": iso_date("list_date"),
            "closed_on": when(has_status("sold"), iso_date("sold_date")),
        }
    )
    event_dates = when(
        has_status("listed") | (closed_on >= opened_on), array(opened_on, closed_on)
    )
    daily = (
        intervals.select("category", posexplode(event_dates).alias("end", "stock_day"))
        .filter(col("stock_day") <= lit(report_day))
        .groupBy("category", "stock_day")
        .agg(
            count_if(col("end") == 0).alias("opened"),
            count_if(col("end") == 1).alias("closed"),
        )
    )
    open_count = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("category").orderBy("stock_day")
    )
    return fill_missing_days(
        daily, "category", "stock_day", until=lit(report_day)
    ).withColumn("open_at_end", open_count)
