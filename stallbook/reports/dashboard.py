"""Dashboard KPIs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from stallbook.functions.money import (
    cents,
    currency_text,
    cents_to_dollars,
    net_profit_cents,
)
from stallbook.functions.status import has_status
from stallbook.listings.search import ListingFilter


@cache
def contributions() -> dict[str, Column]:
    """Return a listing's contribution to each KPI. Amounts are in whole cents so they can be subtracted exactly."""
    is_sold = has_status("sold")
    return {
        "listings": lit(1),
        "active_listings": when(has_status("listed"), 1).otherwise(0),
        "sold": when(is_sold, 1).otherwise(0),
        "gross_cents": when(is_sold, cents("sold_price")).otherwise(0.0),
        "profit_cents": when(is_sold, net_profit_cents()).otherwise(0.0),
    }


def convert_to_dollars(totals: DataFrame) -> DataFrame:
    """Replace the totals in cents with `gross_sales` and `net_profit` in dollars."""
    dollar_cols = {
        "gross_sales": cents_to_dollars("gross_cents"),
        "net_profit": cents_to_dollars("profit_cents"),
    }
    return totals.withColumns(dollar_cols).drop("gross_cents", "profit_cents")


def kpis(listings: DataFrame, filters: dict[str, ListingFilter]) -> DataFrame:
    """Return one row of KPIs per named filter, even if no listings match. All filters share a single scan."""
    metrics = contributions()
    conditions = [
        listing_filter.condition(listings.sparkSession)
        for listing_filter in filters.values()
    ]
    listing_metrics = listings.select(
        *[
            condition.alias(f"passes_{index}")
            for index, condition in enumerate(conditions)
        ],
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    filter_aggs = [
        struct(
            lit(filter_name).alias("filter_name"),
            *[
                zeroifnull(F.sum(when(col(f"passes_{index}"), col(name)))).alias(name)
                for name in metrics
            ],
        )
        for index, filter_name in enumerate(filters)
    ]
    totals = listing_metrics.agg(array(*filter_aggs).alias("figures")).select(
        inline("figures")
    )
    formatted_cols = {
        f"{name}_text": currency_text(name) for name in ("gross_sales", "net_profit")
    }
    return (
        convert_to_dollars(totals)
        .withColumnRenamed("listings", "matched")
        .withColumns(formatted_cols)
    )
