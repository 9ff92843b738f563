"""Offer audits: price changes, listing drift, stale offers and stock reconciliation."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    try_divide,
    when,
    zeroifnull,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.status import has_status
from stallbook.functions.times import item_time, utc_midnight
from stallbook.offers.replies import SIGHTING_ORDER
from stallbook.operators.keyed import last_per_key, prune_to_batch_keys
from stallbook.operators.ordering import with_window_columns, previous
from stallbook.operators.skew import salted_join
from stallbook.schemas import BUSINESS_KEY
from stallbook.session import checkpointed
from stallbook.sync.reconcile import index_items
from stallbook.sync.remote import report_items


def _filter_active(offers: DataFrame) -> DataFrame:
    return offers.filter(col("listing_status") == "ACTIVE")


def find_price_changes(sightings: DataFrame) -> DataFrame:
    """Return sightings whose price differs from the offer's previous price in the same currency."""
    partition_keys = ["offer_id", "price_currency"]
    priced = sightings.filter(not_null(*partition_keys, "price_value"))
    prices = priced.select(
        *SIGHTING_ORDER, *partition_keys, col("price_value").alias("new_price")
    )
    with_old_price = with_window_columns(
        checkpointed(prices),
        partition_keys,
        SIGHTING_ORDER,
        {"old_price": previous(col("new_price"))},
    )
    return with_old_price.filter(col("old_price") != col("new_price")).select(
        "response_id",
        "position",
        *partition_keys,
        col("fetched_at").alias("changed_at"),
        "old_price",
        "new_price",
        try_divide("new_price", "old_price").alias("price_ratio"),
    )


def find_listing_drift(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Return active offers that do not match the latest listing for their item ID and SKU, with the reason."""
    active = (
        _filter_active(offers)
        .filter(not_null("offer_id"))
        .withColumnRenamed("listing_id", "market_item_id")
    )
    active = checkpointed(
        active.select(
            "offer_id",
            *BUSINESS_KEY,
            "price_value",
            "price_currency",
            "available_quantity",
        )
    )
    stored = listings.select(
        "id", *BUSINESS_KEY, "status", "list_price", "quantity"
    ).filter(not_null(*BUSINESS_KEY))
    latest_listings = last_per_key(
        prune_to_batch_keys(stored, active, BUSINESS_KEY), BUSINESS_KEY, ["id"]
    )
    problem = (
        when(col("id").isNull(), "no_listing")
        .when(~col("status").eqNullSafe("listed"), "not_listed")
        .when(
            (col("price_currency") == "USD")
            & (col("price_value") != col("list_price")),
            "price",
        )
        .when(col("available_quantity") != col("quantity"), "quantity")
    )
    return (
        salted_join(active, latest_listings, BUSINESS_KEY, "left")
        .select(
            "offer_id", "sku", col("id").alias("local_id"), problem.alias("problem")
        )
        .filter(not_null("problem"))
    )


def build_refresh_queue(offers: DataFrame, cutoff: date) -> DataFrame:
    """Return SKUs with an active offer whose `last_seen_at` is before `cutoff`, missing or unparseable."""
    seen_at = col("seen_at")
    return (
        _filter_active(offers)
        .filter(col("sku") != "")
        .withColumn("seen_at", item_time("last_seen_at"))
        .groupBy("sku")
        .agg(
            count("*").alias("active_offers"),
            count_if(seen_at.isNull() | (seen_at < utc_midnight(cutoff))).alias(
                "stale_offers"
            ),
            F.min(seen_at).alias("oldest_seen_at"),
        )
        .filter(col("stale_offers") > 0)
    )


def reconcile_stock(
    listings: DataFrame, reports: DataFrame, offers: DataFrame
) -> DataFrame:
    """Sum the available units per SKU in the listings, reports and offers, and flag whether the totals match."""
    reported = index_items(report_items(reports), ["sku", "available_quantity"]).filter(
        not_null("item_key")
    )
    sources = {
        "local_units": (listings.filter(has_status("listed")), "quantity"),
        "report_units": (reported.select("item.*"), "available_quantity"),
        "offer_units": (_filter_active(offers), "available_quantity"),
    }
    source_dfs = [
        df.select("sku", zeroifnull(units_col).alias(name))
        for name, (df, units_col) in sources.items()
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    totals = (
        unioned.filter(col("sku") != "")
        .groupBy("sku")
        .agg(*[F.sum(name).alias(name) for name in sources])
    )
    quantities = [zeroifnull(name) for name in sources]
    return totals.withColumn("agrees", least(*quantities) == greatest(*quantities))
