"""Parse per-SKU offer responses into sightings: one typed row per offer in each response."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    posexplode_outer,
    transform,
    try_variant_get,
    when,
)

from stallbook.functions.documents import parse_json_object
from stallbook.functions.numbers import strict_number, whole_number
from stallbook.functions.once import bind, with_columns_no_pushdown
from stallbook.functions.times import format_utc_iso

SIGHTING_ORDER = ("fetched_at", "response_id", "position")

# Numbers arrive as JSON numbers or strings, so all leaf fields are read as strings and converted individually.
_OFFER_SCHEMA = """struct<
    offerId: string, listingId: string, marketplaceId: string, format: string, listingStatus: string,
    availableQuantity: string, soldQuantity: string,
    pricingSummary: struct<price: struct<value: string, currency: string>>
>"""


def parse_replies(responses: DataFrame) -> DataFrame:
    """Add `offers` and `problem` (http_error, unreadable or null) columns. Keep `body` only for failed responses."""
    succeeded = col("http_status") < 400
    problem = when(~succeeded, "http_error").when(col("offers").isNull(), "unreadable")
    error_cols = {"problem": problem, "body": when(problem.isNotNull(), col("body"))}
    return with_columns_no_pushdown(
        responses, {"offers": when(succeeded, _parse_offers())}
    ).withColumns(error_cols)


@cache
def _parse_offers() -> Column:
    # One malformed entry fails the typed parse of the whole array, so fall back to parsing each entry. A variant
    # distinguishes an object from a string that looks like one, but cannot hold an object with duplicate keys.
    return coalesce(
        _parse_offer_list(_OFFER_SCHEMA, lambda entry: entry),
        _parse_offer_list(
            "variant", lambda entry: try_variant_get(entry, "$", _OFFER_SCHEMA)
        ),
        _parse_offer_list(
            "string",
            lambda entry: when(entry.startswith("{"), from_json(entry, _OFFER_SCHEMA)),
        ),
    )


def _parse_offer_list(
    entry_type: str, parse_entry: Callable[[Column], Column]
) -> Column:
    """Return the offers in `body`, or null if unparseable. Malformed entries become null without affecting others."""

    def extract_offers(response: Column) -> Column:
        return when(
            response.isNotNull(),
            coalesce(transform(response["offers"], parse_entry), array()),
        )

    return bind(
        parse_json_object("body", f"offers array<{entry_type}>"), extract_offers
    )


def extract_sightings(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per offer, with the `SIGHTING_ORDER` and offers table columns."""
    exploded = parsed_responses.select(
        "*", posexplode_outer("offers").alias("index", "offer")
    )
    return exploded.filter(col("offer").isNotNull()).select(
        "fetched_at",
        "response_id",
        (col("index") + 1).alias("position"),
        col("offer.offerId").alias("offer_id"),
        "sku",
        col("offer.listingId").alias("listing_id"),
        col("offer.marketplaceId").alias("marketplace_id"),
        col("offer.format").alias("format"),
        col("offer.listingStatus").alias("listing_status"),
        whole_number("offer.availableQuantity").alias("available_quantity"),
        whole_number("offer.soldQuantity").alias("sold_quantity"),
        strict_number("offer.pricingSummary.price.value").alias("price_value"),
        col("offer.pricingSummary.price.currency").alias("price_currency"),
        format_utc_iso("fetched_at").alias("last_seen_at"),
    )


def sightings(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id` and extract their offer sightings."""
    return extract_sightings(parse_replies(responses.dropDuplicates(["response_id"])))


def failures(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that an upsert would quarantine, each with its `problem`."""
    failed = parse_replies(responses).filter(col("problem").isNotNull())
    return failed.select(
        "response_id", "sku", "fetched_at", "http_status", "problem"
    ).distinct()
