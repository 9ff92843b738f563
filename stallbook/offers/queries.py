"""Run the offers job and its audits against a data directory. The job writes to a scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.offers import audits
from stallbook.offers.job import get_current_offers, upsert_responses
from stallbook.offers.replies import failures, sightings
from stallbook.schemas import INVENTORY_REPORTS, LISTINGS, OFFER_RESPONSES, OFFERS
from stallbook.sources.datasets import load, create_scratch_store

REFRESH_CUTOFF = date(2025, 12, 1)


def _load_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_offers(
        load(spark, data_dir, OFFERS), load(spark, data_dir, OFFER_RESPONSES)
    )


def offer_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per offer occurrence in the responses."""
    return sightings(load(spark, data_dir, OFFER_RESPONSES)).drop("fetched_at")


def failed_offer_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed or unparseable responses, whose SKUs need to be refetched."""
    return failures(load(spark, data_dir, OFFER_RESPONSES))


def upsert_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the offers table and return the updated table."""
    store = create_scratch_store(spark, data_dir, OFFERS)
    upsert_responses(store, load(spark, data_dir, OFFER_RESPONSES))
    return store.read(OFFERS)


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price changes found in the responses."""
    return audits.find_price_changes(sightings(load(spark, data_dir, OFFER_RESPONSES)))


def offer_listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active offers that do not match the seller's listings, such as offers for items already sold."""
    return audits.find_listing_drift(
        _load_current_offers(spark, data_dir), load(spark, data_dir, LISTINGS)
    )


def offer_refresh_queue(
    spark: SparkSession, data_dir: str, cutoff: date = REFRESH_CUTOFF
) -> DataFrame:
    """Return SKUs with stale active offers that should be refetched."""
    return audits.build_refresh_queue(_load_current_offers(spark, data_dir), cutoff)


def sku_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the available units per SKU across listings, inventory reports and stored offers."""
    return audits.reconcile_stock(
        *(
            load(spark, data_dir, table)
            for table in (LISTINGS, INVENTORY_REPORTS, OFFERS)
        )
    )
