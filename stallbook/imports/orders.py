"""Merge sales from uploaded order reports, which a regular import ignores because the listings already exist."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallbook.functions.conditions import not_null
from stallbook.functions.status import has_status
from stallbook.functions.times import format_run_time
from stallbook.imports.rows import (
    AS_MARKETPLACE,
    RECORD_ORDER,
    parse_listing_rows,
    fill_missing_sku,
)
from stallbook.operators.keyed import last_per_key, prune_to_batch_keys
from stallbook.operators.skew import salted_join
from stallbook.schemas import BUSINESS_KEY, LISTINGS, SALE_FIELDS
from stallbook.session import checkpointed
from stallbook.sources.store import Store, WriteResult


def get_latest_sales(uploads: DataFrame) -> DataFrame:
    """Return the last reported sale with a positive price for each item number and SKU."""
    sales = parse_listing_rows(uploads, AS_MARKETPLACE).filter(
        (col("sold_price") > 0)
        & col("market_item_id").isNotNull()
        & has_status("sold")
        & ~col("rejected")
    )
    sale_details = fill_missing_sku(sales).select(
        *BUSINESS_KEY, *RECORD_ORDER, *SALE_FIELDS
    )
    return last_per_key(sale_details, BUSINESS_KEY, RECORD_ORDER)


def merge_orders(
    store: Store, uploads: DataFrame, run_time: datetime | None = None
) -> WriteResult:
    """Mark active listings with a reported sale as sold. Return the updated listings with `file_id` and `row_no`."""
    sales = checkpointed(get_latest_sales(uploads))
    with store.transaction() as transaction:
        active_listings = (
            transaction.read(LISTINGS)
            .filter(has_status("listed"))
            .filter(not_null(*BUSINESS_KEY))
        )
        candidates = prune_to_batch_keys(active_listings, sales, BUSINESS_KEY).drop(
            *SALE_FIELDS
        )
        sold_listings = salted_join(candidates, sales, BUSINESS_KEY).withColumns(
            {"status": lit("sold"), "last_updated": lit(format_run_time(run_time))}
        )
        return transaction.merge(
            LISTINGS, sold_listings.select(*LISTINGS.columns, "file_id", "row_no")
        )
