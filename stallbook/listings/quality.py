"""Data quality checks for listing defects that affect imports, syncs and reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.status import STATUSES, has_status, has_no_sale
from stallbook.functions.text import is_blank
from stallbook.functions.times import iso_date
from stallbook.schemas import BUSINESS_KEY, LISTING_VALUES, LISTINGS, TEXT


def _row_checks() -> dict[str, Column]:
    listed_on = col("listed_on")
    sold_on = col("sold_on")
    numeric_columns = [
        name
        for name, data_type in LISTINGS.types(*LISTING_VALUES).items()
        if data_type != TEXT
    ]
    return {
        "no_item_id": has_status("listed") & is_blank("market_item_id"),
        "odd_item_id": col("market_item_id").rlike("[^0-9]"),
        "unknown_status": col("status").isNull() | ~has_status(*STATUSES),
        "sold_without_sale": has_status("sold") & has_no_sale(),
        "bad_date": (~is_blank("list_date") & listed_on.isNull())
        | (~is_blank("sold_date") & sold_on.isNull()),
        "sold_before_listed": sold_on < listed_on,
        "negative_number": least(*numeric_columns) < 0,
    }


def build_quality_report(listings: DataFrame) -> DataFrame:
    """Return one row per check, with the number of failing listings and the lowest failing id.

    Row-level checks share a single scan. The duplicate key check needs one aggregation over the key columns.
    """
    check_aggs = [
        struct(
            lit(name).alias("check_name"),
            count_if(is_failing).alias("failing"),
            F.min(when(is_failing, col("id"))).alias("first_id"),
        )
        for name, is_failing in _row_checks().items()
    ]
    with_dates = listings.withColumns(
        {"listed_on": iso_date("list_date"), "sold_on": iso_date("sold_date")}
    )
    row_check_results = with_dates.agg(array(*check_aggs).alias("results")).select(
        inline("results")
    )
    duplicate_key_result = (
        listings.filter(not_null(*BUSINESS_KEY))
        .groupBy(*BUSINESS_KEY)
        .agg(count("*").alias("holders"), F.min("id").alias("id"))
        .filter(col("holders") > 1)
        .agg(
            zeroifnull(F.sum("holders")).alias("failing"), F.min("id").alias("first_id")
        )
    )
    return row_check_results.unionByName(
        duplicate_key_result.withColumn("check_name", lit("repeated_key"))
    )
