"""Approximate metrics from mergeable sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.numbers import is_finite
from stallbook.reports.sales import get_sales, with_subtotals

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
CATCH_ALL_SHARE = 0.0002

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14
# Limits a quantile's rank error to 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
_SKETCH_GROUPS = 256


def estimate_distinct_buyers(listings: DataFrame) -> DataFrame:
    """Estimate distinct buyers by category and month, merging sketches for the subtotals."""
    sketch = hll_sketch_agg("buyer", _BUYER_SKETCH_BITS).alias("sketch")
    grouped_sales = (
        get_sales(listings).filter(not_null("buyer")).groupBy("category", "sale_month")
    )
    return with_subtotals(
        grouped_sales.agg(count("*").alias("sold"), sketch),
        zeroifnull(F.sum("sold")).alias("sold"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the sold price `QUANTILES` by category and condition, for use as a price guide."""
    prices = percentile_approx(
        "sold_price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        col("prices")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        get_sales(listings)
        .filter(is_finite("sold_price") & (col("sold_price") > 0))
        .groupBy("category", "condition")
        .agg(count("*").alias("sold"), prices.alias("prices"))
        .select("category", "condition", "sold", *quantile_cols)
    )


def find_frequent_skus(
    listings: DataFrame, min_share: float = CATCH_ALL_SHARE
) -> DataFrame:
    """Return every SKU used by at least `min_share` of listings with a SKU, and none below half that share.

    A frequent-items sketch with m counters has an error below 4/m of the total. The sketch is sized to keep
    the error below a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    num_counters = round(16 / min_share)
    top_k = round(2 / min_share)
    skus = listings.select("sku").filter(col("sku") != "")
    sketch = call_function("approx_top_k_accumulate", col("sku"), lit(num_counters))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    top_skus = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        skus.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("sku").alias("total"))
        # Group by a constant: without a grouping key, Spark's merge fails in tasks that receive no sketch.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_skus).alias("sku", "listings"), "total")
        .filter(col("listings") >= 0.75 * min_share * col("total"))
    )
