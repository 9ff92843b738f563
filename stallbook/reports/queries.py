"""Report queries over the listings in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.listings.search import ListingFilter
from stallbook.reports import dashboard, estimates, sales, stock
from stallbook.schemas import LISTINGS
from stallbook.sources.datasets import load

REPORT_DAY = date(2025, 11, 1)

DASHBOARD_FILTERS = {
    "all": ListingFilter(),
    "default": ListingFilter(("listed", "draft")),
    "home": ListingFilter(("listed", "sold"), category="home"),
}


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active and sold listing counts, gross sales and net profit for each dashboard filter."""
    return dashboard.kpis(load(spark, data_dir, LISTINGS), DASHBOARD_FILTERS)


def profit_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and loss by category and month of sale, with subtotals."""
    return sales.compute_profit_and_loss(load(spark, data_dir, LISTINGS))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category, with a trailing 30-day sum and cumulative profit."""
    return sales.compute_daily_trend(load(spark, data_dir, LISTINGS))


def top_skus_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable SKUs in each category."""
    return sales.get_top_skus(load(spark, data_dir, LISTINGS))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sold listings into per-order totals."""
    return sales.aggregate_orders(load(spark, data_dir, LISTINGS))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention by month of first purchase."""
    return sales.compute_cohorts(load(spark, data_dir, LISTINGS))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell-through rate and median days to sell, by category and condition."""
    return stock.compute_sell_through(load(spark, data_dir, LISTINGS))


def stock_aging(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return active listing counts and inventory value by category and age band."""
    return stock.compute_stock_aging(load(spark, data_dir, LISTINGS), report_day)


def open_listings_per_day(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Count open listings per category and day."""
    return stock.count_open_per_day(load(spark, data_dir, LISTINGS), report_day)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and month, with subtotals."""
    return estimates.estimate_distinct_buyers(load(spark, data_dir, LISTINGS))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sold price quantiles by category and condition."""
    return estimates.estimate_price_quantiles(load(spark, data_dir, LISTINGS))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all SKUs, which are shared by too many listings to be safe as join or deduplication keys."""
    return estimates.find_frequent_skus(load(spark, data_dir, LISTINGS))
