"""Sales reports. Each pre-aggregates to avoid skew from a dominant category or buyer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    first,
    inline,
    left,
    lit,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from stallbook.functions.conditions import not_null
from stallbook.functions.money import (
    cents,
    cents_to_dollars,
    money_sum,
    net_profit_cents,
)
from stallbook.functions.status import has_status
from stallbook.functions.text import blank_to_null, folded
from stallbook.functions.times import iso_date
from stallbook.operators.calendars import fill_missing_days
from stallbook.schemas import TEXT, record
from stallbook.sources.frames import create_single_row_df

TRAILING_DAYS = 30

# Grouping columns for each aggregation level of a category/month report.
_LEVELS = {
    "detail": ("category", "sale_month"),
    "category": ("category",),
    "month": ("sale_month",),
    "total": (),
}


def get_sales(listings: DataFrame) -> DataFrame:
    """Return sold listings with `sale_day`, `sale_month` and `buyer`, each null if its source is missing or invalid."""
    sold = listings.filter(has_status("sold")).withColumn(
        "sale_day", iso_date("sold_date")
    )
    return sold.withColumns(
        {
            "sale_month": _format_month("sale_day"),
            "buyer": blank_to_null(folded("buyer_username")),
        }
    )


def _format_month(date_col: str) -> Column:
    return left(col(date_col).cast("string"), lit(len("YYYY-MM")))


def with_subtotals(detail: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate category/month rows at all four levels. The grand total is returned even for empty input."""
    keys = _LEVELS["detail"]
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *[when(lit(key in level_keys), col(key)).alias(key) for key in keys]
        )
        for level, level_keys in _LEVELS.items()
    ]
    expanded = detail.select(
        inline(array(*grouping_sets)),
        *[name for name in detail.columns if name not in keys]
    )
    empty_total = create_single_row_df(
        detail.sparkSession, record(level=TEXT), level="total"
    )
    return (
        expanded.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*aggs)
    )


def compute_profit_and_loss(listings: DataFrame) -> DataFrame:
    """Compute sales, fees, cost of goods and profit by category and month of sale, with subtotals."""
    amounts = {
        "gross_sales": cents("sold_price"),
        "market_fees": cents("market_fees"),
        "cost_of_goods": cents("cost_of_goods"),
        "net_profit": net_profit_cents(),
    }
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    detail = (
        get_sales(listings)
        .groupBy("category", "sale_month")
        .agg(count("*").alias("sold"), *sums)
    )
    totals = [cents_to_dollars(F.sum(name)).alias(name) for name in amounts]
    return with_subtotals(detail, zeroifnull(F.sum("sold")).alias("sold"), *totals)


def _totals_in_cents() -> list[Column]:
    return [
        count("*").alias("sold"),
        F.sum(cents("sold_price")).alias("gross"),
        F.sum(net_profit_cents()).alias("profit"),
    ]


def compute_daily_trend(listings: DataFrame) -> DataFrame:
    """Compute sales, trailing 30-day sales and cumulative profit per category and calendar day."""
    daily = (
        get_sales(listings)
        .filter(not_null("sale_day"))
        .groupBy("category", "sale_day")
        .agg(*_totals_in_cents())
    )
    category_window = Window.partitionBy("category").orderBy("sale_day")
    trailing_window = category_window.rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    return fill_missing_days(daily, "category", "sale_day").select(
        "category",
        "sale_day",
        "sold",
        cents_to_dollars("gross").alias("gross_sales"),
        cents_to_dollars("profit").alias("net_profit"),
        cents_to_dollars(F.sum("gross").over(trailing_window)).alias("gross_sales_30d"),
        cents_to_dollars(F.sum("profit").over(category_window)).alias(
            "net_profit_to_date"
        ),
    )


def get_top_skus(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most profitable SKUs in each category, breaking ties by ascending SKU.

    Spark pushes the limit on `place` below the shuffle, so each task shuffles only its own
    top SKUs per category.
    """
    sku_totals = (
        get_sales(listings)
        .filter(col("sku") != "")
        .groupBy("category", "sku")
        .agg(*_totals_in_cents())
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("profit"), "sku")
    )
    top_skus = sku_totals.withColumn("place", rank).filter(col("place") <= top_n)
    dollar_cols = cents_to_dollars("gross").alias("gross_sales"), cents_to_dollars(
        "profit"
    ).alias("net_profit")
    return top_skus.select("category", "sku", "place", "sold", *dollar_cols)


def aggregate_orders(listings: DataFrame) -> DataFrame:
    """Aggregate sold listings by order, returning the first non-empty buyer, earliest sale date and totals."""
    id_with_buyer = when(col("buyer_username") != "", col("id"))
    return (
        get_sales(listings)
        .filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(
            count("*").alias("listings"),
            min_by("buyer_username", id_with_buyer).alias("buyer_username"),
            F.min("sale_day").alias("order_day"),
            money_sum("sold_price").alias("gross_sales"),
            money_sum("shipping_cost_buyer").alias("shipping_charged"),
            money_sum("tax_collected").alias("tax_collected"),
            cents_to_dollars(F.sum(net_profit_cents())).alias("net_profit"),
        )
    )


def compute_cohorts(listings: DataFrame) -> DataFrame:
    """Group buyers into cohorts by month of first purchase and compute monthly retention."""
    monthly = (
        get_sales(listings)
        .filter(not_null("sale_day", "buyer"))
        .groupBy("buyer", trunc("sale_day", "month").alias("month"))
        .agg(count("*").alias("sold"), F.sum(cents("sold_price")).alias("gross"))
    )
    # In both windows, a partition holds at most one row per calendar month.
    with_cohort = monthly.withColumn(
        "first", F.min("month").over(Window.partitionBy("buyer"))
    )
    months_later = (
        (year("month") - year("first")) * 12 + month("month") - month("first")
    )
    cohort_size = first("buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_later")
    )
    return (
        with_cohort.groupBy(
            _format_month("first").alias("cohort_month"),
            months_later.alias("months_later"),
        )
        .agg(
            count("*").alias("buyers"),
            F.sum("sold").alias("sold"),
            cents_to_dollars(F.sum("gross")).alias("gross_sales"),
        )
        .withColumn("retention", col("buyers") / cohort_size)
    )
