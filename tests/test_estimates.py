"""Tests for sketches against exact results, at sizes that force approximation and on edge-case and empty data."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, concat, lit, when

from stallbook.reports import estimates, queries
from stallbook.reports.sql import LEVEL, SALES
from stallbook.schemas import LISTINGS
from stallbook.sync.audits import estimate_size
from stallbook.sync.queries import approx_sync_size
from stallbook.sync.sql import SYNC_LISTINGS
from tests.support import make_df, reports, run_sql, values


def make_listings_df(spark, num_rows, **columns):
    return (
        spark.range(num_rows)
        .withColumns(columns)
        .unionByName(make_df(spark, LISTINGS, []), allowMissingColumns=True)
    )


def test_distinct_buyers_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact_sql = f"""SELECT {LEVEL}, category, sale_month, count(*), count(DISTINCT buyer)
                FROM ({SALES}) WHERE buyer NOTNULL GROUP BY CUBE (category, sale_month)"""
    expected = {
        tuple(group): buyers
        for *group, buyers in map(dict.values, run_sql(data_dir, exact_sql).to_pylist())
    }
    actual = {
        tuple(group): buyers
        for *group, buyers in values(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_buyer_in_multiple_groups_is_counted_once_in_total(spark):
    buyer = (col("id") % 100_001).cast("string")
    category = (col("id") % 3).cast("string")
    sold_df = make_listings_df(
        spark, 300_003, status=lit("sold"), buyer_username=buyer, category=category
    )
    assert values(
        estimates.estimate_distinct_buyers(sold_df), "buyers"
    ) == pytest.approx([100_001] * 8, rel=0.03)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""SELECT category, condition, list(sold_price ORDER BY sold_price)
                FROM ({SALES}) WHERE isfinite(sold_price) AND sold_price > 0 GROUP BY ALL"""
    groups = {
        tuple(group): prices
        for *group, prices in map(dict.values, run_sql(data_dir, exact_sql).to_pylist())
    }
    for category, condition, num_sold, *quantile_prices in values(
        queries.approx_price_quantiles(spark, data_dir)
    ):
        prices = groups.pop((category, condition))
        assert num_sold == len(prices) and quantile_prices == sorted(quantile_prices)
        for price, q in zip(quantile_prices, estimates.QUANTILES.values()):
            tolerance = 0.01 * num_sold + 1
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= q * num_sold
                <= bisect_right(prices, price) + tolerance
            )
    assert not groups


def test_sku_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = "SELECT sku, count(*), (sum(count(*)) OVER ())::BIGINT FROM listings WHERE sku <> '' GROUP BY sku"
    expected = sorted(
        tuple(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()
    )
    assert values(queries.approx_frequent_skus(spark, data_dir)) == expected


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    # Out of a million listings, a SKU with 200 occurrences must be reported and one with 100 must not.
    row_id = col("id")
    sku = (
        when(row_id % 5000 < 20, concat(lit("common-"), row_id % 5000))
        .when(
            (row_id % 5000 < 40) & (row_id < 495_000),
            concat(lit("rare-"), row_id % 5000),
        )
        .otherwise(row_id.cast("string"))
    )
    actual = estimates.find_frequent_skus(
        make_listings_df(spark, 1_000_000, sku=sku)
    ).collect()
    assert {row.sku: row.listings for row in actual} == pytest.approx(
        {f"common-{n}": 200 for n in range(20)}, abs=50
    )
    assert {row.total for row in actual} == {1_000_000}


def test_sync_size_estimate_is_within_tolerance(spark, data_dir):
    actions = run_sql(data_dir, SYNC_LISTINGS)["action"].to_pylist()
    added = actions.count("added")
    deleted = actions.count("deleted")
    matched = len(actions) - added - deleted
    expected = (matched + added, matched + deleted, matched, added, deleted)
    assert values(approx_sync_size(spark, data_dir))[0] == pytest.approx(
        expected, abs=max(1, 0.02 * len(actions))
    )


def test_sync_size_estimate_is_consistent_at_high_cardinality(spark):
    report = "\n".join(["SKU", *map(str, range(250_000, 400_000))])
    size = estimate_size(
        make_listings_df(spark, 300_000), reports(spark, report)
    ).first()
    assert tuple(size) == pytest.approx(
        (300_000, 150_000, 50_000, 250_000, 100_000), abs=0.02 * 400_000
    )
    assert (size.matched + size.to_add, size.matched + size.to_delete) == (
        size.local_keys,
        size.remote_keys,
    )
