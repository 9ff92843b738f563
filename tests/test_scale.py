"""Tests for scans and shuffles in query plans. Bottleneck checks run wherever the edge-case tables are used."""

import re

from pyspark.sql import Window
from pyspark.sql.functions import rank, udf

from stallbook.reports import queries as reports
from stallbook.schemas import INVENTORY_REPORTS, LISTINGS
from stallbook.sources.datasets import load
from stallbook.sources.store import Store
from stallbook.sync import audits
from stallbook.sync.reconcile import join_listings_to_reports, planned_actions
from tests.support import find_bottlenecks, make_df, explain_plan, put, values


def scanned_columns(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall("ReadSchema: (.*)", explain_plan(df, "formatted"))
    ]


def pushed_filters(df) -> list[str]:
    return re.findall("PushedFilters: (.*)", explain_plan(df, "formatted"))


def shuffle_keys(df) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", explain_plan(df)))


def test_detects_plan_bottlenecks(spark):
    df = spark.range(10)
    assert find_bottlenecks(df.crossJoin(df)) == {"all pairs"}
    assert find_bottlenecks(df.select(udf(str, useArrow=False)("id"))) == {
        "Python per row"
    }
    assert find_bottlenecks(df.select(rank().over(Window.orderBy("id")))) == {
        "a window in one task"
    }


def test_report_prunes_columns_and_pushes_down_filters(spark, small_data):
    aging = reports.stock_aging(spark, small_data)
    assert scanned_columns(aging) == [
        {"category", "status", "list_date", "list_price", "cost_of_goods", "quantity"}
    ]
    assert "EqualTo(status,listed)" in pushed_filters(aging)[0]
    assert shuffle_keys(aging) == ["category"]


def test_all_dashboard_filters_share_one_scan(spark, small_data):
    assert len(scanned_columns(reports.dashboard_kpis(spark, small_data))) == 1


def test_sync_shuffles_each_side_by_join_key_once_and_prunes_long_text_columns(
    spark, small_data
):
    inputs = load(spark, small_data, LISTINGS), load(
        spark, small_data, INVENTORY_REPORTS
    )
    actions = planned_actions(join_listings_to_reports(*inputs))
    assert shuffle_keys(actions) == ["item_key", "item_key", "report_id"]
    assert scanned_columns(actions) == [
        {"id", "market_item_id", "sku", "title", "status", "list_price"},
        {"report_id", "fetched_at", "content"},
    ]


def test_key_collisions_shuffles_listings_once_and_splits_only_hot_keys_by_sku(
    spark, small_data, as_if_large
):
    def get_exchange_keys(item_ids: list[str]) -> list[list[str]]:
        rows = [
            {"id": n, "market_item_id": item_id, "sku": str(n)}
            for n, item_id in enumerate(item_ids)
        ]
        plan = explain_plan(
            audits.key_collisions(
                make_df(spark, LISTINGS, rows),
                load(spark, small_data, INVENTORY_REPORTS),
            )
        )
        return [
            re.findall(r"(\w+)#", keys)
            for keys in re.findall("Exchange hashpartitioning(.*)", plan)
        ]

    two_stage_keys = [["item_key"], ["item_key", "sku"]]
    remote_keys = [*two_stage_keys, ["report_id", "block_no"]]
    assert get_exchange_keys(["1", "1"]) == [["item_key"], *remote_keys]
    assert get_exchange_keys(["1", "1", *["N/A"] * 20]) == [
        ["item_key"],
        *two_stage_keys,
        *remote_keys,
    ]


def test_rematch_projects_only_keys_ids_and_skus(spark, small_data, monkeypatch):
    monkeypatch.setattr(audits, "checkpointed", lambda df: df)
    pairs = audits.rematch(
        load(spark, small_data, LISTINGS), load(spark, small_data, INVENTORY_REPORTS)
    )
    assert set().union(*scanned_columns(pairs)) == {
        "id",
        "market_item_id",
        "sku",
        "report_id",
        "fetched_at",
        "content",
    }
    assert "list_price" not in explain_plan(pairs)


def test_rematch_joins_once_and_filters_to_suffixed_keys_before_shuffle(
    spark, as_if_large
):
    unmatched = spark.createDataFrame(
        [("1.0", 1, "A"), ("1", None, "A")],
        "item_key string, listing_id long, sku string",
    )
    pairs = audits.rematch_unmatched_items(unmatched)
    assert len(shuffle_keys(pairs)) == 3
    assert re.search(
        r"Exchange hashpartitioning\(regexp_replace.*\n.*Project .*\n.*Filter .*EndsWith",
        explain_plan(pairs),
    )


def test_reading_table_with_few_changes_avoids_shuffle_and_pushes_down_filters(
    spark, store
):
    put(store, LISTINGS, [{"id": 1, "status": "listed"}])
    with store.transaction() as transaction:
        transaction.merge(
            LISTINGS, make_df(spark, LISTINGS, [{"id": 1, "status": "sold"}])
        )
    sold = store.read(LISTINGS).filter("status = 'sold'").select("sku")
    assert shuffle_keys(sold) == []
    assert scanned_columns(sold)[0] == {"id", "sku", "status"}
    assert (
        sum("EqualTo(status,sold)" in filters for filters in pushed_filters(sold)) == 2
    )


def test_bucketed_table_is_not_shuffled_when_merging_changes(
    spark, tmp_path, as_if_large
):
    store = Store(spark, str(tmp_path / "the shop's store"))
    put(store, LISTINGS, [{"id": n, "title": "old"} for n in range(1, 21)])
    with store.transaction() as transaction:
        assert transaction.compact(LISTINGS, buckets=5).count == 20
        transaction.merge(
            LISTINGS,
            make_df(spark, LISTINGS, [{"id": n, "title": "new"} for n in range(1, 9)]),
        )
        transaction.delete(LISTINGS, spark.range(9, 20))
    bucketed_join_pattern = (
        r"SortMergeJoin .*LeftAnti\n.*Sort .*\n.*FileScan .*Bucketed: true"
    )
    assert re.search(bucketed_join_pattern, explain_plan(store.read(LISTINGS)))

    put(store, LISTINGS, [{"id": 21, "title": "appended"}])
    expected = [*enumerate(["new"] * 8, 1), (20, "old"), (21, "appended")]
    assert values(store.read(LISTINGS), "id", "title") == expected
    with store.transaction() as transaction:
        transaction.compact(LISTINGS)
    assert values(store.read(LISTINGS), "id", "title") == expected
    assert shuffle_keys(store.read(LISTINGS).groupBy("id").count()) == []


def test_empty_table_can_be_bucketed(store):
    put(store, LISTINGS, [])
    with store.transaction() as transaction:
        assert transaction.compact(LISTINGS, buckets=2).count == 0
    put(store, LISTINGS, [{"id": 1}])
    assert values(store.read(LISTINGS), "id") == [1]
