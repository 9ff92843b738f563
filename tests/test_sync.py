"""Tests for the sync job: sources, guards, adapters and artifacts. All items and reports are synthetic."""

import json
import logging
import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from stallbook.operators import skew
from stallbook.schemas import LISTINGS, LOCAL_ITEMS
from stallbook.sync.adapters import Adapters
from stallbook.sync.audits import key_collisions, rematch
from stallbook.sync.items import read_csv_items, listing_items, load_items
from stallbook.sync.job import MODES, SyncOptions, run_sync
from stallbook.sync.mirror import MIRROR, update_mirror
from stallbook.sync.remote import complete_report_items, report_items
from stallbook.sync.view import profile_view, publish_view
from tests.support import make_df, reports, values

ITEM_CSV = "id,sku,title,updated_at\n10,K-1,Kettle,2025-10-05\n11,K-2,Kite,2025-08-20\n"
REPORT = "Item ID,Title\n1,same\n2,other\n9,only there\n"


@pytest.fixture
def listings(spark):
    titles = {"1": "same", "2": "changed", "3": "only here"}
    return make_df(
        spark,
        LISTINGS,
        [
            {"id": int(key), "market_item_id": key, "title": title}
            for key, title in titles.items()
        ],
    )


@pytest.fixture
def loaders(spark, listings):
    return partial(listing_items, listings), partial(
        report_items, reports(spark, REPORT)
    )


@pytest.fixture
def sync(spark, tmp_path):
    return lambda adapters, options: run_sync(
        spark, adapters, str(tmp_path / "logs"), options
    )


def unreachable():
    raise ConnectionError("the marketplace is down")


def test_csv_dry_run_does_not_read_marketplace(spark, sync, tmp_path):
    (tmp_path / "items.csv").write_text(ITEM_CSV, encoding="utf-8-sig")
    adapters = Adapters(
        partial(load_items, spark, str(tmp_path / "items.csv")), unreachable
    )
    unfiltered_summary = sync(adapters, SyncOptions(dry_run=True, deletes=True)).summary
    assert unfiltered_summary.counts == {
        "added": 0,
        "updated": 0,
        "skipped": 2,
        "deleted": 0,
        "errors": 0,
    }

    filtered_run = sync(adapters, SyncOptions(dry_run=True, since="2025-10-01"))
    assert values(filtered_run.actions) == [("10", "skipped", "dry-run", "")]
    assert (filtered_run.summary.local_rows, filtered_run.summary.local_rows_kept) == (
        2,
        1,
    )


def test_every_run_writes_artifacts(spark, sync, loaders, tmp_path):
    summary_csv = tmp_path / "new" / "folder" / "summary.csv"
    sync(Adapters(*loaders), SyncOptions(dry_run=True, summary_csv=str(summary_csv)))
    run = sync(
        Adapters(*loaders), SyncOptions(deletes=True, summary_csv=str(summary_csv))
    )

    header, row = summary_csv.read_text().splitlines()
    assert (
        header
        == "started_at,ended_at,duration_sec,added,updated,skipped,deleted,errors"
    )
    assert row.endswith(f"+00:00,{run.summary.duration_sec},1,1,1,1,0")
    assert re.fullmatch(r"sync-\d{8}-\d{6}-\w+", Path(run.folder).name)
    summary = json.loads(Path(run.folder, "summary.json").read_text())
    assert (summary["counts"], summary["adapters"]["load_remote"]) == (
        run.summary.counts,
        "report_items",
    )
    log_lines = values(spark.read.text(str(tmp_path / "logs" / "sync.log")), "value")
    assert len(log_lines) == 2 and run.summary.log_line() in log_lines
    log_pattern = r"\d{8}-\d{6} \| added=1 updated=1 skipped=1 deleted=1 errors=0 duration_sec=[\d.]+"
    assert re.fullmatch(log_pattern, run.summary.log_line())


def test_invalid_since_date_warns_and_skips_filter(sync, loaders, caplog):
    with caplog.at_level(logging.WARNING):
        run = sync(Adapters(*loaders), SyncOptions(dry_run=True, since="10/01/2025"))
    assert run.summary.counts["skipped"] == 3
    assert "10/01/2025" in caplog.text


@pytest.mark.parametrize("side", ["local", "remote"])
@pytest.mark.parametrize("defect", ["raises", "no frame", "no key", "damaged file"])
def test_source_load_failure_aborts_run_before_any_upsert(
    spark, sync, loaders, tmp_path, side, defect
):
    # Deliberately invalid Parquet; the error only surfaces when the file is scanned.
    (tmp_path / "damaged.parquet").write_text("made up")
    failing_loader = {
        "raises": unreachable,
        "no frame": lambda: [{"id": 1}],
        "no key": lambda: spark.range(1).toDF("title"),
        "damaged file": lambda: spark.read.schema("id string").parquet(
            str(tmp_path / "damaged.parquet")
        ),
    }[defect]
    call_marker = tmp_path / "called"
    source_loaders = (
        (failing_loader, unreachable)
        if side == "local"
        else (loaders[0], failing_loader)
    )
    run = sync(
        Adapters(*source_loaders, upsert=lambda item: call_marker.touch()),
        MODES["full"],
    )

    [(key, action, reason, error)] = values(run.actions)
    assert (key, action, reason) == (f"__{side}__", "errors", f"{side}-load") and error
    assert run.summary.failed and Path(run.folder, "summary.json").exists()
    assert not call_marker.exists()


def test_completeness_check_accepts_complete_reports_and_rejects_missing_report(
    spark, sync, loaders
):
    def sync_with_check(*contents):
        return sync(
            Adapters(
                loaders[0], partial(complete_report_items, reports(spark, *contents))
            ),
            MODES["full"],
        )

    expected = [("1", "skipped"), ("2", "updated"), ("3", "added"), ("9", "deleted")]
    assert values(sync_with_check(REPORT).actions, "id", "action") == expected
    assert values(sync_with_check(REPORT, None).actions, "id") == ["__remote__"]


def test_item_failure_does_not_block_other_items(sync, loaders):
    def send(item):
        if item["title"] == "changed":
            raise TimeoutError
        return {"same": "true", "only here": True}[item["title"]]

    run = sync(Adapters(*loaders, upsert=send), MODES["full"])
    assert values(run.actions) == [
        ("1", "skipped", "upsert", ""),
        ("2", "errors", "send", ""),
        ("3", "added", "upsert", ""),
    ]
    assert run.summary.failed and run.summary.adapters["upsert"] == "send"


def test_rereading_actions_does_not_repeat_adapter_calls(sync, loaders, tmp_path):
    def send(item, match=None):
        (tmp_path / f"call-{item['market_item_id']}").touch(exist_ok=False)
        return True

    run = sync(Adapters(*loaders, upsert=send, delete=send), MODES["full"])
    assert (
        values(run.actions, "action")
        == values(run.actions, "action")
        == ["added", "deleted", "updated", "updated"]
    )


def test_adapters_receive_items_as_native_python_values(spark, sync):
    def raise_with_args(item, match):
        raise ValueError(f"{item} {match}")

    items_df = spark.sql("VALUES ('a', NULL, 7L, 1.5D), ('b', 'é', NULL, NULL)").toDF(
        "id", "title", "count", "price"
    )
    assert values(
        sync(Adapters(lambda: items_df, upsert=raise_with_args), MODES["full"]).actions,
        "error",
    ) == [
        "{'id': 'a', 'title': None, 'count': 7, 'price': 1.5} None",
        "{'id': 'b', 'title': 'é', 'count': None, 'price': None} None",
    ]


def test_errors_unrelated_to_sources_propagate(spark, loaders, tmp_path):
    (tmp_path / "logs").write_text("a file where the log folder should be")
    with pytest.raises(Exception, match="logs"):
        run_sync(spark, Adapters(*loaders), str(tmp_path / "logs"), MODES["full"])


def test_custom_key_columns_match_by_sku_and_string_prices_compare_numerically(
    spark, sync
):
    local_df = make_df(
        spark, LOCAL_ITEMS, [{"id": "5", "sku": "A", "list_price": "1,200.50"}]
    )
    adapters = Adapters(
        lambda: local_df,
        partial(report_items, reports(spark, "Item ID;SKU;Price\n8;A;1200.5")),
    )
    assert values(
        sync(adapters, SyncOptions(key_columns=["sku"])).actions, "id", "action"
    ) == [("A", "skipped")]


def test_load_items_falls_back_from_csv_to_table_to_empty(spark, tmp_path):
    csv_path = tmp_path / "items.csv"
    assert load_items(spark, str(csv_path), "shelf_items").count() == 0

    spark.sql(
        "SELECT 'X' AS itemId, 'unused' AS notes, '2025-10-02' AS lastUpdate"
    ).createTempView("shelf_items")
    table_items_df = load_items(spark, str(csv_path), "shelf_items")
    assert (
        values(table_items_df, "id", "lastupdate") == [("X", "2025-10-02")]
        and "notes" not in table_items_df.columns
    )

    csv_path.write_text(ITEM_CSV)
    assert values(load_items(spark, str(csv_path), "shelf_items"), "id") == ["10", "11"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_items_preserves_raw_strings(spark, tmp_path, line_end):
    lines = [
        "sku,title",
        "007,N/A",
        "",
        ',"a,""b"""',
        "None",
        " x ,back\\,surplus",
        '8,"two\r\nlines"',
        " ",
    ]
    (tmp_path / "items.csv").write_text(line_end.join(lines), newline="")
    assert values(
        read_csv_items(spark, str(tmp_path / "items.csv")), "ordinal", "id", "title"
    ) == [
        (1, "007", "N/A"),
        (2, "2", 'a,"b"'),
        (3, "3", None),
        (4, " x ", "back\\"),
        (5, "8", "two\r\nlines"),
        (6, " ", None),
    ]


def test_publish_replaces_view_and_profile_reports_missing_view(spark, listings):
    publish_view(listings, "my_view")
    publish_view(listings.filter("id = 1"), "my_view")
    assert values(profile_view(spark, date(2025, 10, 1), "my_view")) == [
        (True, 1, 0, 0, ())
    ]
    assert values(profile_view(spark, date(2025, 10, 1), "no_view")) == [
        (False, 0, 0, 0, ())
    ]


def test_mirror_matches_listings_after_merge(spark, store, sync, listings, loaders):
    assert [
        update_mirror(store, listings, reports(spark, REPORT)).count for _ in range(2)
    ] == [3, 0]
    assert store.version() == 1
    run = sync(Adapters(loaders[0], partial(store.read, MIRROR)), MODES["full"])
    assert values(run.actions, "action") == ["skipped"] * 3


@pytest.mark.parametrize("hot_key_rows", [1, 5, 100])
def test_key_collisions_count_duplicates_but_not_blank_skus_at_any_skew_threshold(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rows = [(i, "10", sku) for i, sku in enumerate(["A", "a", "A", " ", "", None], 1)]
    rows += [
        (7, "20", None),
        (8, "20", ""),
        (9, None, "B"),
        (9, None, "B"),
        (11, "", "C"),
        (12, "11", "D"),
    ]
    rows += [
        (13, "30", "E"),
        (None, None, None),
        (None, "", ""),
        (None, "40", "F"),
        (None, "40", "G"),
    ]
    listings_df = make_df(
        spark,
        LISTINGS,
        [dict(zip(("id", "market_item_id", "sku"), row)) for row in rows],
    )
    remote_df = reports(
        spark,
        "Item ID,SKU,Title\n10,X,\n30,E,\n,S,\n,S,\n,,no key\n,,no key",
        None,
        "Item ID\n10",
    )
    assert values(key_collisions(listings_df, remote_df)) == [
        ("local", "10", 6, 3, None),
        ("local", "11", 2, 2, "D"),
        ("local", "20", 2, 0, ""),
        ("local", "40", 2, 2, None),
        ("local", "9", 2, 1, "B"),
        ("remote", "10", 2, 1, None),
        ("remote", "S", 2, 1, "S"),
    ]


def test_rematch_pairs_by_suffix_then_by_unique_sku(spark):
    sku_by_key = {
        "1.0": "A",
        "2": "A",
        "3": "B",
        "4": "B",
        "5": "",
        "6.0": "C",
        "6": "D",
    }
    rows = [
        {"id": i, "market_item_id": key, "sku": sku}
        for i, (key, sku) in enumerate(sku_by_key.items(), 1)
    ]
    remote_df = reports(spark, "Item ID,SKU\n1,A\n20,A\n30,B\n50,\n6,D")
    assert values(rematch(make_df(spark, LISTINGS, rows), remote_df)) == [
        ("1.0", "1", 1, "decimal_suffix"),
        ("2", "20", 2, "sku"),
    ]


def test_rematch_distinguishes_suffix_match_from_sku_with_same_value(spark):
    sku_by_key = {
        "1.0": "",
        "2": "1.0",
        "3": "1",
        "4.0.0": None,
        "5.0": "E",
        ".0": None,
    }
    rows = [
        {"id": i, "market_item_id": key, "sku": sku}
        for i, (key, sku) in enumerate(sku_by_key.items(), 1)
    ]
    remote_df = reports(spark, "Item ID,SKU\n1,\n20,1.0\n30,1\n4,\n4.0,\n50,E")
    assert values(rematch(make_df(spark, LISTINGS, rows), remote_df)) == [
        ("1.0", "1", 1, "decimal_suffix"),
        ("2", "20", 2, "sku"),
        ("3", "30", 3, "sku"),
        ("4.0.0", "4.0", 4, "decimal_suffix"),
        ("5.0", "50", 5, "sku"),
    ]


def test_rematch_uses_latest_sku_per_key_even_if_null(spark):
    rows = [
        (1, "1", "A"),
        (2, "1", None),
        (3, None, "B"),
        (3, None, "B"),
        (4, "", "C"),
        (5, "7.0", None),
    ]
    listings_df = make_df(
        spark,
        LISTINGS,
        [dict(zip(("id", "market_item_id", "sku"), row)) for row in rows],
    )
    remote_df = reports(
        spark,
        "Item ID,SKU,Title\n10,A,\n30,X,\n,C,\n7,,\n,,no key",
        None,
        "",
        "Item ID,SKU\n30,B\n30,B",
    )
    expected = [
        ("3", "30", 3, "sku"),
        ("4", "C", 4, "sku"),
        ("7.0", "7", 5, "decimal_suffix"),
    ]
    assert values(rematch(listings_df, remote_df)) == expected
    assert (
        values(rematch(listings_df, reports(spark)))
        == values(rematch(make_df(spark, LISTINGS, []), remote_df))
        == []
    )
