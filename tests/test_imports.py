"""Tests for the import job: reruns, restarts, quarantine and options. All uploads are synthetic."""

import hashlib
import os

import pytest
from pyspark.sql.functions import explode, lit

from stallbook.functions.numbers import parse_floored_integer
from stallbook.imports.job import REJECTED_RECORDS, ImportOptions, import_uploads
from stallbook.imports.layout import build_header_mapping, parse_text_records
from stallbook.imports.ledger import record_uploads
from stallbook.imports.orders import merge_orders
from stallbook.imports.rows import ReadOptions, parse_listing_rows
from stallbook.schemas import IMPORT_LEDGER, LISTINGS
from stallbook.sources.landing import to_export_files, read_files
from stallbook.sources.store import Store, Transaction
from tests.support import SimulatedJobFailure, at, put, make_uploads_df, values

EXPORT = "Item ID,SKU,Title,Views\n1,A,first,3\n1,A,repeat,4\n2,,no sku,\n,B,no number,5\n3,C,half a view,1.5\n"
TEMPLATE = "id,market_item_id,sku,title\n77,1,A,taken\n78,4,007,fresh\n"


def test_first_import_creates_tables(spark, store):
    result = import_uploads(
        store,
        make_uploads_df(spark, EXPORT, TEMPLATE, EXPORT),
        ImportOptions(run_time=at(0)),
    )
    assert values(
        store.read(LISTINGS), "id", "market_item_id", "sku", "title", "views"
    ) == [
        (1, "1", "A", "first", 3),
        (2, "2", "", "no sku", 0),
        (3, None, "B", "no number", 5),
        (4, "4", "007", "fresh", None),
    ]
    assert values(store.read(IMPORT_LEDGER)) == [
        (
            file_id,
            hashlib.md5(content.encode()).hexdigest(),
            f"{file_id}.csv",
            "2025-10-01 00:00:00",
        )
        for file_id, content in enumerate([EXPORT, TEMPLATE], 1)
    ]
    quarantined = values(store.read(REJECTED_RECORDS), "file_name", "row_no", "cells")
    assert quarantined == [("1.csv", 5, ("3", "C", "half a view", "1.5"))]
    assert (result.inserted.count, result.rejected.count, result.new_files.count) == (
        4,
        1,
        2,
    )


def test_import_is_idempotent(spark, store):
    import_uploads(store, make_uploads_df(spark, EXPORT))
    assert import_uploads(store, make_uploads_df(spark, EXPORT)).inserted.count == 0
    assert values(record_uploads(store, make_uploads_df(spark, EXPORT)), "is_new") == [
        False
    ]
    assert store.version() == 1


def test_restart_after_listings_write_does_not_lose_or_duplicate_rows(
    spark, store, monkeypatch
):
    put(store, LISTINGS, [{"id": 10, "title": "stored"}])
    original_append = Transaction.append

    def fail_on_ledger_append(transaction, table, df):
        if table == IMPORT_LEDGER:
            assert transaction.read(LISTINGS).count() == 4
            raise SimulatedJobFailure
        return original_append(transaction, table, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Transaction, "append", fail_on_ledger_append)
        import_uploads(store, make_uploads_df(spark, EXPORT))
    assert values(store.read(LISTINGS), "title") == ["stored"]

    import_uploads(Store(spark, store.root), make_uploads_df(spark, EXPORT))
    expected_titles = ["stored", "first", "no sku", "no number"]
    assert values(store.read(LISTINGS), "id", "title") == list(
        enumerate(expected_titles, 10)
    )
    assert store.read(IMPORT_LEDGER).count() == 1


def test_ledger_is_shared_across_tables_and_bypassed_by_force(spark, store):
    archive = LISTINGS.named("archive")
    import_uploads(store, make_uploads_df(spark, EXPORT))
    assert (
        import_uploads(
            store, make_uploads_df(spark, EXPORT), ImportOptions(archive)
        ).inserted.count
        == 0
    )
    assert (
        import_uploads(
            store, make_uploads_df(spark, EXPORT), ImportOptions(archive, force=True)
        ).inserted.count
        == 3
    )
    forced_result = import_uploads(
        store, make_uploads_df(spark, EXPORT), ImportOptions(force=True)
    )
    assert values(forced_result.inserted.rows, "title") == ["no number"]
    assert store.read(IMPORT_LEDGER).count() == 1


def test_landing_files_are_ordered_by_mtime_then_name_and_hashed_as_raw_bytes(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "my uploads"
    landing_dir.mkdir()
    # The first file has a byte order mark, and the last is deliberately invalid UTF-8.
    contents = {
        "z.csv": b"\xef\xbb\xbfTitle\r\noldest\r\n",
        "a.csv": b"Title\ntied a",
        "b ü.csv": b"Title\ntied \xff",
    }
    for (name, content), mtime in zip(contents.items(), (100, 200, 200)):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (mtime, mtime))
    import_uploads(store, to_export_files(read_files(spark, str(landing_dir))))
    expected_titles = ["oldest", "tied a", "tied \N{REPLACEMENT CHARACTER}"]
    assert values(store.read(LISTINGS), "id", "title") == list(
        enumerate(expected_titles, 1)
    )
    expected_hashes = {
        name: hashlib.md5(content).hexdigest() for name, content in contents.items()
    }
    assert (
        dict(values(store.read(IMPORT_LEDGER), "file_name", "file_hash"))
        == expected_hashes
    )


def test_read_options_handle_formatted_amounts_and_order_reports_with_quantity(spark):
    report_df = make_uploads_df(spark, 'Item ID,Quantity,Sold For\n1,1,"$1,200.50"\n')
    assert values(parse_listing_rows(report_df), "status", "sold_price") == [
        ("listed", 0.0)
    ]
    options = ReadOptions(status_rule="inferred", lenient_money=True)
    assert values(parse_listing_rows(report_df, options), "status", "sold_price") == [
        ("sold", 1200.5)
    ]
    with pytest.raises(ValueError):
        ReadOptions(status_rule="guess")


def test_merge_orders_marks_listed_items_sold_and_is_idempotent(spark, store):
    key = {"market_item_id": "1", "sku": ""}
    put(
        store,
        LISTINGS,
        [{"id": 1, "status": "listed", **key}, {"id": 2, "status": "draft", **key}],
    )
    orders_df = make_uploads_df(
        spark, "Item ID,Sold For,Buyer\n1,5,ann\n", "Item ID,Sold For\n1,6\n1,0\n"
    )
    assert merge_orders(store, orders_df, at(0)).count == 1
    assert values(
        store.read(LISTINGS),
        "id",
        "status",
        "sold_price",
        "buyer_username",
        "last_updated",
    ) == [
        (1, "sold", 6.0, None, "2025-10-01 00:00:00"),
        (2, "draft", None, None, None),
    ]
    assert merge_orders(store, orders_df).count == 0


def test_recognizes_all_header_aliases_and_null_markers(spark):
    # Hardcoded because the reference SQL in the other tests takes these values from the code under test.
    headers = {
        "market_item_id": "Item number|Item ID|ItemID",
        "sku": "Custom label (SKU)|Custom label|SKU",
        "title": "Title",
        "condition": "Condition",
        "notes": "Notes|Private notes",
        "category": "Category|Category Name|Primary Category|Market category 1 name",
        "status": "Status|Listing Status|Result",
        "item_url": "Item URL|URL|View Item URL|Item URL link",
        "list_date": "Start date|Start time|Creation Date",
        "sold_date": "Sale Date|Paid On|Order Date|End Date|End time",
        "list_price": "Current price|Start price|Price",
        "bin_price": "Auction Buy It Now price|Buy It Now Price",
        "sold_price": "Sold Price|Sold For|Total price|Price (total)",
        "views": "Views|View Count",
        "watchers": "Watchers",
        "bids": "Bids",
        "quantity": "Available quantity|Quantity|Quantity Available|Quantity Listed",
        "sold_qty": "Sold quantity|Quantity Sold|Qty Sold",
        "buyer_username": "Buyer User ID|Buyer Username|Buyer ID|Buyer",
        "order_id": "Order ID|Sales Record Number|Sales Record #|Record number",
        "shipping_cost_buyer": "Shipping And Handling|Shipping charged to buyer|"
        "Postage and packaging - paid by buyer|Shipping paid by buyer",
    }
    # Each file's header ends with the alias under test, preceded by all lower-priority aliases.
    headers = {field: aliases.split("|") for field, aliases in headers.items()}
    cases = [
        (field, aliases[rank:][::-1])
        for field, aliases in headers.items()
        for rank in range(len(aliases))
    ]
    mapping_df = build_header_mapping(
        make_uploads_df(spark, *(",".join(aliases) for _, aliases in cases))
    )
    expected = [
        (file_id, field, len(aliases))
        for file_id, (field, aliases) in enumerate(cases, 1)
    ]
    assert values(mapping_df, "file_id", "field", "position") == expected

    null_markers = ",#N/A,#N/A N/A,#NA,NA,N/A,n/a,<NA>,NULL,null,None,NaN,nan,-NaN,-nan,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN"
    records_df = parse_text_records(
        make_uploads_df(spark, f"{'h,' * 20}h\n{null_markers},Null,na")
    )
    assert values(records_df, "cells") == [(None,) * 19 + ("Null", "na")]


def test_parse_floored_integer_is_exact(spark):
    cases = {
        "1.5": 1,
        " -1.5": -2,
        "-2.0": -2,
        "-1e-30": -1,
        ".9999999999999999999999": 0,
        "12.34e1": 123,
        "5e2": 500,
    }
    cases |= {"9007199254740993.5": 9007199254740993, "9223372036854775808.5": None}
    cases |= dict.fromkeys(["inf", "1e999", "x"])
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert (
        dict(input_df.select("text", parse_floored_integer("text")).collect()) == cases
    )
