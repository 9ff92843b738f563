"""Tests for streaming jobs with out-of-order micro-batches, restarting after and replaying each batch."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stallbook import schemas
from stallbook.functions.sql import money_sum
from stallbook.imports.job import REJECTED_RECORDS, ImportOptions
from stallbook.offers.job import FAILED_RESPONSES
from stallbook.offers.sql import UPSERT_OFFERS
from stallbook.schemas import IMPORT_LEDGER, LISTINGS, OFFERS
from stallbook.sources.datasets import load
from stallbook.sources.landing import watch_files, watch_rows
from stallbook.streaming import ingest, kpis, monitors, pending
from tests import by_hand
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    put,
    read_stored_rows,
    values,
    write_tables,
)


def run_and_replay_last_batch(store, start_query) -> None:
    """Run a stream to completion, delete its last checkpoint commit to simulate a pre-commit crash, and restart it."""
    start_query().awaitTermination()
    last_commit = max(Path(urlparse(store.root).path).glob("_streams/*/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    start_query().awaitTermination()
    assert last_commit.exists()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feed(spark, store, inbox):
    def process_batches(job, table, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(table, rows),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
            run_and_replay_last_batch(
                store, lambda: job(watch_rows(spark, str(inbox), table))
            )

    return process_batches


def test_files_are_imported_on_arrival(spark, store, inbox):
    # Synthetic exports: the third file duplicates the first under a different name.
    first_csv = "Item ID,Title,Bids\n1,a,0\n,b,0\n2,c,0.5\n"
    second_csv = "Title,Item ID\nrepeat,1\nd,3\n"
    for name, content in {
        "one.csv": first_csv,
        "two.csv": second_csv,
        "copy.csv": first_csv,
    }.items():
        (inbox / name).write_text(content)
        run_and_replay_last_batch(
            store, lambda: ingest.watch_uploads(store, watch_files(spark, str(inbox)))
        )
    assert values(store.read(LISTINGS), "id", "title") == [(1, "a"), (2, "b"), (3, "d")]
    assert values(store.read(IMPORT_LEDGER), "file_name") == ["one.csv", "two.csv"]
    assert values(store.read(REJECTED_RECORDS), "file_name", "row_no") == [
        ("one.csv", 3)
    ]
    with pytest.raises(ValueError):
        ingest.watch_uploads(
            store, watch_files(spark, str(inbox)), options=ImportOptions(force=True)
        )


def test_streamed_offers_match_batch_upsert(store, feed, awkward_data):
    put(store, OFFERS, read_stored_rows(awkward_data, OFFERS))
    responses = read_stored_rows(awkward_data, schemas.OFFER_RESPONSES)
    feed(
        partial(ingest.watch_offers, store),
        schemas.OFFER_RESPONSES,
        responses[::2],
        responses[1::2],
    )
    assert_matches_sql(store.read(OFFERS), awkward_data, UPSERT_OFFERS)
    failed_ids = values(store.read(FAILED_RESPONSES), "response_id")
    assert len(failed_ids) == len(set(failed_ids)) > 0


def test_live_kpis_match_full_replay_after_each_batch(
    spark, store, feed, awkward_data, tmp_path
):
    kpi_sql = f"""
    SELECT category, count(*) AS listings, count(*) FILTER (status = 'listed') AS active_listings,
           count(*) FILTER (status = 'sold') AS sold, {money_sum("sold_price", "status = 'sold'")} AS gross_sales,
           {money_sum("net_profit", "status = 'sold'")} AS net_profit
    FROM listings GROUP BY category"""
    job = partial(kpis.watch_kpis, store, load(spark, awkward_data, LISTINGS))
    edits = read_stored_rows(awkward_data, schemas.LISTING_EDITS)
    processed_edits = []
    for offset in range(3):
        feed(job, schemas.LISTING_EDITS, edits[offset::3])
        processed_edits += edits[offset::3]
        replayed_listings = by_hand.replay(
            read_stored_rows(awkward_data, LISTINGS), processed_edits
        )
        expected_data = write_tables(
            tmp_path, dict.fromkeys(INPUT_TABLES, []) | {"listings": replayed_listings}
        )
        assert_matches_sql(kpis.read_live_kpis(store), expected_data, kpi_sql)


def test_live_kpis_omit_category_with_no_remaining_listings(spark, store, feed):
    listings_df = make_df(spark, LISTINGS, [{"id": 1, "category": "gone"}, {"id": 2}])
    delete_edit = {
        "edit_id": 1,
        "edited_at": at(0),
        "action": "delete",
        "listing_id": 1,
    }
    feed(
        partial(kpis.watch_kpis, store, listings_df),
        schemas.LISTING_EDITS,
        [delete_edit],
    )
    assert values(kpis.read_live_kpis(store), "category", "listings") == [(None, 1)]


def test_resolved_key_becomes_pending_again_only_for_newer_report(spark, store, feed):
    job = partial(
        pending.watch_reports,
        store,
        make_df(spark, LISTINGS, [{"id": 1, "title": "lamp"}, {"id": 2}]),
    )

    def ingest_and_get_pending(minute, csv_rows):
        report = {
            "report_id": minute,
            "fetched_at": at(minute),
            "content": f"Item ID,Title\n{csv_rows}",
        }
        feed(job, schemas.INVENTORY_REPORTS, [report])
        return dict(values(store.read(pending.PENDING_ACTIONS), "id", "action"))

    assert ingest_and_get_pending(5, "1,lamp") == {"2": "added"}
    assert ingest_and_get_pending(1, "1,outdated\n9,stray") == {
        "2": "added",
        "9": "deleted",
    }
    assert ingest_and_get_pending(7, "1,renamed") == {
        "1": "updated",
        "2": "added",
        "9": "deleted",
    }


def test_error_rates_count_late_and_duplicate_results_once(store, feed):
    failed_result = {
        "result_id": 1,
        "call_kind": "upsert",
        "answered_at": at(15),
        "error": "",
    }
    future_result = {"result_id": 2, "call_kind": "delete", "answered_at": at(600_000)}
    late_result = {"result_id": 3, "call_kind": "upsert", "answered_at": at(14.99)}
    feed(
        partial(monitors.watch_error_rates, store),
        schemas.PUSH_RESULTS,
        [failed_result, future_result],
        [failed_result, late_result],
    )
    windows = values(store.read(monitors.ERROR_RATES))
    assert [window[0] for window in windows[:5]] == [
        at(minute).replace(tzinfo=None) for minute in range(-45, 16, 15)
    ]
    assert [window[2:] for window in windows] == [
        (1, 0, 0.0),
        *[(2, 1, 0.5)] * 3,
        (1, 1, 1.0),
        *[(1, 0, 0.0)] * 4,
    ]


def test_empty_and_hidden_files_are_imported_at_startup_and_with_next_batch(
    spark, store, inbox
):
    (inbox / "_b.csv").write_text("Title\nhidden\n")
    query = ingest.watch_folder(store, str(inbox), every="1 second")
    (inbox / "e.csv").touch()
    query.processAllAvailable()
    query.stop()
    (inbox / "a.csv").write_text("Title\nplain\n")
    ingest.watch_folder(store, str(inbox)).awaitTermination()
    assert values(store.read(IMPORT_LEDGER), "id", "file_name") == [
        (1, "_b.csv"),
        (2, "e.csv"),
        (3, "a.csv"),
    ]
    assert values(store.read(LISTINGS), "title") == ["hidden", "plain"]
    for reader in (watch_files, partial(watch_rows, table=LISTINGS)):
        with pytest.raises(ValueError, match="_b.csv"):
            reader(spark, str(inbox))


def test_run_events_are_paired_regardless_of_arrival_order(store, feed):
    def make_events(*event_specs):
        return [
            {"run_id": run_id, "kind": kind, "happened_at": at(minute)}
            for run_id, kind, minute in event_specs
        ]

    first_batch = make_events(
        (1, "end", 3), (2, "begin", 1), (3, "end", 1), (4, "pause", 1), (5, "begin", 2)
    )
    second_batch = make_events(
        (1, "begin", 1), (1, "begin", 2), (1, "end", 2), (5, "end", 1)
    )
    feed(
        partial(monitors.watch_runs, store),
        schemas.RUN_EVENTS,
        first_batch,
        second_batch,
    )
    assert values(
        store.read(monitors.RUN_STATES), "run_id", "state", "duration_sec"
    ) == [
        (1, "finished", 120),
        (2, "open", None),
        (3, "end_only", None),
        (5, "finished", -60),
    ]
