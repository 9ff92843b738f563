"""Tests that the outbox delivers each change exactly once, regardless of where a run fails."""

import pytest
from pyspark.sql.functions import col

from stallbook.schemas import LISTINGS
from stallbook.sync.outbox import (
    OUTBOX,
    REQUEST_SCHEMA,
    call_connector,
    feed_connector,
    push_changes,
)
from tests.support import SimulatedJobFailure, make_df, reports, values


def make_priced_listings(spark, *prices):
    return make_df(
        spark,
        LISTINGS,
        [{"id": n, "list_price": float(price)} for n, price in enumerate(prices, 1)],
    )


def delivered(spark, feed_dir):
    return spark.read.json(str(feed_dir), REQUEST_SCHEMA, recursiveFileLookup=True)


@pytest.mark.parametrize(
    "arrived", [True, False], ids=["after sending", "before sending"]
)
def test_failed_push_resumes_without_duplicate_delivery(
    spark, store, tmp_path, arrived
):
    connector = feed_connector(str(tmp_path / "feeds"))
    waves = []

    def fail_on_second_wave(requests, wave):
        waves.append(wave)
        if len(waves) == 1:
            return connector(requests, wave)
        if arrived:
            connector(requests, wave)
        raise SimulatedJobFailure

    inputs = make_priced_listings(spark, *range(1, 21)), reports(
        spark, "Item ID,Price\n1,1\n2,9\n99,5"
    )
    with pytest.raises(SimulatedJobFailure):
        push_changes(store, *inputs, fail_on_second_wave, deletes=True, wave_size=7)
    pushed = push_changes(store, *inputs, connector, deletes=True, wave_size=7)

    assert values(delivered(spark, tmp_path / "feeds"), "item_key") == sorted(
        map(str, [*range(2, 21), 99])
    )
    assert values(pushed.groupBy("action").count()) == [
        ("added", 18),
        ("deleted", 1),
        ("updated", 1),
    ]


def test_sends_only_new_changes_with_unique_request_ids(spark, store, tmp_path):
    connector = feed_connector(str(tmp_path / "feeds"))
    for price in (5, 5, 6, 5):
        push_changes(
            store,
            make_priced_listings(spark, price),
            reports(spark, "Item ID\n99"),
            connector,
        )
    sent = delivered(spark, tmp_path / "feeds")
    assert values(sent, "item_key", "list_price") == [
        ("1", 5.0),
        ("1", 5.0),
        ("1", 6.0),
    ]
    assert len(set(values(sent, "request_id"))) == 3


def test_failed_and_unacknowledged_requests_are_retried_with_same_ids(spark, store):
    def time_out_second_item(request):
        if request["item_key"] == "2":
            raise TimeoutError("try later")
        return True

    def drop_third_item(requests, wave):
        return call_connector(time_out_second_item)(
            requests.filter(col("item_key") != "3"), wave
        )

    def accept_retries(request):
        assert request["item_key"] != "1"
        return True

    inputs = make_priced_listings(spark, 1, 2, 3), reports(spark)
    first_push = push_changes(store, *inputs, drop_third_item)
    assert values(first_push, "item_key", "error") == [
        ("1", ""),
        ("2", "try later"),
        ("3", "no answer"),
    ]
    second_push = push_changes(store, *inputs, call_connector(accept_retries))
    assert values(second_push, "action") == ["added"] * 3
    assert values(second_push, "request_id") == values(first_push, "request_id")


def test_revert_is_sent_without_new_report_and_newer_report_overrides_pushed_state(
    spark, store, tmp_path
):
    sent = []

    def record_and_deliver(requests, wave):
        sent.append(
            values(requests, "item_key", "call_kind", "had_remote", "list_price")
        )
        return feed_connector(str(tmp_path))(requests, wave)

    report = "Item ID,Price\n1,5\n2,7"
    for prices in ([6], [5, 7, 8], [5, 7], [5, 7]):
        push_changes(
            store,
            make_priced_listings(spark, *prices),
            reports(spark, report),
            record_and_deliver,
            deletes=True,
        )
    push_changes(
        store,
        make_priced_listings(spark, 5, 7),
        reports(spark, report, "Item ID,Price\n1,6"),
        record_and_deliver,
        deletes=True,
    )
    assert sent == [
        [("1", "upsert", True, 6.0), ("2", "delete", True, None)],
        [
            ("1", "upsert", True, 5.0),
            ("2", "upsert", False, 7.0),
            ("3", "upsert", False, 8.0),
        ],
        [("3", "delete", True, None)],
        [("1", "upsert", True, 5.0)],
    ]


def test_wave_size_limit_holds_with_many_waves(spark, store):
    def fail_job(requests, wave):
        raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        push_changes(
            store,
            make_priced_listings(spark, *range(201)),
            reports(spark),
            fail_job,
            wave_size=2,
        )
    assert (
        values(store.read(OUTBOX).groupBy("wave_no").count(), "count")
        == [1] + [2] * 100
    )


def test_call_connector_skips_completed_chunks_on_resume(spark, store, tmp_path):
    call_log = tmp_path / "calls"
    journal = tmp_path / "journal"

    def send(request):
        with call_log.open("a") as file:
            print(request["request_id"], file=file)
        return True

    def fail_after_first_chunk(request):
        if any(journal.glob("*/*.parquet")):
            raise SystemExit("stands for the loss of the job")
        return True

    inputs = make_priced_listings(spark, *range(400)), reports(spark)
    with pytest.raises(Exception, match="loss of the job"):
        push_changes(
            store,
            *inputs,
            call_connector(fail_after_first_chunk, str(journal), chunk_size=2),
        )
    completed_ids = set(
        values(spark.read.parquet(f"{journal}/*/*.parquet"), "request_id")
    )
    pushed = push_changes(
        store, *inputs, call_connector(send, str(journal), chunk_size=2)
    )
    assert completed_ids and sorted(
        [*completed_ids, *call_log.read_text().split()]
    ) == values(pushed, "request_id")
    assert values(pushed, "action") == ["added"] * 400
