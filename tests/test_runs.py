"""Tests for the run log and published rollups."""

from stallbook.runs.log import begin_run, end_run, record_events
from stallbook.runs.rollups import read_run_actions, publish_rollups
from stallbook.schemas import PUSH_RESULTS, RUN_EVENTS, SYNC_RUNS
from stallbook.sources.datasets import load
from tests.support import make_df, values


def test_records_run_start_and_end_in_new_log(store):
    first_id = begin_run(store, "feed")
    second_id = begin_run(store, "table")
    end_run(store, first_id, items_seen=7, notes="fine")
    runs = store.read(SYNC_RUNS).selectExpr(
        "id", "source", "items_seen", "notes", "ended_at >= started_at AS ended"
    )
    assert values(runs) == [
        (first_id, "feed", 7, "fine", True),
        (second_id, "table", 0, None, None),
    ]


def test_record_events_is_idempotent(spark, store, awkward_data):
    events = load(spark, awkward_data, RUN_EVENTS)
    assert record_events(store, events).count > 0
    assert record_events(store, events).count == 0
    assert store.version() == 1


def test_publish_rollups_appends_only_unpublished_runs(spark, tmp_path):
    timestamps = {
        "started_at": "2025-11-02T14:04:57",
        "ended_at": "2025-11-02T14:05:09",
    }
    runs = [{"id": 1, **timestamps}, {"id": 1000, **timestamps}]
    result_fields = {
        "item_key": "k",
        "call_kind": "upsert",
        "had_remote": False,
        "reply": "true",
    }
    results = [
        {"result_id": run["id"], "run_id": run["id"], **result_fields} for run in runs
    ]
    for run_count in (1, 2):
        inputs = make_df(spark, SYNC_RUNS, runs[:run_count]), make_df(
            spark, PUSH_RESULTS, results[:run_count]
        )
        publish_rollups(*inputs, str(tmp_path))

    line = "20251102-140509 | added=1 updated=0 skipped=0 deleted=0 errors=0 duration_sec=12.0"
    assert values(spark.read.text(str(tmp_path / "sync.log")), "value") == [line, line]
    for run_id in (1, 1000):
        assert values(read_run_actions(spark, str(tmp_path), run_id)) == [
            (run_id, run_id, "k", "added", "upsert", "")
        ]
