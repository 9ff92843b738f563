"""Tests for every deterministic query against an independent reference, on typical, edge-case and empty data."""

import importlib
from collections import Counter
from itertools import combinations

import pytest

from stallbook.cli.tables import discover_queries
from stallbook.imports import sql as imports_sql
from stallbook.imports.queries import release_quarantine
from stallbook.imports.rows import COUNT_COLUMNS
from stallbook.listings.queries import listing_identity_groups, replay_edits
from stallbook.schemas import BUSINESS_KEY, LISTING_EDITS, LISTING_VALUES, LISTINGS
from stallbook.sync import sql as sync_sql
from stallbook.sync.outcomes import ACTIONS
from stallbook.sync.queries import (
    push_remote_changes,
    sync_load_guard,
    sync_mode_summaries,
)
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    read_stored_rows,
    values,
)

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for package in ("imports", "listings", "offers", "plans", "reports", "runs", "sync")
    for name, statement in vars(
        importlib.import_module(f"stallbook.{package}.sql")
    ).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


def test_replay_matches_applying_edits_sequentially(spark, data_dir):
    expected = by_hand.replay(
        read_stored_rows(data_dir, LISTINGS), read_stored_rows(data_dir, LISTING_EDITS)
    )
    assert to_multiset(replay_edits(spark, data_dir)) == to_multiset(expected)


def test_identity_groups_match_connected_components(spark, data_dir):
    listings = read_stored_rows(data_dir, LISTINGS)
    edges = [
        (a["id"], b["id"])
        for a, b in combinations(listings, 2)
        if any(a[name] and a[name] == b[name] for name in BUSINESS_KEY)
    ]
    groups = by_hand.find_connected_components([row["id"] for row in listings], edges)
    expected = sorted(
        (member, min(group), len(group)) for group in groups for member in group
    )
    assert values(listing_identity_groups(spark, data_dir)) == expected


def test_mode_summaries_count_actions_per_mode(spark, data_dir):
    action_counts = Counter(
        run_sql(data_dir, sync_sql.SYNC_LISTINGS)["action"].to_pylist()
    )
    added, updated, skipped, deleted = (action_counts[action] for action in ACTIONS[:4])
    local_count = added + updated + skipped
    assert values(sync_mode_summaries(spark, data_dir), "mode", *ACTIONS) == [
        ("dry_run", 0, 0, local_count, 0, 0),
        ("full", added, updated, skipped, deleted, 0),
        ("offline", local_count, 0, 0, 0, 0),
        ("online", added, updated, skipped, 0, 0),
    ]


def test_load_guard_syncs_only_when_all_reports_are_available(spark, data_dir):
    missing_reports_sql = f"""FROM ({sync_sql.REPORT_TASK_RESULTS}) JOIN inventory_reports USING (report_id)
                  WHERE outcome <> 'ready' OR content IS NULL"""
    actions = sync_load_guard(spark, data_dir)
    if len(run_sql(data_dir, missing_reports_sql)):
        assert values(actions, "id", "action", "reason") == [
            ("__remote__", "errors", "remote-load")
        ]
    else:
        assert_matches_sql(actions, data_dir, sync_sql.SYNC_LISTINGS)


def test_pushed_changes_match_sync_changes(spark, data_dir):
    changes_sql = f"SELECT id AS item_key, action, reason, error FROM ({sync_sql.SYNC_LISTINGS}) WHERE action <> 'skipped'"
    assert_matches_sql(
        push_remote_changes(spark, data_dir).drop("request_id"), data_dir, changes_sql
    )


def test_release_quarantine_reprocesses_rejected_records_with_repaired_counts(
    spark, data_dir
):
    outcomes = run_sql(
        data_dir, f"{imports_sql.RECORD_OUTCOMES} ORDER BY received_at, file_id, row_no"
    ).to_pylist()
    stored = run_sql(data_dir, imports_sql.LISTINGS_AFTER_IMPORT).to_pylist()
    existing_keys = {(row["market_item_id"], row["sku"]) for row in stored}
    last_id = max([0, *(row["id"] for row in stored)])
    rows = release_quarantine(spark, data_dir).toArrow().to_pylist()
    released = {(row["file_id"], row["row_no"]): row for row in rows}
    for before in (row for row in outcomes if row["fate"] == "rejected"):
        after, key = released.pop((before["file_id"], before["row_no"])), (
            before["market_item_id"],
            before["sku"],
        )
        changed = {name for name in LISTING_VALUES if before[name] != after[name]}
        assert all(name in COUNT_COLUMNS and before[name] is None for name in changed)
        if after["outcome"] != "rejected":
            assert changed and after["outcome"] == (
                "ignored" if key[0] is not None and key in existing_keys else "inserted"
            )
            existing_keys.add(key)
        last_id += after["outcome"] == "inserted"
        assert after["id"] == (last_id if after["outcome"] == "inserted" else None)
    assert not released
