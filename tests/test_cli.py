"""End-to-end CLI tests, from input files to tables, artifacts and exit codes. All input is synthetic."""

import json
import re
from hashlib import md5
from pathlib import Path

import pytest

from stallbook.cli import build_parser, main
from stallbook.cli.tables import discover_queries
from stallbook.imports.job import REJECTED_RECORDS
from stallbook.schemas import LISTINGS, OFFERS, SYNC_RUNS
from stallbook.streaming.kpis import LIVE_KPIS
from stallbook.streaming.monitors import ERROR_RATES, RUN_STATES
from stallbook.streaming.pending import PENDING_ACTIONS
from tests.support import put, reports, values

EXPORT = "Item ID,SKU,Title,Price,Status\n1,A,Lamp,5,sold\n2,B,Kite,,active\n,C,Mug,2,active\n,C,Mug,2,active\n"
REPORT = "Item ID\tSKU\tTitle\tPrice\tStatus\n1\tA\tLamp\t$5.00\tActive\n9\tZ\tGone\t1\tActive\n"
WHEN = "2025-10-01T00:00:00Z"
EDIT = {
    "edit_id": 1,
    "edited_at": WHEN,
    "action": "edit",
    "listing_id": 1,
    "form": {"title": "Renamed"},
}
RESPONSE = {
    "response_id": 1,
    "sku": "A",
    "fetched_at": WHEN,
    "http_status": 200,
    "body": '{"offers": [{}]}',
}
EVENT = {"event_id": 1, "run_id": 1, "kind": "begin", "happened_at": WHEN}
RESULT = {
    "result_id": 1,
    "run_id": 1,
    "item_key": "1",
    "call_kind": "upsert",
    "answered_at": WHEN,
}


@pytest.fixture
def run(store, capsys):
    """Provide a helper that runs a command against the store, asserts its exit code and returns its output."""

    def run_command(command, *args, status=0):
        assert main([command, "--store", store.root, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


@pytest.fixture
def landed(tmp_path):
    """Provide a helper that writes CSV text or a JSON record to a new landing directory."""

    def write_landing_file(content):
        landing_dir = tmp_path / f"landed-{len(list(tmp_path.iterdir()))}"
        landing_dir.mkdir()
        (landing_dir / "file").write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
        return landing_dir

    return write_landing_file


@pytest.fixture
def lamp(store):
    listing = {
        "id": 1,
        "market_item_id": "1",
        "sku": "A",
        "title": "Lamp",
        "status": "listed",
        "list_price": 5.0,
    }
    put(store, LISTINGS, [listing])


def test_imports_repairs_and_deduplicates_export(run, landed):
    assert "attempted=4 inserted=4 ignored=0 rejected=0" in run(
        "import", "--input", landed(EXPORT)
    )
    assert "repaired=1" in run("fix-statuses")
    assert "removed=1 remaining=3" in run("dedupe")
    output = run("search", "--status", "listed", "--sku", "^[ab]")
    assert "Kite" in output and "Mug" not in output and "NULL" not in output
    assert "$0.00" in run("kpis")


def test_invalid_input_and_dry_runs_write_nothing(run, landed, tmp_path):
    assert "Input not found" in run(
        "import", "--input", tmp_path / "nowhere", "--force", status=2
    )
    assert "would_import" in run("import", "--input", landed(EXPORT), "--dry-run")
    assert "no table listings" in run(
        "export", "--folder", tmp_path / "export", status=2
    )
    assert "--reports" in run("sync", status=2)
    assert not (tmp_path / "store").exists()


def test_export_and_restore(run, lamp, tmp_path):
    run("export", "--folder", tmp_path / "export")
    assert "inserted=0 ignored=1" in run("restore", "--folder", tmp_path / "export")


def test_sync_reports_counts_logs_run_and_fails_on_errors(
    run, lamp, landed, store, tmp_path
):
    assert "added=0 updated=0 skipped=1 deleted=1" in run(
        "sync", "--reports", landed(REPORT), "--deletes"
    )
    assert "errors=1" in run("sync", "--reports", tmp_path / "nowhere", status=1)
    assert values(store.read(SYNC_RUNS), "id", "items_seen") == [(1, 1), (2, 1)]

    csv_dir = landed("sku,list_price\nA,5\nB,\n")
    output = run(
        "sync",
        "--offline",
        "--items-csv",
        csv_dir,
        "--upsert",
        "stallbook.sync.preflight:push_item",
        status=1,
    )
    assert "added=1 updated=0 skipped=0 deleted=0 errors=1" in output


def test_missing_item_source_is_treated_as_empty_unless_it_would_delete_all_items(
    run, lamp, landed, tmp_path
):
    sync_args = (
        "sync",
        "--reports",
        landed(REPORT),
        "--items-csv",
        tmp_path / "mistyped.csv",
    )
    assert "added=0 updated=0 skipped=0 deleted=0 errors=0" in run(*sync_args)
    assert "skipped=0 deleted=0 errors=0" in run(*sync_args, "--dry-run")
    assert "deleted=0 errors=1" in run(*sync_args, "--deletes", status=1)
    assert "skipped=1 deleted=1 errors=0" in run(
        *sync_args, "--deletes", "--items-table", "listings_for_sync"
    )


def test_push_mirror_and_adopt(run, lamp, landed, tmp_path):
    reports_dir = landed(REPORT)
    assert "deleted=1 errors=0" in run(
        "push",
        "--reports",
        reports_dir,
        "--deletes",
        "--feed-folder",
        tmp_path / "feeds",
    )
    assert "changed=1" in run("mirror", "--reports", reports_dir)
    assert "linked=0 inserted=1 left_out=0" in run("adopt", "--reports", reports_dir)
    assert "linked=0 inserted=0" in run("adopt", "--reports", reports_dir)


def test_view_is_missing_until_created_and_persists_across_sessions(spark, run, store):
    put(store, LISTINGS, [{"id": 1, "list_date": "2025-10-02"}])
    assert "|false " in run("verify-view", "--since", "2025-10-01", status=1)
    run("create-view")
    spark.catalog.dropTempView("listings_for_sync")
    assert "|true " in run("verify-view", "--since", "2025-10-01")
    spark.range(3).toDF("other").createOrReplaceTempView("timeless")
    assert re.search(
        r"true +\|3 +\|0 ",
        run("verify-view", "--since", "2025-10-01", "--name", "timeless", status=1),
    )


def test_import_includes_empty_and_hidden_files(run, store, tmp_path):
    landing_dir = tmp_path / "my uploads"
    files = {
        "a.csv": "Title\na",
        "_b.csv": "Title\nb",
        "e.csv": "",
        "x/.y/c%.csv": "Title\nc",
        "x/_SUCCESS": "",
    }
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(content)
    output = run("import", "--input", landing_dir, "--dry-run")
    assert sorted(re.findall(r"\|(\S+\.csv)", output)) == [
        "_b.csv",
        "a.csv",
        "c%.csv",
        "e.csv",
    ]
    assert "new_files=4 attempted=3 inserted=3" in run("import", "--input", landing_dir)


@pytest.mark.parametrize("source", ["csv", "table", "parquet"])
def test_source_without_key_column_deletes_nothing(
    spark, run, landed, tmp_path, source
):
    titles_df = spark.range(1).selectExpr("'Lamp' AS title")
    titles_df.createOrReplaceTempView("titles")
    source_args = {
        "csv": ["--items-csv", landed("Item number,Title\n1,Lamp\n")],
        "table": ["--items-table", "titles"],
    }
    if source == "parquet":
        titles_df.write.parquet(str(tmp_path / "listings.parquet"))
        run("attach", "--table", "listings", "--input", tmp_path / "listings.parquet")
        assert values(
            discover_queries()["sync_load_guard"](spark, str(tmp_path)), "id"
        ) == ["__local__"]
    output = run(
        "sync",
        "--reports",
        landed(REPORT),
        "--deletes",
        *source_args.get(source, []),
        status=1,
    )
    assert "added=0 updated=0 skipped=0 deleted=0 errors=1" in output


def test_empty_report_is_treated_as_incomplete(run, lamp, landed):
    output = run("sync", "--reports", landed(""), "--require-complete", status=1)
    assert "added=0 updated=0 skipped=0 deleted=0 errors=1" in output


def test_table_source_preserves_custom_key_columns(spark, run):
    spark.range(4).selectExpr(
        "id % 2 AS Barcode", "'Lamp' AS title"
    ).createOrReplaceTempView("coded")
    assert "skipped=2" in run(
        "sync", "--dry-run", "--items-table", "coded", "--key-columns", "barcode"
    )


def test_bulk_actions(run, landed, store):
    put(
        store,
        LISTINGS,
        [
            {"id": n, "sku": sku, "status": "listed"}
            for n, sku in enumerate(["a1", "a2", "b"])
        ],
    )
    for invalid_args in (
        ["--sku", "("],
        ["--all", "--set", "views=1"],
        ["--all", "--set", "sold_price=x"],
        [],
    ):
        run("bulk", "--action", "sold", *invalid_args, status=2)
    filter_args = ["--sku", "^A", "--ids", landed({"id": 1}), "--format", "json"]
    assert "selected=1" in run(
        "bulk", "--action", "sold", "--set", "sold_price=9.5", *filter_args
    )
    assert "selected=2" in run("bulk", "--action", "delete", "--status", "listed")
    assert (
        values(store.read(LISTINGS), "id", "status", "sold_price") == [(1, "sold", 9.5)]
        and store.version() == 3
    )


def test_quarantined_records_are_corrected_and_released_once(run, landed, store):
    export = "Title,Bids,Price\nhalf,1.5,$3\nendless,inf,\nmended,inf,\n"
    run("import", "--input", landed(export), "--lenient-money")
    correction = {
        "file_hash": md5(export.encode()).hexdigest(),
        "row_no": 3,
        "cells": ["mended", "7", None],
    }
    for _ in range(2):
        run(
            "release",
            "--round-down",
            "--corrections",
            landed(correction),
            "--format",
            "json",
        )
    released = values(store.read(LISTINGS), "id", "title", "bids", "list_price")
    assert released == [(1, "half", 1, 3.0), (2, "mended", 7, 0.0)]
    assert values(store.read(REJECTED_RECORDS), "row_no") == [2]


@pytest.mark.parametrize(
    ("name", "content", "printed"),
    [
        ("nightly", EXPORT, "|listed|3 "),
        ("merge-orders", "Item ID,SKU,Sold For\n1,A,9\n", "sold=1"),
        ("apply-edits", EDIT, "changed=1 added=0"),
        ("apply-forms", EDIT, "changed=1 refused=0"),
        ("delete", {"id": 1}, "deleted=1"),
        ("upsert-offers", RESPONSE, "merged=0 added=1 failed=0"),
        ("record-runs", EVENT, "changed=1"),
        ("rollups", RESULT, "log_line"),
    ],
)
def test_batch_jobs_process_input_files(run, lamp, landed, name, content, printed):
    assert printed in run(
        name,
        "--input",
        landed(content),
        "--format",
        "files" if isinstance(content, str) else "json",
    )


@pytest.mark.parametrize(
    ("name", "content", "table", "rows"),
    [
        ("watch-uploads", EXPORT, LISTINGS, 4),
        ("watch-reports", REPORT, PENDING_ACTIONS, 1),
        ("watch-offers", RESPONSE, OFFERS, 1),
        ("watch-kpis", EDIT, LIVE_KPIS, 1),
        ("watch-error-rates", RESULT, ERROR_RATES, 4),
        ("watch-runs", EVENT, RUN_STATES, 1),
    ],
)
def test_streaming_jobs_process_all_available_files(
    run, lamp, landed, store, name, content, table, rows
):
    run(
        name,
        "--input",
        landed(content),
        "--format",
        "files" if isinstance(content, str) else "json",
    )
    assert store.read(table).count() == rows


def test_attach_compact_show_and_query(spark, run, small_data, tmp_path):
    row_count = spark.read.parquet(f"{small_data}/offers.parquet").count()
    run("attach", "--table", "offers", "--input", f"{small_data}/offers.parquet")
    assert f"rows={row_count}" in run("compact", "--table", "offers")
    assert f"rows={row_count}" in run("compact", "--table", "offers", "--buckets", 2)
    assert len(run("unused-folders").splitlines()) == 1
    run("show", "--table", "offers", "--output", tmp_path / "offers")
    assert (
        main(
            [
                "query",
                "dashboard_kpis",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "kpis"),
            ]
        )
        == 0
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("offers", "kpis")
    ] == [row_count, 3]


def test_query_runs_against_store_as_of_given_date(store, capsys):
    put(store, LISTINGS, [{"id": 1, "status": "listed", "list_date": "2030-01-01"}])
    assert (
        main(["query", "stock_aging", "--data", store.root, "--day", "2030-03-01"]) == 0
    )
    assert "31-90" in capsys.readouterr().out
    assert (
        main(["query", "order_totals", "--data", store.root, "--day", "2030-03-01"])
        == 2
    )


def test_push_with_require_complete_rejects_incomplete_reports(
    spark, run, lamp, tmp_path
):
    reports(spark, REPORT, None).write.parquet(str(tmp_path / "reports"))
    source_args = (
        "--reports",
        tmp_path / "reports",
        "--format",
        "parquet",
        "--require-complete",
    )
    assert "not downloaded" in run(
        "push", *source_args, "--feed-folder", tmp_path / "feeds", status=2
    )
    assert not (tmp_path / "feeds").exists()


def test_every_command_and_query_is_documented():
    repo_root = Path(__file__).parents[1]
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    assert "import" in commands
    for doc_path, names in {
        "README.md": commands,
        "docs/queries.md": discover_queries(),
    }.items():
        text = (repo_root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []
