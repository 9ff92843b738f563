"""Tests for the CSV export, restore and nightly refresh."""

import csv
import re
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stallbook.plans import backup, nightly
from stallbook.schemas import IMPORT_LEDGER, LISTINGS
from stallbook.sources import csv_files
from stallbook.sources.files import HadoopFileSystem
from tests.support import (
    SimulatedJobFailure,
    at,
    make_df,
    explain_plan,
    put,
    make_uploads_df,
    values,
)

# Synthetic data: all strings of length 1 to 3 built from "a" and characters that CSV readers and writers treat specially.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a ,"\\\r\n\0#', repeat=length)
]


def test_export_round_trips_special_characters_with_every_reader(
    spark, store, tmp_path
):
    expected = [
        (listing_id, text, text) for listing_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    listings = make_df(
        spark, LISTINGS, [dict(zip(("id", "sku", "title"), row)) for row in expected]
    )
    export_dir = backup.export_listings(listings, str(tmp_path / "export"))

    assert (
        values(
            backup.read_export(spark, str(tmp_path / "export")), "id", "sku", "title"
        )
        == expected
    )
    restored = backup.restore_listings(store, str(tmp_path / "export")).inserted.rows
    assert values(restored, "former_id", "sku", "title") == expected
    assert [
        (int(row["id"]), row["sku"], row["title"])
        for row in read_exported_rows(export_dir)
    ] == expected[::-1]


def read_exported_rows(export_dir: str):
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def test_export_and_restore_preserve_row_order_across_files(
    spark, store, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 4)
    listings = make_df(
        spark,
        LISTINGS,
        [{"id": n, "market_item_id": str(n % 30)} for n in range(1, 41)],
    )
    export_dir = backup.export_listings(listings, str(tmp_path / "export"))
    assert [int(row["id"]) for row in read_exported_rows(export_dir)] == list(
        range(40, 0, -1)
    )

    restored = backup.restore_listings(store, str(tmp_path / "export")).inserted.rows
    assert values(restored, "id", "former_id") == list(enumerate(range(40, 10, -1), 1))
    assert (
        store.read(IMPORT_LEDGER).count()
        == len(list(Path(export_dir).glob("*.csv")))
        >= 10
    )


def test_restore_into_new_table_scans_keys_once(
    spark, store, tmp_path, as_if_large, monkeypatch
):
    plans = []

    def capture_plans(action):
        def wrapper(df):
            plans.append(explain_plan(df))
            return action(df)

        return wrapper

    listings = make_df(
        spark, LISTINGS, [{"id": n, "market_item_id": str(n % 3)} for n in range(6)]
    )
    backup.export_listings(listings, str(tmp_path / "export"))
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(DataFrame, name, capture_plans(getattr(DataFrame, name)))
    assert backup.restore_listings(store, str(tmp_path / "export")).inserted.count == 3
    assert re.findall(
        r"(FileScan|Scan ExistingRDD).*market_item_id", "".join(plans)
    ) == ["FileScan"]


@pytest.mark.parametrize("is_taken", [False, True])
def test_restore_deduplicates_by_business_key_and_keeps_rows_without_item_id(
    spark, store, tmp_path, is_taken
):
    rows = [
        (6, "1", "A"),
        (6, "1", "A"),
        (5, None, "A"),
        (5, None, "A"),
        (4, "2", None),
        (3, "2", "N/A"),
    ]
    rows += [(2, "", None), (None, "3", "B")]
    listings = make_df(
        spark,
        LISTINGS,
        [dict(zip(("id", "market_item_id", "sku"), row)) for row in rows],
    )
    backup.export_listings(listings, str(tmp_path / "export"))
    if is_taken:
        put(store, LISTINGS, [{"id": 1, "market_item_id": "1", "sku": "A"}])
    restored = backup.restore_listings(store, str(tmp_path / "export")).inserted.rows
    non_conflicting = [
        (2, 5, None, "A"),
        (3, 5, None, "A"),
        (4, 4, "2", ""),
        (5, 2, None, ""),
        (6, None, "3", "B"),
    ]
    expected = non_conflicting if is_taken else [(1, 6, "1", "A"), *non_conflicting]
    assert values(restored, "id", "former_id", "market_item_id", "sku") == expected


def test_export_supersedes_previous_export_without_deleting_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    for listing_id in (1, 2):
        backup.export_listings(
            make_df(spark, LISTINGS, [{"id": listing_id}]), str(tmp_path)
        )
    assert values(backup.read_export(spark, str(tmp_path)), "id") == [2]
    assert (tmp_path / "keep.txt").exists()


@pytest.mark.parametrize("stage", ["repair_statuses", "remove_duplicates", "flagged"])
def test_nightly_refresh_recovers_from_failure_at_any_stage(
    spark, store, monkeypatch, stage
):
    def fail_job(*args):
        raise SimulatedJobFailure

    put(store, LISTINGS, [{"id": 1, "sku": "A", "status": "sold"}])
    uploads = make_uploads_df(spark, "Title,SKU,Status\ncopy,A,draft\nfresh,B,\n")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(nightly, stage, fail_job)
        nightly.refresh(store, uploads, at(0))
    nightly.refresh(store, uploads, at(0))
    assert values(store.read(LISTINGS), "id", "sku", "status") == [
        (1, "A", "listed"),
        (3, "B", "listed"),
    ]
    assert store.version() == 4


def test_failed_pointer_update_keeps_previous_export_and_corrupt_pointer_raises(
    spark, tmp_path, monkeypatch
):
    def fail_job(*args):
        raise SimulatedJobFailure

    backup.export_listings(make_df(spark, LISTINGS, [{"id": 1}]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopFileSystem, "publish", fail_job)
        backup.export_listings(make_df(spark, LISTINGS, [{"id": 2}]), str(tmp_path))
    assert values(backup.read_export(spark, str(tmp_path)), "id") == [1]
    for corrupt_pointer in ("", "nowhere"):
        HadoopFileSystem(spark).write_text(
            f"{tmp_path}/LATEST/000000000001", corrupt_pointer
        )
        with pytest.raises(FileNotFoundError):
            backup.read_export(spark, str(tmp_path))


def test_export_respects_file_size_limit_with_long_notes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 50_000)
    listings = make_df(
        spark, LISTINGS, [{"id": n, "notes": 'é"' * 3_000} for n in range(40)]
    )
    sizes = [
        path.stat().st_size
        for path in Path(backup.export_listings(listings, str(tmp_path))).glob("*.csv")
    ]
    assert max(sizes) <= 50_000 and sum(sizes) > 40 * 12_000
