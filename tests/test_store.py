"""Tests for the table store: atomic commits, merges and ID tracking."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from random import Random
from threading import Barrier

import pytest
from pyspark.sql.functions import col

from stallbook.operators import keyed
from stallbook.schemas import LONG, TEXT, Table, record
from stallbook.sources import store as store_module
from stallbook.sources.datasets import load, create_scratch_store
from stallbook.sources.store import Store
from tests.support import SimulatedJobFailure, make_df, explain_plan, put, values

NOTES = Table("notes", record(id=LONG, text=TEXT), key=("id",))
OTHER = NOTES.named("other")


def notes(spark, text_by_id: dict):
    return make_df(
        spark, NOTES, [{"id": key, "text": text} for key, text in text_by_id.items()]
    )


def test_missing_table_reads_as_empty_unless_required(store):
    assert store.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert store.read(NOTES).count() == 0
    with pytest.raises(FileNotFoundError):
        store.snapshot().require(NOTES)


def test_failed_transaction_rolls_back_all_tables(spark, store):
    put(store, NOTES, [{"id": 1, "text": "old"}])
    with pytest.raises(SimulatedJobFailure), store.transaction() as transaction:
        transaction.merge(NOTES, notes(spark, {1: "new"}))
        transaction.append(OTHER, notes(spark, {2: "new"}))
        assert values(transaction.read(NOTES)) == [(1, "new")]
        assert values(store.read(NOTES)) == [(1, "old")]
        raise SimulatedJobFailure
    assert values(store.read(NOTES)) == [(1, "old")]
    assert not store.snapshot().has(OTHER)


def test_reads_have_snapshot_isolation(spark, store):
    put(store, NOTES, [{"id": 1, "text": "old"}])
    snapshot_df = store.read(NOTES)
    with store.transaction() as transaction:
        transaction.replace(NOTES, notes(spark, {2: "new"}))
    assert (values(snapshot_df), values(store.read(NOTES))) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.append(NOTES, notes(spark, {1: "slower"}))
        put(Store(spark, store.root), NOTES, [{"id": 1, "text": "faster"}])
    assert values(store.read(NOTES)) == [(1, "faster")]


def test_concurrent_writes_to_different_tables_all_commit(spark, store, tmp_path):
    def attach_table(name):
        with store.transaction() as transaction:
            transaction.attach(NOTES.named(name), str(tmp_path))
            commit_barrier.wait()

    table_names = [f"table_{i}" for i in range(18)]
    commit_barrier = Barrier(6, timeout=60)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(attach_table, table_names))
    assert store.version() == len(table_names)
    assert all(store.snapshot().has(NOTES.named(name)) for name in table_names)


def test_repeated_merges_match_dict_reference_model(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 3)
    rng, expected = Random(5), {key: "start" for key in range(6)}
    put(store, NOTES, [{"id": key, "text": text} for key, text in expected.items()])
    for step in range(9):
        changes = {
            key: rng.choice([None, "gone", f"step {step}"])
            for key in rng.sample(range(9), 4)
        }
        with store.transaction() as transaction:
            transaction.merge(
                NOTES, notes(spark, changes), deleted=col("text") == "gone"
            )
        expected = {
            key: text for key, text in (expected | changes).items() if text != "gone"
        }
        assert values(store.read(NOTES)) == sorted(expected.items())
    assert store.version() == 10


def test_highest_id_is_preserved_after_delete_and_compaction(spark, store):
    put(store, NOTES, [{"id": 1}, {"id": 9}])
    with store.transaction() as transaction:
        transaction.delete(NOTES, notes(spark, {9: None}))
        transaction.compact(NOTES)
    assert values(store.read(NOTES), "id") == [1]
    assert store.snapshot().highest_id(NOTES) == 9


def test_empty_writes_do_not_create_commit(spark, store):
    put(store, NOTES, [{"id": 1}])
    with store.transaction() as transaction:
        transaction.append(NOTES, notes(spark, {}))
        transaction.merge(NOTES, notes(spark, {}))
    assert store.version() == 1


def test_attached_data_is_never_modified(spark, store, tmp_path):
    source_path = str(tmp_path / "source")
    notes(spark, {1: "old"}).write.parquet(source_path)
    with store.transaction() as transaction:
        transaction.attach(NOTES, source_path)
        transaction.merge(NOTES, notes(spark, {1: "new"}))
        with pytest.raises(ValueError):
            transaction.attach(NOTES, source_path)
    assert (values(spark.read.parquet(source_path)), values(store.read(NOTES))) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_attached_data_is_scanned_for_highest_id_only_once(spark, store, tmp_path):
    notes(spark, {-5: "a", 7: "b"}).coalesce(1).write.parquet(str(tmp_path / "source"))
    with store.transaction() as transaction:
        transaction.attach(NOTES, str(tmp_path / "source"))
        transaction.append(
            NOTES, notes(spark, {transaction.highest_id(NOTES) + 1: "c"})
        )
    # Corrupt the source file so that a second scan would fail.
    next((tmp_path / "source").glob("*.parquet")).write_text("made up")
    assert store.snapshot().highest_id(NOTES) == 8


def test_store_loads_as_data_folder_and_is_isolated_from_scratch_writes(spark, store):
    put(store, NOTES, [{"id": 1, "text": "old"}, {"id": 2}])
    with store.transaction() as transaction:
        transaction.delete(NOTES, notes(spark, {2: None}))
    scratch_store = create_scratch_store(spark, store.root, NOTES)
    with scratch_store.transaction() as transaction:
        transaction.merge(NOTES, notes(spark, {1: "new"}))
    assert (
        values(load(spark, store.root, NOTES)),
        values(scratch_store.read(NOTES)),
    ) == ([(1, "old")], [(1, "new")])
    with pytest.raises(FileNotFoundError):
        load(spark, store.root, OTHER)


def test_unused_folders_lists_replaced_and_uncommitted_data(spark, store):
    put(store, NOTES, [{"id": 1, "text": "replaced"}])
    with store.transaction() as transaction:
        transaction.replace(NOTES, notes(spark, {2: "current"}))
        transaction.merge(NOTES, notes(spark, {3: "current"}))
    with pytest.raises(SimulatedJobFailure), store.transaction() as transaction:
        transaction.append(NOTES, notes(spark, {4: "stopped"}))
        raise SimulatedJobFailure
    assert values(spark.read.parquet(*store.unused_folders()), "text") == [
        "replaced",
        "stopped",
    ]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    put(store, NOTES, [{"id": 1, "text": "old"}])
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    )
    assert (
        values(copied_store.read(NOTES)) == [(1, "old")]
        and copied_store.unused_folders() == []
    )
    assert all("/copy/" in path for path in copied_store.read(NOTES).inputFiles())


def test_read_after_large_merge_requires_no_join(spark, store, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 100)
    put(store, NOTES, [{"id": note_id, "text": "old"} for note_id in range(9)])
    for note_ids, expect_join in ([0, 1, 2, 3], True), ([4, 5, 6, 7], False):
        with store.transaction() as transaction:
            transaction.merge(NOTES, notes(spark, dict.fromkeys(note_ids, "new")))
        assert ("Join" in explain_plan(store.read(NOTES))) == expect_join
    assert values(store.read(NOTES), "text") == ["new"] * 8 + ["old"]
