"""Tests for the listing edit and repair jobs and the search filters."""

import pytest

from stallbook.listings.duplicates import find_near_duplicates
from stallbook.listings.edits import REFUSED_EDITS, apply_edits, apply_forms
from stallbook.listings.maintenance import (
    delete_ids,
    remove_duplicates,
    repair_statuses,
)
from stallbook.listings.search import ListingFilter, format_for_display, search
from stallbook.schemas import LISTING_EDITS, LISTINGS
from stallbook.sources.files import HadoopFileSystem
from tests import by_hand
from tests.support import (
    SimulatedJobFailure,
    at,
    to_multiset,
    make_df,
    put,
    read_stored_rows,
    values,
)


def log(spark, *edits):
    rows = [
        {"edit_id": edit_id, "edited_at": at(edit_id), **edit}
        for edit_id, edit in enumerate(edits, 1)
    ]
    return make_df(spark, LISTING_EDITS, rows)


METRICS_EDIT = {"action": "metrics", "listing_id": 1, "metrics": {"views": 5}}
RELIST_EDIT = {"action": "relist", "listing_id": 1}
ADD_EDIT = {"action": "add", "form": {"title": "new"}}


def test_incremental_run_applies_only_new_edits(spark, store):
    put(store, LISTINGS, [{"id": 1, "title": "old"}])
    apply_edits(store, log(spark, METRICS_EDIT, RELIST_EDIT, ADD_EDIT))
    apply_edits(store, log(spark, METRICS_EDIT, RELIST_EDIT, ADD_EDIT, METRICS_EDIT))
    expected = [(1, "old", 10, 1), (2, "new", None, None)]
    assert (
        values(store.read(LISTINGS), "id", "title", "views", "relist_count") == expected
    )


def test_failed_run_leaves_table_unchanged_and_edits_pending(spark, store, monkeypatch):
    def fail_job(*args):
        raise SimulatedJobFailure

    put(store, LISTINGS, [{"id": 1, "views": 1}])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopFileSystem, "publish", fail_job)
        apply_edits(store, log(spark, METRICS_EDIT), ["metrics"])
    assert values(store.read(LISTINGS), "views") == [1]
    apply_edits(store, log(spark, METRICS_EDIT), ["metrics"])
    assert values(store.read(LISTINGS), "views") == [6]


def test_deleted_listing_id_is_not_reused(spark, store):
    put(store, LISTINGS, [{"id": 1}, {"id": 5}])
    assert delete_ids(store, make_df(spark, LISTINGS, [])) == 0
    assert (
        delete_ids(
            store, make_df(spark, LISTINGS, [{"id": 5}, {"id": 5}, {"id": 8}, {}])
        )
        == 1
    )
    apply_edits(store, log(spark, ADD_EDIT), ["add"])
    assert values(store.read(LISTINGS), "id") == [1, 6]


def test_form_edits_reject_existing_key_and_assign_new_key_to_lowest_id(spark, store):
    put(
        store,
        LISTINGS,
        [
            {"id": n, "market_item_id": "7", "sku": sku}
            for n, sku in enumerate("ABCDD", 1)
        ],
    )
    new_skus = {3: "X", 2: "X", 1: "B", 4: "D"}
    forms = [
        {"action": "edit", "listing_id": listing_id, "form": {"sku": sku}}
        for listing_id, sku in new_skus.items()
    ]
    apply_forms(store, log(spark, *forms))
    assert values(store.read(LISTINGS), "id", "sku") == list(enumerate("AXCDD", 1))
    assert values(store.read(REFUSED_EDITS), "id", "sku") == [(1, "B"), (3, "X")]


def test_rejects_unknown_action(spark, store):
    with pytest.raises(ValueError):
        apply_edits(store, log(spark), ["sell"])


def test_repairs_are_idempotent(store):
    put(
        store,
        LISTINGS,
        [
            {"id": 1, "status": "sold"},
            {"id": 2},
            {"id": 3, "sku": "", "status": "draft"},
        ],
    )
    assert [repair_statuses(store).count for _ in range(2)] == [2, 0]
    results = [remove_duplicates(store) for _ in range(2)]
    assert [(result.removed, result.remaining) for result in results] == [
        (1, 2),
        (0, 2),
    ]


@pytest.fixture
def shelf(spark):
    categories = ["Tools (Hand)", "DÉCOR", None]
    return make_df(
        spark,
        LISTINGS,
        [{"id": n, "category": category} for n, category in enumerate(categories, 1)],
    )


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (ListingFilter(), [3, 2, 1]),
        (ListingFilter(["listed"]), []),
        (ListingFilter(category="décor|^$"), [3, 2]),
        (ListingFilter(category="s (h", literal=True), [1]),
    ],
)
def test_search_returns_matches_newest_first(shelf, wanted, ids):
    assert [row.id for row in search(shelf, wanted).collect()] == ids


def test_search_rejects_invalid_regex_before_running_a_job(shelf):
    with pytest.raises(ValueError, match="sku pattern"):
        search(shelf, ListingFilter(sku="s (h"))


def test_display_formats_nulls_as_empty_strings(shelf):
    assert values(
        format_for_display(shelf.filter("id = 3")), "id", "category", "views"
    ) == [("3", "", "")]


def test_out_of_order_batches_match_full_replay(spark, store, awkward_data):
    listings = read_stored_rows(awkward_data, LISTINGS)
    edits = [
        edit
        for edit in read_stored_rows(awkward_data, LISTING_EDITS)
        if edit["action"] != "add"
    ]
    put(store, LISTINGS, listings)
    for offset in range(3):
        apply_edits(store, make_df(spark, LISTING_EDITS, edits[offset::3]))
    assert to_multiset(store.read(LISTINGS)) == to_multiset(
        make_df(spark, LISTINGS, by_hand.replay(listings, edits))
    )


def test_late_arriving_edit_preserves_repairs_and_rejections(spark, store):
    common_fields = {"market_item_id": "7", "status": "sold"}
    put(
        store,
        LISTINGS,
        [{"id": n, "sku": sku, **common_fields} for n, sku in enumerate("AB", 1)],
    )
    edits = log(
        spark,
        METRICS_EDIT,
        METRICS_EDIT,
        {"action": "edit", "listing_id": 1, "form": {"sku": "B"}},
    )
    apply_edits(store, edits.filter("edit_id = 2"))
    apply_forms(store, edits)
    repair_statuses(store)
    apply_edits(store, edits)
    assert values(store.read(LISTINGS).filter("id = 1"), "sku", "status", "views") == [
        ("A", "listed", 10)
    ]


def test_titles_are_tokenized_before_lowercasing(spark):
    titles = ["İznik blue tile", "İznik blue tile large", "½ İZNIK tile, blue"]
    listings = make_df(
        spark,
        LISTINGS,
        [
            {"id": n, "status": "listed", "title": title}
            for n, title in enumerate(titles)
        ],
    )
    assert values(find_near_duplicates(listings)) == [(0, 2, 1.0)]
