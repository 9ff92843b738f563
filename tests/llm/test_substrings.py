"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import repeats, substrings
from stallbook.llm.prefix_free import ParsingConfig
from stallbook.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import documents, edited, edge_case_rows, generate_prose
from tests.support import to_multiset


def brute_force_substring_dedup(rows, length: int) -> Counter:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[start : start + length], doc_id)
    results = Counter()
    for doc_id, data in encoded_rows:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + length]] < doc_id
            ):
                is_duplicate[start : start + length] = True
        removed_spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[
            doc_id,
            len(data),
            tuple(map(tuple, removed_spans)),
            np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
        ] += 1
    return results


def repetitive_rows():
    rng = random.Random(1)
    passages = [generate_prose(rng, rng.randint(8, 60)) for _ in range(25)]
    texts = [edited(rng, " ".join(rng.sample(passages, 3)), 4) for _ in range(120)]
    texts += [
        "".join(rng.choices("ab\0", [20, 1, 1], k=rng.randint(0, 200)))
        for _ in range(80)
    ]
    texts += [
        passages[0] * 6,
        *("z" * size for size in (49, 50, 51, 50, 49, 300)),
        "x" * 70,
        "again and " * 9,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("length", [50, 13])
def test_matches_brute_force_across_many_blocks_and_shards(
    spark, monkeypatch, scalable_plans, length
):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 400_000)
    rows = repetitive_rows() + edge_case_rows()
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows), length)
    ) == brute_force_substring_dedup(rows, length)


def test_shard_incrementally_deduplicates_passage_repeated_in_every_block(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 100)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1_000)
    for module in (repeats, substrings):
        monkeypatch.setattr(module, "shard_count", lambda *_: 2)
    rng = random.Random(2)
    passage = generate_prose(rng, 15)
    rows = [
        (i // 2, f"{passage} {generate_prose(rng, 3)} {passage}") for i in range(60)
    ]
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpora_without_text(spark, rows):
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)


@settings(deadline=None)
@given(st.text("ab c", max_size=300), st.sampled_from([12, 13, 50, 51]))
def test_every_window_begins_in_exactly_one_phrase(text, length):
    config = ParsingConfig(length)
    data = np.frombuffer(text.encode(), np.uint8)
    phrases = config.phrases(data, np.array([0, len(data)])).tolist()
    starts = [
        anchor - offset
        for _, anchor, min_offset, max_offset in phrases
        for offset in range(max_offset, min_offset - 1, -1)
    ]
    assert starts == list(range(len(data) - length + 1))
    assert all(max_offset <= config.stride for *_, max_offset in phrases)
