"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stallbook.llm import jaccard
from stallbook.llm.jaccard import (
    drop_near_duplicates,
    group_similar,
    find_similar_pairs,
)
from stallbook.llm.signatures import SimilarityConfig
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, values


def shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def links(shingle_sets: list[set], threshold_percent: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]


def brute_force_groups(rows) -> Counter:
    shingle_sets = [shingles(text, 5) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in links(shingle_sets, 75):
        old_label, new_label = labels[i], labels[j]
        labels = [new_label if label == old_label else label for label in labels]
    min_ids = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_ids[label] = min(min_ids.get(label, doc_id), doc_id)
    return Counter(
        (doc_id, len(shingle_set), min_ids.get(label))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    )


def texts_near_the_threshold() -> list[str]:
    rng = random.Random(3)
    texts, passage = [], generate_prose(rng, 60)
    for size in [5, 7, 8, 11, 12, 19, 20, 35, 36, 67, 68, 70, 131, 133, 150, 260]:
        text = generate_prose(rng, size)
        texts += [
            text,
            *(edited(rng, text, rng.randint(1, 1 + size // 25)) for _ in range(6)),
        ]
        texts += [
            " ".join(text.split()[: 4 + (size - 4) * 3 // 4 + offset])
            for offset in (-1, 0, 1)
        ]
    texts += [f"{passage} {generate_prose(rng, rng.randint(1, 30))}" for _ in range(50)]
    for _ in range(25):
        texts.append(
            passage := " ".join(passage.split()[6:] + generate_prose(rng, 6).split())
        )
    texts = sorted(set(texts))
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, scalable_plans):
    texts = texts_near_the_threshold()
    rows = list(enumerate(texts + texts[:20])) + edge_case_rows()
    actual = group_similar(documents(spark, rows))
    assert to_multiset(
        actual.select("doc_id", "n_shingles", "component_id")
    ) == brute_force_groups(rows)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=55)]
)
def test_similar_pairs_match_brute_force(spark, as_if_large, similarity):
    texts = texts_near_the_threshold()
    actual = find_similar_pairs(documents(spark, list(enumerate(texts))), similarity)
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    assert values(actual, "doc_a", "doc_b") == links(shingle_sets, similarity.percent)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verified = jaccard._Join.verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard._Join, "verified", count_and_verify)
    rng = random.Random(4)
    text = generate_prose(rng, 200)
    rows = [(doc_id, edited(rng, text, 3)) for doc_id in range(600)]
    assert set(values(group_similar(documents(spark, rows)), "component_id")) == {0}
    assert sum(candidate_counts) < 5 * len(rows)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(5)
    text_a, text_b, text_c = (generate_prose(rng, 90) for _ in range(3))
    rows = [
        (3, text_a),
        (2, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (3, text_c),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "text") == [
        (2, f"{text_a} more"),
        (3, text_c),
        (7, text_b),
        (8, None),
        (9, ""),
    ]


def test_empty_corpus(spark):
    assert group_similar(documents(spark, [])).collect() == []
