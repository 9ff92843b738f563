"""Test decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stallbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import documents, edited, edge_case_rows, generate_prose
from tests.support import to_multiset, values

ITEM_SCHEMA = "item_id bigint, text string"


def split_alphanumeric_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items) -> Counter:
    ngram_index, results = defaultdict(set), Counter()
    for item_id, text in items:
        if words := split_alphanumeric_words(text):
            for start in range(max(len(words) - 10, 0) + 1):
                ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_alphanumeric_words(text)
        spans = (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        hits = sorted(span for span in spans if words[slice(*span)] in ngram_index)
        covered_positions = {position for hit in hits for position in range(*hit)}
        item_ids = {
            item_id for hit in hits for item_id in ngram_index[words[slice(*hit)]]
        } - {None}
        results[
            doc_id,
            len(words),
            tuple(hits),
            len(covered_positions),
            tuple(sorted(item_ids)),
        ] += 1
    return results


def test_contamination_matches_brute_force(spark, as_if_large, scalable_plans):
    rng = random.Random(15)
    passages = [
        generate_prose(rng, size) for size in (2, 3, 4, 9, 10, 11, 25, 40, 40)
    ] + ["Word!", "and again " * 7]
    items = [
        *enumerate(passages),
        (7, passages[7]),
        (20, passages[8]),
        (None, "no id at all"),
        (21, None),
        (22, "?!"),
    ]
    texts = [
        f"{generate_prose(rng, 20)} {edited(rng, text, num_edits)} so"
        for text in passages
        for num_edits in (0, 1, 1)
    ]
    texts += [
        *passages,
        *(text.upper().replace(" ", " -_ ") for text in passages),
        "No id, at all.",
    ]
    texts += [
        " ".join(text.split()[span])
        for text in passages
        for span in (slice(9), slice(1, None), slice(-10, None))
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert to_multiset(actual.drop("digest")) == brute_force_contamination(rows, items)


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "so what is x?"),
        (1, "clean"),
        (None, "What is X"),
        (None, "fine"),
        (2, None),
        (2, None),
    ]
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, "what is x")], ITEM_SCHEMA)
    )
    assert clean_docs.dtypes == docs.dtypes
    assert values(clean_docs, "doc_id", "text") == [
        (None, "fine"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a question")]), ([(1, "a question")], [])]
)
def test_empty_tables(spark, rows, items):
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert to_multiset(actual.drop("digest")) == brute_force_contamination(rows, items)
