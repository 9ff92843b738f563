"""Test quality rule counts against a pure-Python reference, and the likelihood ratio on held-out documents."""

import random
import re
from collections import Counter

from stallbook.llm.quality import classify_by_quality, filter_by_quality
from tests.llm.corpora import documents, ids, edge_case_rows, generate_prose
from tests.support import to_multiset, explain_plan, values


def reference_quality_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_applies_only_count_rules_without_trusted_text(spark, scalable_plans):
    rng = random.Random(13)
    texts = [
        "".join(rng.choices(["a", "b", "A", "<#>", " ", " ", "\n", "\r\n"], k=size))
        for size in range(150)
    ]
    numbers = [str(number) for number in range(50)]
    texts += [
        " ".join(words)
        for words in (numbers, numbers[1:], numbers + ["x"] * 50, numbers + ["x"] * 51)
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    expected = Counter(
        (doc_id, *(counts := reference_quality_counts(text)), not counts[-1], 0)
        for doc_id, text in rows
    )
    assert (
        to_multiset(classify_by_quality(documents(spark, rows), ids(spark, [])))
        == expected
    )


def test_filter_drops_out_of_distribution_text_and_preserves_schema(spark):
    rng = random.Random(14)
    clean_rows = [(doc_id, generate_prose(rng, 400)) for doc_id in range(400)]
    # Synthetic junk documents.
    junk_rows = [
        (doc_id, ["$$$ ", " | "][doc_id % 2].join(generate_prose(rng, 400).split()))
        for doc_id in range(400, 460)
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            *junk_rows,
            clean_rows[0],
            (None, generate_prose(rng, 99)),
            (999, None),
        ],
    )
    filtered = filter_by_quality(docs, ids(spark, [*range(250), 1, None]))
    assert filtered.dtypes == docs.dtypes and values(filtered, "doc_id") == [
        None,
        0,
        *range(400),
    ]
    assert not re.search("Python|Arrow|Pandas", explain_plan(filtered))


def test_empty_input(spark):
    assert classify_by_quality(documents(spark, []), ids(spark, [1])).collect() == []
