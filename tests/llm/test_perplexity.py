"""Test the Kneser-Ney model against a recursive reference implementation, and the classifier on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pytest

from stallbook.llm import lookups
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.kneser_ney import (
    estimate_discounts,
    train_kneser_ney,
    with_perplexity,
)
from stallbook.llm.perplexity import classify_by_perplexity
from tests.llm.corpora import (
    documents,
    ids,
    edge_case_rows,
    generate_prose,
    split_words,
)


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order: int):
        self.counts = {
            order: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounted = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for counts in self.counts.values():
            discounts = estimate_discounts(
                [Counter(counts.values())[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.counts[1]) + 1)
        )
        total = self.totals[ngram[:-1]]
        return (
            (self.discounted.get(ngram, 0) + self.freed[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )


def test_estimate_discounts():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx([0.6, 1.1, 1.8])
    assert estimate_discounts([60, 20, 0, 5]) == [0.5, 1.0, 1.5]


@pytest.mark.parametrize("order", [3, 1])
def test_perplexity_matches_reference_model(spark, monkeypatch, scalable_plans, order):
    monkeypatch.setattr(lookups, "MAX_FREQUENT_KEYS", 200)
    rng = random.Random(8)
    training_rows = [
        (doc_id, generate_prose(rng, rng.randint(0, 150))) for doc_id in range(80)
    ] + edge_case_rows()[:8]
    rows = training_rows[:10] + edge_case_rows()
    model = train_kneser_ney(documents(spark, training_rows), order)
    reference_model = ReferenceNgramModel([text for _, text in training_rows], order)

    def log_perplexity(text: str | None) -> float:
        ngrams = extract_ngrams(text, order)
        return -sum(
            math.log(reference_model.probability(ngram)) for ngram in ngrams
        ) / len(ngrams)

    actual = with_perplexity(
        select_id_and_text(documents(spark, rows)), model
    ).collect()
    expected = Counter(
        (doc_id, round(log_perplexity(text), 6)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, round(math.log(row.perplexity), 6)) for row in actual)
        == expected
    )


def test_rejects_junk_using_per_language_thresholds(spark, scalable_plans):
    rng = random.Random(9)
    clean_rows = [(doc_id, generate_prose(rng, 150)) for doc_id in range(400)]
    # The junk and foreign-language documents are both synthetic.
    junk_rows = [
        (doc_id, "### ".join(generate_prose(rng, 150).split()))
        for doc_id in range(400, 440)
    ]
    foreign_rows = [
        (doc_id, generate_prose(rng, 150).replace("a", "ω").replace("o", "ψ"))
        for doc_id in range(500, 520)
    ]
    docs = documents(
        spark, clean_rows + junk_rows + foreign_rows + edge_case_rows()
    ).selectExpr(
        "doc_id",
        "text",
        "if(doc_id BETWEEN 500 AND 520, 'el', lang) AS lang",
        "trusted",
        "kept",
    )
    results = classify_by_perplexity(docs, ids(spark, [*range(300), None, 1])).collect()
    retained_ids = {row.doc_id for row in results if row.kept}
    assert (
        len(results) == docs.count()
        and len({row.max_perplexity for row in results}) == 3
    )
    assert len(retained_ids & set(range(300, 400))) >= 95 and retained_ids >= set(
        range(500, 520)
    )
    assert not retained_ids & {*range(400, 440), 9001, 9002, 9003}


def test_rejects_junk_in_languages_with_few_or_no_trusted_documents(
    spark, scalable_plans
):
    rng = random.Random(10)
    rows, trusted_ids, junk_ids = (
        [(doc_id, generate_prose(rng, 150), "en") for doc_id in range(300)],
        [*range(300)],
        set(),
    )
    for start_id, num_trusted in (1000, 0), (2000, 4), (3000, 12):
        rows += [
            (start_id + i, generate_prose(rng, 150), f"l{start_id}") for i in range(30)
        ]
        # Synthetic junk documents.
        junk_texts = {
            start_id + i: "### ".join(generate_prose(rng, 150).split())
            for i in range(30, 35)
        }
        rows += [(doc_id, text, f"l{start_id}") for doc_id, text in junk_texts.items()]
        trusted_ids += range(start_id, start_id + num_trusted)
        junk_ids |= set(junk_texts)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    retained_ids = {
        row.doc_id
        for row in classify_by_perplexity(docs, ids(spark, trusted_ids)).collect()
        if row.kept
    }
    assert (
        not retained_ids & junk_ids
        and sum(doc_id >= 1000 for doc_id in retained_ids) >= 85
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_retains_all_nonempty_documents_without_trusted_text(spark, rows):
    actual = classify_by_perplexity(documents(spark, rows), ids(spark, []))
    expected = [(doc_id, 1, bool(text)) for doc_id, text in rows]
    assert sorted(actual.select("doc_id", "perplexity", "kept").collect()) == expected
