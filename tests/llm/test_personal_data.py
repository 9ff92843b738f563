"""Tests for PII patterns and the skip-chain CRF. All names, addresses and numbers are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.crf import Crf, Graph
from stallbook.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    tag_texts,
    train_tagger,
)
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import values


def phone(rng: random.Random) -> str:
    return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"


def added(text: str, tagger: Crf) -> list[tuple[str, str]]:
    (spans,) = tag_texts(pa.array([text]), tagger)
    return [
        (span.kind, text[span.start : span.end])
        for span in spans
        if not span.by_pattern
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(18)
    snippet_factories = [
        lambda: f"+1 {phone(rng)}",
        lambda: f"user{rng.randrange(99)}@mail.example.com",
        lambda: f"in {rng.randint(100, 2030)} or Version {rng.randrange(9)}.0",
    ]
    texts = [
        f"{generate_prose(rng, 30)} {rng.choice(snippet_factories)()} {generate_prose(rng, 30).lower()}"
        for _ in range(400)
    ]
    return train_tagger(documents(spark, list(enumerate(texts)) + edge_case_rows()))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 a.b+c@x-y.example.org.", [("email", 2, 23)]),
        ("a@b a@b.c_d@e.f", [("email", 4, 9), ("email", 9, 15)]),
        ("0255.1.2.3.4 256.1.2.3.4", [("ip", 0, 10)]),
        ("4111 1111-1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("9999 4111111111111111", []),
        ("+1 (202) 555-0100. +12345678", [("phone", 0, 17)]),
        ("+4222222222222", [("card", 1, 14), ("phone", 0, 14)]),
        pytest.param(
            "1" * 300_000 + " 1.2.3.4 a@b.c",
            [("email", 300_009, 300_014), ("ip", 300_001, 300_008)],
            id="long",
        ),
    ],
)
def test_find_pattern_spans(text, spans):
    assert [span[:3] for span in find_pattern_spans(pa.array([text]))[0]] == spans


def test_tags_every_mention_of_a_detected_name(tagger):
    filler = generate_prose(random.Random(19), 200)
    mentions = f"Zielińska wrote {filler} and so ZIELIńSKA did. " * 20
    assert added(mentions, tagger) == []
    names = [
        name
        for _, name in added(f"{mentions}We thank Dr. Émilie Zielińska for it.", tagger)
    ]
    assert names == ["Zielińska", "ZIELIńSKA"] * 20 + ["Émilie Zielińska"]


def test_infers_name_from_email_only_within_same_document(tagger):
    texts = [
        "ask Quibble of Example or write to jo.quibble@example.com",
        "ask Quibble of Example",
    ]
    assert [
        [span.kind for span in spans] for spans in tag_texts(pa.array(texts), tagger)
    ] == [["email", "name"], []]


@pytest.mark.parametrize("evidence", ["Dr. Quibble", "jo.quibble@example.com"])
def test_tags_lowercase_mentions_of_a_detected_name(tagger, evidence):
    mentions = "and then quibble left with the quibbles"
    assert added(f"write to {evidence} {mentions}", tagger)[-2:] == [
        ("name", "quibble"),
        ("name", "quibbles"),
    ]
    assert tag_texts(pa.array([evidence, mentions]), tagger)[1] == []


def test_crf_detects_phone_numbers_missed_by_patterns(tagger):
    rng = random.Random(20)
    phone_numbers = [phone(rng) for _ in range(50)]
    predictions = [
        added(
            f"{generate_prose(rng, 9)} or {number} in 1999 or Version 2.0 of it", tagger
        )
        for number in phone_numbers
    ]
    assert (
        sum(
            spans == [("phone", number[1:])]
            for spans, number in zip(predictions, phone_numbers)
        )
        >= 45
    )


def test_tagger_learns_context_cues_from_annotations(spark):
    rng = random.Random(21)
    names = ["Q" + "".join(rng.choices("aeiouqxz", k=5)) for _ in range(200)]
    rows = [(f"so says {name} and more of Them", [("name", 8, 14)]) for name in names]
    docs = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    assert added("thus says Wobble of Them", train_tagger(docs, annotated=True)) == [
        ("name", "Wobble")
    ]


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(22)
    crf = Crf(
        rng.normal(size=(3, 5)).astype("f4"),
        rng.normal(scale=0.5, size=(2, 3, 3)).astype("f4"),
    )
    edges = [(np.arange(4), np.arange(1, 5)), (np.array([0]), np.array([4]))]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            weights[labels[a], labels[b]].sum()
            for weights, (a, b) in zip(crf.edge_weights, edges)
        )
        exact[labels, range(5)] += np.exp(
            crf.node_weights[labels, range(5)].sum() + edge_score
        )
    actual = crf.marginals(Graph(np.arange(5)[None], edges), np.ones((3, 5), bool))
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=0.01)


def test_edge_case_rows_have_no_spans_and_masking_changes_only_pii(
    spark, scalable_plans, tagger
):
    docs = documents(spark, [(1, "Dear Ann, é 10.0.0.1 is up"), *edge_case_rows()])
    assert sorted(
        len(row.spans) for row in find_personal_data(docs, tagger).collect()
    ) == [0] * len(edge_case_rows()) + [2]
    masked = mask_personal_data(docs, tagger)
    assert masked.dtypes == docs.dtypes
    assert values(masked.exceptAll(docs), "text") == [
        "Dear [PERSONAL], é [PERSONAL] is up"
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    untrained = train_tagger(docs)
    assert find_personal_data(docs, untrained).collect() == [] and tag_texts(
        pa.array(["", " "]), untrained
    ) == [[], []]
