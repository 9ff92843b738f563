"""Tests for secret detection and masking. All credentials are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest

from stallbook.llm.randomness import ALPHABETS, infer_encoding, compute_p_values
from stallbook.llm.secrets import PATTERNS, find_secrets, mask_secrets
from stallbook.llm.spans import build_span_report
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import values

NAME_PARTS = "get set user account service manager request handler factory config value index stream buffer".split()


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def test_pattern_spans_use_code_point_offsets(spark, scalable_plans):
    cases = {
        "😀 PassWord: 'hunter22'": "assign:2:21",
        "token=short secret = abcdef": "assign:12:27",
        "api_key=" + "a" * 24: "assign:0:32,hex:8:32",
        "AKIA" + "A" * 16 + " AKIA" + "A" * 15: "access:0:20",
        "f" * 23 + " é " + "0" * 25: "hex:26:51",
        "paſſword=hunter22 to\u212aen=hunter22": "",
    }
    rows = list(enumerate(cases)) + edge_case_rows()
    report = build_span_report(
        find_secrets(documents(spark, rows)), list(PATTERNS)
    ).collect()
    assert len(report) == len(rows)
    for row in report:
        spans = dict(enumerate(cases.values())).get(row.doc_id, "")
        assert row[1:] == (
            *(spans.count(kind) for kind in PATTERNS),
            sha256(spans.encode()).hexdigest(),
            spans,
        )


@pytest.mark.parametrize("length", [20, 64])
@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_tokens_have_uniform_p_values(encoding, length):
    rng = random.Random(16)
    p_values = compute_p_values(
        [random_token(rng, encoding, length) for _ in range(3000)], encoding
    )
    assert (
        np.mean(p_values < 0.5) == pytest.approx(0.5, abs=0.06)
        and np.mean(p_values < 0.001) < 0.01
    )


@pytest.mark.parametrize(
    "token",
    [
        "0123456789abcdef" * 2,
        "a1" * 16,
        "getUserAccountServiceManager",
        "src/main/java/resources/x",
    ],
)
def test_structured_tokens_fail_randomness_tests(token):
    assert compute_p_values([token], infer_encoding(token))[0] < 0.001


def test_distinguishes_keys_from_identifiers_under_class_imbalance(spark):
    rng = random.Random(17)
    keys = [
        random_token(rng, rng.choice(["base62", "base64", "base32"]), 40)
        for _ in range(200)
    ]
    identifiers = [
        "".join(map(str.title, rng.sample(NAME_PARTS, rng.randint(4, 7))))
        for _ in range(3000)
    ]
    rows = [
        (doc_id, f"{token} {generate_prose(rng, 5)}")
        for doc_id, token in enumerate(keys + identifiers)
    ]
    flagged_ids = set(
        values(find_secrets(documents(spark, rows)).filter("size(spans) > 0"), "doc_id")
    )
    assert len(flagged_ids & set(range(200))) >= 190 and len(
        flagged_ids - set(range(200))
    ) <= 0.05 * len(flagged_ids)


def test_masking_changes_only_secrets(spark):
    docs = documents(
        spark,
        [
            (1, "é token=" + "ab12" * 8 + " end"),
            (2, None),
            (2, None),
            (None, ""),
            (3, "clean"),
        ],
    )
    masked = mask_secrets(docs)
    assert masked.dtypes == docs.dtypes
    assert values(masked, "doc_id", "text") == [
        (None, ""),
        (1, "é [SECRET] end"),
        (2, None),
        (2, None),
        (3, "clean"),
    ]


def test_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == mask_secrets(documents(spark, [])).collect()
        == []
    )
