"""Tests for tokenization and sequence packing: lossless round trips and packing efficiency."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.packing import assemble_sequences, pack_pieces
from stallbook.llm.patterns import (
    find_exact_patterns,
    fit_pattern_counts,
    plan_sequences,
)
from stallbook.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = ["  ", "It", "'s", *" \n\ta'.,1é\u00a0\u2003\x85\x1f—"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sample_rows():
    rng = random.Random(10)
    texts = [generate_prose(rng, rng.randint(1, 120)) for _ in range(300)]
    texts += [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"], k=12))
        for _ in range(600)
    ]
    return list(enumerate(texts)) + edge_case_rows()


def reference_chunks(rows, tokenizer_name: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -max_length))])
        ):
            pieces[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    return pieces


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = sample_rows()
    pieces = tokenize_into_pieces(documents(spark, rows), tokenizer_file(name), 128, 2)
    assert to_multiset(pieces) == reference_chunks(rows, name, 128)


def test_pieces_round_trip_through_packed_sequences(spark, scalable_plans):
    rows = sample_rows()
    pieces = tokenize_into_pieces(documents(spark, rows), tokenizer_file(), 128, 2)
    packed = pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "1 AS number", "2 AS row"), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    unpacked = Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    )
    assert unpacked == reference_chunks(rows, "byte_bpe_50k.json", 128)
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert (
        sorted(sequences) == list(range(len(sizes)))
        and max(sizes) == 128
        and len(sizes) < 1.01 * sum(sizes) / 128
    )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer_file(), 128, 2), 128
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", ["9", "NULL"])
def test_rejects_oversized_or_null_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, bigint({length}) AS length"), 8
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 10**10), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned = Counter()
    for layout, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert (
            0 < sum(length * num_pieces for length, num_pieces in layout) <= len(counts)
        )
        for length, num_pieces in layout:
            assigned[length] += num_pieces * num_sequences
    assert [assigned[length] for length in range(1, len(counts) + 1)] == counts


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(11).integers(0, 1000, 40))
    patterns = find_exact_patterns(histogram)
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T[
        1:
    ]
    pattern_counts = fit_pattern_counts(patterns, histogram)
    gradient = matrix.T @ (matrix @ pattern_counts - histogram[1:])
    assert (
        pattern_counts.min() >= 0
        and gradient.min() > -1
        and np.abs(gradient[pattern_counts > 0]).max() < 1
    )


def test_pattern_packing_outperforms_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert plan_sequences(histogram).total() == 600
