"""Test the report queries on sample tables against the reference implementations from the operator tests."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from stallbook.llm import queries
from tests.llm import (
    test_decontamination,
    test_jaccard,
    test_packing,
    test_quality,
    test_substrings,
)
from tests.llm.corpora import split_words
from tests.support import to_multiset


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows(medium_data):
    return table(medium_data, "documents", "doc_id", "text")


def retention_rate(results, data_dir: str, quality: int) -> float:
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    kept_flags = [row.kept for row in results if labels.get(row.doc_id) == quality]
    return sum(kept_flags) / len(kept_flags)


def test_repeated_passages(spark, medium_data, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in test_substrings.brute_force_substring_dedup(
            rows, 50
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, medium_data)) == Counter(
        expected
    )


def test_near_duplicate_groups(spark, medium_data, rows):
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_data)
    ) == test_jaccard.brute_force_groups(rows)


def test_benchmark_contamination(spark, medium_data, rows):
    reference_rows = test_decontamination.brute_force_contamination(
        rows, table(medium_data, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, _, num_matched, item_ids in reference_rows
    ]
    assert to_multiset(queries.benchmark_contamination(spark, medium_data)) == Counter(
        expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data, rows
):
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scored = (
        queries.language_model_scores(spark, medium_data).filter("held_out").collect()
    )
    assert {row.doc_id for row in scored} == held_out
    assert scored[0].train_tokens == sum(
        len(split_words(text)) + 1 for doc_id, text in rows if doc_id not in held_out
    )
    assert sum(row.score - row.base_score for row in scored) > 0


def test_packed_sequences(spark, medium_data, rows):
    packed = queries.packed_sequences(spark, medium_data).collect()
    expected = test_packing.reference_chunks(rows, "byte_bpe_50k.json", 1024)
    assert Counter(row[:5] for row in packed) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len({row.sequence_id for row in packed})
        < 1.01 * sum(row.length for row in packed) / 1024
    )


def test_quality_rules_agree_with_labels(spark, medium_data, rows):
    results = queries.quality_rules(spark, medium_data).collect()
    expected = [
        (doc_id, *test_quality.reference_quality_counts(text)) for doc_id, text in rows
    ]
    assert sorted(row[:7] for row in results) == sorted(expected)
    passed = [row for row in results if not row.base_failed]
    assert (
        retention_rate(passed, medium_data, 1) == 1
        and retention_rate(passed, medium_data, 0) < 0.1
    )


def test_perplexity_filter_agrees_with_labels(spark, medium_data):
    results = queries.perplexity_filter(spark, medium_data).collect()
    assert (
        retention_rate(results, medium_data, 1) > 0.98
        and retention_rate(results, medium_data, 0) < 0.3
    )


@pytest.mark.parametrize("scan", [queries.secret_scan, queries.personal_data_scan])
def test_scans_do_not_flag_plain_prose(spark, medium_data, rows, scan):
    flagged_ids = {
        row.doc_id for row in scan(spark, medium_data).collect() if row.spans
    }
    assert flagged_ids and flagged_ids <= {
        doc_id for doc_id, text in rows if re.search("[0-9@]|AKIA", text)
    }
