"""Detect secrets using known regex patterns and statistical randomness tests.

The first pass runs randomness tests on every long token and builds p-value histograms by encoding and length. Random
tokens have uniformly distributed p-values, while names and paths cluster near zero, so the count above 0.5 estimates
the number of random tokens in a stratum (Storey, "A direct approach to false discovery rates", 2002). Each stratum
gets the lowest cutoff whose estimated false discovery rate is within the given limit. Where the tests have low power,
as on short tokens, the cutoff rises or the stratum is skipped. The second pass finds the spans.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.randomness import infer_encoding, compute_p_values
from stallbook.llm.spans import Span, mask_spans, find_matches, with_spans
from stallbook.llm.words import chunk_batches

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.05
MASK = "[SECRET]"

_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
# Candidate p-value cutoffs for a stratum. The last bound is only used to estimate the number of random tokens.
_P_BOUNDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.5)

# (encoding, length band), with two bands per doubling of token length.
Stratum = tuple[str, int]


class _TestedToken(NamedTuple):
    row: int
    span: Span
    stratum: Stratum
    bounds_reached: int


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then kind (`PATTERNS` order, then `RANDOM`).

    Matches of different kinds may overlap, but a random token contained in a match is omitted. A null or empty
    text has no spans. Duplicate rows and rows with a null ID are scanned normally.
    """
    docs = select_id_and_text(docs)
    cutoffs = _compute_cutoffs(docs, false_discovery_rate)
    return with_spans(docs, lambda texts: _find_secret_spans(texts, cutoffs))


def mask_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    mask: str = MASK,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects with `mask`. Null texts and other columns are unchanged."""
    cutoffs = _compute_cutoffs(select_id_and_text(docs), false_discovery_rate)
    return mask_spans(docs, lambda texts: _find_secret_spans(texts, cutoffs), mask)


def _compute_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, int]:
    """Return how many `_P_BOUNDS` a token's p-value must reach per stratum. Collects at most a few thousand rows."""

    def count_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (
            token
            for chunk in chunk_batches(batches)
            for token in _run_randomness_tests(chunk["text"])
        )
        if bins := Counter((*token.stratum, token.bounds_reached) for token in tokens):
            yield pa.record_batch(
                [*map(list, zip(*bins)), list(bins.values())],
                ["encoding", "band", "reached", "n"],
            )

    counts_df = docs.select("text").mapInArrow(
        count_by_bin, "encoding string, band bigint, reached bigint, n bigint"
    )
    histograms = defaultdict(lambda: np.zeros(len(_P_BOUNDS) + 1))
    for encoding, band, bin_index, num_tokens in (
        counts_df.groupBy("encoding", "band", "reached").sum("n").collect()
    ):
        histograms[encoding, band][bin_index] = num_tokens
    return {
        stratum: _find_lowest_cutoff(histogram, false_discovery_rate)
        for stratum, histogram in histograms.items()
    }


def _find_lowest_cutoff(histogram: np.ndarray, false_discovery_rate: float) -> int:
    # Add one standard error to the count so that sampling noise does not hide secrets in a small stratum.
    estimated_random_count = (histogram[-1] + np.sqrt(histogram[-1] + 1)) / (
        1 - _P_BOUNDS[-1]
    )
    for bin_index, bound in enumerate(_P_BOUNDS[:-1], start=1):
        if (
            estimated_random_count * (1 - bound)
            >= (1 - false_discovery_rate) * histogram[bin_index:].sum()
        ):
            return bin_index
    return len(histogram)


def _find_secret_spans(
    texts: pa.Array, cutoffs: dict[Stratum, int]
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for row, match in find_matches(texts, pattern):
            if len(match[group]) >= min_length:
                spans_by_row[row].append(Span(kind, *match.span()))
    for token in _run_randomness_tests(texts):
        if token.bounds_reached >= cutoffs[token.stratum]:
            spans_by_row[token.row].append(token.span)
    return [
        list(_drop_redundant_spans(sorted(spans, key=lambda span: span.start)))
        for spans in spans_by_row
    ]


def _drop_redundant_spans(spans: Sequence[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.by_pattern or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _run_randomness_tests(texts: pa.Array) -> Iterator[_TestedToken]:
    by_encoding = defaultdict(list)
    for row, match in find_matches(texts, _TOKEN):
        if encoding := infer_encoding(match[0]):
            by_encoding[encoding].append((row, match))
    for encoding, tokens in by_encoding.items():
        bin_indices = np.searchsorted(
            _P_BOUNDS,
            compute_p_values([match[0] for _, match in tokens], encoding),
            "right",
        )
        for (row, match), bin_index in zip(tokens, bin_indices.tolist()):
            band = (len(match[0]) ** 2).bit_length()
            yield _TestedToken(
                row,
                Span(RANDOM, *match.span(), by_pattern=False),
                (encoding, band),
                bin_index,
            )
