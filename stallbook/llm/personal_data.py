"""Detect and mask personal data (PII) using validated regex matches and a skip-chain conditional random field (CRF).

The CRF labels a document's tokens jointly (see `mentions`). Regex matches have fixed labels, and message passing
propagates evidence from them, and from cues such as titles, to adjacent tokens and all other mentions of the same token.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallbook.llm.corpus import bounded_sample, select_id_and_text, text_or_empty
from stallbook.llm.crf import Crf
from stallbook.llm.mentions import LABELS, NAME, OTHER, Mentions, build_prior_weights
from stallbook.llm.spans import Span, mask_spans, find_matches, with_spans

PATTERN_KINDS = ("email", "ip", "card", "phone")
MIN_CONFIDENCE = 0.5
MASK = "[PERSONAL]"

_LOCAL_PART = "[A-Za-z0-9._%+-]+"
# Maps each kind to (regex, skip regex). The skip regex matches a run of characters that can be skipped entirely when
# the main regex fails at its start.
_PATTERNS = {
    "email": (rf"{_LOCAL_PART}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _LOCAL_PART),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]+"),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", None),
}


def train_tagger(
    docs: DataFrame,
    annotated: bool = False,
    max_documents: int = 2_000,
    max_bytes: int = 1 << 20,
    num_steps: int = 25,
) -> Crf:
    """Train the CRF on a sample capped at `max_documents` and `max_bytes`, starting from `build_prior_weights`.

    If `annotated` is true, the `spans` column (`kind`, `start`, `end`) must list all personal data in each document.
    Otherwise, documents containing a digit or an `@` are weakly labelled by the regexes, and the name label is left
    latent for capitalised words and repeats of cued or labelled tokens. Regex matches are not exposed as a feature, so
    the CRF has to learn from token shape and context.
    """
    texts = docs.select(text_or_empty().alias("text"), *["spans"] * annotated)
    candidates = texts if annotated else texts.filter(col("text").rlike("[0-9@]"))
    sample = bounded_sample(candidates, max_documents, max_bytes)
    rows = sorted(sample.collect(), key=lambda row: row.text)
    texts = pa.array([row.text for row in rows], pa.string())
    if annotated:
        known_spans = [
            [Span(span.kind, span.start, span.end) for span in row.spans or []]
            for row in rows
        ]
    else:
        known_spans = find_pattern_spans(texts)
    mentions = Mentions.of(texts, known_spans)
    allowed_labels = mentions.known_labels == np.arange(len(LABELS))[:, None]
    if not annotated:
        allowed_labels[NAME] = allowed_labels[OTHER] & mentions.may_be_name
    return build_prior_weights().fitted(
        mentions.graph,
        allowed_labels,
        num_steps,
        [OTHER] if annotated else [OTHER, NAME],
    )


def find_personal_data(
    docs: DataFrame, tagger: Crf, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return `doc_id` and `spans` for each row, with spans sorted by kind (email, ip, card, phone, name), then start.

    All valid regex matches are included, even if matches of different kinds overlap. The CRF adds token spans outside
    those matches whose label probability is at least `min_confidence`. Null or empty texts have no spans. Duplicate
    rows and rows with a null ID are scanned like any other.
    """
    return with_spans(
        select_id_and_text(docs), lambda texts: tag_texts(texts, tagger, min_confidence)
    )


def mask_personal_data(
    docs: DataFrame,
    tagger: Crf,
    min_confidence: float = MIN_CONFIDENCE,
    mask: str = MASK,
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with `mask`. Null texts and other columns are unchanged."""
    return mask_spans(
        docs, lambda texts: tag_texts(texts, tagger, min_confidence), mask
    )


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return, for each text, the leftmost matches of each regex that pass validation."""
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, (pattern, skip_pattern) in _PATTERNS.items():
        for row, match in find_matches(texts, pattern, skip_pattern):
            if _is_valid(kind, match[0]):
                spans_by_text[row].append(Span(kind, *match.span()))
    return spans_by_text


def tag_texts(
    texts: pa.Array, tagger: Crf, min_confidence: float = MIN_CONFIDENCE
) -> list[list[Span]]:
    """Return the combined regex and CRF spans for each text."""
    spans_by_text = find_pattern_spans(texts)
    for row, span in _infer_spans(
        Mentions.of(texts, spans_by_text), tagger, min_confidence
    ):
        spans_by_text[row].append(span)
    return [_sort_spans(spans) for spans in spans_by_text]


def _infer_spans(
    mentions: Mentions, tagger: Crf, min_confidence: float
) -> Iterator[tuple[int, Span]]:
    is_unlabelled = mentions.known_labels == OTHER
    marginals = tagger.marginals(
        mentions.graph,
        is_unlabelled | (mentions.known_labels == np.arange(len(LABELS))[:, None]),
    )
    labels = np.where(
        is_unlabelled & (marginals.max(axis=0) >= min_confidence),
        marginals.argmax(axis=0),
        OTHER,
    )
    is_span_start = ~mentions.follows | (labels != np.roll(labels, 1))
    is_span_end = np.roll(is_span_start, -1)
    is_personal = labels != OTHER
    for first, last in zip(
        np.flatnonzero(is_span_start & is_personal),
        np.flatnonzero(is_span_end & is_personal),
    ):
        yield mentions.rows[first], Span(
            LABELS[labels[first]], mentions.starts[first], mentions.ends[last], False
        )


def _sort_spans(spans: Sequence[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (LABELS.index(span.kind), span.start))


def _is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(
            len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for raw_octet in text.split(".")
        )
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
