"""Utilities for finding, masking and reporting text spans."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from stallbook.llm.corpus import text_or_empty
from stallbook.llm.words import chunk_batches, decode_texts

SPANS_TYPE = "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"

_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A code point range [`start`, `end`), detected by either a fixed pattern or a statistical method."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


# Takes an array of non-null texts and returns the spans found in each.
SpanScanner = Callable[[pa.Array], Sequence[Sequence[Span]]]


def find_matches(
    texts: pa.Array, pattern: str, skip_pattern: str | None = None
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for each leftmost match. Where `pattern` fails, text matching `skip_pattern` is skipped.

    Arrow's regex engine prefilters to the few texts with a match, then Python's `re` finds the code point offsets.
    """
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    regex = re.compile(
        f"{pattern}|(?P<skipped>{skip_pattern})" if skip_pattern else pattern, re.ASCII
    )
    for row, text in zip(rows.to_pylist(), decode_texts(texts.take(rows))):
        yield from (
            (row, match)
            for match in regex.finditer(text)
            if match.lastgroup != "skipped"
        )


def with_spans(docs: DataFrame, scanner: SpanScanner) -> DataFrame:
    """Scan each row's text and return its `doc_id` and `spans`."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "spans": pa.array(
                        scanner(chunk["text"]), pa.list_(_ARROW_SPAN_TYPE)
                    ),
                }
            )

    return docs.mapInArrow(scan_batches, f"doc_id bigint, spans {SPANS_TYPE}")


def mask_spans(docs: DataFrame, scanner: SpanScanner, mask: str) -> DataFrame:
    """Replace the spans that `scanner` finds in the `text` column with `mask`."""

    @arrow_udf("string")
    def mask_udf(texts: pa.Array) -> pa.Array:
        masked_chunks = [pa.array([], pa.string())]
        for chunk in chunk_batches([pa.record_batch({"text": texts})]):
            texts_with_spans = zip(decode_texts(chunk["text"]), scanner(chunk["text"]))
            masked_chunks.append(
                pa.array(
                    [mask_text(text, spans, mask) for text, spans in texts_with_spans],
                    pa.string(),
                )
            )
        return pa.concat_arrays(masked_chunks)

    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_udf(text_or_empty()))
    )


def mask_text(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span in `text` with `mask`, merging overlapping spans into a single replacement."""
    parts, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= max_end:
            parts += [text[max_end : span.start], mask]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each `doc_id` with pattern match counts by kind, their spans' digest and all `spans` as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("spans", lambda span: span.by_pattern)
    digest = sha2(format_spans(pattern_matches), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
