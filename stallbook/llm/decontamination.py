"""Benchmark decontamination using a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of them, so only the rarest shingle is needed as the prefix that is joined to the
documents (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Length and positional
filters then prune candidates where the window cannot fit, and the rest are verified word by word.

Documents are never shuffled: a Bloom filter selects candidate prefix positions, and only the few words of context
around them are shuffled. There is no limit on benchmark size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from stallbook.llm.arrays import group_into_lists
from stallbook.llm.corpus import (
    select_id_and_text,
    lower_ascii,
    filter_by_results,
    text_digest,
    text_or_empty,
)
from stallbook.llm.lookups import KeyBloomFilter
from stallbook.llm.words import ASCII_PUNCTUATION, Words, chunk_batches
from stallbook.operators.keyed import broadcast_if_small, first_per_key
from stallbook.sources.staging import staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Matches the tokens produced by splitting lowercased text on `ASCII_PUNCTUATION`.
_LOWER_CASE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CANDIDATE_MATCH_SCHEMA = (
    "struct<key bigint, position bigint, first bigint, context string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `digest`, `n_words`, `hits`, `n_hit` (words covered by hits) and sorted `item_ids` per row.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is
    shorter. `hits` holds the `start` and `end` word offsets of every window match. Matching ignores ASCII case and
    ASCII punctuation.

    Null and empty texts have no words, so they never match. Duplicate documents each get an output row; duplicate
    items count once. Items with a null id still match, but are omitted from `item_ids`.
    """
    docs = select_id_and_text(docs)
    windows = staged(_build_windows(benchmark, window_words))
    shingles = staged(_hash_shingles(windows.select("text", "size").distinct()))
    widths = [
        width
        for (width,) in windows.select(least("size", lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    shingle_counts = shingles.join(
        _count_corpus_shingles(docs, KeyBloomFilter(shingles), widths), "key", "left"
    ).fillna({"count": 0})
    prefixes = staged(
        first_per_key(shingle_counts, ["text"], ["count", "key", "offset"])
    )
    scanned = _find_candidate_matches(
        docs, KeyBloomFilter(prefixes), widths, window_words
    )
    scanned = staged(scanned.withColumn("row", monotonically_increasing_id()))

    candidates = scanned.select("row", "n_words", inline("sightings")).join(
        broadcast_if_small(prefixes), "key"
    )
    start = col("position") - col("offset")
    end = start + col("size")
    in_bounds = (
        (col("size") <= col("n_words"))
        & (start >= col("first"))
        & (end <= col("n_words"))
    )
    span_text = array_join(
        F.slice(split("context", " +"), (start - col("first") + 1).cast("int"), "size"),
        " ",
    )
    hit = struct(start.alias("start"), end.alias("end")).alias("hit")
    hits = candidates.filter(when(in_bounds, span_text == col("text"))).select(
        "row", "text", hit
    )
    hits_per_row = (
        hits.join(broadcast_if_small(windows.drop("size")), "text")
        .groupBy("row")
        .agg(collect_set("hit").alias("hits"), collect_set("item_id").alias("item_ids"))
    )
    sorted_arrays = {
        name: sort_array(coalesce(name, array())) for name in ("hits", "item_ids")
    }
    result = scanned.join(hits_per_row, "row", "left").withColumns(sorted_arrays)
    return result.select(
        "doc_id",
        "digest",
        "n_words",
        "hits",
        _count_covered_positions(col("hits")).alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows of `docs` that contain any benchmark window, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.size("hits") > 0
    )
    return filter_by_results(
        docs, staged(contaminated.select("doc_id", "digest")), "left_anti"
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(_LOWER_CASE_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    size = least(F.size("words"), lit(window_words))
    exploded = items.withColumn(
        "start", explode(sequence(lit(1), F.size("words") - size + 1))
    )
    text = array_join(F.slice("words", "start", size), " ")
    return exploded.select("item_id", text.alias("text"), size.alias("size")).distinct()


def _hash_shingles(windows: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words.of(chunk["text"], ASCII_PUNCTUATION)
            for width in range(1, SHINGLE_WORDS + 1):
                keys, row_ids = words.shingles(width)
                idx = np.flatnonzero(
                    np.minimum(words.counts[row_ids], SHINGLE_WORDS) == width
                )
                rows = chunk.take(row_ids[idx]).append_column(
                    "key", pa.array(keys[idx].view(np.int64))
                )
                yield rows.append_column(
                    "offset", pa.array(idx - np.searchsorted(row_ids, row_ids[idx]))
                )

    return windows.mapInArrow(
        hash_batches, "text string, size int, key bigint, offset bigint"
    )


def _count_corpus_shingles(
    docs: DataFrame, shingle_filter: KeyBloomFilter, widths: list[int]
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words.of(chunk["text"], ASCII_PUNCTUATION)
            for width in widths:
                keys, _ = words.shingles(width)
                keys, counts = np.unique(
                    keys[shingle_filter.passing(keys)], return_counts=True
                )
                yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _find_candidate_matches(
    docs: DataFrame, prefix_filter: KeyBloomFilter, widths: list[int], window_words: int
) -> DataFrame:
    """Find candidate prefix shingles per document, each with enough context to cover any window containing it."""

    def find_in_chunk(words: Words) -> pa.ListArray:
        matches = [np.empty((3, 0), np.int64)]
        for width in widths:
            keys, row_ids = words.shingles(width)
            idx = prefix_filter.passing(keys)
            matches.append(
                np.stack(
                    [
                        row_ids[idx],
                        keys[idx].view(np.int64),
                        idx - np.searchsorted(row_ids, row_ids[idx]),
                    ]
                )
            )
        matches = np.hstack(matches)
        row_ids, keys, positions = matches[:, np.argsort(matches[0], kind="stable")]
        first = np.maximum(positions - window_words + 1, 0)
        last = np.minimum(positions + window_words, words.counts[row_ids]) - 1
        bounds = zip(
            words.starts[words.offsets[row_ids] + first],
            words.ends[words.offsets[row_ids] + last],
        )
        contexts = pa.array(
            [words.folded[start:end].decode(errors="replace") for start, end in bounds],
            pa.string(),
        )
        columns = {
            "key": keys,
            "position": positions,
            "first": first,
            "context": contexts,
        }
        return group_into_lists(
            pa.record_batch(columns).to_struct_array(), row_ids, len(words.counts)
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = Words.of(chunk["text"], ASCII_PUNCTUATION)
            id_columns = {name: chunk[name] for name in ("doc_id", "digest")}
            yield pa.record_batch(
                id_columns
                | {"n_words": words.counts, "sightings": find_in_chunk(words)}
            )

    schema = f"doc_id bigint, digest binary, n_words bigint, sightings array<{_CANDIDATE_MATCH_SCHEMA}>"
    return docs.select("*", text_digest()).mapInArrow(scan_batches, schema)


def _count_covered_positions(hits: Column) -> Column:
    """Count the positions covered by the union of the ranges in `hits`, which must be sorted."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc["reach"], hit["end"])
        count = acc["count"] + max_end - greatest(acc["reach"], hit["start"])
        return struct(max_end.alias("reach"), count.alias("count"))

    return aggregate(hits, expr("struct(0L AS reach, 0L AS count)"), merge_hit)["count"]
