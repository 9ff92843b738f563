"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

1. Store the texts in compressed blocks, so that every byte has a stable address.
2. Parse each block and shuffle the trigger hashes to find the triggers that occur more than once. A phrase that
   ends in a unique trigger has no neighbour in suffix order that could share a window with it.
3. Shard the remaining phrases and their bytes by trigger. Each shard combines the dictionary and parse suffix
   arrays into corpus suffix order, in which equal windows are adjacent (see `prefix_free`).
4. Shuffle the resulting cuts back to their blocks.

Hashes are only used for partitioning and filtering. Windows are compared byte for byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from stallbook.llm.arrays import group_into_lists, lengths_to_offsets, run_start_mask
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.parcels import PACKET_SCHEMA, pack_records, unpack_records
from stallbook.llm.prefix_free import CUT, ParsingConfig
from stallbook.llm.repeats import (
    OCCURRENCE,
    SHARD_PACKET_SCHEMA,
    ShardedComparison,
    build_duplicate_key_comparison,
    emit_key_packets,
    shard_count,
)
from stallbook.llm.words import chunk_batches, get_text_bytes
from stallbook.session import checkpointed
from stallbook.sources.staging import staged

REPEAT_BYTES = 50
BLOCK_BYTES = 4 << 20

_ENTRIES_PER_BATCH = 200_000


def remove_duplicate_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte ranges (`start`, `end`) and the `kept` bytes for each row.

    A byte is removed if it lies in a substring of `length` UTF-8 bytes that also occurs in the original text of a
    document with a smaller id. Cuts may split a character, so `kept` is binary.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are unchanged and affect no others.
    """
    config = ParsingConfig(length)
    blocks = _build_blocks(select_id_and_text(docs))
    cuts = _find_cuts(blocks, staged(_find_repeated_triggers(blocks, config)), config)

    def apply_cuts(block_table: pa.Table, packets: pa.Table) -> pa.Table:
        return _Block.of(block_table).without(
            *_merge_cut_ranges(unpack_records(packets, CUT), length)
        )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    return (
        blocks.groupBy("block")
        .cogroup(cuts.groupBy("target"))
        .applyInArrow(apply_cuts, schema)
    )


@dataclass(frozen=True)
class _Block:
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, block_table: pa.Table | pa.RecordBatch, row: int = 0) -> "_Block":
        data = pa.decompress(
            block_table["data"][row].as_buffer(),
            block_table["bytes"][row].as_py(),
            "zstd",
        )
        offsets = block_table["offsets"][row].values.to_numpy()
        return cls(
            block_table["block"][row].as_py(),
            block_table["doc_ids"][row].values,
            offsets,
            np.frombuffer(data, np.uint8),
        )

    def phrases(self, config: ParsingConfig) -> np.ndarray:
        phrases = config.phrases(self.data, self.offsets)
        phrases = phrases.compress(
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False)[phrases["doc"]]
        )
        phrases["doc"] = self.doc_ids.fill_null(0).to_numpy()[phrases["doc"]]
        return phrases

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Remove byte ranges, sorted by both start and end. They may overlap but must not span documents."""
        doc_idx = np.searchsorted(self.offsets, starts, "right") - 1
        is_run_start = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
        doc_idx = doc_idx[is_run_start]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        span_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        kept = self.data[np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)]

        sizes = np.diff(self.offsets)
        kept_offsets = lengths_to_offsets(
            sizes - np.bincount(doc_idx, ends - starts, len(sizes)).astype(np.int64)
        )
        kept = pa.Array.from_buffers(
            pa.large_binary(),
            len(sizes),
            [None, *map(pa.py_buffer, (kept_offsets, kept))],
        )
        ranges = pa.record_batch(
            {
                "start": starts - self.offsets[doc_idx],
                "end": ends - self.offsets[doc_idx],
            }
        )
        removed = group_into_lists(ranges.to_struct_array(), doc_idx, len(sizes))
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": sizes,
                "removed": removed,
                "kept": kept.cast(pa.binary()),
            }
        )


def _build_blocks(docs: DataFrame) -> DataFrame:
    block_bytes = BLOCK_BYTES

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, block_bytes):
            data, offsets = get_text_bytes(chunk["text"])
            doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
            compressed = pa.compress(data, "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "doc_ids": doc_ids,
                    "offsets": [offsets],
                    "bytes": [len(data)],
                    "data": [compressed],
                }
            )

    blocks = docs.mapInArrow(
        compress_blocks,
        "doc_ids array<bigint>, offsets array<bigint>, bytes bigint, data binary",
    )
    return checkpointed(blocks.withColumn("block", monotonically_increasing_id()))


def _find_repeated_triggers(blocks: DataFrame, config: ParsingConfig) -> DataFrame:
    """Return packets for each block with the positions of its triggers that occur more than once in the corpus."""
    comparison = build_duplicate_key_comparison(
        blocks.sparkSession, 2 * _sum_column(blocks, "bytes") // config.stride
    )

    def emit_trigger_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block.of(batch, row) for batch in batches for row in range(len(batch))
        ):
            phrases = block.phrases(config)
            yield from emit_key_packets(
                comparison,
                config.trigger_hashes(block.data, phrases),
                block.number,
                phrases["place"],
            )

    return comparison.verdicts(
        blocks.mapInArrow(emit_trigger_hashes, SHARD_PACKET_SCHEMA),
        lambda matches: pack_records(matches, matches["owner"]),
        PACKET_SCHEMA,
    )


def _find_cuts(
    blocks: DataFrame, repeated_triggers: DataFrame, config: ParsingConfig
) -> DataFrame:
    num_shards = shard_count(
        blocks.sparkSession, _sum_column(repeated_triggers, "size"), config.entry
    )
    comparison = ShardedComparison(
        num_shards, config.entry, CUT, config.collapse, config.repeated_windows
    )

    def emit_entries(block_table: pa.Table, packets: pa.Table) -> pa.Table:
        block = _Block.of(block_table)
        phrases = block.phrases(config)
        phrases = phrases.compress(
            np.isin(
                phrases["place"],
                unpack_records(packets, OCCURRENCE)["place"],
                kind="table",
            )
        )
        batches = []
        for chunk in np.array_split(phrases, len(phrases) // _ENTRIES_PER_BATCH + 1):
            shard = comparison.shard_of(config.trigger_hashes(block.data, chunk))
            batches += comparison.send(
                config.entries(block.data, chunk, shard=shard, block=block.number)
            )
        return pa.Table.from_batches(batches)

    entries = (
        blocks.groupBy("block")
        .cogroup(repeated_triggers.groupBy("target"))
        .applyInArrow(emit_entries, SHARD_PACKET_SCHEMA)
    )
    return comparison.verdicts(
        entries, lambda cuts: pack_records(cuts, cuts["block"]), PACKET_SCHEMA
    )


def _merge_cut_ranges(cuts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each cut's windows, in order, resolving `twin` pointers to their source cut."""
    cuts = cuts.take(np.argsort(cuts["place"]))
    positions = cuts["place"].astype(np.int64)
    source_idx = np.arange(len(cuts))
    is_cut = np.ones(len(cuts), bool)
    while len(unresolved := np.flatnonzero(is_cut & (cuts["twin"][source_idx] > 0))):
        ref_positions = cuts["twin"][source_idx[unresolved]]
        source_idx[unresolved] = np.searchsorted(positions, ref_positions) % len(cuts)
        is_cut[unresolved] = positions[source_idx[unresolved]] == ref_positions
    positions = positions[is_cut]
    source_idx = source_idx[is_cut]
    return (
        positions - cuts["far"][source_idx],
        positions - cuts["near"][source_idx] + length,
    )


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(zeroifnull(F.sum(column))).first()[0]
