"""Sharded comparison of records across a corpus, designed so that hot keys cannot exhaust a shard's memory."""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.arrays import (
    lengths_to_offsets,
    reduce_over_runs,
    make_structured_array,
    run_start_mask,
)
from stallbook.llm.parcels import (
    PACKET_SCHEMA,
    concat_records,
    pack_records,
    unpack_records,
)

SHARD_PACKET_SCHEMA = f"{PACKET_SCHEMA}, settled boolean"
# Target size of a shard's records in bytes; processing them takes a few times as much memory.
SHARD_BYTES = 20 << 20

# An occurrence of a key: its `owner` (such as a document) and its position (`place`) within that owner.
OCCURRENCE = np.dtype([("owner", "i8"), ("place", "u4")])
KEYED_OCCURRENCE = np.dtype(
    [("shard", "u4"), ("key", "u4"), ("reported", "?"), *OCCURRENCE.descr]
)


def shard_count(spark: SparkSession, records: int, record: np.dtype) -> int:
    """Return the number of shards needed to hold the given number of records and keep every core busy."""
    return max(
        math.ceil(records * record.itemsize / SHARD_BYTES),
        2 * spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class ShardedComparison:
    """Groups records by their `shard` field and compares them, producing results of dtype `verdict`.

    `combine` deduplicates any subset of the records, returning the distinct records and the results for the
    duplicates. It runs map-side before the shuffle, and again whenever a shard's buffer doubles, so memory use stays
    proportional to the distinct records. `conclude` computes the results for those once the whole shard has been read.
    """

    shards: int
    record: np.dtype
    verdict: np.dtype
    combine: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    conclude: Callable[[np.ndarray], np.ndarray] | None = None

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a shard using its upper 32 bits."""
        return (hashes >> 32) * np.uint64(self.shards) >> 32

    def send(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Combine records within a task and yield `SHARD_PACKET_SCHEMA` batches.

        Results that are already final are routed through an arbitrary shard.
        """
        records, results = self.combine(records)
        result_shards = np.full(
            len(results), zlib.crc32(results.view(np.uint8)) % self.shards
        )
        for is_final, packets in (
            (False, pack_records(records, records["shard"])),
            (True, pack_records(results, result_shards)),
        ):
            yield packets.append_column(
                "settled", pa.array(np.full(len(packets), is_final))
            )

    def verdicts(
        self,
        packets_df: DataFrame,
        format_results: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Compare the records in each shard and convert the results to output rows with `format_results`."""
        chunk_size = max(SHARD_BYTES // self.record.itemsize, 1)

        def compare_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = [np.empty(0, self.record)]
            buffer_limit = 2 * chunk_size
            for chunk in _split_batches(batches, chunk_size):
                is_final = chunk["settled"].to_numpy(zero_copy_only=False)
                yield format_results(
                    unpack_records(chunk.filter(is_final), self.verdict)
                )
                buffer.append(unpack_records(chunk.filter(~is_final), self.record))
                if sum(map(len, buffer)) > buffer_limit:
                    records, results = self.combine(concat_records(buffer))
                    buffer = [records]
                    buffer_limit = max(buffer_limit, 2 * len(records))
                    yield format_results(results)
            records, results = self.combine(concat_records(buffer))
            buffer.clear()
            yield format_results(
                concat_records([results, self.conclude(records)])
                if self.conclude
                else results
            )

        return packets_df.groupBy("target").applyInArrow(compare_shard, schema)


def build_duplicate_key_comparison(
    spark: SparkSession, occurrences: int
) -> ShardedComparison:
    """Build a comparison that reports every occurrence of any key found in more than one location.

    Keys are identified by their shard plus 32 more bits, so about one in 4,000 unique keys is a false positive. An
    occurrence sent multiple times may be reported that many times. There are no false negatives.
    """
    num_shards = shard_count(spark, occurrences, KEYED_OCCURRENCE)
    return ShardedComparison(
        num_shards, KEYED_OCCURRENCE, OCCURRENCE, _report_duplicates
    )


def emit_key_packets(
    comparison: ShardedComparison,
    keys: np.ndarray,
    owners: np.ndarray | int,
    positions: np.ndarray | int = 0,
) -> Iterator[pa.RecordBatch]:
    """Emit key occurrences as packets for a comparison from `build_duplicate_key_comparison`. Runs within a task."""
    fields = {
        "shard": comparison.shard_of(keys),
        "key": keys.astype(np.uint32),
        "owner": owners,
        "place": positions,
    }
    return comparison.send(make_structured_array(KEYED_OCCURRENCE, len(keys), **fields))


def _report_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = records["shard"].astype(np.uint64) << 32 | records["key"]
    order = np.argsort(keys)
    run_starts = run_start_mask(keys[order])
    is_candidate = ~(run_starts & np.roll(run_starts, -1))
    order = order[is_candidate]
    run_starts = run_starts[is_candidate]
    candidates = records.take(order)

    is_new_location = (
        run_start_mask(candidates["owner"], candidates["place"]) | run_starts
    )
    is_duplicate = reduce_over_runs(
        np.logical_or,
        candidates["reported"] | is_new_location & ~run_starts,
        run_starts,
    )
    duplicates = records.take(
        np.sort(order[is_duplicate & is_new_location & ~candidates["reported"]])
    )
    keep_mask = np.ones(len(records), bool)
    keep_mask[order] = run_starts
    records["reported"][order] = is_duplicate
    return records.compress(keep_mask), make_structured_array(
        OCCURRENCE,
        len(duplicates),
        owner=duplicates["owner"],
        place=duplicates["place"],
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], records: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(batch["size"].to_numpy())[:-1] // records)
        )
        yield from map(
            batch.slice, chunk_starts, np.diff(chunk_starts, append=len(batch))
        )
