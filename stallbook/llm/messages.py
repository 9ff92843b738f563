"""Shuffle-based message passing for exchanging arrays between text blocks and model shards."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, pmod, struct, xxhash64

MESSAGE_SCHEMA = "target bigint, source bigint, payload binary"
# Sentinel source ID for a target's own state. It sorts before messages from any other source.
SELF_SOURCE = -(1 << 63)

# For compression, int16 values are split into a low byte, two middle bits (packed four values per byte) and the top
# bits. Adding this bias gives all small values the same middle bits and leaves the top bits zero for almost all weights.
_BIAS = np.int16(384)
_MIDDLE_SHIFTS = (0, 2, 4, 6)

TargetMessages = Iterator[tuple[int, pa.RecordBatch]]
MessagesByTarget = Iterator[tuple[int, TargetMessages]]


def encode_message(
    target: int, source: int, **arrays: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Serialize flat arrays of any length into a single message row with a compressed Arrow IPC payload."""
    for name, array in list(arrays.items()):
        if isinstance(array, np.ndarray) and array.dtype == np.int16:
            arrays[name], arrays[f"{name}_middle"], arrays[f"{name}_top"] = _split_bits(
                array
            )
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    payload = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"target": [int(target)], "source": [int(source)], "payload": [payload]}
    )


def part(message: pa.RecordBatch, name: str) -> np.ndarray:
    """Extract the named numeric array from a decoded message, reassembling bit-split int16 values."""
    values = message[name].values.to_numpy()
    if f"{name}_top" not in message.schema.names:
        return values
    middle = part(message, f"{name}_middle")
    high = np.concatenate([middle >> shift for shift in _MIDDLE_SHIFTS])[: len(values)]
    high &= 3
    high |= part(message, f"{name}_top")
    decoded = high * np.int16(256)
    decoded += values
    decoded -= _BIAS
    return decoded


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def delta_encode(indices: np.ndarray) -> np.ndarray:
    """Encode sorted indices as consecutive differences, which compress much better."""
    return downcast_unsigned(np.diff(indices, prepend=0))


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Restore the indices encoded by `delta_encode`."""
    return np.cumsum(deltas, dtype=np.int64)


def delivered(
    messages: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    """Repartition messages by `partition_id` and sort each partition by target and source."""
    return messages.repartitionById(
        max(num_partitions, 1), partition_id.cast("int")
    ).sortWithinPartitions("target", "source")


def map_messages_by_target(
    messages: DataFrame,
    handler: Callable[[MessagesByTarget], Iterator[pa.RecordBatch]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `handler` to each partition, streaming decoded (source, payload) pairs grouped by target."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_target = groupby(_iter_rows(batches), lambda row: row["target"])
        yield from handler(
            (target, map(_decode_message, rows)) for target, rows in by_target
        )

    return messages.mapInArrow(process_partition, schema)


def map_requests(
    state: DataFrame,
    requests: DataFrame,
    num_bundles: int,
    handler: Callable[[MessagesByTarget], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Process requests like `map_messages_by_target`, but without shuffling the bucketed `state`.

    `state` must have at most one message per target. Each target's requests are split into up to `num_bundles`
    bundles, and `handler` receives the target's state at the start of each bundle.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_target = (
            (row["target"], [row, *row["sent"]] if row["payload"] else row["sent"])
            for row in _iter_rows(batches)
        )
        yield from handler(
            (target, map(_decode_message, rows)) for target, rows in by_target
        )

    bundle_id = pmod(xxhash64("source"), num_bundles).alias("bundle")
    request_list = collect_list(struct("source", "payload"))
    bundled = (
        requests.groupBy("target", bundle_id)
        .agg(request_list.alias("sent"))
        .drop("bundle")
    )
    return state.join(bundled.hint("shuffle_hash"), "target", "right").mapInArrow(
        process_partition, MESSAGE_SCHEMA
    )


def _split_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    biased = values + _BIAS
    high = (biased >> 8).astype(np.uint8)
    padded = np.concatenate(
        [high & 3, np.zeros(-len(high) % len(_MIDDLE_SHIFTS), np.uint8)]
    )
    middle = sum(
        bits << shift
        for bits, shift in zip(padded.reshape(len(_MIDDLE_SHIFTS), -1), _MIDDLE_SHIFTS)
    )
    return biased.astype(np.uint8), middle, high & ~np.uint8(3)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _decode_message(row: dict) -> tuple[int, pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        row["source"],
        pa.ipc.open_stream(row["payload"], options=options).read_next_batch(),
    )
