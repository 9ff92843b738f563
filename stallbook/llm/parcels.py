"""Reduce shuffle overhead for records much smaller than a Spark row by packing them into one row per target."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.arrays import factorize, run_start_mask, stable_order
from stallbook.llm.words import get_text_bytes

PACKET_SCHEMA = "target bigint, size bigint, payload binary"

# Below this many records, compressing a packet costs more than it saves.
_COMPRESSION_THRESHOLD = 64


def pack_records(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Pack a structured array into one packet per target, preserving record order within each packet."""
    order = stable_order(factorize(targets))
    records, targets = records.take(order), targets[order]
    bounds = np.append(np.flatnonzero(run_start_mask(targets)), len(targets))
    starts, sizes = bounds[:-1], np.diff(bounds)
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    uncompressed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    should_compress = sizes >= _COMPRESSION_THRESHOLD
    compressed = [
        _compress_records(records[start : start + size])
        for start, size in zip(starts[should_compress], sizes[should_compress])
    ]
    payload = pc.replace_with_mask(
        uncompressed, should_compress, pa.array(compressed, uncompressed.type)
    ).cast(pa.binary())
    return pa.record_batch(
        {"target": targets[starts].astype(np.int64), "size": sizes, "payload": payload}
    )


def unpack_records(packets: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all records from the given packets into a single structured array."""
    arrays = [np.empty(0, dtype)]
    for batch in pa.table(packets).to_batches():
        is_compressed = batch["size"].to_numpy() >= _COMPRESSION_THRESHOLD
        arrays.append(
            get_text_bytes(batch["payload"].filter(~is_compressed))[0].view(dtype)
        )
        arrays += [
            _decompress_records(row["payload"], row["size"], dtype)
            for row in batch.filter(is_compressed).to_pylist()
        ]
    return concat_records(arrays)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as bytes, which is much faster than field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _compress_records(records: np.ndarray) -> bytes:
    columnar_bytes = b"".join(
        np.ascontiguousarray(records[name]).data for name in records.dtype.names
    )
    return pa.compress(columnar_bytes, "zstd", asbytes=True)


def _decompress_records(
    payload: bytes, num_records: int, dtype: np.dtype
) -> np.ndarray:
    columnar_bytes = pa.decompress(payload, num_records * dtype.itemsize, "zstd")
    records = np.empty(num_records, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        records[name] = np.frombuffer(
            columnar_bytes, field_dtype, num_records, num_records * offset
        )
    return records
