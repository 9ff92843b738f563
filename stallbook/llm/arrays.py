"""Shared NumPy and Arrow array utilities."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every element in that run."""
    starts = np.flatnonzero(is_run_start)
    return np.repeat(
        reduction.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by group id. `group_ids` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(count + 1)).astype(np.int32), values
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values, or the rows of a byte matrix, as integer codes in order of first appearance."""
    if values.ndim == 2:
        buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
        values = pa.Array.from_buffers(
            pa.binary(values.shape[1]), len(values), [None, buffer]
        )
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**31. Several times faster than the general-purpose version."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def make_structured_array(dtype: np.dtype, count: int, **fields) -> np.ndarray:
    """Build a structured array. Unspecified fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
