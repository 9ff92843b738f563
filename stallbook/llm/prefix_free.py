"""Prefix-free parsing and the suffix ordering derived from it.

A rolling hash selects trigger strings, and a phrase spans from one trigger through the next. No phrase suffix longer
than a trigger is a prefix of another, so corpus suffixes can be sorted by the dictionary order of their phrase
suffixes, with ties broken by the parse from the next phrase onward (Boucher et al., "Prefix-free parsing for building
big BWTs", 2019). Finding duplicate substrings of a given length only requires sorting to that depth.

The triggers are closed syncmers: strings whose minimum rolling hash is their first or last (Edgar, 2021). Unlike
selecting hashes that are zero modulo a number, this bounds the gap between triggers, so every window fully contains
its first phrase suffix. Identical windows therefore share a trigger, and the sort can be sharded by trigger.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm.arrays import (
    factorize,
    mix64,
    reduce_over_runs,
    make_structured_array,
    run_start_mask,
    stable_order,
)
from stallbook.llm.words import CHUNK_BYTES, sliding_int_view

_HASHED_BYTES = 4
_ROLLING_MULTIPLIER = np.uint32(0x9E3779B1)

# A phrase, identified by its closing trigger's offset (`place`). Its windows start `near` to `far` bytes before that.
PHRASE = np.dtype([("doc", "i8"), ("place", "u4"), ("near", "u1"), ("far", "u1")])
# The windows of a phrase that also occur in a document with a lower id. If `twin` is set, the cut at that offset applies.
CUT = np.dtype(
    [("block", "i8"), ("place", "u4"), ("near", "u1"), ("far", "u1"), ("twin", "u4")]
)


@dataclass(frozen=True)
class ParsingConfig:
    """Prefix-free parsing parameters and operations for windows of `length` bytes."""

    length: int

    def __post_init__(self):
        if not 12 <= self.length <= 500:
            raise ValueError("Repeats must be from 12 to 500 bytes long")

    @property
    def trigger(self) -> int:
        """The trigger length in bytes."""
        return (self.length + _HASHED_BYTES) // 2

    @property
    def stride(self) -> int:
        """The maximum distance between consecutive triggers."""
        return self.trigger - _HASHED_BYTES

    @property
    def entry(self) -> np.dtype:
        """The dtype of a parse entry. `text` holds the left-padded phrase and the trailing bytes its windows cover."""
        width = self.stride + self.length - 1
        return np.dtype(
            [("text", "u1", width), ("shard", "u4"), ("block", "i8"), *PHRASE.descr]
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Parse the texts at `offsets` and return the phrases in which a window starts. `doc` is the text's index."""
        chunk_starts = range(0, max(len(data) - self.trigger + 1, 0), CHUNK_BYTES)
        chunk_triggers = [
            start + self._triggers(data[start : start + CHUNK_BYTES + self.trigger - 1])
            for start in chunk_starts
        ]
        positions = np.concatenate([np.empty(0, np.int64), *chunk_triggers])
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        far = np.minimum(
            np.diff(positions, prepend=0), positions - offsets[doc_indices]
        )
        near = np.maximum(positions + self.length - offsets[doc_indices + 1], 1)
        valid = np.flatnonzero(near <= far)
        return make_structured_array(
            PHRASE,
            len(valid),
            doc=doc_indices[valid],
            place=positions[valid],
            near=near[valid],
            far=far[valid],
        )

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = sliding_int_view(data, _HASHED_BYTES) * _ROLLING_MULTIPLIER
        rolling_min, window_size = hashes, 1
        while window_size <= self.stride:
            step = min(window_size, self.stride + 1 - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (hashes[: -self.stride] == rolling_min)
            | (hashes[self.stride :] == rolling_min)
        )

    def trigger_hashes(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Hash each phrase's closing trigger."""
        uint64_view = sliding_int_view(data, 8)
        positions = phrases["place"].astype(np.int64)
        hashes = np.zeros(len(phrases), np.uint64)
        for offset in [*range(0, self.trigger - 8, 8), self.trigger - 8]:
            hashes = mix64(hashes ^ uint64_view[positions + offset])
        return hashes

    def entries(self, data: np.ndarray, phrases: np.ndarray, **fields) -> np.ndarray:
        """Build parse entries from the phrases, their text and any extra `fields`."""
        width = self.entry["text"].shape[0]
        texts = sliding_window_view(np.pad(data, (self.stride, self.length)), width)[
            phrases["place"]
        ]
        texts[:, : self.stride] *= (
            np.arange(self.stride, 0, -1, dtype=np.uint8) <= phrases["far"][:, None]
        )
        fields |= {name: phrases[name] for name in PHRASE.names}
        return make_structured_array(self.entry, len(phrases), text=texts, **fields)

    def collapse(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate entries, keeping the one with the lowest document id, and return them with cuts for the rest.

        Duplicates in later documents have all their windows cut. Duplicates within the same block of the earliest
        document reference the retained entry through `twin`.
        """
        group_ids = factorize(
            np.column_stack([entries["text"], entries["near"], entries["far"]])
        )
        order = stable_order(group_ids)
        doc_ids = entries["doc"][order]
        is_later_doc = doc_ids > reduce_over_runs(
            np.minimum, doc_ids, run_start_mask(group_ids[order])
        )
        earliest_indices = order[~is_later_doc]
        run_starts = run_start_mask(
            group_ids[earliest_indices], entries["block"][earliest_indices]
        )
        canonical_positions = np.zeros(len(entries), np.uint32)
        canonical_positions[earliest_indices] = entries["place"][
            earliest_indices[run_starts]
        ][np.cumsum(run_starts) - 1]
        keep_mask = np.zeros(len(entries), bool)
        keep_mask[earliest_indices[run_starts]] = True
        return entries.compress(keep_mask), _build_cuts(
            entries, entries["near"], entries["far"], canonical_positions
        ).compress(~keep_mask)

    def repeated_windows(self, entries: np.ndarray) -> np.ndarray:
        """Return cuts for windows that also occur in an earlier document.

        `entries` must contain every entry for each of its triggers. Phrase suffixes of different lengths never start
        identical windows, so each length is sorted separately. The dictionary's suffix ranks for each length are
        induced from those of the previous length.
        """
        entries, lcp = self._parse_suffix_array(entries)
        near, far, doc_ids = (entries[name].copy() for name in ("near", "far", "doc"))
        phrase_texts = entries["text"][:, : self.stride + self.trigger]
        phrase_ids = factorize(np.column_stack([phrase_texts, far]))
        dictionary = np.flatnonzero(run_start_mask(np.maximum.accumulate(phrase_ids)))
        suffix_ranks = np.cumsum(lcp < self.trigger)[dictionary]

        nearest, farthest = np.zeros((2, len(entries)), np.uint8)
        active_phrases = np.arange(len(dictionary))
        for distance in range(1, self.stride + 1):
            active_phrases = active_phrases[far[dictionary[active_phrases]] >= distance]
            first_bytes = phrase_texts[
                dictionary[active_phrases], self.stride - distance
            ].astype(np.int64)
            suffix_ranks[active_phrases] = np.unique(
                first_bytes << 32 | suffix_ranks[active_phrases], return_inverse=True
            )[1]

            windows = np.flatnonzero((near <= distance) & (distance <= far))
            sorted_windows = windows[stable_order(suffix_ranks[phrase_ids[windows]])]
            parse_ranks = np.cumsum(lcp < self.length - distance)
            run_starts = run_start_mask(
                suffix_ranks[phrase_ids[sorted_windows]], parse_ranks[sorted_windows]
            )
            duplicates = sorted_windows[
                doc_ids[sorted_windows]
                > reduce_over_runs(np.minimum, doc_ids[sorted_windows], run_starts)
            ]
            nearest[duplicates[nearest[duplicates] == 0]] = distance
            farthest[duplicates] = distance
        return _build_cuts(entries, nearest, farthest).compress(farthest > 0)

    def _parse_suffix_array(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort entries by the parse suffix that follows them and return them with the longest common prefix (LCP) array."""
        suffixes = np.ascontiguousarray(entries["text"][:, self.stride :])
        order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}")[:, 0])
        suffixes = suffixes.take(order, axis=0)
        mismatches = np.ones((len(entries), suffixes.shape[1] + 1), bool)
        mismatches[1:, :-1] = suffixes[1:] != suffixes[:-1]
        return entries.take(order), mismatches.argmax(axis=1)


def _build_cuts(
    entries: np.ndarray,
    near: np.ndarray,
    far: np.ndarray,
    canonical_positions: np.ndarray | int = 0,
) -> np.ndarray:
    return make_structured_array(
        CUT,
        len(entries),
        block=entries["block"],
        place=entries["place"],
        near=near,
        far=far,
        twin=canonical_positions,
    )
