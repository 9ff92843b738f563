"""Pigeonhole signatures for shingle sets (Deng et al., "An efficient partition based method for exact set
similarity joins", 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own number of segments.
Two similar sets differ in a bounded number of shingles. Probing a segment with its subset finds the sets that match
exactly in that segment, and also probing with the one-deletion neighbourhood finds those that differ by one. Each of
these two steps therefore proves one more difference from every set it does not find. A set only needs one more probe
step than the bound, and can take those steps in the cheapest segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm.arrays import (
    factorize,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from stallbook.llm.words import END, Words

# `home`: this is the set's own band, so the signature is indexed. `spare`: number of probe steps the set may skip.
SIGNATURE_SCHEMA = "node bigint, band int, spare int, home boolean, segment int, key bigint, deletion boolean"
SKETCH_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least `percent` percent."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 50 to 100 percent"
            )

    def reached(self, overlap, size, other_size):
        """Return whether sets with this overlap and these sizes meet the threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def exact_overlaps(
        self, texts: pa.Array, other_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle intersection size and both set sizes per text pair, comparing words rather than hashes."""
        words = Words.of(pa.concat_arrays([texts, other_texts]))
        word_ids = (
            pa.array(words.folded.split(), pa.binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        tokens, starts, text_ids = replace(
            words, hashes=END + 1 + word_ids.astype(np.uint64)
        ).windows(self.width, True)
        shingle_ids = factorize(
            sliding_window_view(tokens.astype(np.uint32), self.width)[starts].view(
                np.uint8
            )
        )

        def count_distinct(group_ids: np.ndarray) -> np.ndarray:
            keys = np.sort(group_ids << 32 | shingle_ids)
            return np.bincount(keys[run_start_mask(keys)] >> 32)

        sizes, other_sizes = count_distinct(text_ids).reshape(2, -1)
        return (
            sizes + other_sizes - count_distinct(text_ids % len(texts)),
            sizes,
            other_sizes,
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, along with the text index of each hash."""
        hashes, text_ids = Words.of(texts).shingles(self.width, pad_short=True)
        for text_hashes in np.split(hashes, np.flatnonzero(run_start_mask(text_ids))):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes, text_ids)
        return hashes[distinct_mask], text_ids[distinct_mask]

    def sketches(self, texts: pa.Array) -> np.ndarray:
        """Return XOR bitmap sketches with `SKETCH_WORDS` rows and one column per text. Each shingle flips one bit.

        The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
        """
        hashes, text_ids = self.hashed_sets(texts)
        sketches = np.zeros(SKETCH_WORDS * len(texts), np.uint64)
        word_indices = (hashes >> 6).view(np.int64) % SKETCH_WORDS
        np.bitwise_xor.at(
            sketches,
            word_indices * len(texts) + text_ids,
            np.uint64(1) << (hashes & 63),
        )
        return sketches.view(np.int64).reshape(SKETCH_WORDS, -1)

    def signatures(
        self, nodes: np.ndarray, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's signatures for its own band, and for the band below if that could contain a match.

        Band `b` holds the sets whose size has bit length `b`. A set only probes for matches no larger than itself.
        """
        hashes, text_ids = self.hashed_sets(texts)
        sizes = np.bincount(text_ids, minlength=len(nodes))
        home_bands = np.frexp(sizes)[1]
        min_bands = np.frexp(-(-sizes * self.percent // 100))[1]
        yield from self._in_bands(nodes, sizes, home_bands, hashes, home=True)
        probe_lower = min_bands < home_bands
        yield from self._in_bands(
            nodes[probe_lower],
            sizes[probe_lower],
            min_bands[probe_lower],
            hashes[probe_lower[text_ids]],
            home=False,
        )

    def _in_bands(
        self,
        nodes: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        hashes: np.ndarray,
        home: bool,
    ) -> Iterator[pa.RecordBatch]:
        max_sizes = (np.int64(1) << bands) - 1
        num_segments = max_sizes * (100 - self.percent) // self.percent + 1
        max_differences = (
            (sizes + np.minimum(sizes, max_sizes))
            * (100 - self.percent)
            // (100 + self.percent)
        )
        spare_steps = (2 * num_segments - max_differences - 1).astype(np.int32)
        sets = pa.record_batch(
            {
                "node": nodes,
                "band": bands,
                "spare": spare_steps,
                "home": np.full(len(nodes), home),
            }
        )

        segment_to_set = lengths_to_run_ids(num_segments)
        segment_ids = concat_ranges(0, num_segments)
        hash_to_set = lengths_to_run_ids(sizes)
        hash_to_segment = lengths_to_offsets(num_segments)[hash_to_set] + (
            (hashes >> 32).view(np.int64) * num_segments[hash_to_set] >> 32
        )
        # Subset hashes are additive, so deleting an element takes a single subtraction.
        subset_hashes = mix64(
            (segment_ids << 8 | bands[segment_to_set]).view(np.uint64)
        )
        np.add.at(subset_hashes, hash_to_segment, hashes)
        segments = sets.take(segment_to_set).append_column(
            "segment", pa.array(segment_ids, pa.int32())
        )
        deletion_hashes = subset_hashes[hash_to_segment] - hashes
        for batch, sums, is_deletion in (segments, subset_hashes, False), (
            segments.take(hash_to_segment),
            deletion_hashes,
            True,
        ):
            keyed_batch = batch.append_column(
                "key", pa.array(mix64(sums).view(np.int64))
            )
            yield keyed_batch.append_column(
                "deletion", pa.array(np.full(len(sums), is_deletion))
            )


def allocate(met: pa.Table) -> pa.Table:
    """Return the posting lists left to probe after each set skips its `spare` most expensive probe steps.

    For each set it covers, `met` must contain every row that has a `cost`. A second step's cost includes the first's,
    and ties skip the second step first, so it is always skipped before the step it depends on.
    """
    node, band, spare, segment, step, cost = (
        met[name].to_numpy()
        for name in ("node", "band", "spare", "segment", "step", "cost")
    )
    node_band_ids = factorize(factorize(node) << 8 | band)
    segment_ids = factorize(node_band_ids << 32 | segment)
    first_rows = np.flatnonzero(run_start_mask(np.maximum.accumulate(segment_ids)))
    step_rows = np.tile(first_rows, 2)
    step_costs = np.concatenate(
        [np.bincount(segment_ids, cost), np.bincount(segment_ids, cost * (step == 1))]
    )
    by_cost_desc = np.lexsort((-step_costs, node_band_ids[step_rows]))
    selected = np.empty(len(step_rows), bool)
    selected[by_cost_desc] = (
        concat_ranges(0, np.bincount(node_band_ids[step_rows]))
        >= spare[step_rows[by_cost_desc]]
    )
    return met.select(["list", "node", "pivot"]).filter(
        selected[segment_ids + len(first_rows) * (step == 1)]
    )
