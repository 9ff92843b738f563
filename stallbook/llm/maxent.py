"""A maximum-entropy language model with hashed features and a class-factored softmax.

The features of a position are the preceding unigram and bigram, plus skip-grams for the words two and three
positions back. They are hashed into weight tables (Mikolov et al., "Strategies for training large scale neural
network language models", 2011). A word is predicted as a class, its subclasses and a slot, each by a small softmax
(Goodman, "Classes for fast maximum entropy training", 2001). Frequent words have a dedicated slot. Each shared slot
has a subtree of further softmaxes over the same features, with one leaf per word. With all weights zero, this
reduces to the unigram model.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from stallbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    reduce_over_runs,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from stallbook.llm.messages import downcast_unsigned
from stallbook.llm.words import Words, hash_ngrams

BRANCHES = 16
MIN_SLOTS = BRANCHES**3
# Each feature is (n-gram length, distance from its last word to the predicted word).
FEATURES = ((1, 1), (2, 1), (1, 2), (1, 3))

# A weight's step size is 1 / (PRIOR_PRECISION + CURVATURE * update count): a Newton step under a Gaussian prior.
PRIOR_PRECISION = 10.0
CURVATURE = 0.25

_BATCH_CHOICES = 2048
# Single-use rows are quantized after this many choices, a multiple of the batch size.
_CHUNK_CHOICES = 4 * _BATCH_CHOICES
# Quantization scale. Weights are stored, transferred and read for scoring as 16-bit integers.
_UNITS_PER_NAT = 1024
# The magnitude of a single update is at most 1 / PRIOR_PRECISION.
_STEP_TYPE = np.min_scalar_type(-1 - round(_UNITS_PER_NAT / PRIOR_PRECISION))


@dataclass(frozen=True)
class Choices:
    """Branch choices in a hierarchical softmax, each with its token index and weight table indices `rows[feature]`."""

    priors: np.ndarray
    tokens: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls,
        priors: np.ndarray,
        token_indices: np.ndarray,
        edges: np.ndarray,
        hashes: np.ndarray,
        table_size: int,
    ) -> "Choices":
        """Build choices from `edges` encoded as `BRANCHES * node + branch`.

        Feature `hashes` are mapped to `table_size` rows, which must be a power of two.
        """
        nodes, branches = np.divmod(edges.astype(np.int32), BRANCHES)
        dtype = np.int32 if table_size <= 1 << 31 else np.int64
        rows = hashes.astype(dtype).take(token_indices, axis=1)
        rows += mix64(nodes.astype(np.uint64)).astype(dtype)
        rows &= table_size - 1
        return cls(
            priors,
            token_indices.astype(np.int32),
            downcast_unsigned(nodes),
            branches.astype(np.int8),
            rows,
        )

    def used_rows(self) -> np.ndarray:
        """Return the sorted distinct row indices."""
        rows = np.sort(self.rows, axis=None)
        return rows[run_start_mask(rows)]

    def compacted(self) -> tuple[np.ndarray, "Choices"]:
        """Return `used_rows` and these choices reindexed for a table containing only those rows."""
        rows = self.rows.reshape(-1)
        if rows.dtype == np.int32:
            # Pack each row index and its position into one 64-bit integer, so one sort also gives the permutation.
            pairs = np.stack(
                [np.arange(len(rows), dtype=np.int32), rows], axis=1, dtype="<i4"
            )
            pairs.reshape(-1).view("<i8").sort()
            order, sorted_rows = pairs.T
        else:
            order = np.argsort(rows)
            sorted_rows = rows.take(order)
        is_run_start = run_start_mask(sorted_rows)
        compact_rows = np.empty_like(rows)
        unique_rows = sorted_rows[is_run_start]
        # Overwrite the sorted rows with their dense ranks to avoid allocating two more arrays of this size.
        sorted_rows[:] = is_run_start
        np.subtract(
            np.cumsum(sorted_rows, dtype=rows.dtype, out=compact_rows),
            1,
            out=sorted_rows,
        )
        compact_rows[order] = sorted_rows
        return unique_rows, replace(self, rows=compact_rows.reshape(self.rows.shape))

    def met_again(self) -> np.ndarray:
        """Return a mask of the rows used more than once. Expects `compacted` choices."""
        use_counts = np.zeros(self.rows.max() + 1, np.min_scalar_type(self.rows.size))
        for feature_rows in self.rows:
            np.add.at(use_counts, feature_rows, use_counts.dtype.type(1))
        return use_counts > 1

    def log_gains(self, quantized_weights: np.ndarray, num_tokens: int) -> np.ndarray:
        """Return each token's natural-log probability ratio between the model with these weights and the prior."""
        gains = np.empty(len(self.nodes))
        for batch in self._batches():
            logits = dequantize_weights(
                sum(
                    quantized_weights.take(feature_rows, axis=0)
                    for feature_rows in self.rows[:, batch]
                )
            )
            exp_logits, normalizers, target_indices = self._softmax(batch, logits)
            gains[batch] = np.log(exp_logits.take(target_indices) / normalizers)
            gains[batch] -= self.priors[self.nodes[batch], self.turns[batch]]
        return np.bincount(self.tokens, gains, num_tokens)

    def learn(self, weights: np.ndarray, update_counts: np.ndarray) -> None:
        """Take gradient steps on the log-likelihood, modifying `weights` and the per-row `update_counts` in place.

        Gradients and counts are summed per row within a batch. A repeated context updates all its features at once,
        so repeats are weighted by the number of features when reducing the step size. This prevents overshooting on
        a text that repeats a single word.
        """
        # View the weights as complex numbers to update two at a time.
        weight_pairs = weights.reshape(-1).view(np.complex64)
        column_offsets = np.tile(
            np.arange(BRANCHES // 2), len(FEATURES) * _BATCH_CHOICES
        )
        for batch in self._batches():
            rows = self.rows[:, batch].astype(np.intp)
            batch_weights = weights.take(rows, axis=0)
            errors, normalizers, target_indices = self._softmax(
                batch, batch_weights.sum(axis=0)
            )
            errors.reshape(-1)[target_indices] -= normalizers
            previous_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.reshape(-1), update_counts.dtype.type(1))
            repeats = update_counts.take(rows) - previous_counts - 1
            step_sizes = 1 / (
                posterior_precision(previous_counts + 1 + len(FEATURES) * repeats)
                * normalizers
            )
            updates = np.einsum("ij,fi->fij", errors, step_sizes, order="C").reshape(
                -1, BRANCHES
            )
            # Whole-row writes are much faster but keep only the last update, so update duplicate rows element-wise.
            duplicate_indices = np.flatnonzero(repeats > 0)
            duplicate_updates = updates.take(duplicate_indices, axis=0)
            put_rows(updates, duplicate_indices, np.zeros_like(duplicate_updates))
            batch_weights -= updates.reshape(batch_weights.shape)
            put_rows(weights, rows, batch_weights)
            pair_indices = np.repeat(
                BRANCHES // 2 * rows.take(duplicate_indices), BRANCHES // 2
            )
            pair_indices += column_offsets[: len(pair_indices)]
            np.subtract.at(
                weight_pairs,
                pair_indices,
                duplicate_updates.reshape(-1).view(np.complex64),
            )

    def stretches(self, chunk_size: int) -> Iterator["Choices"]:
        """Yield these choices in chunks of at most `chunk_size`."""
        for chunk in self._batches(chunk_size):
            yield Choices(
                self.priors,
                self.tokens[chunk],
                self.nodes[chunk],
                self.turns[chunk],
                self.rows[:, chunk],
            )

    def _batches(self, batch_size: int = _BATCH_CHOICES) -> Iterator[slice]:
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.nodes), batch_size)
        )

    def _softmax(self, batch: slice, logits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each choice's unnormalized branch probabilities, their sum, and the flat index of the target branch.

        `logits` holds the summed feature weights and is overwritten.
        """
        logits += self.priors.take(self.nodes[batch], axis=0)
        exp_logits = np.exp(logits, out=logits)
        return (
            exp_logits,
            np.einsum("ij->i", exp_logits),
            np.arange(0, exp_logits.size, BRANCHES) + self.turns[batch],
        )


class BlockWeights:
    """The weight rows that a task trains on one block of text, indexed as in its compacted choices.

    Most rows are used only once. These are trained in a small scratch buffer and only their single update is stored,
    already quantized for transfer. This takes a quarter of the memory and gives the same result as a full table.
    """

    def __init__(self, is_reused: np.ndarray, quantized_weights: np.ndarray | None):
        """Initialize from `quantized_weights`, or zeros if None. `is_reused` marks rows the task uses more than once."""
        dtype = np.min_scalar_type(-len(is_reused) - len(FEATURES) * _CHUNK_CHOICES)
        self._rounded = quantized_weights
        self._size = len(is_reused)
        self._held = np.flatnonzero(is_reused).astype(dtype)
        self._weights = np.zeros(
            (len(self._held) + len(FEATURES) * _CHUNK_CHOICES, BRANCHES), np.float32
        )
        if quantized_weights is not None:
            self._weights[: len(self._held)] = self._initial(self._held)
        self._seen = np.zeros(len(self._weights), np.int64)
        self._places = self._steps = None

    def resume(
        self, rows: np.ndarray, deltas: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Restore the weight deltas and update counts from earlier blocks for the given reused rows."""
        positions = np.searchsorted(self._held, rows.astype(self._held.dtype))
        put_rows(
            self._weights,
            positions,
            deltas if self._rounded is None else deltas + self._initial(rows),
        )
        self._seen[positions] = update_counts

    def learn(self, choices: Choices) -> None:
        """Take the gradient steps for all choices of the block."""
        self._steps = np.empty((self._size - len(self._held), BRANCHES), _STEP_TYPE)
        # Reused rows map to an index in `_weights`; single-use rows to the bitwise complement of an index in `_steps`.
        self._places = np.full(self._size, -1, self._held.dtype)
        self._places[self._held] = np.arange(len(self._held), dtype=self._held.dtype)
        self._places[self._places < 0] = np.arange(
            ~0, ~len(self._steps), -1, self._held.dtype
        )
        for chunk in choices.stretches(_CHUNK_CHOICES):
            positions = self._places.take(chunk.rows)
            single_use = np.flatnonzero(positions < 0)
            step_indices = ~positions.take(single_use)
            initial_weights = self._initial(chunk.rows.take(single_use))
            scratch = slice(len(self._held), len(self._held) + len(single_use))
            positions.put(single_use, np.arange(scratch.start, scratch.stop))
            self._weights[scratch], self._seen[scratch] = initial_weights, 0
            replace(chunk, rows=positions).learn(self._weights, self._seen)
            self._weights[scratch] -= initial_weights
            put_rows(
                self._steps,
                step_indices,
                quantize_weights(self._weights[scratch]).astype(_STEP_TYPE),
            )

    def learnt(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight deltas and update counts of `rows`. Must be called after `learn`."""
        positions = self._places[rows]
        reused = np.flatnonzero(positions >= 0)
        single_use = np.flatnonzero(positions < 0)
        deltas = np.empty((len(rows), BRANCHES), np.float32)
        update_counts = np.ones(len(rows), np.int64)
        put_rows(
            deltas,
            reused,
            self._weights.take(positions[reused], axis=0) - self._initial(rows[reused]),
        )
        put_rows(
            deltas,
            single_use,
            dequantize_weights(self._steps.take(~positions[single_use], axis=0)),
        )
        update_counts[reused] = self._seen[positions[reused]]
        return deltas, update_counts

    def _initial(self, rows: np.ndarray) -> np.ndarray | int:
        return (
            0
            if self._rounded is None
            else dequantize_weights(self._rounded.take(rows, axis=0))
        )


class HuffmanClassTree:
    """A Huffman tree of classes over the slots, which gives more frequent words shorter paths."""

    def __init__(self, frequent_hashes: np.ndarray, masses: np.ndarray):
        """`frequent_hashes` identifies the words assigned to the first slots; `masses` holds every slot's weight."""
        self.frequent = pd.Index(frequent_hashes)
        self.log_masses = np.log(masses)
        heap = sorted((mass, [slot]) for slot, mass in enumerate(masses))
        paths = [[] for _ in masses]
        branch_probs = []
        while len(heap) > 1:
            weights, child_slots = zip(*(heapq.heappop(heap) for _ in range(BRANCHES)))
            for branch, slots in enumerate(child_slots):
                for slot in slots:
                    paths[slot].append(BRANCHES * len(branch_probs) + branch)
            branch_probs.append(np.divide(weights, sum(weights)))
            heapq.heappush(
                heap, (sum(weights), [slot for slots in child_slots for slot in slots])
            )
        self.priors = np.log(branch_probs).astype(np.float32)
        self.depths = np.array([len(path) for path in paths])
        self.path_starts = lengths_to_offsets(self.depths)
        self.edges = np.concatenate(paths)

    def slots(self, tokens: np.ndarray) -> np.ndarray:
        """Map each word hash to its slot."""
        keys = tokens.view(np.int64)
        dedicated_slots = self.frequent.get_indexer(keys)
        return np.where(
            dedicated_slots >= 0,
            dedicated_slots,
            len(self.frequent) + keys % (len(self.depths) - len(self.frequent)),
        )

    def choices(
        self, tokens: np.ndarray, hashes: np.ndarray, table_size: int
    ) -> Choices:
        """Return the choices on the path from the root to each token's slot."""
        slots = self.slots(tokens)
        edges = self.edges[concat_ranges(self.path_starts[slots], self.depths[slots])]
        return Choices.of(
            self.priors,
            lengths_to_run_ids(self.depths[slots]),
            edges,
            hashes,
            table_size,
        )


class LeafSubtrees:
    """Subtrees for a set of shared slots, each with one leaf per word and one for out-of-vocabulary words."""

    def __init__(
        self, class_tree: HuffmanClassTree, words: np.ndarray, counts: np.ndarray
    ):
        """`words` holds the hashes of all training words in these slots, and `counts` their frequencies."""
        slots = class_tree.slots(words)
        self.classes = class_tree
        self.words = pd.Index(words)
        self.slots = pd.Index(np.unique(slots))
        slots = np.append(slots, self.slots)
        masses = np.append(counts + 1, np.ones(len(self.slots)))
        order = np.lexsort((-masses, slots))
        # Build bottom-up. Each level stores every child's incoming edge and the id of the first parent node.
        self.levels, priors, node_offset = [], [], 0
        while len(slots) > len(self.slots):
            slots, masses, positions = (
                slots[order],
                masses[order],
                np.arange(len(slots)),
            )
            branches = (
                positions
                - reduce_over_runs(np.minimum, positions, run_start_mask(slots))
            ) % BRANCHES
            nodes = np.cumsum(branches == 0) - 1
            totals = np.bincount(nodes, masses)
            edges = np.empty_like(positions)
            edges[order] = BRANCHES * nodes + branches
            self.levels.append((edges, node_offset))
            priors.append(np.full((len(totals), BRANCHES), -np.inf, np.float32))
            priors[-1][nodes, branches] = np.log(masses / totals[nodes])
            slots = slots[branches == 0]
            masses = totals
            order = np.arange(len(totals))
            node_offset = node_offset + len(totals)
        self.priors = np.concatenate(priors)

    def choices(
        self, tokens: np.ndarray, hashes: np.ndarray, table_size: int
    ) -> Choices:
        """Return the choices on the path from each token's slot to its leaf. Slots without training words have none."""
        slots = self.slots.get_indexer(self.classes.slots(tokens))
        word_indices = self.words.get_indexer(tokens)
        token_indices = np.flatnonzero(slots >= 0)
        path = []
        nodes = np.where(word_indices >= 0, word_indices, len(self.words) + slots)[
            token_indices
        ]
        for edges, node_offset in self.levels:
            path.append(edges[nodes] + BRANCHES * node_offset)
            nodes = edges[nodes] // BRANCHES
        return Choices.of(
            self.priors,
            np.repeat(token_indices, len(path)),
            np.stack(path, 1).reshape(-1),
            hashes,
            table_size,
        )


def hash_tokens_and_contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and end-of-text token, and their context hashes indexed by feature."""
    context_length = max(width + distance - 1 for width, distance in FEATURES)
    tokens, offsets = words.padded(context_length, 1)
    positions = concat_ranges(offsets[:-1] + context_length, words.counts + 1)
    ngram_hashes = {
        width: hash_ngrams(tokens, width) for width in {width for width, _ in FEATURES}
    }
    hashes = [
        mix64(ngram_hashes[width][positions - distance] + np.uint64(distance))
        for width, distance in FEATURES
    ]
    return tokens[positions], np.stack(hashes)


def compute_table_size(num_choices: float, min_bits: int) -> int:
    """Return a power-of-two row count large enough that an average row's updates do not outweigh its prior."""
    return 1 << max(
        min_bits,
        int(num_choices * len(FEATURES) * CURVATURE / PRIOR_PRECISION).bit_length(),
    )


def put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign `table[indices] = rows`, several times faster by copying each row as one value. Dtypes must match."""
    row_dtype = np.dtype((np.void, BRANCHES * table.itemsize))
    table.view(row_dtype).put(indices, rows.view(row_dtype))


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize weights to a flat int16 array, clipped so that summing over all features cannot overflow."""
    limit = np.iinfo(np.int16).max // len(FEATURES)
    scaled = weights.reshape(-1) * np.float32(_UNITS_PER_NAT)
    return np.rint(scaled, out=scaled).clip(-limit, limit, out=scaled).astype(np.int16)


def dequantize_weights(quantized_weights: np.ndarray) -> np.ndarray:
    """Convert the output of `quantize_weights` back to rows of floating-point weights."""
    return quantized_weights.reshape(-1, BRANCHES) * np.float32(1 / _UNITS_PER_NAT)


def posterior_precision(update_counts: np.ndarray) -> np.ndarray:
    """Return the posterior precision of each weight row given its update count."""
    return PRIOR_PRECISION + CURVATURE * update_counts.astype(np.float32)
