"""Skip-chain graph construction for a batch of texts (Sutton and McCallum, "Collective segmentation and labeling of
distant entities in information extraction", 2004).

Nodes are candidate personal data tokens: those that are capitalised, contain a digit, are adjacent to an `@`, or
overlap a known span. Plain words that repeat a cued or labelled token in the same document ("echoes") are nodes too.
All other words are excluded and break the chain. Chain edges connect adjacent tokens. Skip edges connect tokens with
the same stem at any distance within a document: each links to the next occurrence and to its anchor, the first
occurrence with a cue or label of its own. The graph therefore has cycles, but only a few edges per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from stallbook.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    mix64,
    reduce_over_runs,
    concat_ranges,
    run_start_mask,
    stable_order,
)
from stallbook.llm.crf import Crf, Graph
from stallbook.llm.spans import Span
from stallbook.llm.words import ASCII_PUNCTUATION, Words, hash_words

LABELS = ("other", "email", "ip", "card", "phone", "name")
OTHER, EMAIL, IP, CARD, PHONE, NAME = range(len(LABELS))

# Cue phrases that precede personal data. Only a title may be separated from it by a full stop.
_TITLE, _ADDRESS, _CALL, _PAY = range(1, 5)
_CUES = {
    _TITLE: "mr, mrs, ms, dr, prof, mme, mlle, sr, sra",
    _ADDRESS: "dear, regards, sincerely, author, name is, signed by, herr, frau, monsieur, madame, señor, señora",
    _CALL: "tel, phone, mobile, fax, telefon, téléphone, teléfono",
    _PAY: "visa, mastercard, credit card, card number",
}
_LOWER, _CAPITAL, _OPENING_CAPITAL, _DIGITS, _MIXED, _ECHO = _SHAPES = range(6)
_SPACED, _JOINED, _ANCHORED, _REPEATED = _EDGE_KINDS = range(4)

_PLAIN_FEATURES = len(_SHAPES) * (len(_CUES) + 1)
_HASH_BITS = 16
_CUED_TOKENS = 4
# Minimum token length for skip edges, indexed by shape. Shorter tokens match by chance too often.
_MIN_SKIP_BYTES = np.array([4, 3, 3, 6, 4, 3])

_JOINERS = np.isin(np.arange(256), list(b" .-()@_'+/"))
_STOPS = np.isin(np.arange(256), list(b".!?\r\n"))
_TWO_BYTE_CAPITALS = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x800)
    if chr(code).isupper()
]
# Lookup table for whether a token is capitalised, indexed by its first two bytes.
_CAPITALS = np.isin(
    np.arange(1 << 16), [*range(ord("A") << 8, ord("Z") + 1 << 8), *_TWO_BYTE_CAPITALS]
)


@dataclass(frozen=True)
class Mentions:
    """A skip-chain graph with per-node metadata: text index, code point offsets, known label and flags."""

    graph: Graph
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    known_labels: np.ndarray
    may_be_name: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, known_spans: Sequence[Sequence[Span]]) -> "Mentions":
        """Build the graph for a batch of texts, given the spans whose labels are already known."""
        words = Words.of(texts, ASCII_PUNCTUATION)
        raw = np.append(words.raw, np.uint8(ord(" ")))
        continuation_offsets = np.flatnonzero(raw >> 6 == 2)
        text_starts = _to_code_point_offsets(words.text_starts, continuation_offsets)
        labels = _align_span_labels(
            words, known_spans, text_starts, continuation_offsets
        )
        capitalised = _CAPITALS[
            raw[words.starts].astype(np.uint16) << 8 | raw[words.starts + 1]
        ]
        digit_token_ids = np.searchsorted(
            words.ends, np.flatnonzero(raw - ord("0") < 10), "right"
        )
        digit_counts = np.bincount(digit_token_ids, minlength=len(labels))
        touches_at_sign = (raw[words.starts - 1] == ord("@")) | (
            raw[words.ends] == ord("@")
        )
        is_candidate = capitalised | touches_at_sign | (digit_counts > 0) | (labels > 0)

        def build_nodes(is_repeat: np.ndarray) -> _TokenNodes:
            indices = np.flatnonzero(is_candidate | is_repeat)
            return _TokenNodes(
                words,
                raw,
                indices,
                capitalised[indices],
                digit_counts[indices],
                is_repeat[indices],
            )

        nodes = build_nodes(np.zeros_like(is_candidate))
        is_repeat = nodes.repeats_of_evidence(labels[nodes.tokens]) & ~is_candidate
        nodes = build_nodes(is_repeat) if is_repeat.any() else nodes
        tokens = nodes.tokens
        cues = nodes.cues()
        graph = Graph(
            nodes.features(cues),
            [*nodes.chain_edges(), *nodes.skip_edges(cues, labels[tokens])],
        )
        starts, ends = (
            _to_code_point_offsets(offsets, continuation_offsets)
            - text_starts[nodes.rows]
            for offsets in (nodes.starts, nodes.ends)
        )
        return cls(
            graph,
            nodes.rows,
            starts,
            ends,
            labels[tokens],
            (capitalised | is_repeat)[tokens],
            nodes.follows,
        )


def build_prior_weights() -> Crf:
    """Build the initial CRF weights: cues favour their associated label, and linked tokens tend to share a label.

    The agreement reward between repeated tokens is smaller than the penalty for labelling a capitalised token as a
    name, so repetition alone never produces a name.
    """
    base_weights = np.full((len(LABELS), len(_CUES) + 1, len(_SHAPES)), -12.0)
    base_weights[OTHER] = 0
    base_weights[EMAIL, :, [_LOWER, _MIXED]] = -6
    base_weights[[EMAIL, IP, CARD, PHONE], :, _DIGITS] = -6
    (
        base_weights[NAME, :, [_CAPITAL, _ECHO]],
        base_weights[NAME, :, _OPENING_CAPITAL],
    ) = (-4, -5)
    base_weights[NAME, _TITLE : _ADDRESS + 1, _CAPITAL : _OPENING_CAPITAL + 1] = 10
    base_weights[PHONE, _CALL, _DIGITS] = base_weights[CARD, _PAY, _DIGITS] = 10
    node_weights = np.zeros(
        (len(LABELS), _PLAIN_FEATURES + (1 << _HASH_BITS)), np.float32
    )
    node_weights[:, :_PLAIN_FEATURES] = base_weights.reshape(len(LABELS), -1)

    edge_weights = np.full((len(_EDGE_KINDS), len(LABELS), len(LABELS)), -5, np.float32)
    for kind, agreement in {
        _SPACED: 0,
        _JOINED: 0,
        _ANCHORED: 5,
        _REPEATED: 2.5,
    }.items():
        np.fill_diagonal(edge_weights[kind], agreement)
    edge_weights[:, OTHER, OTHER] = 0
    # The local part of an email address is often its owner's name.
    edge_weights[_ANCHORED:, [EMAIL, NAME], [NAME, EMAIL]] = edge_weights[
        _ANCHORED:, NAME, NAME, None
    ]
    return Crf(node_weights, edge_weights)


class _TokenNodes:
    """The tokens selected as graph nodes, with their word shapes and context."""

    def __init__(
        self,
        words: Words,
        raw: np.ndarray,
        tokens: np.ndarray,
        capitalised: np.ndarray,
        digit_counts: np.ndarray,
        is_repeat: np.ndarray,
    ):
        self.words = words
        self.raw = raw
        self.tokens = tokens
        self.starts = words.starts[tokens]
        self.ends = words.ends[tokens]
        self.lengths = self.ends - self.starts
        self.rows = np.searchsorted(words.offsets, tokens, "right") - 1
        self.position = tokens - words.offsets[self.rows]
        gap_starts = np.where(
            self.position > 0, words.ends[tokens - 1], self.starts - 1
        )
        self.gap, self.gap_first, self.gap_last = (
            self.starts - gap_starts,
            raw[gap_starts],
            raw[self.starts - 1],
        )
        self.opens = (self.position == 0) | _STOPS[self.gap_first] & (
            self.gap_last <= ord(" ")
        )
        shape_masks = [
            digit_counts == self.lengths,
            digit_counts > 0,
            capitalised & self.opens,
            capitalised,
            is_repeat,
        ]
        self.shapes = np.select(
            shape_masks, [_DIGITS, _MIXED, _OPENING_CAPITAL, _CAPITAL, _ECHO], _LOWER
        )

        self.announces, self.announced = self._cue_ending(0), self._cue_ending(1)
        is_joined = (self.gap <= 2) & _JOINERS[self.gap_first] & _JOINERS[self.gap_last]
        is_adjacent = (np.diff(tokens, prepend=-2) == 1) & is_joined
        after_initial = (
            (np.roll(self.lengths, 1) == 1)
            & (np.roll(self.shapes, 1) == _CAPITAL)
            & (self.position > 0)
        )
        self.follows = (
            is_adjacent
            & (~self.opens | after_initial)
            & (self.announced == 0)
            & (self.announces == 0)
        )

    def word(self, lag: int) -> np.ndarray:
        """Return the hash of the word `lag` positions before each node, or 0 if that is before the text starts."""
        return self.words.hashes[np.maximum(self.tokens - lag, 0)] * (
            self.position >= lag
        )

    def _cue_ending(self, lag: int) -> np.ndarray:
        """Return the kind of cue that ends `lag` words before each node, or 0 if there is none."""
        kinds, phrases = zip(
            *(
                (kind, phrase)
                for kind, cue_csv in _CUES.items()
                for phrase in cue_csv.split(", ")
            )
        )
        cues = Words.of(pa.array(phrases))
        last = cues.offsets[1:] - 1
        index = pd.Index(
            cues.hashes[last]
            + GOLDEN_RATIO_64 * cues.hashes[last - 1] * (cues.counts > 1)
        )
        unigrams = self.word(lag)
        matches = np.maximum(
            index.get_indexer(unigrams),
            index.get_indexer(unigrams + GOLDEN_RATIO_64 * self.word(lag + 1)),
        )
        return np.array([*kinds, 0])[matches]

    def cues(self) -> np.ndarray:
        """Return the kind of cue preceding each node's chain, or 0. Cues cover only the first `_CUED_TOKENS` nodes."""
        after_title = (self.announced == _TITLE) & (self.gap_first == ord("."))
        direct_cues = self.announced * (
            (~self.opens | after_title | (self.shapes == _DIGITS))
            & (self.announces == 0)
        )
        nodes = np.arange(len(direct_cues))
        chain_starts = np.maximum.accumulate(nodes * ~self.follows)
        return (
            direct_cues[chain_starts]
            * (nodes - chain_starts < _CUED_TOKENS)
            * (self.shapes != _ECHO)
        )

    def features(self, cues: np.ndarray) -> np.ndarray:
        """Return feature indices per node: the (cue, shape) pair, then hashes of its word, previous word and layout."""
        shape_code = self.shapes << 5 | np.minimum(self.lengths, 31)
        prev_code = np.roll(shape_code, 1) * self.follows
        next_code = np.roll(shape_code * self.follows, -1)
        layout = (
            shape_code << 32
            | self.gap_last.astype(np.int64) << 16
            | self.raw[self.ends].astype(np.int64) << 8
        )
        values = [
            self.word(0),
            self.word(1) + shape_code.view(np.uint64),
            layout,
            layout | prev_code << 40 | next_code << 48,
        ]
        hashed = [
            mix64(mix64(value.view(np.uint64)) + np.uint64(salt))
            for salt, value in enumerate(values)
        ]
        feature_ids = _PLAIN_FEATURES + (np.stack(hashed) >> 64 - _HASH_BITS).view(
            np.int64
        )
        return np.vstack([cues * len(_SHAPES) + self.shapes, feature_ids])

    def chain_edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return two sets of edges between adjacent nodes: those separated by a single space, and all others."""
        single_space = (self.gap == 1) & (self.gap_last == ord(" "))
        targets_by_kind = np.flatnonzero(self.follows & single_space), np.flatnonzero(
            self.follows & ~single_space
        )
        return [(targets - 1, targets) for targets in targets_by_kind]

    def skip_edges(
        self, cues: np.ndarray, labels: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return anchor and next-occurrence edges between a text's matching tokens, ignoring case and a final "s"."""
        nodes = np.flatnonzero(self._linkable())
        groups = factorize(
            _hash_stems(self.words, self.tokens[nodes], self.rows[nodes])
        )
        order = stable_order(groups)
        nodes = nodes[order]
        is_group_start = run_start_mask(groups[order])
        has_evidence = (cues[nodes] > 0) | (labels[nodes] > 0)
        anchors = reduce_over_runs(
            np.minimum, np.where(has_evidence, nodes, len(labels)), is_group_start
        )
        is_anchored = ~has_evidence & (anchors < len(labels))
        repeat_indices = np.flatnonzero(~is_group_start)
        return [
            (anchors[is_anchored], nodes[is_anchored]),
            (nodes[repeat_indices - 1], nodes[repeat_indices]),
        ]

    def repeats_of_evidence(self, labels: np.ndarray) -> np.ndarray:
        """Flag every word, including non-nodes, that shares a stem with a cued or labelled node in the same text."""
        anchors = np.flatnonzero(self._linkable() & ((self.cues() > 0) | (labels > 0)))
        stems = pd.Index(
            _hash_stems(self.words, self.tokens[anchors], self.rows[anchors])
        ).unique()
        rows = np.unique(self.rows[anchors])
        counts = self.words.counts[rows]
        tokens = concat_ranges(self.words.offsets[rows], counts)
        is_repeat = np.zeros(len(self.words.starts), bool)
        is_repeat[tokens] = (
            stems.get_indexer(_hash_stems(self.words, tokens, np.repeat(rows, counts)))
            >= 0
        )
        return is_repeat

    def _linkable(self) -> np.ndarray:
        """Return a mask of nodes eligible for skip edges: long enough, not a cue, and not part of an email domain."""
        nodes = np.arange(len(self.tokens))
        last_at_sign = np.maximum.accumulate(
            np.where(self.gap_last == ord("@"), nodes, -1)
        )
        in_domain = last_at_sign >= np.maximum.accumulate(
            nodes * (~self.follows | (self.gap_last == ord(" ")))
        )
        return (
            (self.lengths >= _MIN_SKIP_BYTES[self.shapes])
            & ~in_domain
            & (self.announces == 0)
        )


def _hash_stems(words: Words, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash each token's stem (lowercased, without a trailing "s") together with its text index."""
    folded = np.frombuffer(words.folded, np.uint8)
    starts = words.starts[tokens]
    ends = words.ends[tokens]
    return hash_words(
        folded, starts, ends - starts - (folded[ends - 1] == ord("s"))
    ) + mix64(rows.view(np.uint64))


def _to_code_point_offsets(
    byte_offsets: np.ndarray, continuation_offsets: np.ndarray
) -> np.ndarray:
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _align_span_labels(
    words: Words,
    known_spans: Sequence[Sequence[Span]],
    text_starts: np.ndarray,
    continuation_offsets: np.ndarray,
) -> np.ndarray:
    """Assign each word the label of the span it overlaps, using the first listed span if there are several."""
    flat_spans = [
        (row, LABELS.index(span.kind), span.start, span.end)
        for row, spans in enumerate(known_spans)
        for span in spans
    ]
    rows, kinds, starts, ends = np.array(flat_spans[::-1], np.int64).reshape(-1, 4).T
    bounds = np.stack([starts, ends]) + text_starts[rows]
    starts, ends = bounds + np.searchsorted(
        continuation_offsets - np.arange(len(continuation_offsets)), bounds, "right"
    )
    first_tokens = np.searchsorted(words.ends, starts, "right")
    counts = np.maximum(np.searchsorted(words.starts, ends) - first_tokens, 0)
    labels = np.zeros(len(words.starts), np.int8)
    labels[concat_ranges(first_tokens, counts)] = np.repeat(kinds, counts)
    return labels
