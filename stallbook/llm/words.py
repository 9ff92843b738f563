"""NumPy representations of a batch of texts: bytes, words and word hashes."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
ASCII_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
# Tasks process texts in chunks of about this size. A longer text is never split.
CHUNK_BYTES = 1 << 20
# Sentinel word hashes used to pad the start and end of a text.
START = np.uint64(0x5354415254)
END = np.uint64(0x454E44)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes in the `text` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        )
        for start, num_rows in zip(
            chunk_starts, np.diff(chunk_starts, append=len(lengths))
        ):
            yield batch.slice(start, num_rows)


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a null-free array to Python strings, replacing invalid UTF-8 with U+FFFD as Spark does."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def sliding_int_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding view that reads `width` bytes as one integer at every position."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]`, exclusive."""

    raw: np.ndarray
    text_starts: np.ndarray
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on the ASCII `separators`, which include the space, and lowercase A-Z.

        `raw` holds the texts, each followed by a space. `folded` is `raw` lowercased, with separators mapped to spaces.
        """
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        raw, text_starts = get_text_bytes(padded_texts)
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        folded = (
            raw.tobytes().translate(
                bytes.maketrans(separators + upper, b" " * len(separators) + lower)
            )
            + b" " * 8
        )
        data = np.frombuffer(folded, np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff(data != ord(" "), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        hashes = hash_words(data, starts, ends - starts)
        return cls(
            raw,
            text_starts,
            folded,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def padded(
        self, before: int, after: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with `before` START and `after` END sentinels, and return the hashes and text offsets."""
        offsets = lengths_to_offsets(self.counts + before + after)
        tokens = np.full(offsets[-1], END)
        tokens[offsets[:-1, None] + np.arange(before)] = START
        tokens[concat_ranges(offsets[:-1] + before, self.counts)] = self.hashes
        return tokens, offsets

    def shingles(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every shingle of `width` consecutive words within a text, in order.

        With `pad_short`, a text with at least one but fewer than `width` words is padded to a single shingle.
        """
        tokens, starts, text_idx = self.windows(width, pad_short)
        return hash_ngrams(tokens, width)[width - 1 :][starts], text_idx

    def windows(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens used by `shingles`, along with each shingle's start offset and text index."""
        pad_lengths = np.where(
            pad_short & (self.counts > 0), np.maximum(width - self.counts, 0), 0
        )
        tokens, offsets = (
            self.padded(0, pad_lengths)
            if pad_lengths.any()
            else (self.hashes, self.offsets)
        )
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        return tokens, concat_ranges(offsets[:-1], counts), lengths_to_run_ids(counts)


def hash_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` tokens ending at each position. The first `width - 1` results are not valid."""
    hashes = np.full(len(tokens), width, np.uint64)
    for lag in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes[lag:] += tokens[: max(len(tokens) - lag, 0)]
    return mix64(hashes)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. `data` must extend at least seven bytes past the last range."""
    uint64_view = sliding_int_view(data, 8)
    hashes = mix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        uint64_view[starts[word_idx] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes
