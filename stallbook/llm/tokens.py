"""Tokenize documents into pieces of token ids using a Hugging Face tokenizer file.

Any tokenizer file is supported. Plain byte-level tokenizers take a fast path that encodes each distinct word only
once and uses tiktoken, which produces the same ids several times faster.
"""

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stallbook.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.words import CHUNK_BYTES, chunk_batches, decode_texts, get_text_bytes

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Fragments are deduplicated within this many bytes of text before being tokenized.
_SHARED_BYTES = 32 * CHUNK_BYTES
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[str], list[int]]

# Character class flags for each byte. All non-ASCII whitespace lies within U+0085, U+00A0, U+1680, U+2000 to U+205F
# and U+3000, so its UTF-8 lead byte can only be C2, E1, E2 or E3.
_LETTER, _STOP, _VISIBLE = 1, 2, 4
_BYTE_KINDS = bytes(
    _LETTER * (chr(code) in string.ascii_letters)
    + _STOP * (chr(code) in ".,!?;:\n")
    + _VISIBLE * (code > 32 and code not in b"\xc2\xe1\xe2\xe3")
    for code in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` index, `start` token offset in the document, `length` and `ids`.

    Each document is encoded without adding special tokens, then `eos_id` is appended. Documents longer than
    `max_tokens` are split so that every piece but the first is full. `ids` holds little-endian uint32 values. Null or
    empty text yields one piece containing only `eos_id`. Duplicate rows and rows with a null id are tokenized as usual.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    split_words = _respects_word_boundaries(config)
    ranks = split_words and _to_tiktoken_ranks(config)
    build_encoder = (
        partial(_build_tiktoken_encoder, *ranks)
        if ranks
        else partial(_build_general_encoder, definition)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in chunk_batches(batches, _SHARED_BYTES):
            encode = encode or build_encoder()
            chunks = list(chunk_batches([batch]))
            fragments, fragment_offsets = zip(
                *(_split_into_fragments(chunk["text"], split_words) for chunk in chunks)
            )
            dict_array = pa.concat_arrays(fragments).dictionary_encode()
            dict_tokens, dict_offsets = _encode_fragments(encode, dict_array.dictionary)
            for chunk, doc_offsets, start in zip(
                chunks,
                fragment_offsets,
                lengths_to_offsets([len(arr) for arr in fragments]),
            ):
                indices = dict_array.indices.slice(start, doc_offsets[-1]).to_numpy()
                lengths = dict_offsets[1:].take(indices) - (
                    starts := dict_offsets.take(indices)
                )
                token_offsets = lengths_to_offsets(lengths)[doc_offsets]
                ids = np.insert(
                    dict_tokens.take(concat_ranges(starts, lengths)),
                    token_offsets[1:],
                    eos_id,
                )
                yield _build_piece_batch(
                    chunk["doc_id"], ids, np.diff(token_offsets) + 1, max_tokens
                )

    return select_id_and_text(docs).mapInArrow(tokenize, PIECE_SCHEMA)


def _build_general_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _build_tiktoken_encoder(ranks: dict[bytes, int], added: dict[str, int]) -> Encoder:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added
    )
    encode_ordinary = encoding.encode_ordinary
    has_added_token = re.compile("|".join(map(re.escape, added)) or "(?!)").search
    return lambda text: (
        encoding.encode(text, allowed_special="all")
        if has_added_token(text)
        else encode_ordinary(text)
    )


def _to_tiktoken_ranks(
    definition: dict,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return a byte-level vocabulary and added tokens in tiktoken format, or None if ids are not in merge order."""
    vocabulary = definition["model"]["vocab"]
    merges = definition["model"].get("merges") or []
    merged_ids = [vocabulary.get("".join(merge).replace(" ", "")) for merge in merges]
    added = {
        token["content"]: token["id"] for token in definition.get("added_tokens") or []
    }
    if not merged_ids or merged_ids != list(
        range(256, len(vocabulary.keys() - added.keys()))
    ):
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100 up.
    remapped_bytes = [
        code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    tokens = vocabulary.keys() - added.keys()
    return {
        token.translate(unicode_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }, added


def _respects_word_boundaries(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer whose tokens never span a `_split_into_fragments` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    contents = pa.array([token["content"] for token in added], pa.string())
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(" " in token["content"] for token in added)
        and len(_split_into_fragments(contents, True)[0]) == len(contents)
    )


def _split_into_fragments(
    texts: pa.Array, split_words: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a space that precedes a visible character, and between a letter and a `_STOP` character.

    Texts stay whole unless `split_words` is set. Also return each text's first fragment index, then the total count.
    """
    data, offsets = get_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words and len(data):
        flags = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & (flags[1:] >= _VISIBLE)
        is_boundary[offsets[1:] - 1] = False
        is_boundary[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _STOP > 0)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, buffers
    ), np.searchsorted(bounds, offsets)


def _encode_fragments(
    encode: Encoder, fragments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all fragments and each fragment's offset into them."""
    ids, offsets = array("I"), array("q", [0])
    for text in decode_texts(fragments):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return np.asarray(ids), np.asarray(offsets)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = lengths_to_run_ids(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
    }
    return pa.record_batch(columns | {"length": lengths, "ids": packed_ids})
