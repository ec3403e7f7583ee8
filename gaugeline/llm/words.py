"""Compute 64-bit word and shingle hashes directly on Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gaugeline.llm.arrays import RaggedArray, splitmix64, ranges

# Bytes of text processed at a time. Bounds task memory and keeps arrays in the CPU cache.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_fold_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_FOLD_TABLE = _build_fold_table(string.whitespace)
WHITESPACE_PUNCTUATION_FOLD_TABLE = _build_fold_table(
    string.whitespace + string.punctuation
)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each covering at most ``target_bytes`` plus one text."""
    starts = RaggedArray.from_bytes(texts).offsets[:-1]
    boundaries = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``data`` in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER

    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) // 8
    chunk_offsets = RaggedArray.from_counts(
        8 * ranges(1, n_extra_chunks), n_extra_chunks
    )
    span_idx = long_idx[chunk_offsets.rows]
    chunks = uint64_view[starts[span_idx] + chunk_offsets.values]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - chunk_offsets.values, 8)]
    hashes[long_idx] += chunk_offsets.sums(
        splitmix64(chunks + splitmix64(chunk_offsets.values))
    )
    return hashes


def find_spans(texts: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and lengths of byte runs where ``mask`` is true."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(mask & ~is_continuation[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends - starts + 1,
    )


def word_hashes(
    texts: pa.Array, fold_table: bytes = WHITESPACE_FOLD_TABLE
) -> RaggedArray:
    """Hash each text's words in order, after lowercasing A-Z. Null texts yield no hashes."""
    text_bytes = RaggedArray.from_bytes(texts)
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(fold_table), np.uint8
    )
    starts, lengths = find_spans(text_bytes, normalized != ord(" "))
    return RaggedArray(hash_spans(normalized, starts.values, lengths), starts.offsets)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. Shorter non-empty texts yield one shingle."""
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    size = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[ranges(starts, words.counts)] = words.values
    rolling_hashes = padded[:size].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : size + shift]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return RaggedArray.from_counts(
        splitmix64(rolling_hashes[ranges(starts, counts)]), counts
    )
