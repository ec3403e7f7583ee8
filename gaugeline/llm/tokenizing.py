"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gaugeline.llm.arrays import RaggedArray
from gaugeline.llm.words import hash_spans

TOKEN_TYPE = np.dtype("<u4")

# Together these limits cap each worker's cache at about 40 MB for typical words.
_CACHED_WORDS, _LONGEST_CACHED = 690_000, 32
_WORDS_PER_CALL = 4096

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)


class _WordCache:
    """Caches token ids by word in flat arrays; Python objects would use several times the memory."""

    def __init__(self):
        self.ids = RaggedArray.from_counts(np.empty(0, TOKEN_TYPE), [])
        self._words = pa.array([], pa.string())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row in ``ids``, or -1 on a miss. Guards against hash collisions."""
        if not len(self._words):
            return np.full(len(words), -1)
        order, hashes = _sort_by_hash(words)
        row_idx = np.empty(len(words), np.intp)
        row_idx[order] = self._places.take(
            self._hashes.searchsorted(hashes), mode="clip"
        )
        is_hit = pc.equal(self._words.take(row_idx), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, row_idx, -1)

    def add(self, words: pa.Array, ids: RaggedArray) -> None:
        cacheable_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _LONGEST_CACHED
        )
        admitted_idx = cacheable_idx[: _CACHED_WORDS - len(self._words)]
        if len(admitted_idx):
            words = words.take(admitted_idx)
            order, hashes = _sort_by_hash(words)
            insert_idx = self._hashes.searchsorted(hashes)
            self._hashes = np.insert(self._hashes, insert_idx, hashes)
            self._places = np.insert(self._places, insert_idx, len(self._words) + order)
            self._words = pa.concat_arrays([self._words, words])
            self.ids = RaggedArray.stack([self.ids, ids.take(admitted_idx)])


class WordTokenizer:
    """Tokenizer wrapper that returns the same ids but caches them to avoid re-encoding words.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts can be split
    safely at word ends. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _respects_word_boundaries(self._tokenizer)
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids without adding special tokens. Null texts yield no ids."""
        text_bytes = RaggedArray.from_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        if self._cuts_at_words:
            is_boundary[_word_ends(text_bytes.values)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            RaggedArray(text_bytes.values, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        row_idx = self._cache.find(words.dictionary)
        hits = np.flatnonzero(row_idx >= 0)
        misses = np.flatnonzero(row_idx < 0)
        new_words = words.dictionary.take(misses)
        new_ids = self._encode_words(new_words)
        ids = RaggedArray.stack([self._cache.ids.take(row_idx[hits]), new_ids])
        self._cache.add(new_words, new_ids)
        row_idx[np.concatenate((hits, misses))] = np.arange(len(row_idx))
        ids = ids.take(row_idx[words.indices.to_numpy()])
        return RaggedArray(
            ids.values, ids.offsets[boundaries.searchsorted(text_bytes.offsets)]
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return RaggedArray.from_lists(pa.concat_arrays(chunks))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """Return this Python worker's shared tokenizer, so its cache is reused across tasks."""
    return WordTokenizer(definition)


def _sort_by_hash(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort non-empty words by hash, along with the sorted hashes."""
    word_bytes = RaggedArray.from_bytes(words)
    hashes = hash_spans(word_bytes.values, word_bytes.offsets[:-1], word_bytes.counts)
    order = hashes.argsort()
    return order, hashes[order]


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines that follow a known non-whitespace character."""
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    ends = np.flatnonzero(is_separator[1:] & (data[:-1] > ord(" "))) + 1
    return ends[
        (data[ends - 1] < 0x80) | ~np.isin(data[ends - 2], _UNICODE_SPACE_BYTES)
    ]
