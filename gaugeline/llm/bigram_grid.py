"""Partition the bigrams of a corpus over a square grid of cells.

A bigram's first word (the context) determines its row, and its second word determines its column.
The grid scales with the corpus so that each cell fits in one task. Even the most frequent word is
spread across a whole row, which limits skew, while aggregating the counts for any word involves
only the cells of a single row or column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gaugeline.llm.arrays import RaggedArray, splitmix64, pack, unpack
from gaugeline.llm.words import text_slices, word_hashes

# Words are 63-bit hashes. This sentinel terminates each text and is the context of its first word.
_BOUNDARY = 0


@dataclass(frozen=True)
class Bigrams:
    """Bigrams encoded as ascending ``keys`` into the cross product of two sorted vocabularies."""

    contexts: np.ndarray
    words: np.ndarray
    keys: np.ndarray

    @property
    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """The indices of each bigram into ``contexts`` and ``words``."""
        return np.divmod(self.keys, len(self.words))

    def pack(self, *columns: np.ndarray) -> bytes:
        return pack(self.contexts, self.words, np.diff(self.keys, prepend=0), *columns)

    @classmethod
    def unpack(cls, packed: bytes) -> tuple[Bigrams, list[np.ndarray]]:
        contexts, words, key_deltas, *columns = unpack(packed)
        return cls(contexts, words, key_deltas.cumsum()), columns

    def keys_among(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Re-encode the keys against sorted supersets of the current vocabularies."""
        context_idx, word_idx = self.positions
        row_offsets = contexts.searchsorted(self.contexts) * len(words)
        return row_offsets[context_idx] + words.searchsorted(self.words)[word_idx]


@dataclass(frozen=True)
class BigramGrid:
    side: int

    def stripe(self, words: np.ndarray) -> np.ndarray:
        """Return each word's stripe (hash range). Each row or column spans ``side`` stripes."""
        return (words >> 32) * self.side**2 >> 31

    def count_blocks(self, batch: pa.RecordBatch) -> dict:
        """Count the bigrams in ``batch(text, train)`` per cell, as ``(cell, tokens, block)``.

        Bigrams that occur only outside the training texts are included with a count of 0.
        """
        tokens, cells = self._tokens(batch["text"])
        is_train = np.repeat(
            batch["train"].to_numpy(zero_copy_only=False), tokens.counts
        )
        blocks = {"cell": [], "tokens": [], "block": []}
        for cell, token_idx in groups(cells):
            bigrams = _encode_bigrams(tokens.values, token_idx)
            bigrams, counts = _sum_counts_by_key(*bigrams, is_train[token_idx])
            _append_row(blocks, cell, len(token_idx), bigrams.pack(counts))
        return blocks

    def token_blocks(
        self, batch: pa.RecordBatch, lanes_per_cell: Mapping[int, int]
    ) -> dict:
        """Pack the tokens of ``batch(doc_id, text)`` into ``(cell, lane, block)`` rows.

        Each token is stored as its bigram and document. ``lanes_per_cell`` maps each salted cell
        to the number of tasks that its tokens are spread across.
        """
        tokens, cells = self._tokens(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        doc_hashes = splitmix64(doc_ids)
        rows = np.arange(len(tokens), dtype=np.int32).repeat(tokens.counts)
        blocks = {"cell": [], "lane": [], "block": []}
        for cell, in_cell in groups(cells):
            for lane, in_lane in groups(
                (doc_hashes % np.uint64(lanes_per_cell.get(cell, 1)))[rows[in_cell]]
            ):
                token_idx = in_cell[in_lane]
                *vocabularies, keys = _encode_bigrams(tokens.values, token_idx)
                order = np.argsort(keys)
                is_new_doc = np.diff(rows[token_idx], prepend=-1) > 0
                doc_columns = (
                    doc_ids[rows[token_idx][is_new_doc]],
                    (is_new_doc.cumsum() - 1)[order],
                )
                _append_row(
                    blocks,
                    cell,
                    lane,
                    Bigrams(*vocabularies, keys[order]).pack(*doc_columns),
                )
        return blocks

    def _tokens(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the tokens of each text and the cell of the bigram ending at each token."""
        tokens, columns = [], []
        for text_slice in text_slices(texts):
            hashes = word_hashes(texts[text_slice])
            words = (hashes.values >> np.uint64(1)).view(np.int64)
            tokens.append(RaggedArray(words, hashes.offsets).appended(_BOUNDARY))
            column = self.stripe(tokens[-1].values) // self.side
            columns.append(column.astype(np.min_scalar_type(self.side**2)))
        column = np.concatenate(columns)
        return RaggedArray.stack(tokens), np.roll(column, 1) * self.side + column


def merge_counts(blocks: Sequence[bytes]) -> tuple[Bigrams, np.ndarray]:
    """Sum the partial counts that :meth:`BigramGrid.count_blocks` produced for one cell."""
    parts, columns = zip(*map(Bigrams.unpack, blocks))
    contexts = _dictionary_encode(np.concatenate([part.contexts for part in parts]))[0]
    words = _dictionary_encode(np.concatenate([part.words for part in parts]))[0]
    keys = np.concatenate([part.keys_among(contexts, words) for part in parts])
    return _sum_counts_by_key(
        contexts, words, keys, np.concatenate([counts for [counts] in columns])
    )


def _dictionary_encode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each word's index into it.

    Hash-based encoding runs first so that only the distinct words need sorting.
    """
    encoded = pa.array(words).dictionary_encode()
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return vocabulary, inverse[encoded.indices.to_numpy()]


def _encode_bigrams(
    tokens: np.ndarray, token_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the :class:`Bigrams` fields for the bigrams ending at ``token_idx``, keys unsorted.

    The context of the first token wraps around to the last token, which is always a boundary.
    """
    contexts, context_idx = _dictionary_encode(tokens[token_idx - 1])
    words, word_idx = _dictionary_encode(tokens[token_idx])
    return contexts, words, context_idx * len(words) + word_idx


def _sum_counts_by_key(
    contexts: np.ndarray, words: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[Bigrams, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1) > 0)
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    return Bigrams(contexts, words, keys[group_starts]), totals


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order."""
    labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(labels, kind="stable")
    for start, end in iter_runs(labels[order]):
        yield int(labels[order[start]]), order[start:end]


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` bounds of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return pairwise([0, *boundaries, len(values)] if len(values) else [])


def _append_row(columns: dict[str, list], *values: object) -> None:
    for column, value in zip(columns.values(), values):
        column.append(value)
