"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. As in LSH
Ensemble (Zhu et al., 2016), items are therefore partitioned by size. Each partition is queried with
overlapping document windows of twice its maximum item size. This turns the containment threshold
into a lower bound on Jaccard similarity, which determines the partition's MinHash signature length.
Candidates are verified by computing exact containment against the whole document.

Items shorter than a shingle and verbatim quotes from an item need no similarity estimate, and are
matched by hash lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import (
    RaggedArray,
    counts_to_offsets,
    minhash_multipliers,
    ranges,
)
from gaugeline.llm.cluster import map_texts, stored
from gaugeline.llm.words import (
    WHITESPACE_PUNCTUATION_FOLD_TABLE,
    shingle_hashes,
    word_hashes,
)

# Index overhead of an item's MinHash signature, in equivalent bytes of text.
_ITEM_OVERHEAD = 256

_NON_ASCII_SEPARATOR = r"[^\P{P}\x00-\x7F]|[^\P{Z}\x00-\x7F]"
# Matches one character of a script written without spaces. The kana long-vowel marks are listed
# explicitly because Unicode does not assign them to a specific script.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}"
    r"\p{Myanmar}\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}"
    r"\p{Balinese}]"
)
_CHARS_PER_WORD = 3


@dataclass(frozen=True)
class ContainmentSearch:
    """Settings for matching benchmark items against documents.

    An item matches if the fraction of its distinct shingles found in a document is at least
    ``threshold``. Word comparison ignores ASCII case and punctuation. ``miss_rate`` bounds the
    false negative rate for a passage right at the threshold. The benchmark is broadcast in blocks
    of about ``block_bytes``, and each block requires one scan of the documents.

    If ``quote_words`` is set, an item also matches, regardless of containment, when a document
    quotes that many consecutive words from it, or one of its lines that is at least a shingle long.
    Quote matching has no false negatives.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character is tokenized as a
    word. It counts as a third of a word toward quote length, so common phrases are not flagged.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    block_bytes: int = 32 << 20
    quote_words: int | None = None

    def __post_init__(self) -> None:
        if self.quote_words is not None and self.quote_words < self.shingle_words:
            raise ValueError("A quote must be at least a shingle long")

    def hashes_needed(self, min_size: int, window_size: int) -> int:
        """Return the signature length needed to stay within ``miss_rate``.

        An item is missed if none of its MinHash values collides with the window that contains it.
        """
        overlap = self.threshold * min_size
        return ceil(
            log(self.miss_rate) / log1p(-overlap / (window_size + min_size - overlap))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each match with ``benchmark(item_id, text)``.

    Texts that are null or have no words never match. An item shorter than a shingle matches every
    document that contains its words consecutively. Items are deduplicated, duplicate documents
    match once per row, and null ids are preserved. The documents are scanned but never shuffled.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    n_blocks = ceil(total_bytes / search.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    matches = (
        _search(texts, items.where(block_id == i).toArrow(), search)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, matches)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, containment)`` for every row of ``docs``.

    ``item_id`` is the item with the highest containment, with ties broken by smallest id. Rows with
    the same ``doc_id``, including null, get the same result.
    """
    best_match = F.min(struct((-col("containment")).alias("rank"), "item_id"))
    matches = find_contamination(docs, benchmark, search)
    matches_by_doc = matches.groupBy(col("doc_id").alias("found_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    flagged = docs.select("doc_id").join(
        matches_by_doc, expr("doc_id <=> found_id"), "left"
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows of ``docs`` whose ids :func:`flag_contamination` flags, keeping all columns."""
    matches = find_contamination(docs, benchmark, search)
    return docs.join(matches, docs["doc_id"].eqNullSafe(matches["doc_id"]), "left_anti")


def _search(texts: DataFrame, items: pa.Table, search: ContainmentSearch) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(_BenchmarkIndex(items, search))
    schema = "doc_id long, item_id long, containment double"
    matches = stored(
        map_texts(texts, lambda batch: index.value.matches(batch), schema), "matches"
    )
    index.unpersist()
    return matches


def _words(texts: pa.Array) -> RaggedArray:
    spaced = pc.replace_substring_regex(
        texts, f"{_NON_ASCII_SEPARATOR}|({_UNSPACED})", r" \1 "
    )
    return word_hashes(spaced, WHITESPACE_PUNCTUATION_FOLD_TABLE)


def _is_unspaced_script(texts: pa.Array) -> np.ndarray:
    """Return a mask of the words in ``texts`` that are characters of a script without spaces."""
    marker = "\N{HIRAGANA LETTER A}"
    separated = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    marked = pc.replace_substring_regex(separated, _UNSPACED, marker)
    return _words(marked).values == _words(pa.array([marker])).values


def _union_pairs(pairs: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))


def _prefix_sums(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))


class _ShingleSpans:
    """An index from spans of consecutive shingles to their items, keyed by each span's hash sum."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        prefix_sums = _prefix_sums(shingles)
        keys = prefix_sums[starts + lengths] - prefix_sums[starts]
        self._lengths = np.unique(lengths)
        self._keys, counts = np.unique(keys, return_counts=True)
        self._items = RaggedArray.from_counts(
            items[np.argsort(keys)].astype(np.int32), counts
        )
        # A prefilter on the low hash bits rules out most positions as span starts.
        self._mask = np.uint32((1 << min(len(keys).bit_length() + 7, 26)) - 1)
        self._may_start = np.zeros(int(self._mask) + 1, bool)
        self._may_start[shingles[starts] & self._mask] = True

    def lookup(self, shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield ``document << 32 | item`` pairs where the document contains a span of the item."""
        starts = np.flatnonzero(self._may_start[shingles.values & self._mask])
        docs = shingles.offsets.searchsorted(starts, "right") - 1
        prefix_sums = _prefix_sums(shingles.values)
        for length in self._lengths:
            in_bounds = starts + length <= shingles.offsets[docs + 1]
            starts, docs = starts[in_bounds], docs[in_bounds]
            keys = prefix_sums[starts + length] - prefix_sums[starts]
            key_idx = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
            hits = np.unique((docs << 32 | key_idx)[self._keys[key_idx] == keys])
            items = self._items.take(hits & 0xFFFFFFFF)
            yield (hits >> 32)[items.rows] << 32 | items.values


def _extract_partial_spans(texts: pa.Array, search: ContainmentSearch) -> _ShingleSpans:
    """Index every span of ``quote_words`` words, plus shorter lines of at least one shingle."""
    words, width = _words(texts), search.shingle_words
    word_to_item = words.rows
    shingles = shingle_hashes(words, width)
    weighted_offsets = counts_to_offsets(
        np.where(_is_unspaced_script(texts), 1, _CHARS_PER_WORD)
    )
    starts = np.arange(len(word_to_item))
    ends = weighted_offsets.searchsorted(
        weighted_offsets[:-1] + search.quote_words * _CHARS_PER_WORD
    )
    in_bounds = ends <= words.offsets[word_to_item + 1]

    lines = _words(pc.split_pattern(texts, "\n").flatten())
    words_per_line = np.diff(weighted_offsets[lines.offsets]) // _CHARS_PER_WORD
    is_quote = (words_per_line >= width) & (words_per_line < search.quote_words)
    starts = np.concatenate((starts[in_bounds], lines.offsets[:-1][is_quote]))
    ends = np.concatenate((ends[in_bounds], lines.offsets[1:][is_quote]))

    items = word_to_item[starts]
    shingle_starts = starts + (shingles.offsets - words.offsets)[items]
    return _ShingleSpans(
        items, shingles.values, shingle_starts, ends - starts - width + 1
    )


def _short_items(words: RaggedArray, width: int) -> _ShingleSpans:
    """Index each item of exactly ``width`` words as a single shingle."""
    items = np.flatnonzero(words.counts == width)
    shingles = shingle_hashes(words.take(items), width)
    return _ShingleSpans(items, shingles.values, shingles.offsets[:-1], shingles.counts)


class _SizePartition:
    """A MinHash index of the items in one size range."""

    def __init__(self, items: np.ndarray, shingle_sets: RaggedArray, n_hashes: int):
        self.n_hashes = n_hashes
        hashes = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.offsets[:-1]
        signatures = np.array(
            [
                np.minimum.reduceat(hashes * p, starts)
                for p in minhash_multipliers(n_hashes)
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(items, n_hashes)[order]
        # A prefilter on the low hash bits rejects nearly all windows before the binary search.
        self._mask = np.uint32((1 << min(len(keys).bit_length() + 7, 24)) - 1)
        self._may_hold = np.zeros(int(self._mask) + 1, bool)
        self._may_hold[signatures & self._mask] = True

    def lookup(self, window_signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indices of every MinHash collision."""
        low_bits = window_signatures[:, : self.n_hashes] & self._mask
        window_idx, hash_idx = np.divmod(
            np.flatnonzero(self._may_hold.take(low_bits)), self.n_hashes
        )
        keys = hash_idx << 32 | window_signatures[window_idx, hash_idx]
        starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, "right") - starts
        return np.repeat(window_idx, counts), self._items[ranges(starts, counts)]


class _BenchmarkIndex:
    """An index of one benchmark block, partitioned by item size with power-of-two upper bounds."""

    def __init__(self, items: pa.Table, search: ContainmentSearch):
        self._search = search
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self._quotes = (
            _extract_partial_spans(texts, search) if search.quote_words else None
        )
        words = _words(texts)
        widths = (
            width for width in range(1, search.shingle_words) if width in words.counts
        )
        self._short_items = {width: _short_items(words, width) for width in widths}
        self._sets = shingle_hashes(words, search.shingle_words).distinct()
        self._partitions: dict[int, _SizePartition] = {}
        sizes = np.where(words.counts < search.shingle_words, 0, self._sets.counts)
        for max_size in (
            1 << power for power in range(int(sizes.max(initial=0)).bit_length() + 1)
        ):
            members = np.flatnonzero((sizes > max_size // 2) & (sizes <= max_size))
            if len(members):
                n_hashes = search.hashes_needed(sizes[members].min(), 2 * max_size)
                self._partitions[max_size] = _SizePartition(
                    members, self._sets.take(members), n_hashes
                )

    def matches(self, batch: pa.RecordBatch) -> dict:
        words = _words(batch["text"])
        pairs, containment = self._verified(
            shingle_hashes(words, self._search.shingle_words)
        )
        short_item_pairs = _union_pairs(self._short_matches(words))
        pairs = np.concatenate((pairs, short_item_pairs))
        return {
            "doc_id": batch["doc_id"].take(pairs >> 32),
            "item_id": self._item_ids.take(pairs & 0xFFFFFFFF),
            "containment": np.concatenate(
                (containment, np.ones(len(short_item_pairs)))
            ),
        }

    def _short_matches(self, words: RaggedArray) -> Iterator[np.ndarray]:
        for width, spans in self._short_items.items():
            yield from spans.lookup(shingle_hashes(words, width))

    def _verified(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the verified ``document << 32 | item`` pairs and their exact containment.

        Only items at least one shingle long are considered.
        """
        quote_pairs = _union_pairs(
            self._quotes.lookup(shingles) if self._quotes else ()
        )
        pairs = _union_pairs([quote_pairs, *self._candidates(shingles)])
        docs, items = pairs >> 32, pairs & 0xFFFFFFFF
        containment = np.zeros(len(pairs))
        for doc_idx, start, count in zip(
            *np.unique(docs, return_index=True, return_counts=True)
        ):
            item_shingles = self._sets.take(items[start : start + count])
            overlap = item_shingles.sums(
                np.isin(item_shingles.values, shingles[doc_idx])
            )
            containment[start : start + count] = overlap / item_shingles.counts
        is_match = (containment >= self._search.threshold) | np.isin(pairs, quote_pairs)
        return pairs[is_match], containment[is_match]

    def _candidates(self, shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield ``document << 32 | item`` pairs where the item collides with a document window.

        A window covers two adjacent blocks of a document. Every second window becomes a block for
        the next size partition, so the shingles are hashed only once for all partitions.
        """
        if not self._partitions:
            return
        stride = min(self._partitions)
        n_hashes = max(partition.n_hashes for partition in self._partitions.values())
        counts = -(-shingles.counts // stride)
        signatures = _block_minhashes(shingles, counts, stride, n_hashes)
        while stride <= max(self._partitions):
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            block_idx = ranges(0, counts)
            next_block = np.arange(len(doc_idx)) + (block_idx + 1 < counts[doc_idx])
            window_signatures = np.minimum(signatures, signatures[next_block])
            if stride in self._partitions:
                window_idx, item_idx = self._partitions[stride].lookup(
                    window_signatures
                )
                yield doc_idx[window_idx] << 32 | item_idx
            signatures = window_signatures[block_idx % 2 == 0]
            counts = -(-counts // 2)
            stride = 2 * stride


def _block_minhashes(
    shingles: RaggedArray, counts: np.ndarray, stride: int, n_hashes: int
) -> np.ndarray:
    """Compute the MinHash signature of each block of ``stride`` shingles.

    Partial blocks are padded by repeating their last shingle.
    """
    starts = np.repeat(shingles.offsets[:-1], counts) + stride * ranges(0, counts)
    last_idx = np.repeat(shingles.offsets[1:], counts) - 1
    shingle_idx = np.minimum(starts + np.arange(stride)[:, None], last_idx)
    blocks = shingles.values.astype(np.uint32)[shingle_idx]
    return np.stack(
        [(blocks * p).min(axis=0) for p in minhash_multipliers(n_hashes)], axis=1
    )
