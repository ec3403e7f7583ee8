"""Language-agnostic document-level features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gaugeline.llm.arrays import RaggedArray
from gaugeline.llm.words import (
    WHITESPACE_FOLD_TABLE,
    find_spans,
    hash_spans,
    shingle_hashes,
)

# Each byte class's share of a text is a feature. Unlisted bytes, mostly control codes, are "other".
_BYTE_CLASSES = {
    "other": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
    "full_stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "quote": b"\"'()-",
    "markup": b"<>[]{}|/\\_=",
    "symbol": b"#$%&*+@^`~",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

_SHORT_WORD, _LONG_WORD = 3, 20


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return feature arrays by name, with one value per text. Null or empty texts get all zeros."""
    text_bytes = RaggedArray.from_bytes(texts)
    content = text_bytes.values.tobytes()
    class_ids = np.frombuffer(content.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.bincount(row, minlength=len(_BYTE_CLASSES))
        for row in RaggedArray(class_ids, text_bytes.offsets)
    ]
    class_counts = np.reshape(class_counts, (len(text_bytes), len(_BYTE_CLASSES)))

    normalized = np.frombuffer(content.translate(WHITESPACE_FOLD_TABLE), np.uint8)
    words, word_lengths = _hashed_spans(text_bytes, normalized, normalized != ord(" "))
    lines, _ = _hashed_spans(text_bytes, normalized, text_bytes.values != ord("\n"))
    vocabulary, term_freqs = words.tally()
    bigrams = shingle_hashes(words, 2)
    five_grams = shingle_hashes(words, 5)
    return {
        "log_bytes": np.log1p(text_bytes.counts),
        "log_lines": np.log1p(lines.counts),
        "words_per_line": _ratio(words.counts, lines.counts),
        "word_length": _ratio(words.sums(word_lengths), words.counts),
        "short_words": _ratio(words.sums(word_lengths <= _SHORT_WORD), words.counts),
        "long_words": _ratio(words.sums(word_lengths >= _LONG_WORD), words.counts),
        "distinct_words": _ratio(vocabulary.counts, words.counts),
        "word_concentration": _ratio(
            vocabulary.sums(term_freqs * (term_freqs - 1)), words.counts**2
        ),
        "distinct_pairs": _ratio(bigrams.distinct().counts, bigrams.counts),
        "distinct_phrases": _ratio(five_grams.distinct().counts, five_grams.counts),
        "distinct_lines": _ratio(lines.distinct().counts, lines.counts),
        **{
            f"{name}_share": _ratio(n, text_bytes.counts)
            for name, n in zip(_BYTE_CLASSES, class_counts.T)
        },
    }


def _hashed_spans(
    text_bytes: RaggedArray, normalized: np.ndarray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    starts, lengths = find_spans(text_bytes, mask)
    return (
        RaggedArray(hash_spans(normalized, starts.values, lengths), starts.offsets),
        lengths,
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
