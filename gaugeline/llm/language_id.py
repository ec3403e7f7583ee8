"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword (Dietterich and Bakiri, 1995), and one logistic classifier per
bit is trained on character n-grams. Prediction picks the nearest codeword under loss-weighted
decoding (Escalera, Pujol and Radeva, 2010), which tolerates a few misclassified bits.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from gaugeline.llm.arrays import RaggedArray
from gaugeline.llm.cluster import ship_package, stored, with_text_columns
from gaugeline.llm.words import text_slices

UNDETERMINED = "und"

# Together with the feature table size, this caps the broadcast model at about 80 MB.
MAX_LANGUAGES = 1000

_FEATURE_BITS = 18
_LONGEST_NGRAM = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 16

_PASSAGE_CHARS = range(16, 257)
_MAX_PASSAGES_PER_TEXT = 32
_EPOCHS = 4
_STEP_PASSAGES = 256
_LEARNING_RATE = 0.3

_RESULT_SCHEMA = (
    "lang_pred string, score double, runner_up string, margin double, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``code`` and ``reliability`` have one row per language, ``weights`` one per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(self, docs: DataFrame, min_margin: float = 0.2) -> DataFrame:
        """Add or replace ``lang_pred``, ``score``, ``runner_up``, ``margin`` and ``ambiguous``.

        Predictions depend only on the full ``text``, so duplicates get the same result and no
        shuffle is needed. ``score`` is the top language's normalized likelihood, and ``margin`` is
        its lead over the runner-up. A margin below ``min_margin`` is flagged as ambiguous. Ties
        resolve to the first language in sorted order.

        Texts that are null or contain no letters get ``und`` with score 0 and are flagged as
        ambiguous. The same applies to every text if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> dict:
            return broadcast_model.value.predict(texts, min_margin)

        return with_text_columns(docs, make_valid_utf8("text"), predict, _RESULT_SCHEMA)

    def predict(self, texts: pa.Array, min_margin: float) -> dict:
        ngram_batches = (
            _hash_ngrams(texts[batch]) for batch in text_slices(texts, _SLICE_BYTES)
        )
        scores = self.decode(
            np.concatenate([_margins(ngrams, self.weights) for ngrams in ngram_batches])
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]

        # Prepend two zero-score "und" columns, which only outrank languages that also score zero.
        scores = np.pad(scores, ((0, 0), (2, 0)))
        labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
        best_idx, runner_up_idx = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        rows = np.arange(len(texts))
        margin = scores[rows, best_idx] - scores[rows, runner_up_idx]
        return {
            "lang_pred": pa.array(labels[best_idx], pa.string()),
            "score": scores[rows, best_idx],
            "runner_up": pa.array(labels[runner_up_idx], pa.string()),
            "margin": margin,
            "ambiguous": (margin < min_margin) | (best_idx < 2),
        }

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's classifier margins into normalized per-language likelihoods.

        The distance to a codeword is the sum of the per-bit logistic losses, weighted by each
        classifier's accuracy on that language.
        """
        loss_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        distance = np.logaddexp(0, -margins) @ (loss_weights * (self.code > 0)).T
        distance += np.logaddexp(0, margins) @ (loss_weights * (self.code < 0)).T
        # Scale by 2 because two codewords differ in about half of their bits.
        excess_loss = 2 * (
            distance - distance.min(axis=1, keepdims=True, initial=np.inf)
        )
        likelihood = np.exp(-np.minimum(excess_loss, 700))
        return likelihood / likelihood.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, max_passages: int = 20_000) -> LanguageModel:
    """Train a language identifier on ``docs(text, lang)``, ignoring rows missing either value.

    Training uses at most ``max_passages`` passages of up to 256 characters, sampled from anywhere
    in the texts with an equal quota per language. Each bit's classifier is trained in its own task.
    """
    labelled_df = docs.select("text", "lang").where(
        col("lang").isNotNull() & (col("text") != "")
    )
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(f"More than {min(MAX_LANGUAGES, max_passages)} languages")
    languages = tuple(sorted(lang for lang, _ in lang_counts))
    code = build_codewords(len(languages))
    n_bits = code.shape[1]
    weights = np.zeros((n_bits, 1 << _FEATURE_BITS), np.float32)
    reliability = np.ones(code.shape)
    if n_bits:
        ship_package(docs.sparkSession)
        passages_df = stored(
            _sample_passages(labelled_df, dict(lang_counts), max_passages), "passages"
        )
        fit_classifier = partial(_fit_bit_classifier, languages, code)
        classifiers_df = (
            passages_df.withColumn("bit", explode(sequence(lit(0), lit(n_bits - 1))))
            .repartitionByRange(n_bits, "bit")
            .groupBy("bit")
            .applyInArrow(
                lambda rows: fit_classifier(rows),
                "bit long, weights binary, accuracy binary",
            )
        )
        for bit, bit_weights, accuracy in classifiers_df.collect():
            weights[bit] = np.frombuffer(bit_weights, np.float32)
            reliability[:, bit] = np.frombuffer(accuracy)
    return LanguageModel(languages, code, weights, reliability)


def build_codewords(languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1 and 1 values per language.

    Up to five languages use an exhaustive code, with one bit per binary split. Larger sets use
    the best of 100 random codes with balanced columns, chosen by minimum Hamming distance.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return 2 * (splits >> np.arange(languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (languages, 1)), ceil(8 * log2(languages))
    )
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    pairs = np.triu_indices(languages, 1)
    return min(candidate_codes, key=lambda code: (code @ code.T)[pairs].max()).astype(
        np.int64
    )


def _sample_passages(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_passages: int
) -> DataFrame:
    """Sample ``(lang, passage, draw)`` rows by text hash, so duplicate texts count only once."""
    quota = max_passages // len(lang_counts)
    n_docs = map_from_arrays(lit(list(lang_counts)), lit(list(lang_counts.values())))[
        col("lang")
    ]
    passages_per_text = least(F.ceil(quota / n_docs), lit(_MAX_PASSAGES_PER_TEXT))
    length = _PASSAGE_CHARS.start + pmod(xxhash64("draw"), lit(len(_PASSAGE_CHARS)))
    start = 1 + pmod("draw", greatest(F.length("text") - length + 1, lit(1)))
    return (
        labelled_df.where(pmod(xxhash64("text"), n_docs) < quota)
        .withColumn("turn", explode(sequence(lit(1), passages_per_text)))
        .withColumn("draw", xxhash64("text", "turn"))
        .select("lang", substring("text", start, length).alias("passage"), "draw")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= quota)
        .drop("place")
    )


def _fit_bit_classifier(
    languages: tuple[str, ...], code: np.ndarray, rows: pa.Table
) -> pa.Table:
    """Fit one bit's logistic regression with AdaGrad, weighting all languages equally."""
    bit = rows["bit"][0].as_py()
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    passages = rows["passage"].combine_chunks()
    lang_idx = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    lang_counts = np.bincount(lang_idx, minlength=len(languages))
    target = code[lang_idx, bit]
    sample_weights = lang_counts.mean() / lang_counts[lang_idx]
    batches = [
        slice(start, start + _STEP_PASSAGES)
        for start in range(0, len(rows), _STEP_PASSAGES)
    ]

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    grad_sq_sum = np.full_like(weights, 0.01)
    signed_margins = np.zeros(len(rows))
    for batch in batches * _EPOCHS:
        ngrams = _hash_ngrams(passages[batch])
        signed_margins[batch] = target[batch] * _margins(ngrams, weights[None])[:, 0]
        residuals = (
            target[batch]
            * sample_weights[batch]
            * np.exp(-np.logaddexp(0, signed_margins[batch]))
        )
        residuals = np.repeat(residuals * _length_scale(ngrams), ngrams.counts)
        gradient = np.bincount(ngrams.values, residuals, len(weights))
        active_idx = np.flatnonzero(gradient != 0)
        grad_sq_sum[active_idx] += gradient[active_idx] ** 2
        weights[active_idx] += (
            _LEARNING_RATE * gradient[active_idx] / np.sqrt(grad_sq_sum[active_idx])
        )

    accuracy = (np.bincount(lang_idx, signed_margins > 0, len(languages)) + 1) / (
        lang_counts + 2
    )
    classifier = {
        "bit": bit,
        "weights": weights.tobytes(),
        "accuracy": accuracy.tobytes(),
    }
    return pa.Table.from_pylist([classifier])


def _margins(ngrams: RaggedArray, weights: np.ndarray) -> np.ndarray:
    margins = np.zeros((len(ngrams), len(weights)))
    for bit, bit_weights in enumerate(weights):
        margins[:, bit] = ngrams.sums(bit_weights.take(ngrams.values))
    return margins * _length_scale(ngrams)[:, None]


def _length_scale(ngrams: RaggedArray) -> np.ndarray:
    """Return scale factors that make margins grow with the square root of text length."""
    return 1 / np.sqrt(np.maximum(ngrams.counts, 1))


def _hash_ngrams(texts: pa.Array) -> RaggedArray:
    """Hash each word's character 1- to 4-grams, including word boundaries, to feature indices."""
    prefixed_texts = [f" {text or ''}" for text in texts.to_pylist()]
    symbols = _lowercase_letter_table().take(
        np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    )
    in_word = symbols != 0
    in_word[:-1] |= in_word[1:]
    words = RaggedArray.from_counts(
        symbols, [len(text) for text in prefixed_texts]
    ).where(in_word)

    size = len(words.values)
    padded = np.concatenate((words.values, np.zeros(_LONGEST_NGRAM, np.uint32)))
    features = np.empty((size, _LONGEST_NGRAM), np.intp)
    hashes = np.ones(size, np.uint32)
    symbol = words.values
    for shift in range(_LONGEST_NGRAM):
        next_symbol = padded[shift : shift + size]
        symbol = next_symbol * (symbol != 0) if shift > 1 else next_symbol
        hashes = (hashes ^ hashes >> np.uint32(15) ^ symbol) * _HASH_FACTOR
        features[:, shift] = hashes >> np.uint32(32 - _FEATURE_BITS)
    return RaggedArray(features.ravel(), words.offsets * _LONGEST_NGRAM)


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, otherwise 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    # All scripts are in the first four Unicode planes.
    for character in map(chr, range(4 << 16)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
