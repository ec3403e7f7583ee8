from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.additive_model import fit_additive_model
from gaugeline.llm.quality import fit_quality_classifier
from gaugeline.llm.text_features import text_features
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["Aa aa!\nAa aa!", None, ""]))
    expected = {"upper_share": 2 / 13, "emphasis_share": 2 / 13, "word_length": 2.5}
    expected |= {"distinct_words": 0.5, "distinct_lines": 0.5, "distinct_pairs": 2 / 3}
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1:].any() for values in features.values())


def test_learning_feature_interaction_requires_pairwise_term():
    def make_xor_dataset(seed: int) -> tuple[dict, np.ndarray]:
        features = dict(zip("abcd", np.random.default_rng(seed).normal(size=(4, 3000))))
        return features, 1.0 * ((features["b"] > 0) != (features["d"] > 0))

    features, labels = make_xor_dataset(1)
    main_effects_model, pairwise_model = (
        fit_additive_model(*make_xor_dataset(0), pairs=n_pairs) for n_pairs in (0, 1)
    )
    assert np.mean(main_effects_model.probability(features).round() == labels) < 0.6
    assert np.mean(pairwise_model.probability(features).round() == labels) > 0.92
    assert ("b", "d") in pairwise_model.tables


def test_edge_case_rows(spark):
    def generate_noisy_text(seed: int, n_words: int = 60) -> str:
        return generate_text(seed, n_words).replace(" ", "### ")

    train_rows = [
        (n, generate_text(n) if n % 2 else generate_noisy_text(n)) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    classifier = fit_quality_classifier(
        with_conflicting_columns(
            documents(spark, [*train_rows, train_rows[0], (None, None)]),
            "label quality log_bytes",
        ),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "text"),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(99)),
        (3, generate_text(99)),
        (None, generate_noisy_text(98)),
    ]
    rows.append((4, f"{generate_text(97, 500)} {generate_noisy_text(96, 100_000)}"))
    result_df = classifier.score(
        with_conflicting_columns(documents(spark, rows), "score predicted")
    )
    actual = collect_by_id(result_df)
    assert result_df.count() == len(rows)
    assert 0 <= actual[1].score == actual[2].score <= 1
    assert [actual[doc_id].predicted for doc_id in (3, None, 4)] == [1, 0, 0]


def test_empty_training_set_scores_one_half_and_predicts_positive(spark):
    empty_df = documents(spark, [])
    classifier = fit_quality_classifier(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.score(documents(spark, [(1, "kato")])).first()[-2:] == (0.5, 1)
    assert classifier.score(empty_df).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    predictions = (
        queries.document_quality(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = predictions.collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= 0.9
        )
