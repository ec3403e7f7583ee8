"""An interpretable quality classifier based on an additive model of small lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from gaugeline.llm.additive_model import AdditiveModel, fit_additive_model
from gaugeline.llm.cluster import hash_sample, with_text_columns
from gaugeline.llm.text_features import text_features

# Cap the sample size, because its labels are broadcast and its features collected to the driver.
MAX_EXAMPLES = 1_000_000


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``score`` (the probability of label 1) and ``predicted`` (0 or 1).

        A score equal to the threshold predicts 1. Scores depend only on the full ``text``, so
        duplicate texts score the same; null is treated as empty text. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> dict:
            return {"score": self.model.probability(text_features(texts))}

        scored = with_text_columns(docs, col("text"), score_batch, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
) -> QualityClassifier:
    """Fit a classifier on the documents labelled 0 or 1 in the ``label_col`` column of ``labels``.

    At most ``max_examples`` labels are sampled. Null ids and other label values are ignored, and
    duplicate rows count once. With no training examples, every text scores 0.5.
    """
    if max_examples > MAX_EXAMPLES:
        raise ValueError(f"At most {MAX_EXAMPLES} examples can be used")
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    sample = hash_sample(
        valid_labels, struct("doc_id", "label"), max_examples, valid_labels.count()
    )

    feature_names = list(text_features(pa.array([""])))
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    schema = ", ".join(f"{name} double" for name in feature_names)
    training_data = (
        with_text_columns(examples, col("text"), text_features, schema)
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*feature_names)).alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    features = {name: training_data[name].to_numpy() for name in feature_names}
    return QualityClassifier(
        fit_additive_model(features, training_data["label"].to_numpy())
    )
