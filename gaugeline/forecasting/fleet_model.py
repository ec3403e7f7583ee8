"""A fitted MLlib random forest bundled with its feature names."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from gaugeline.forecasting.batch_scoring import forest_prediction
from gaugeline.forecasting.large_forest import (
    get_grid_thresholds,
    grow_trees,
    save_trees,
)
from gaugeline.forecasting.prediction_grid import SplitThresholds, PredictionGrid
from gaugeline.forecasting.settings import ForestSettings
from gaugeline.runtime import create_scratch_folder, scratch_scope
from gaugeline.sources.folder import Folder

# MLlib's maximum supported tree depth, and its per-task memory budget for split statistics.
_MAX_TREE_DEPTH = 30
_STATISTICS_MB = 96
# MLlib caches a count per row and tree (about 900 bytes per row for 200 trees), so it is only used
# below this row count. The task count is kept low because each task sends statistics for all nodes.
_CACHED_ROWS, _TASKS = 250_000, 4


class _LazyForestModel(RandomForestRegressionModel):
    """Random forest model that wraps its trees only on access, through a plain property.

    PySpark 4.1 otherwise wraps all trees on model creation, which takes over 10,000 JVM calls.
    """

    @property
    def trees(self):
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def _fit_without_cache(
    df: DataFrame, features: Sequence[str], n_rows: int, settings: ForestSettings
) -> tuple[_LazyForestModel, DataFrame]:
    with scratch_scope():
        location = f"{create_scratch_folder(df.sparkSession, 'trees')}/forest"
        nodes = grow_trees(df, features, n_rows, settings)
        save_trees(nodes, len(features), settings, location)
        forest = _load_forest(df.sparkSession, location).setPredictionCol("predicted")
        return forest, nodes


def _load_forest(spark: SparkSession, location: str) -> _LazyForestModel:
    loader = spark._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel
    forest = _LazyForestModel(loader.load(location))
    forest._transfer_params_from_java()
    return forest


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add an unscaled ``features`` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


@dataclass(frozen=True)
class FleetModel:
    """Random forest regression model trained on mean-centred labels.

    Centring makes a tree with an empty bootstrap sample, as happens on tiny datasets, predict the
    mean label, and predictions stay within the label range at any dataset size. Models trained on
    a long history look up predictions in ``grid`` if they have few features. With many features,
    fitting sets ``batched`` instead, a column expression that scores rows in batches.
    """

    features: Sequence[str]
    lowest: float
    mean: float
    highest: float
    forest: RandomForestRegressionModel
    grid: PredictionGrid | None = None
    batched: Column | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        settings: ForestSettings,
    ) -> FleetModel:
        label_stats = df.agg(count("*"), F.min(label), avg(label), F.max(label))
        n_rows, min_label, mean_label, max_label = label_stats.first()
        if settings.max_depth is None:
            settings = replace(settings, max_depth=_MAX_TREE_DEPTH)
        if n_rows >= _CACHED_ROWS:
            centred = df.select(*features, (col(label) - mean_label).alias("label"))
            forest, nodes = _fit_without_cache(centred, features, n_rows, settings)
            model = cls(features, min_label, mean_label, max_label, forest)
            if thresholds := get_grid_thresholds(nodes, len(features)):
                return model._with_grid(df.sparkSession, thresholds)
            return replace(model, batched=forest_prediction(nodes, features))
        df = df.select(*features, label).repartition(_TASKS)
        # Sort deterministically so a retried task draws the same bootstrap sample.
        df = df.sortWithinPartitions(*features, label)
        regressor = _LazyForestRegressor(
            numTrees=settings.trees,
            seed=settings.seed,
            maxDepth=settings.max_depth,
            maxBins=settings.bins,
            maxMemoryInMB=_STATISTICS_MB,
            featureSubsetStrategy="all",
            predictionCol="predicted",
        )
        centred = assemble_features(df, features).withColumn(
            "label", col(label) - mean_label
        )
        return cls(features, min_label, mean_label, max_label, regressor.fit(centred))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FleetModel:
        metadata = json.loads(Folder(spark, location).read_text("model.json"))
        thresholds = metadata.pop("cuts", None)
        model = cls(**metadata, forest=_load_forest(spark, f"{location}/forest"))
        return model._with_grid(spark, thresholds)

    def save(self, spark: SparkSession, models_dir: str) -> str:
        """Save to a new subfolder and return its path. Its ``forest`` is a standard MLlib model."""
        folder = Folder(
            spark, f"{models_dir}/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        metadata = dict(vars(self))
        del metadata["batched"]
        metadata.pop("forest").save(f"{folder.location}/forest")
        if grid := metadata.pop("grid"):
            metadata["cuts"] = grid.cuts
        folder.publish_text("model.json", json.dumps(metadata))
        return folder.location

    def predict(self, df: DataFrame) -> DataFrame:
        if self.grid:
            return self.grid.predict(df)
        if self.batched is not None:
            scored = df.withColumn("predicted", self.batched)
        else:
            scored = self.forest.transform(assemble_features(df, self.features)).drop(
                "features"
            )
        predicted = least(col("predicted") + self.mean, lit(self.highest))
        return scored.withColumn("predicted", greatest(predicted, lit(self.lowest)))

    def _with_grid(
        self, spark: SparkSession, thresholds: SplitThresholds | None
    ) -> FleetModel:
        if thresholds is None:
            return self
        return replace(
            self, grid=PredictionGrid.of(spark, self.features, thresholds, self.predict)
        )
