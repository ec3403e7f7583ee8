"""Lookup-table scoring for a forest whose split thresholds form a small feature grid.

All rows in a grid cell follow the same path through every tree, so the forest scores one point per
cell and the rows are joined to these predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, raise_error

from gaugeline.forecasting.large_forest import with_bins

SplitThresholds = Sequence[Sequence[float]]


@dataclass(frozen=True)
class PredictionGrid:
    features: Sequence[str]
    cuts: SplitThresholds
    cells: pa.Table

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        features: Sequence[str],
        thresholds: SplitThresholds,
        predict: Callable[[DataFrame], DataFrame],
    ) -> PredictionGrid:
        """Build the grid by evaluating ``predict`` at the upper corner of every cell."""
        bins = np.indices([len(edges) + 1 for edges in thresholds]).reshape(
            len(thresholds), -1
        )
        corners = [
            np.append(edges, np.inf)[indices]
            for edges, indices in zip(thresholds, bins)
        ]
        bin_cols = _bin_names(features)
        points = pa.table(
            [*bins.astype(np.int32), *corners], names=[*bin_cols, *features]
        )
        lookup_df = predict(spark.createDataFrame(points)).select(
            *bin_cols, "predicted"
        )
        return cls(features, thresholds, lookup_df.toArrow())

    def predict(self, df: DataFrame) -> DataFrame:
        bin_cols = _bin_names(self.features)
        lookup_df = broadcast(df.sparkSession.createDataFrame(self.cells))
        scored = with_bins(df, self.features, self.cuts, bin_cols).join(
            lookup_df, bin_cols, "left"
        )
        predicted = coalesce(
            "predicted", raise_error("A feature to predict from is null")
        )
        return scored.withColumn("predicted", predicted).drop(*bin_cols)


def _bin_names(features: Sequence[str]) -> list[str]:
    return [f"_{feature}_bin" for feature in features]
