"""A single MLlib random forest shared by all sensor pairs, fitted on every training row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, lit, to_date

from gaugeline.forecasting.evaluation import mean_absolute_error
from gaugeline.forecasting.examples import FEATURES, LABEL, materialize_split
from gaugeline.forecasting.fleet_model import FleetModel
from gaugeline.forecasting.settings import FLEET_FOREST, ForestSettings
from gaugeline.operators.ordering import union_all
from gaugeline.runtime import run_concurrently, materialize


def fit_fleet_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    forest: ForestSettings = FLEET_FOREST,
) -> FleetModel | None:
    """Fit a model on the unscaled ``features``, or return None if ``train`` is empty.

    ``train`` is read more than once, so materialize it to avoid recomputing a long lineage.
    """
    return None if train.isEmpty() else FleetModel.fit(train, features, LABEL, forest)


def predict(model: FleetModel | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("double"))
    return model.predict(df)


def score_test_rows(
    split: DataFrame,
    features: Sequence[str] = FEATURES,
    forest: ForestSettings = FLEET_FOREST,
) -> DataFrame:
    """Fit on all pairs' training rows and predict their test rows."""
    split = materialize_split(split, features)
    model = fit_fleet_forest(split.where("is_train"), features, forest)
    return predict(model, split.where("is_test"))


def backtest(
    examples: DataFrame, days: int = 3, forest: ForestSettings = FLEET_FOREST
) -> DataFrame:
    """Run a walk-forward backtest on the last ``days`` days with examples, refitting each day.

    Each model trains only on examples whose label was known before that day began. The daily
    ``mae`` is reported alongside two baselines: persistence and the mean training label.
    """
    dated_examples = materialize(
        examples.select(
            *FEATURES,
            LABEL,
            to_date("minute").alias("day"),
            to_date("label_minute").alias("label_day"),
        ),
        "examples",
    )

    def evaluate_day(day: date) -> DataFrame:
        train = dated_examples.where(col("label_day") < day)
        scored = predict(
            fit_fleet_forest(train, forest=forest),
            dated_examples.where(col("day") == day),
        )
        n_train, mean_label = train.agg(count("*"), avg(LABEL)).first()
        return scored.groupBy("day").agg(
            lit(n_train).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            mean_absolute_error(col("temp")).alias("persistence_mae"),
            mean_absolute_error(lit(mean_label).cast("double")).alias("mean_label_mae"),
            mean_absolute_error(col("predicted")).alias("mae"),
        )

    test_days = [
        row.day
        for row in dated_examples.select("day")
        .distinct()
        .orderBy(desc("day"))
        .take(days)
    ]
    evaluations = (partial(evaluate_day, day) for day in test_days or [date.max])
    return union_all(run_concurrently(dated_examples.sparkSession, *evaluations))
