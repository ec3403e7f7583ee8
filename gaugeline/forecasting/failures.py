"""Predict each asset's next-day failure risk from readings and recorded failures.

Temperature and vibration tend to rise for a few days before a failure, but each machine has its own
baseline. The features therefore compare a sensor's daily median, which is robust to spikes, with
its own recent history. They never use data from after the example's day.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    lag,
    lit,
    percentile_approx,
    to_date,
    unix_date,
    when,
)

from gaugeline.forecasting.settings import RISK_FOREST, ForestSettings
from gaugeline.rules import FAILURE, SENSOR_TYPES
from gaugeline.runtime import materialize

_MEASURES = ("reported", "level", "above_usual", "above_lowest", "above_previous")
FEATURES = {
    f"{sensor_type.lower()}_{measure}": (sensor_type, measure)
    for sensor_type in SENSOR_TYPES
    for measure in _MEASURES
}


def asset_days(
    readings: DataFrame, sensors: DataFrame, events: DataFrame, history_days: int = 14
) -> DataFrame:
    """Build features and the ``failed_next_day`` label for each asset and day with readings.

    Features default to 0 for sensor types with no readings that day.
    """
    daily_median = col("level")
    sensor_window = Window.partitionBy("sensor_id").orderBy(unix_date("day"))
    history_window = sensor_window.rangeBetween(-history_days, -1)
    sensor_days = (
        readings.groupBy("sensor_id", to_date("ts").alias("day"))
        .agg(percentile_approx("value", 0.5, 1000).alias("level"))
        .withColumns(
            {
                "reported": lit(1.0),
                "above_usual": daily_median - avg(daily_median).over(history_window),
                "above_lowest": daily_median - F.min(daily_median).over(history_window),
                "above_previous": daily_median - lag(daily_median).over(sensor_window),
            }
        )
    )
    features = [
        F.max(when(col("sensor_type") == sensor_type, col(measure))).alias(name)
        for name, (sensor_type, measure) in FEATURES.items()
    ]
    failure_labels = (
        events.where(col("event_type") == FAILURE)
        .select("asset_id", date_sub(to_date("ts"), 1).alias("day"))
        .distinct()
        .withColumn("failed_next_day", lit(True))
    )
    return (
        sensor_days.join(sensors, "sensor_id")
        .groupBy("asset_id", "day")
        .agg(*features)
        .join(failure_labels, ["asset_id", "day"], "left")
        .fillna({"failed_next_day": False, **dict.fromkeys(FEATURES, 0.0)})
    )


def predict_failure_risk(
    examples: DataFrame,
    first_day: date,
    last_day: date,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Train on days before ``first_day`` and predict ``risk`` from that day through ``last_day``.

    If the training set has only one class, the risk is that label. If it is empty, the risk is 0.
    """
    examples = materialize(examples.where(col("day") <= last_day), "asset-days")
    train = examples.where(col("day") < first_day)
    train = train.withColumn("label", col("failed_next_day").cast("double"))
    scored = examples.where(col("day") >= first_day)

    failure_rate = train.agg(avg("label")).first()[0] or 0.0
    risk = lit(failure_rate)
    if 0 < failure_rate < 1:
        classifier = RandomForestClassifier(
            numTrees=forest.trees,
            maxDepth=forest.max_depth,
            maxBins=forest.bins,
            minInstancesPerNode=5,
            seed=forest.seed,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        scored = Pipeline(stages=[assembler, classifier]).fit(train).transform(scored)
        risk = vector_to_array(col("probability"))[1]
    return scored.select("asset_id", "day", "failed_next_day", risk.alias("risk"))
