"""Pair views for live forecasting: scoring with a saved model, and retraining when it degrades."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from gaugeline.forecasting.evaluation import mean_absolute_error
from gaugeline.forecasting.examples import (
    materialize_split,
    temporal_split,
    with_next_value,
)
from gaugeline.forecasting.fleet import fit_fleet_forest, predict
from gaugeline.forecasting.fleet_model import FleetModel
from gaugeline.forecasting.settings import FLEET_FOREST, ForestSettings
from gaugeline.jobs.training import load_fleet_model
from gaugeline.operators.selection import in_ranges
from gaugeline.operators.series import filter_complete_pairs
from gaugeline.runtime import materialize
from gaugeline.schemas import Table
from gaugeline.sources.footprint import DataBounds
from gaugeline.sources.store import Transaction, current_by_day
from gaugeline.streaming.pairs import pair_minute_table

LIVE_PREDICTIONS = pair_minute_table(
    "live_predictions", "temp double, aux double, predicted double, model_version int"
)
# The last prediction per pair and day. Its actual value may arrive after an arbitrarily long gap.
LAST_DAILY_PREDICTIONS = Table(
    "prediction_day_ends",
    f"day date, {LIVE_PREDICTIONS.schema}",
    upsert_key=("pair_id", "day"),
)
# One row per batch: the serving model's metrics, the action taken, and the next serving model.
FORECAST_LOG = Table(
    "forecast_log",
    "batch_no int, model_version int, n_checked bigint, live_mae double, persistence_mae double, "
    "action string, serving_version int, expected_mae double, model_location string",
)

_INITIAL_STATE = Row(
    batch_no=0, serving_version=0, expected_mae=None, model_location=None
)


@dataclass(frozen=True)
class ForecastScoring:
    """Score every paired minute with a fixed model, and rescore it if late readings change it."""

    model: FleetModel | None

    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        scored_df = predict(self.model, filter_complete_pairs(changed_df))
        transaction.upsert(LIVE_PREDICTIONS, scored_df, dealt=True)


@dataclass
class ForecastRetraining:
    """Score live minutes, evaluate the predictions as actuals arrive, and retrain when needed.

    The first model is fitted as soon as there are examples (``trained``). A model is ``kept`` while
    its live error stays within ``tolerance`` of its holdout error. Otherwise, a challenger is
    fitted on the full history. It is promoted if it beats the serving model on each pair's latest
    minutes (``swapped``), and discarded if not (``defended``). The decision is committed with the
    batch, so a restart resumes with the correct model.
    """

    tolerance: float = 0.1
    forest: ForestSettings = FLEET_FOREST
    _loaded: dict[str | None, FleetModel | None] = field(
        default_factory=dict, repr=False
    )

    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        if not bounds.hours:
            return
        paired_df = filter_complete_pairs(changed_df)
        log_df = transaction.read(FORECAST_LOG)
        state = log_df.orderBy(desc("batch_no")).first() or _INITIAL_STATE
        model = self._model_at(transaction.spark, state.model_location)
        scored_df = predict(model, paired_df).withColumn(
            "model_version", lit(state.serving_version)
        )
        transaction.upsert(LIVE_PREDICTIONS, scored_df, dealt=True)

        predictions = transaction.read_around(
            LIVE_PREDICTIONS, bounds.whole_days(), current_by_day
        )
        in_batch = col("revision") == transaction.entry(LIVE_PREDICTIONS).revision
        daily_df = materialize(
            _day_summaries(predictions, in_batch, state.serving_version),
            "day-summaries",
        )
        other_days_df = transaction.read(LAST_DAILY_PREDICTIONS).where(
            in_ranges(bounds.key, bounds.ranges)
        )
        other_days_df = other_days_df.where(~col("day").isin(list(bounds.days)))
        transaction.upsert(LAST_DAILY_PREDICTIONS, daily_df.where("changed"))
        log_entry = {
            **state.asDict(),
            **_live_errors(daily_df, other_days_df, state.serving_version).asDict(),
            "batch_no": state.batch_no + 1,
            "model_version": state.serving_version,
            "action": "kept",
        }
        if model is None or (log_entry["live_mae"] or 0) > state.expected_mae * (
            1 + self.tolerance
        ):
            history_df = transaction.read(LIVE_PREDICTIONS, resolve=current_by_day)
            log_entry |= self._challenge(
                transaction, history_df.drop("predicted"), model, state
            )
        columns = (lit(value).alias(name) for name, value in log_entry.items())
        transaction.append(
            FORECAST_LOG, transaction.spark.range(0, 1, 1, 1).select(*columns)
        )

    def _challenge(
        self,
        transaction: Transaction,
        history_df: DataFrame,
        serving_model: FleetModel | None,
        state: Row,
    ) -> dict:
        split_df = materialize_split(temporal_split(with_next_value(history_df)))
        challenger = fit_fleet_forest(split_df.where("is_train"), forest=self.forest)
        if challenger is None:
            return {"action": "waiting"}
        challenger_mae, serving_mae = (
            _holdout_error(m, split_df) for m in (challenger, serving_model)
        )
        if serving_model is not None and serving_mae <= challenger_mae:
            return {"action": "defended", "expected_mae": serving_mae}
        location = challenger.save(
            transaction.spark, f"{transaction.store.location}/models"
        )
        self._loaded = {location: challenger}
        return {
            "action": "trained" if serving_model is None else "swapped",
            "serving_version": state.serving_version + 1,
            "expected_mae": challenger_mae,
            "model_location": location,
        }

    def _model_at(self, spark: SparkSession, location: str | None) -> FleetModel | None:
        if location not in self._loaded:
            self._loaded = {location: load_fleet_model(spark, location)}
        return self._loaded[location]


def _day_summaries(
    predictions: DataFrame, in_batch: Column, model_version: int
) -> DataFrame:
    """Return the last prediction and the summed intraday :func:`_error_terms` per pair and day.

    Only ``in_batch`` minutes count as actuals. If the day's first minute is one of them, its value
    becomes ``opening``, which is used to evaluate the last prediction of an earlier day.
    """
    day_window = Window.partitionBy("pair_id", "day").orderBy("minute")
    error_terms = _error_terms(col("next_actual"), model_version)
    value_columns = (name for name in LIVE_PREDICTIONS.columns if name != "pair_id")
    return (
        predictions.withColumn("actual", when(in_batch, col("temp")))
        .withColumn("next_actual", lead("actual").over(day_window))
        .groupBy("pair_id", "day")
        .agg(
            *(max_by(name, "minute").alias(name) for name in value_columns),
            *(F.sum(term).alias(name) for name, term in error_terms.items()),
            min_by("actual", "minute").alias("opening"),
            bool_or(in_batch).alias("changed"),
        )
    )


def _live_errors(
    daily_df: DataFrame, other_days_df: DataFrame, model_version: int
) -> Row:
    """Compute one model's error metrics within the summarized days and across day boundaries."""
    pair_window = Window.partitionBy("pair_id").orderBy("day")
    count, model_error, persistence_error = (
        coalesce(F.sum(name), lit(0)) + coalesce(F.sum(term), lit(0))
        for name, term in _error_terms(col("next_actual"), model_version).items()
    )
    return (
        daily_df.unionByName(other_days_df, allowMissingColumns=True)
        .withColumn("next_actual", lead("opening").over(pair_window))
        .agg(
            count.alias("n_checked"),
            try_divide(model_error, count).alias("live_mae"),
            try_divide(persistence_error, count).alias("persistence_mae"),
        )
        .first()
    )


def _error_terms(actual: Column, model_version: int) -> dict[str, Column]:
    """Return per-row count and absolute error terms for one model, null for unevaluated rows."""
    scored_by_model = (col("model_version") == model_version) & col(
        "predicted"
    ).isNotNull()
    terms = {
        "n_checked": lit(1),
        "model_error": F.abs(actual - col("predicted")),
        "persistence_error": F.abs(actual - col("temp")),
    }
    return {
        name: when(scored_by_model & actual.isNotNull(), term)
        for name, term in terms.items()
    }


def _holdout_error(model: FleetModel | None, split_df: DataFrame) -> float | None:
    scored_df = predict(model, split_df.where("is_test"))
    return scored_df.agg(mean_absolute_error(col("predicted"))).first()[0]
