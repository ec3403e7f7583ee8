"""Build labelled next-temperature examples from each sensor pair's minute-aligned series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
)

from gaugeline.operators.ordering import with_overlapping_blocks
from gaugeline.operators.readings import prefilter_readings
from gaugeline.operators.series import minute_means, unpivot_pairs, pair_series
from gaugeline.runtime import materialize

LABEL = "temp_next"
FEATURES = ("temp", "aux")
WINDOW_FEATURES = ("temp_mean", "temp_min", "temp_max", "aux_mean")

# Minimum number of examples a pair needs before any are held out for testing.
MIN_HOLDOUT_EXAMPLES = 10


def build_labelled_minutes(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return all paired minutes with labels, including each pair's latest, whose label is null."""
    minutes = minute_means(prefilter_readings(readings, unpivot_pairs(pairs)))
    return with_next_value(pair_series(minutes, pairs))


def build_train_test_examples(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return every pair's examples with a chronological train/test split."""
    return temporal_split(build_labelled_minutes(readings, pairs))


def with_next_value(paired: DataFrame) -> DataFrame:
    """Add ``temp_next`` and ``label_minute`` from the next paired row, regardless of the time gap.

    Also adds the row's zero-based ``ordinal`` within its pair and the pair's ``n_examples``. Rows
    are sorted within each day; cross-day windows use only each day's row count and first row.
    Input already partitioned by a ``day`` column (the date of ``minute``) is not reshuffled.
    """
    with_day = (
        paired
        if "day" in paired.columns
        else paired.withColumn("day", to_date("minute"))
    )
    pair_window = Window.partitionBy("pair_id")
    n = col("n")
    observation = struct("minute", "temp")
    daily_summary = (
        with_day.groupBy("pair_id", "day")
        .agg(
            count("*").alias("n"),
            min_by("temp", "minute").alias("temp"),
            F.min("minute").alias("minute"),
        )
        .select(
            "pair_id",
            "day",
            lead(observation).over(pair_window.orderBy("day")).alias("next_day"),
            (F.sum(n).over(pair_window.orderBy("day")) - n).alias("n_before"),
            (F.sum(n).over(pair_window) - 1).alias("n_examples"),
        )
    )
    day_window = Window.partitionBy("pair_id", "day").orderBy("minute")
    next_observation = coalesce("next_row", "next_day")
    return (
        with_day.withColumn("next_row", lead(observation).over(day_window))
        .withColumn("in_day", row_number().over(day_window))
        .join(daily_summary, ["pair_id", "day"])
        .select(
            *paired.columns,
            next_observation["temp"].alias(LABEL),
            next_observation["minute"].alias("label_minute"),
            (col("n_before") + col("in_day") - 1).alias("ordinal"),
            "n_examples",
        )
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.where(col(LABEL).isNotNull())


def temporal_split(
    examples: DataFrame,
    test_fraction: float = 0.25,
    min_examples: int = MIN_HOLDOUT_EXAMPLES,
) -> DataFrame:
    """Keep labelled rows and flag the latest ``test_fraction`` of each pair as ``is_test``.

    The test size is rounded half to even, and the remaining rows are ``is_train``. A pair with
    fewer than ``min_examples`` is ``in_sample``: all its rows are used for training and testing.
    """
    n = col("n_examples")
    n_test = greatest(bround(n * test_fraction), lit(1))
    in_sample = n < min_examples
    held_out = col("ordinal") >= n - n_test
    return filter_labelled(examples).withColumns(
        {
            "in_sample": in_sample,
            "is_train": in_sample | ~held_out,
            "is_test": in_sample | held_out,
        }
    )


def materialize_split(
    split: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the :func:`temporal_split` columns needed for both training and testing."""
    pruned = split.select(
        "pair_id", "minute", *features, LABEL, "in_sample", "is_train", "is_test"
    )
    return materialize(pruned, "examples")


def with_window_features(
    examples: DataFrame, size: int = 5, block_rows: int = 1024
) -> DataFrame:
    """Add rolling aggregates over each example and the previous ``size - 1``, with no lookahead."""
    window = (
        Window.partitionBy("pair_id", "block")
        .orderBy("ordinal")
        .rowsBetween(1 - size, 0)
    )
    aggregates = zip(
        WINDOW_FEATURES, (avg("temp"), F.min("temp"), F.max("temp"), avg("aux"))
    )
    return (
        with_overlapping_blocks(examples, "ordinal", block_rows, behind=size - 1)
        .withColumns({name: aggregate.over(window) for name, aggregate in aggregates})
        .where("own")
        .drop("block", "own")
    )
