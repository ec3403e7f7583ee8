"""Random forest regression for datasets whose bootstrap samples are too large for MLlib to cache.

MLlib caches a sample count per row and tree, and traverses every tree for every row at each level.
This job fits the same kind of model: quantile bins, a Poisson weight per row and tree, and the
minimum-variance split over all features. But it stores only the label per row, and regenerates the
same samples for each level. Tasks compute partial histograms, which are merged by tree to choose
the next splits.

With few features, the bins form a small grid regardless of the row count. In that case one pass
aggregates each tree's samples by grid cell, and all levels are grown from these aggregates.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_set,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeline.forecasting import histograms
from gaugeline.forecasting.settings import ForestSettings
from gaugeline.runtime import materialize, scratch_scope

# Pickle the training code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_TASK, _FEWEST_TASKS = 1_000_000, 24
_ROWS_PER_SALT_BUCKET = 100_000
_QUANTILES_PER_BIN = 16
# Maximum number of cells for a grid to be held in a single task.
GRID_CELLS = 1 << 16


def grow_trees(
    df: DataFrame, features: Sequence[str], row_count: int, forest: ForestSettings
) -> DataFrame:
    """Fit a forest on all ``row_count`` rows of ``df(*features, label)`` and return its nodes."""
    thresholds = _find_candidate_splits(df, features, forest.bins)
    grow_fn = (
        _grow_from_grid
        if forest.bins ** len(features) <= GRID_CELLS
        else _grow_by_levels
    )
    with scratch_scope():
        blocks = materialize(
            _pack_blocks(df, features, thresholds, row_count), "blocks"
        )
        trees = grow_fn(blocks, len(features), forest)
    return df.sparkSession.createDataFrame(_build_node_table(trees, thresholds))


def save_trees(
    nodes: DataFrame, features: int, forest: ForestSettings, path: str
) -> None:
    """Save the nodes in MLlib's model format. Gains are included, but impurity is NaN."""
    spark = nodes.sparkSession
    nan = lit(float("nan"))
    is_leaf = F.col("left") == F.col("id")

    def split_field(expr: str, data_type: str = "int") -> Column:
        return when(is_leaf, -1).otherwise(F.expr(expr)).cast(data_type)

    node = struct(
        F.col("id").cast("int").alias("id"),
        (F.col("total") / greatest("weight", lit(1))).alias("prediction"),
        nan.alias("impurity"),
        array("weight", "total", nan).alias("impurityStats"),
        F.col("weight").cast("bigint").alias("rawCount"),
        split_field("gain", "double").alias("gain"),
        split_field("`left`").alias("leftChild"),
        split_field("`left` + 1").alias("rightChild"),
        struct(
            split_field("feature").alias("featureIndex"),
            array("threshold").alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    data = nodes.select(
        F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")
    )
    data.write.parquet(f"{path}/data")

    params = {"seed": forest.seed, "maxDepth": forest.max_depth, "maxBins": forest.bins}
    params["impurity"] = "variance"
    spark.range(0, forest.trees, 1, 1).select(
        F.col("id").cast("int").alias("treeID"),
        lit(_metadata(spark, "DecisionTree", params)).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    params |= {"numTrees": forest.trees, "featureSubsetStrategy": "all"}
    text = _metadata(
        spark, "RandomForest", params, numFeatures=features, numTrees=forest.trees
    )
    spark.range(0, 1, 1, 1).select(lit(text)).write.text(f"{path}/metadata")


def with_bins(
    df: DataFrame,
    features: Sequence[str],
    edges: Sequence[Sequence[float]],
    bin_cols: list[str],
) -> DataFrame:
    """Add ``bin_cols`` with each feature's bin index: the number of its edges below the value."""
    # Bucketizer excludes the upper bound, but a value equal to an edge belongs in the lower bin.
    splits = [
        [-np.inf, *np.nextafter(bounds, np.inf).tolist(), np.inf] for bounds in edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=bin_cols
    )
    return bucketizer.transform(df).withColumns(
        {col: F.col(col).cast("int") for col in bin_cols}
    )


def get_grid_thresholds(nodes: DataFrame, features: int) -> list[list[float]] | None:
    """Return each feature's split thresholds, or None if their grid exceeds ``GRID_CELLS``."""
    splits_df = (
        nodes.where("`left` != id").groupBy("feature").agg(collect_set("threshold"))
    )
    by_feature = dict(splits_df.collect())
    # Binning needs at least one threshold, so use an arbitrary one for features no tree splits on.
    thresholds = [sorted(by_feature.get(feature, [0.0])) for feature in range(features)]
    return (
        thresholds
        if prod(len(edges) + 1 for edges in thresholds) <= GRID_CELLS
        else None
    )


def _find_candidate_splits(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return the midpoints that split each feature into up to ``bins`` approximate quantiles."""
    steps = _QUANTILES_PER_BIN * bins
    probs = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    thresholds = []
    for quantiles in df.agg(
        *(percentile_approx(name, probs) for name in features)
    ).first():
        values, counts = np.unique(np.array(quantiles, float), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > bins:
            bin_indices = (counts.cumsum() - counts / 2) * bins // counts.sum()
            midpoints = midpoints[np.diff(bin_indices) > 0]
        thresholds.append(np.unique(midpoints) if len(midpoints) else values)
    return thresholds


def _pack_blocks(
    df: DataFrame,
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
    row_count: int,
) -> DataFrame:
    """Sort rows by bin and pack them into blocks, whose IDs seed their bootstrap samples.

    Rows of a grid cell share a partition, except that skewed cells are salted across several.
    """
    bin_cols = [f"{feature}_bin" for feature in features]
    num_partitions = _FEWEST_TASKS + row_count // _ROWS_PER_TASK
    binned = with_bins(df, features, thresholds, bin_cols)
    salt_counts = binned.groupBy(*bin_cols).agg(
        ceil(count("*") / _ROWS_PER_SALT_BUCKET).alias("lanes")
    )
    skewed_cells = materialize(salt_counts.where("lanes > 1"), "crowded")
    return (
        binned.join(skewed_cells, bin_cols, "left")
        .repartition(
            num_partitions, *bin_cols, pmod(xxhash64(*features, "label"), "lanes")
        )
        .select(*bin_cols, "label")
        .sortWithinPartitions(*bin_cols, "label")
        .mapInArrow(histograms.pack_blocks, histograms.BLOCK)
        .withColumn("block", monotonically_increasing_id())
    )


def _grow_from_grid(
    blocks: DataFrame, features: int, forest: ForestSettings
) -> list[np.ndarray]:
    num_trees = forest.trees
    seed = forest.seed
    max_depth = forest.max_depth
    bins = forest.bins
    return _aggregate_and_grow(
        blocks,
        lambda batches: histograms.partial_cell_totals(batches, num_trees, bins, seed),
        lambda partials, _: histograms.build_tree_from_cells(
            partials, features, bins, max_depth
        ),
    )


def _grow_by_levels(
    blocks: DataFrame, features: int, forest: ForestSettings
) -> list[np.ndarray]:
    trees = [histograms.leaves(0, 1)] * forest.trees
    for depth in range(forest.max_depth):
        num_nodes = sum(map(len, trees))
        trees = _grow_level(blocks, trees, depth, features, forest.bins, forest.seed)
        if sum(map(len, trees)) == num_nodes:
            break
    return trees


def _grow_level(
    blocks: DataFrame,
    trees: list[np.ndarray],
    depth: int,
    features: int,
    bins: int,
    seed: int,
) -> list[np.ndarray]:
    bc_trees = blocks.sparkSession.sparkContext.broadcast(trees)
    trees = _aggregate_and_grow(
        blocks,
        lambda batches: histograms.partial_histograms(
            batches, bc_trees.value, depth, bins, seed
        ),
        lambda partials, i: histograms.split_leaves(
            partials, bc_trees.value[i], features, bins
        ),
    )
    bc_trees.unpersist()
    return trees


def _aggregate_and_grow(
    blocks: DataFrame,
    aggregate_fn: Callable,
    grow_fn: Callable[[pa.Table, int], np.ndarray],
) -> list[np.ndarray]:
    """Compute partial aggregates in one pass, then group them by tree and grow each tree."""

    def grow_tree(partials: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        return pa.table(
            {"tree": [tree_id], "nodes": [grow_fn(partials, tree_id).tobytes()]}
        )

    tree_rows = (
        blocks.mapInArrow(aggregate_fn, histograms.HISTOGRAM)
        .repartition(blocks.sparkSession.sparkContext.defaultParallelism, "tree")
        .groupBy("tree")
        .applyInArrow(grow_tree, "tree bigint, nodes binary")
        .collect()
    )
    return [np.frombuffer(nodes, histograms.NODE) for _, nodes in sorted(tree_rows)]


def _build_node_table(
    trees: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> pa.Table:
    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    node_thresholds = np.zeros(len(nodes))
    for feature, edges in enumerate(thresholds):
        mask = nodes["feature"] == feature
        node_thresholds[mask] = edges.take(nodes["bin"][mask], mode="clip")
    return pa.table(
        {
            "tree": np.repeat(np.arange(len(trees)), sizes),
            "id": np.concatenate([np.arange(size) for size in sizes]),
            "threshold": node_thresholds,
            **{name: nodes[name].copy() for name in nodes.dtype.names},
        }
    )


def _metadata(
    spark: SparkSession, model: str, params: dict, **extra_metadata: int
) -> str:
    class_name = f"org.apache.spark.ml.regression.{model}RegressionModel"
    header = {
        "class": class_name,
        "uid": model,
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {**header, "paramMap": params, "defaultParamMap": {}, **extra_metadata}
    )
