"""Batch scoring for forests whose split thresholds produce too many cells for a lookup grid.

MLlib scores one row at a time across all trees, whose nodes do not fit in the CPU cache. This
module bins each batch of rows once and then evaluates it one tree at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gaugeline.forecasting import histograms

# Pickle the scoring code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forest_prediction(nodes: DataFrame, features: Sequence[str]) -> Column:
    """Return a column with the mean prediction of the :func:`large_forest.grow_trees` trees."""
    table = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    all_nodes = np.zeros(len(table), histograms.NODE)
    for name in all_nodes.dtype.names:
        all_nodes[name] = table[name].to_numpy()
    ids = table["id"].to_numpy()
    thresholds = table["threshold"].to_numpy()
    bin_edges = []
    for feature in range(len(features)):
        split_mask = (all_nodes["left"] != ids) & (all_nodes["feature"] == feature)
        edges, all_nodes["bin"][split_mask] = np.unique(
            thresholds[split_mask], return_inverse=True
        )
        bin_edges.append(edges)
    trees = np.split(all_nodes, np.flatnonzero(ids == 0)[1:])
    n_bins = max(map(len, bin_edges)) + 1
    finders = [histograms.LeafFinder(tree, len(features), n_bins) for tree in trees]
    node_means = [tree["total"] / np.maximum(tree["weight"], 1) for tree in trees]

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        if np.isnan(values).any():
            raise ValueError("A feature to predict from is null or NaN")
        cells = np.array(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, values)]
        )
        total = sum(
            means[finder.leaves(cells)] for finder, means in zip(finders, node_means)
        )
        return pa.array(total / len(node_means))

    return predict(*(col(name).cast("double") for name in features))
