"""Near-duplicate detection for embeddings.

Vectors that share a leaf of a projection forest are verified by cosine similarity, then grouped
into connected components.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
)

from gaugeline.llm.arrays import RaggedArray, intersection_sizes
from gaugeline.llm.cluster import hash_sample, ship_package, stored
from gaugeline.llm.projection_trees import Forest, ForestSettings, unit
from gaugeline.llm.tiles import Tile, find_local_roots, map_tiles, replicate_to_tiles
from gaugeline.operators.components import connected_components

_BLOCK_ROWS = 768
_LINKS_SCHEMA = "id long, root long, n_links long"


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per ``embeddings(vec_id, embedding)`` row.

    Vectors that share a leaf are linked if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` is a vector's degree, and ``component_id`` is the smallest id in its
    connected component. The vector with that id is kept. Links are counted within each tile, so
    the full edge list is never materialized.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. A row
    with a null id has no links and no component, and is kept. Vectors of any dimension are
    accepted, and are compared only with others of that dimension. Duplicate rows count as
    additional copies.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    deduped = vectors.where(is_valid).groupBy("embedding")
    deduped = deduped.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    deduped = stored(deduped, "vectors")

    links = stored(_find_links_in_leaves(deduped, threshold, settings), "links")
    degrees = stored(
        links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "degrees"
    )
    valid_rows = (
        vectors.where(is_valid)
        .join(deduped, "embedding")
        .join(degrees, "id", "left")
        .join(connected_components(links.select("id", "root")), "id", "left")
        .selectExpr("vec_id", "coalesce(n_links, 0) + copies - 1", "coalesce(root, id)")
    )
    invalid_rows = vectors.where(~is_valid).select("vec_id", lit(0), "vec_id")
    result = valid_rows.union(invalid_rows).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", expr("vec_id <=> component_id"))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _find_links_in_leaves(
    deduped: DataFrame, threshold: float, settings: ForestSettings
) -> DataFrame:
    """Return each vector's local root and link count for every tile in which it has links.

    A forest is built for the most common dimension, and for each dimension with more than
    ``settings.sample_size`` vectors. Every other dimension is treated as a single leaf, in which
    all pairs are compared.
    """
    spark = deduped.sparkSession
    dim = size("embedding")
    dim_counts = deduped.groupBy(dim.alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return spark.createDataFrame([], _LINKS_SCHEMA)
    totals = dict(
        [most_common, *dim_counts.where(col("count") > settings.sample_size).collect()]
    )
    forest_dfs = [
        _with_leaves(deduped, d, total, threshold, settings)
        for d, total in totals.items()
    ]
    rare_dims_df = deduped.where(~dim.isin(*totals)).withColumn(
        "leaves", array(dim.cast("long"))
    )

    indexed = stored(reduce(DataFrame.union, [*forest_dfs, rare_dims_df]), "indexed")
    members = indexed.withColumn("group", explode("leaves")).withColumn(
        "settled", lit(False)
    )
    tiles = replicate_to_tiles(members, lit(1 / _BLOCK_ROWS))
    return map_tiles(
        tiles, partial(_find_tile_links, threshold=threshold), _LINKS_SCHEMA
    )


def _with_leaves(
    deduped: DataFrame, dim: int, total: int, threshold: float, settings: ForestSettings
) -> DataFrame:
    """Build a forest for the ``total`` vectors of dimension ``dim`` and add their ``leaves``."""
    spark = deduped.sparkSession
    vectors = deduped.where(size("embedding") == dim)
    sample = hash_sample(vectors, col("id"), settings.sample_size, total).toArrow()
    forest = Forest(
        _to_unit_vectors(sample["embedding"].combine_chunks()),
        total,
        threshold,
        settings,
    )
    ship_package(spark)
    broadcast_forest = spark.sparkContext.broadcast(forest)

    @arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = broadcast_forest.value.leaves(_to_unit_vectors(embeddings))
        # Mix in the dimension: leaf ids repeat across forests, and a tile must not mix dimensions.
        return RaggedArray(leaf_ids.values ^ dim, leaf_ids.offsets).to_lists()

    return vectors.withColumn("leaves", assign_leaves("embedding"))


def _find_tile_links(tile: Tile, threshold: float) -> dict:
    """Return the local root and link count of each linked vector in ``tile``.

    A pair that shares several leaves is counted only in the leaf with the smallest id.
    """
    linked = np.zeros((len(tile.left), len(tile.right)), bool)
    if linked.size:
        similarities = (
            _to_unit_vectors(tile.left["embedding"])
            @ _to_unit_vectors(tile.right["embedding"]).T
        )
        linked = tile.once(similarities >= threshold)
    left = np.flatnonzero(linked.any(axis=1))
    right = np.flatnonzero(linked.any(axis=0))

    def get_lower_leaf_ids(block: pa.RecordBatch, rows: np.ndarray) -> RaggedArray:
        leaf_ids = RaggedArray.from_lists(block["leaves"]).take(rows)
        return leaf_ids.where(leaf_ids.values < tile.group)

    n_shared = intersection_sizes(
        get_lower_leaf_ids(tile.left, left), get_lower_leaf_ids(tile.right, right)
    )
    linked[np.ix_(left, right)] &= n_shared == 0

    ids, roots = find_local_roots(*tile.ends(linked))
    n_links = np.zeros(len(ids), np.int64)
    for block, other, links in (
        (tile.left, tile.right, linked),
        (tile.right, tile.left, linked.T),
    ):
        rows = np.flatnonzero(links.any(axis=1))
        output_idx = ids.searchsorted(block["id"].to_numpy()[rows])
        n_links[output_idx] += links[rows] @ other["copies"].to_numpy()
    return {"id": ids, "root": roots, "n_links": n_links}


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return unit(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
