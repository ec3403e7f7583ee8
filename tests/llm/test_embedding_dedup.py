from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.embedding_dedup import find_embedding_duplicates
from gaugeline.llm.projection_trees import Forest, ForestSettings, unit
from tests.llm.corpus import (
    collect_by_id,
    find_component_roots,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def test_edges_match_brute_force_with_skew_and_borderline_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1200, 32))
    borderline = base[:300] + 0.33 * rng.normal(size=(300, 32))
    dense_cluster = base[300] + 0.1 * rng.normal(size=(900, 32))
    vectors = np.concatenate(
        [
            base,
            borderline,
            dense_cluster,
            base[:5],
            dense_cluster[:5],
            3 * base[400:405],
        ]
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)

    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = sorted(
        find_embedding_duplicates(df, settings=ForestSettings(leaf_size=128)).collect()
    )
    assert 50 < adjacency[1200:1500].any(axis=1).sum() < 250
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    roots = find_component_roots(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert [row[2:] for row in actual] == [
        (root, root == n) for n, root in roots.items()
    ]


@pytest.mark.parametrize(
    "settings", [ForestSettings(), ForestSettings(sample_size=500)]
)
def test_vectors_match_only_vectors_of_same_dimension(spark, settings):
    rng = np.random.default_rng(2)
    vectors = []
    edges = []
    for dim, n_pairs in ((32, 450), (24, 400), (8, 20), (3, 1), (1, 2)):
        base = rng.normal(size=(n_pairs, dim))
        group = np.concatenate([base, 2 * base + 0.1 * rng.normal(size=base.shape)])
        adjacency = np.triu(unit(group) @ unit(group).T >= 0.95, 1)
        edges += (np.argwhere(adjacency) + len(vectors)).tolist()
        vectors += group.tolist()

    df = embeddings(spark, enumerate(vectors))
    actual = sorted(find_embedding_duplicates(df, settings=settings).collect())
    assert sum(row.n_links for row in actual) // 2 == len(edges)
    assert [row.n_links for row in actual] == np.bincount(np.ravel(edges)).tolist()
    assert {row.vec_id: row.component_id for row in actual} == find_component_roots(
        range(len(vectors)), edges
    )


def test_deep_trees_from_small_sample_have_small_leaves_and_high_recall():
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(6000, 24)) + 1)
    forest = Forest(vectors[:200], len(vectors), 0.95, ForestSettings(leaf_size=60))
    leaves = forest.leaves(vectors)
    assert np.median(np.unique(leaves.values, return_counts=True)[1]) < 120
    neighbour_leaves = forest.leaves(
        unit(vectors[:500] + 0.055 * rng.normal(size=(500, 24)))
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(neighbour_leaves, leaves)])
        > 0.99
    )


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, 1.0]),
    ]
    rows += [(24, [1.0, 1.0, 0.0]), (25, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    rows += [(26, [0.0, -1.0])] * 2 + list(enumerate(invalid_vectors))
    result_df = find_embedding_duplicates(
        with_conflicting_columns(embeddings(spark, rows), "id group kept n_links")
    )
    expected = {n: (0, n, True) for n in (*range(len(invalid_vectors)), 23, None)}
    expected |= {
        20: (2, 20, True),
        21: (2, 20, False),
        22: (2, 20, False),
        26: (1, 26, True),
    }
    expected |= {24: (1, 24, True), 25: (1, 24, False)}
    assert {
        vec_id: row[1:] for vec_id, row in collect_by_id(result_df).items()
    } == expected
    assert result_df.count() == len(rows)


def test_empty_table(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
