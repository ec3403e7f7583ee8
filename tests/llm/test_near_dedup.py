from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries, queries_sql
from gaugeline.llm.arrays import matrix_to_binary
from gaugeline.llm.near_dedup import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    brute_force_edges,
    documents,
    apply_random_edits,
    is_similar,
    generate_text,
    find_component_roots,
    make_shingles,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(6, 6, 2), HammingIndex(20, 3, 0)]
)
def test_signatures_within_hamming_radius_always_share_a_bucket(spark, index):
    rng = np.random.default_rng(0)
    chunk_mask = np.arange(index.chunk_length) <= index.chunk_errors
    mismatches = rng.permuted(
        np.tile(chunk_mask, (50, index.chunks, 1)), axis=2
    ).reshape(50, -1)
    for row in mismatches[1:]:
        row[rng.choice(np.flatnonzero(row))] = False
    signatures = matrix_to_binary(
        np.vstack([mismatches, np.zeros(index.length)]).astype("<u2")
    )
    signatures_df = spark.createDataFrame(
        pa.table({"id": range(51), "signature": signatures})
    )
    entries = index.buckets(signatures_df).collect()
    query_buckets = {bucket for bucket, row_id in entries if row_id == 50}
    assert mismatches.sum(axis=1).tolist() == [index.radius + 1] + [index.radius] * 49
    assert {row_id for bucket, row_id in entries if bucket in query_buckets} == set(
        range(1, 51)
    )


def test_components_match_brute_force_with_transitive_duplicates_and_skew(spark):
    texts = [generate_text(n, 40 + n) for n in range(100)]
    texts += [texts[0].upper()] * 100 + [
        apply_random_edits(texts[n], n, 1 + n % 3) for n in range(100)
    ]
    texts += [apply_random_edits(texts[60], n, 2 + n % 3) for n in range(800)]
    texts += [f"{texts[5]} {generate_text(-n, 25)}" for n in range(60)]
    for step in range(15):
        texts.append(apply_random_edits(texts[-1] if step else texts[70], step, 2))
    random.Random(0).shuffle(texts)
    shingle_sets = {
        n: set(map(hash, make_shingles(split_words(text), 5)))
        for n, text in enumerate(texts)
    }
    roots = find_component_roots(
        shingle_sets, brute_force_edges(shingle_sets, is_similar)
    )

    actual = find_near_duplicates(documents(spark, enumerate(texts))).collect()
    assert 300 < len(set(roots.values())) < 900
    assert sorted(actual) == [
        (n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    words = generate_text(1, 14).split()
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One two"),
        (6, "one\ttwo "),
        (7, "one"),
    ]
    rows += [(None, "one"), (8, "É"), (9, "é"), (9, "é")]
    rows += [(10, long_text), (11, apply_random_edits(long_text, 0))]
    rows += [
        (12, " ".join(words)),
        (13, " ".join(words[:12])),
        (14, " ".join(words[3:])),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "id group value kept")
    ).collect()
    roots = {6: 5, 11: 10, 13: 12}
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in actual
    ) == Counter(
        (doc_id, roots.get(doc_id, doc_id), doc_id not in roots) for doc_id, _ in rows
    )
    assert {row.doc_id for row in actual if row.n_shingles == 0} == {1, 2, 3, 4}


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(queries_sql.DOCUMENT_NEAR_DUPLICATES).fetchall()
    assert sorted(
        queries.document_near_duplicates(spark, small_dir).collect()
    ) == sorted(expected)


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    docs_df = spark.createDataFrame(
        [(1, "a b c"), (2, "A b c"), (3, "d")], "doc_id long, text string"
    )
    deduped_df = drop_near_duplicates(docs_df)
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
