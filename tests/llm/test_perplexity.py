from __future__ import annotations

import math
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries, queries_sql
from gaugeline.llm.perplexity import PitmanYor, score_documents
from gaugeline.llm.seating import sample_table_counts
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

FAST_PITMAN_YOR = PitmanYor(burn_in=1, samples=1)


def table_distribution(
    n_customers: int, discount: float, new_table_weight: float
) -> np.ndarray:
    """Compute the Chinese restaurant process table-count distribution, one customer at a time."""
    probabilities = np.eye(n_customers + 1)[1]
    table_counts = np.arange(n_customers + 1)
    for n_seated in range(1, n_customers):
        probabilities = (
            probabilities * (n_seated - discount * table_counts)
            + np.roll(probabilities, 1) * new_table_weight
        )
        probabilities /= probabilities.sum()
    return probabilities


@pytest.mark.parametrize(
    "customers, weight", [(2, 0.3), (7, 1.5), (64, 9), (500, 20), (3000, 900)]
)
def test_sampled_table_counts_follow_chinese_restaurant_process(customers, weight):
    customer_counts = np.full(20_000, customers)

    def get_new_table_weights(indices: np.ndarray, n_tables: np.ndarray) -> np.ndarray:
        return np.full(np.broadcast(indices, n_tables).shape, weight)

    samples = sample_table_counts(
        customer_counts,
        customer_counts,
        0.7,
        get_new_table_weights,
        np.random.default_rng(0),
    )
    expected = table_distribution(customers, 0.7, weight)
    table_counts = np.arange(customers + 1)
    mean = expected @ table_counts
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(expected @ (table_counts - mean) ** 2), rel=0.1
    )


def test_singleton_bigrams_match_hand_computed_probabilities(spark):
    """Three singleton bigrams give one seating arrangement, a 4/5 discount and 3 parent tables."""
    actual = collect_by_id(
        score_documents(
            documents(spark, [(1, "A b"), (2, "b z")]), "doc_id = 1", FAST_PITMAN_YOR
        )
    )
    oov_prob = (1 + 0.5 * 3) / 4 / 4
    unigram_prob = 0.5 / 4 + oov_prob
    backoff = (1 + 0.8) / 2
    assert 3 * unigram_prob + oov_prob == pytest.approx(1)
    assert actual[1].score == pytest.approx(
        3 * math.log10(0.2 / 2 + backoff * unigram_prob)
    )
    assert actual[2].score == pytest.approx(
        math.log10(backoff * unigram_prob * backoff * oov_prob * unigram_prob)
    )
    assert actual[2][1:5] == (3, 2, 3, pytest.approx(math.log10(2 * 1 * 2 / 7**3)))


def test_learns_markov_source_when_skewed_cells_are_split(spark):
    rng = random.Random(0)

    def generate_markov_text() -> str:
        return " ".join(
            f"w{step % 20}" for step in np.cumsum(rng.choices((1, 7), k=400))
        )

    rows = [(n, generate_markov_text()) for n in range(40)] + [
        (n, "hot " * 500) for n in range(40, 60)
    ]
    rows.append((60, " ".join(rng.sample(rows[0][1].split(), 400))))
    model = PitmanYor(burn_in=1, samples=2, cell_bytes=5000)
    actual = collect_by_id(
        score_documents(documents(spark, rows), "doc_id BETWEEN 5 AND 59", model)
    )
    assert [actual[n].n_tokens for n, _ in rows] == [
        len(text.split()) + 1 for _, text in rows
    ]
    assert all(1.95 < actual[n].perplexity < 2.1 for n in range(5))
    assert actual[40].perplexity < 1.05 and actual[60].perplexity > 100


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \t"),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (-4, "c " * 300_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "train cell score")
    actual = collect_by_id(
        score_documents(
            docs_df, "nullif(doc_id IS NULL OR doc_id > 0, false)", FAST_PITMAN_YOR
        )
    )
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        1: (1, 1, 10),
        2: (1, 1, 10),
        3: (6, 6, 10),
        -4: (300_001, 300_001, 10),
    }
    assert actual[1].score == actual[2].score < 0


def test_empty_training_set_and_empty_table(spark):
    model = PitmanYor(burn_in=0, samples=1)
    [row] = score_documents(documents(spark, [(1, "a b")]), "false", model).collect()
    assert row[1:] == (3, 0, 0, 0, 0, 1)
    assert score_documents(documents(spark, []), model=model).collect() == []


def test_baseline_matches_sql_and_model_outperforms_it_on_sample_corpus(
    spark, small_dir
):
    actual = collect_by_id(queries.document_perplexity(spark, small_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in actual]
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        conn.register("folds", pa.table({"doc_id": list(actual), "held_out": held_out}))
        expected = conn.execute(queries_sql.UNIGRAM_BASELINE).fetchall()
        assert [(len(expected),)] == conn.execute(
            "SELECT count(*) FROM documents"
        ).fetchall()
    for row in expected:
        assert actual[row[0]][:6] == (*row[:5], pytest.approx(row[5]))
    held_out_rows = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
