from __future__ import annotations

import random
import string
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, raise_error

from gaugeline.llm import line_dedup
from gaugeline.llm.line_dedup import LineSimilarity, deduplicate_lines
from tests.llm.corpus import (
    brute_force_edges,
    collect_by_id,
    documents,
    apply_random_edits,
    is_similar,
    generate_text,
    find_component_roots,
    make_shingles,
    with_conflicting_columns,
)


def test_retained_lines_match_brute_force_with_transitive_duplicates_and_skew(spark):
    lines = [generate_text(n, 5 + n % 40, "cc") for n in range(150)] + [
        "Accept all cookies"
    ] * 300
    lines += [apply_random_edits(lines[39], n, 1 + n % 4) for n in range(320)]
    lines += [apply_random_edits(lines[n], n) for n in range(150)]
    for step in range(12):
        lines.append(apply_random_edits(lines[-1] if step else lines[79], step, 2))
    random.Random(0).shuffle(lines)
    lines_by_key = {divmod(n, 6): line for n, line in enumerate(lines)}
    shingle_sets = {
        key: set(map(hash, make_shingles(line, 8)))
        for key, line in lines_by_key.items()
    }
    retained_keys = set(
        find_component_roots(
            lines_by_key, brute_force_edges(shingle_sets, is_similar)
        ).values()
    )

    def build_texts(selected_keys) -> dict[int, str]:
        keys_by_doc = {
            doc_id: [(doc_id, n) for n in range(6) if (doc_id, n) in selected_keys]
            for doc_id, _ in lines_by_key
        }
        return {
            doc_id: "\n".join(map(lines_by_key.get, keys))
            for doc_id, keys in keys_by_doc.items()
        }

    actual = collect_by_id(
        deduplicate_lines(documents(spark, build_texts(lines_by_key).items()))
    )
    assert 200 < len(retained_keys) < len(set(lines)) - 200
    assert {doc_id: row.text for doc_id, row in actual.items()} == build_texts(
        retained_keys
    )
    assert sum(row.n_removed for row in actual.values()) == len(lines) - len(
        retained_keys
    )


def test_high_recall_for_short_lines_at_similarity_threshold(spark):
    rng = random.Random(0)
    # The shorter line has 8 of the longer line's 10 shingles, for a Jaccard similarity of 0.8.
    lines = ["".join(rng.choices(string.ascii_letters, k=17)) for _ in range(1000)]
    docs_df = documents(spark, enumerate(f"{line}\n{line[:15]}" for line in lines))
    assert sum(row.n_removed for row in deduplicate_lines(docs_df).collect()) >= 975


def test_pairs_sharing_only_a_prefix_are_pruned_before_array_intersect(
    spark, monkeypatch
):
    rng = random.Random(0)
    prefix, *suffixes = (
        "".join(rng.choices(string.ascii_letters, k=300)) for _ in range(60)
    )
    lines = [prefix + suffix[:100] for suffix in suffixes]
    error_expr = raise_error("Changes intersected").cast("array<bigint>")
    monkeypatch.setattr(
        F, "array_intersect", lambda left, right: concat(left, right, error_expr)
    )
    actual = collect_by_id(deduplicate_lines(documents(spark, enumerate(lines))))
    assert {doc_id: row.text for doc_id, row in actual.items()} == dict(
        enumerate(lines)
    )


def test_hash_cutoff_preserves_signatures_even_for_repetitive_lines(spark):
    lines = [generate_text(n, 1 + n) for n in range(100)] + [
        f"{n} - " * 200 for n in range(20)
    ]
    docs_df = documents(spark, [*enumerate(lines), (None, "=" * 500), (999, lines[-1])])
    expected = line_dedup._compute_minhash_buckets(
        line_dedup._explode_lines(docs_df), LineSimilarity()
    ).collect()
    actual = line_dedup._build_line_signatures(docs_df, LineSimilarity()).collect()
    assert len({row.number for row in actual}) == len(actual) == len(lines) + 1
    assert {row.doc_id: row.buckets for row in actual} == {
        row.doc_id: row.buckets for row in expected
    }


def test_edge_case_rows(spark):
    long_line = generate_text(0, 40_000)
    many_lines = "\n".join(map(str, range(20_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "é\n\n \nb\né"),
        (4, " é\r\nc\n"),
        (5, "d"),
        (5, "d"),
    ]
    rows += [
        (6, "e\nf"),
        (6, "b\ng"),
        (None, "f"),
        (7, long_line),
        (8, apply_random_edits(long_line, 0, 9)),
    ]
    docs_df = documents(spark, [*rows, (9, many_lines)])
    result_df = deduplicate_lines(
        with_conflicting_columns(docs_df, "line kept row version n_lines")
    )
    assert (
        result_df.columns
        == "doc_id text lang line kept row version n_lines n_removed".split()
    )
    actual = result_df.collect()
    assert {row.kept for row in actual} == {"clash"}
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual
    ) == {
        (1, None, 0, 0): 1,
        (2, "", 1, 0): 1,
        (3, "é\n\n \nb", 5, 1): 1,
        (4, "c\n", 3, 1): 1,
        (5, "d", 1, 0): 2,
        (6, "e", 2, 1): 1,
        (6, "g", 2, 1): 1,
        (None, "f", 1, 0): 1,
        (7, long_line, 1, 0): 1,
        (8, "", 1, 1): 1,
        (9, many_lines, 20_000, 0): 1,
    }


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
