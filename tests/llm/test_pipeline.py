from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from gaugeline.llm.cluster import run_stages
from gaugeline.runtime import CHECKPOINT_DIR, materialize, session_settings
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, data_dir):
    languages = ("aa", "bb") * 15
    rows = [
        (n, f"{generate_text(n, lang=lang)}\nShare this", lang)
        for n, lang in enumerate(languages)
    ]
    reflowed = generate_text(2).replace("a ", "a\n")
    rows += [(30, None, None), (31, "", "aa"), (32, "1 2 3", None), (33, *rows[0][1:])]
    rows += [
        (34, reflowed, "aa"),
        (35, f"{generate_text(35)} {BENCHMARK_ITEM}", None),
        (36, generate_text(36, 30_000), None),
    ]
    rows += [
        (None, generate_text(37), "aa"),
        (38, generate_text(38), "aa"),
        (38, generate_text(38), "aa"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    docs_df = with_conflicting_columns(
        docs_df, "score ambiguous n_lines kept others length"
    )
    columns = docs_df.columns
    remaining_ids = {row[0] for row in rows}

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, ({30, 31, 32}, {33}, {34}, {35}), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        actual, remaining_ids = collect_by_id(docs_df), remaining_ids - removed_ids
        assert (docs_df.columns, set(actual)) == (columns, remaining_ids), name
        assert {row[4:] for row in actual.values()} == {("clash",) * 6}
    assert (actual[0].text, actual[2].text) == (rows[0][1], generate_text(2))
    assert all(row.n_chars == len(row.text) for row in actual.values())
    assert set(collect_by_id(pack(spark, docs_df, data_dir))) == remaining_ids


def test_drops_contaminated_documents_even_when_line_dedup_truncates_the_match(
    spark, tmp_path
):
    line_word_counts = [(20, 20, 3), (7, 25, 2)]
    items = [
        "\n".join(
            generate_text((counts, n), n_words) for n, n_words in enumerate(counts)
        )
        for counts in line_word_counts
    ]
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate(("aa", "bb") * 15)
    ]
    rows += [
        (n, f"{generate_text(n)} {items[n % 2]} {generate_text(-n)}", "aa")
        for n in range(30, 34)
    ]
    documents(spark, enumerate(items), "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))) == set(
        range(30)
    )


def test_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_run_stages_retains_only_final_checkpoint(spark, tmp_path):
    def increment_id(df):
        return materialize(df.select((col("id") + 1).alias("id")))

    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {CHECKPOINT_DIR: str(tmp_path)}
    ):
        assert run_stages(spark.range(1), [increment_id] * 3).collect() == [(3,)]
    assert len(list(tmp_path.iterdir())) == 1
