from __future__ import annotations

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.language_id import LanguageModel, build_codewords, fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    edge_cases = [
        (None, None, "ee"),
        (1, "", "ee"),
        (2, generate_text(0), None),
        (3, "123", "aa"),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows + edge_cases), max_passages=800)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(-n, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (5, 30, 300)
    ]
    assert model.languages == tuple(SYLLABLES)
    for row in model.identify(documents(spark, rows)).collect():
        assert (row.lang_pred, row.ambiguous) == (row.lang, False)
        assert 0.5 < row.score <= 1


def test_edge_case_rows(spark, model):
    mixed_language_text = (
        f"{generate_text(0, 2000, 'aa')} {generate_text(0, 60_000, 'bb')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?!"),
        (4, mixed_language_text),
        (None, generate_text(1)),
        (6, "漢字かな"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (5, generate_text(1)), (5, generate_text(1))]),
        "score margin",
    )
    result_df = model.identify(docs_df)
    actual = collect_by_id(result_df)
    assert result_df.count() == 8 and result_df.columns.count("score") == 1
    assert {
        (actual[n].lang_pred, actual[n].score, actual[n].ambiguous) for n in (1, 2, 3)
    } == {("und", 0, True)}
    assert actual[4].lang_pred == "bb"
    assert actual[None][1:] == actual[5][1:]
    assert actual[6].lang_pred in model.languages and actual[6].score < 0.6


def test_empty_and_single_language_training_sets(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "kato", "aa")])
    assert (
        fit_language_model(empty_df).identify(single_doc_df).first().lang_pred == "und"
    )
    monolingual_model = fit_language_model(single_doc_df)
    assert monolingual_model.identify(single_doc_df).select(
        "lang_pred", "score"
    ).first() == ("aa", 1)
    assert monolingual_model.identify(empty_df).count() == 0


@pytest.mark.parametrize("languages", [4, 5, 6, 30])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = build_codewords(languages)
    model = LanguageModel(
        tuple(map(str, range(languages))), codewords, None, np.ones(codewords.shape)
    )
    bit_flips = 1 - 2 * np.eye(codewords.shape[1])
    for language_index, codeword in enumerate(codewords):
        assert (
            model.decode(3 * codeword * bit_flips).argmax(axis=1) == language_index
        ).all()


def test_margins_midway_between_codewords_decode_to_tie():
    codewords = build_codewords(4)
    model = LanguageModel(tuple("abcd"), codewords, None, np.ones(codewords.shape))
    [probabilities] = model.decode(5.0 * (codewords[1] + codewords[2])[None])
    assert (
        probabilities[1] == pytest.approx(probabilities[2]) and probabilities[1] > 0.45
    )


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labeled_df = queries.read_corpus_table(spark, small_dir, "documents")
    rows = (
        queries.document_languages(spark, small_dir)
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert len(rows) == labeled_df.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95
