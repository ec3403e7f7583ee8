"""Test that operators using randomness or row numbering are deterministic under task retries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from gaugeline.llm.language_id import fit_language_model
from gaugeline.llm.packing import tokenize_and_chunk, assign_to_sequences
from gaugeline.llm.perplexity import PitmanYor, score_documents
from gaugeline.llm.queries import default_tokenizer_file
from tests.llm.corpus import documents, generate_text

OPERATORS = {
    "languages": lambda df: fit_language_model(df, max_passages=100).identify(df),
    "packing": lambda df: assign_to_sequences(
        tokenize_and_chunk(df, default_tokenizer_file())
    ),
    "perplexity": lambda df: score_documents(df, model=PitmanYor(burn_in=1, samples=1)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_partitioning_and_task_retries(spark, name):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 3)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch.slice(3)

    rows = [
        (n, generate_text(n, 40 + n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    flaky_df = documents(spark, reversed(rows)).coalesce(2)
    flaky_df = flaky_df.mapInArrow(fail_on_first_attempt, flaky_df.schema)
    operator = OPERATORS[name]
    assert sorted(operator(flaky_df).collect()) == sorted(
        operator(documents(spark, rows)).collect()
    )
