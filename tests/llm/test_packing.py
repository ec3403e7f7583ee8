from __future__ import annotations

import zlib
import tracemalloc
from collections import Counter
from functools import cache
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm import queries
from gaugeline.llm.packing import (
    build_sequences,
    tokenize_and_chunk,
    find_min_slack_pattern,
    assign_to_sequences,
    plan_packing_patterns,
)
from gaugeline.llm.queries import default_tokenizer_file
from gaugeline.llm.tokenizing import WordTokenizer
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

fast_settings = settings(max_examples=150, deadline=None, database=None)
length_histograms = st.dictionaries(st.integers(1, 24), st.integers(0, 4), max_size=5)
FRAGMENTS = [
    *"aé1.'s…漢\0 \n\t\r\x1c\x85\xa0\u2003\u2028\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, WordTokenizer]:
    tokenizer_json = Path(default_tokenizer_file()).with_name(name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), WordTokenizer(tokenizer_json)


def encode_with_eos(text: str | None) -> list[int]:
    return [*tokenizers_of()[0].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@fast_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_word_tokenizer_matches_reference_tokenizer(name, texts):
    reference_tokenizer, word_tokenizer = tokenizers_of(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in word_tokenizer.encode(pa.array(texts, pa.string()))
    ] == expected


@fast_settings
@given(length_histograms, st.integers(0, 40))
def test_min_slack_pattern_is_optimal(length_counts, capacity):
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    pattern = find_min_slack_pattern(length_counts, capacity)
    assert pattern <= Counter(length_counts)
    assert sum(pattern.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@fast_settings
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 10**12)))
def test_packing_plan_covers_histogram_with_bounded_pattern_count(length_counts):
    packed_counts = Counter()
    patterns = list(plan_packing_patterns(length_counts, 24))
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 24
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(length_counts) and len(patterns) <= 6 * len(
        length_counts
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(0, 20_000)),
        (None, "é é"),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(n, generate_text(n, n % 9)) for n in range(10, 90)]
    docs_df = with_conflicting_columns(documents(spark, rows), "start length ids")
    chunks_df = tokenize_and_chunk(docs_df, default_tokenizer_file(), capacity=64)
    assigned_df = assign_to_sequences(
        with_conflicting_columns(chunks_df, "offset rank lane piece size"), capacity=64
    )
    sequences = sorted(build_sequences(assigned_df, capacity=64, pad_id=-1).collect())

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(
        row.input_ids[row.n_tokens :] == [-1] * (64 - row.n_tokens) for row in sequences
    )
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            *sequences[chunk.sequence_id].input_ids[
                chunk.offset : chunk.offset + chunk.length
            ],
        )
        for chunk in assigned_df.collect()
    )
    encoded = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_empty_table_and_oversized_chunks(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, generate_text(0))]), default_tokenizer_file()
    )
    assert build_sequences(assign_to_sequences(chunks_df.limit(0))).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        assign_to_sequences(chunks_df, capacity=8)


def test_packs_entire_sample_corpus_contiguously_with_little_padding(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array(encode_with_eos(doc.text), "<u4") for doc in docs
    }
    chunks = (
        queries.packed_pieces(spark, medium_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        end = 0
        for chunk in sequence:
            assert chunk.offset == end
            end += chunk.length
        assert end <= 1024
    doc_offsets = Counter()
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : doc_offsets[chunk.doc_id]]
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert doc_offsets.total() > 0.99 * 1024 * (chunks[-1].sequence_id + 1)


def test_tokenizer_cache_memory_per_word_is_bounded():
    reference_tokenizer = tokenizers_of()[0]
    word_tokenizer = WordTokenizer(reference_tokenizer.to_str())
    text = " ".join(f"w{n}" for n in range(20_000))
    texts = pa.array([text])
    initial_arrow_bytes = pa.total_allocated_bytes()
    word_tokenizer.encode(pa.array(["w7 w19999 w0"]))
    tracemalloc.start()
    try:
        word_tokenizer.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 70 * 20_000
    assert (
        word_tokenizer.encode(texts).values.tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
