from __future__ import annotations

from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from gaugeline.llm.arrays import RaggedArray, intersection_sizes, pack, unpack
from gaugeline.llm.tiles import find_local_roots, replicate_to_tiles
from gaugeline.llm.words import shingle_hashes, text_slices, word_hashes
from tests.llm.corpus import find_component_roots, make_shingles, split_words

fast_settings = settings(max_examples=60, deadline=None, database=None)
edge_case_text = st.none() | st.text("aAbÉé\0\xa0 \n\t", max_size=40)
sets = st.lists(st.sets(st.integers(0, 30)), max_size=6)


def make_ragged(rows) -> RaggedArray:
    values = np.array([value for row in rows for value in row], np.int64)
    return RaggedArray.from_counts(values, [len(row) for row in rows])


@fast_settings
@given(st.lists(edge_case_text, max_size=6), st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    hashes = [set(row) for row in shingle_hashes(word_hashes(sliced), width).distinct()]
    shingles = [make_shingles(split_words(text), width) for text in texts]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(hashes[i] & hashes[j]) == len(shingles[i] & shingles[j])


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        "x" * n for n in range(1, 42)
    ]
    assert len(set(word_hashes(pa.array([" ".join(words)])).values)) == len(words)


def test_text_slices_cover_input_without_splitting_texts():
    texts = pa.array(["a" * 3, None, "b" * 50, "", "c" * 4, "d" * 4])
    assert text_slices(texts, 10) == [slice(0, 3), slice(3, 6)]


@fast_settings
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)), max_size=4)
)
def test_pack_unpack_round_trip(arrays):
    packed = pack(*(np.array(array, np.int64) for array in arrays))
    assert [array.tolist() for array in unpack(packed)] == arrays


@fast_settings
@given(sets, sets)
def test_intersection_sizes(left, right):
    sizes = intersection_sizes(make_ragged(left), make_ragged(right))
    assert sizes.tolist() == [[len(a & b) for b in right] for a in left]


def test_intersection_sizes_across_multiple_matrix_chunks():
    left = make_ragged([range(10_000), range(0, 10_000, 2)])
    right = make_ragged([range(500, 12_000)])
    assert intersection_sizes(left, right).tolist() == [[9500], [4750]]


@fast_settings
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_roots_match_reference(edges):
    ids, roots = find_local_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots)) == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_have_bounded_size_and_cover_each_unresolved_pair_once(spark):
    members_df = spark.range(120).select(
        "id", lit(0).alias("group"), expr("id >= 30 AS settled")
    )
    tiles = {}
    for row in replicate_to_tiles(members_df, lit(0.1)).collect():
        tiles.setdefault((row.low_block, row.high_block), []).append(
            (row.id, row.block)
        )
    pair_counts = Counter(
        (left_id, right_id)
        for (low, high), rows in tiles.items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(rows), 2
        )
        if low == high or left_block != right_block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(120), 2) if pair[0] < 30
    )
    assert max(map(len, tiles.values())) <= 40
