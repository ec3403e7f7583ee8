"""Check that block-partitioned computations match their sequential equivalents."""

from __future__ import annotations

import random
from itertools import groupby
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.operators.components import connected_components
from gaugeline.operators.ordering import number_rows, with_position, with_previous
from gaugeline.operators.readings import moving_average
from gaugeline.schemas import READINGS
from tests.support import time_at, make_df, sorted_values, values

KEYED_VALUES = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(-20, 20)),
    st.none() | st.integers(0, 9),
    max_size=40,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(cells=KEYED_VALUES, block_size=st.integers(1, 9))
def test_row_numbering_and_forward_fill_span_block_boundaries(spark, cells, block_size):
    rows = [
        (key, position // block_size, position, value)
        for (key, position), value in cells.items()
    ]
    df = make_df(spark, "key int, block int, place int, value int", rows)
    numbered_df = number_rows(df, "key", "place")
    result_df = with_previous(numbered_df, "key", ["place"], "value", "before")

    expected = []
    for key, group in groupby(sorted(cells), key=lambda cell: cell[0]):
        members, previous = list(group), None
        for ordinal, cell in enumerate(members):
            expected.append((key, cell[1], ordinal, len(members), previous))
            previous = previous if cells[cell] is None else cells[cell]
    assert (
        sorted_values(result_df, "key", "place", "ordinal", "n_rows", "before")
        == expected
    )


def test_positions_are_dense_across_uneven_and_empty_partitions(spark):
    df, count = with_position(
        spark.range(0, 100, 1, 10).where("id < 3 OR id BETWEEN 45 AND 72")
    )
    ids = [*range(3), *range(45, 73)]
    assert count == len(ids)
    assert sorted_values(df, "position", "id") == list(enumerate(ids))


@pytest.mark.parametrize(("size", "block_minutes"), [(5, 1), (5, 7), (1, 3), (40, 2)])
def test_moving_average_handles_skewed_sensor_with_duplicate_timestamps(
    spark, size, block_minutes
):
    rng = random.Random(3)
    rows = [
        (
            reading_id,
            rng.choice([1] * 8 + [2, 3]),
            time_at(rng.randint(0, 20)),
            rng.random(),
        )
        for reading_id in rng.sample(range(1000), 120)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    expected = [
        fmean(
            other[3]
            for other in sorted_rows[max(0, i + 1 - size) : i + 1]
            if other[1] == row[1]
        )
        for i, row in enumerate(sorted_rows)
    ]
    actual = values(moving_average(make_df(spark, READINGS, rows), size, block_minutes))
    assert [row[:4] for row in actual] == sorted_rows
    assert [row[4] for row in actual] == pytest.approx(expected)


def test_moving_average_applies_sensor_filter_and_limit(spark):
    df = make_df(spark, READINGS, [(n, n % 2, time_at(n), float(n)) for n in range(9)])
    assert values(moving_average(df, sensor_id=1, limit=3), "moving_mean") == [
        (1,),
        (2,),
        (3,),
    ]


def test_connected_components_of_shuffled_chain_and_star_with_high_id_hub(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges += [(77, 77), (999, 100), (None, 3)]
    roots = dict(
        values(connected_components(make_df(spark, "one int, other int", edges)))
    )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
