from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql.functions import col

from gaugeline.functions import clock, text
from tests.support import make_df, values


def evaluate(spark, data_type, inputs, column_fn):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [result for (result,) in values(df.select(column_fn(col("x"))))]


def test_numbers_are_parsed_strictly(spark):
    valid = {"12,5": 12.5, "+3": 3, ".5": 0.5, "7.": 7, "2.5e1": 25, "  -3,75 ": -3.75}
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "12f",
        "1d",
        "1.234,5",
        "",
        "1e999",
        "\t1",
        "1\n",
        None,
    ]
    results = evaluate(spark, "string", [*valid, *invalid], text.number_from_text)
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        " 2025-07-01 08:05:00 ": datetime(2025, 7, 1, 8, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = [
        "2025-02-30 00:00:00",
        "2025-07-01 23:59:60",
        "2025-07-01",
        "2025-07-01 08:05:00Z",
        "0000-01-01 00:00:00",
        None,
    ]
    results = evaluate(spark, "string", [*valid, *invalid], text.time_from_text)
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_drop_invalid_utf8_matches_python_decode(spark):
    # Synthetic, deliberately malformed UTF-8.
    fragments = [b"?", b"0", b"1", b"\xef", b"\xbf", b"\xbd", b"\xef\xbf\xbd", b"\xc3"]
    fragments += [b"\xa9", b"\xff", b"\xf0\x9f", b"\xed\xa0\x80", b"\xc0\x80", b"\x00"]
    rng = random.Random(1)
    inputs = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)
    ]
    expected = [raw.decode("utf-8", "ignore") for raw in inputs]
    assert evaluate(spark, "binary", inputs, text.drop_invalid_utf8) == expected


def test_two_decimals_never_uses_exponents_or_thousands_separators(spark):
    assert evaluate(
        spark, "double", [0.0, 18.0, 1234567.5, 1e20], text.two_decimals
    ) == [
        "0.00",
        "18.00",
        "1234567.50",
        "100000000000000000000.00",
    ]


def test_buckets_ignore_daylight_saving_and_round_down_before_1970(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 30),
    ]
    minutes = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    minute_numbers = [
        (minute - datetime.min).total_seconds() // 60 for minute in minutes
    ]
    buckets = evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda ts: clock.bucket_start(ts, "1 minute"),
    )
    assert buckets == minutes
    assert (
        evaluate(spark, "timestamp_ntz", timestamps, clock.minute_number)
        == minute_numbers
    )


def test_add_seconds_returns_null_when_out_of_range(spark):
    start = clock.timestamp_ntz_literal(datetime(2025, 3, 9, 1, 59, 30))
    offsets = [60, -60, 10**12, -(10**11), 2**62]
    assert evaluate(
        spark, "bigint", offsets, lambda n: clock.add_seconds(start, n)
    ) == [
        datetime(2025, 3, 9, 2, 0, 30),
        datetime(2025, 3, 9, 1, 58, 30),
        None,
        None,
        None,
    ]
