"""Convert a DataFrame of ids into a range filter for predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, floor, greatest, lit, log2

Ranges = tuple[tuple[int, int], ...]

_MAX_RANGES = 16
# Ids are grouped by this many leading bits to bound the number of rows collected to the driver.
_LEADING_BITS = 12


def compute_id_ranges(ids: DataFrame, key: str) -> Ranges:
    """Compute a bounded number of inclusive ranges that cover all integers in ``ids[key]``.

    Unlike a join, a range filter lets Parquet skip files and pages that hold only other ids.
    """
    magnitude = floor(log2(F.abs(col(key).cast("double")) + 1))
    shift = greatest(magnitude - _LEADING_BITS, lit(0)).cast("int")
    prefix = call_function("shiftright", col(key), shift)
    groups = ids.dropna(subset=key).groupBy(
        shift.alias("dropped"), prefix.alias("leading")
    )
    return merge_ranges(
        tuple(row[2:]) for row in groups.agg(F.min(key), F.max(key)).collect()
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> Ranges:
    """Merge disjoint inclusive ranges into at most ``_MAX_RANGES``, preserving the widest gaps."""
    ranges = sorted(ranges)
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    splits = sorted(
        i for i in sorted(gaps, key=gaps.get)[1 - _MAX_RANGES :] if gaps[i] > 1
    )
    bounds = zip([0, *splits], [*splits, len(ranges)]) if ranges else ()
    return tuple((ranges[start][0], ranges[end - 1][1]) for start, end in bounds)


def in_ranges(key: str, ranges: Ranges) -> Column:
    """Build a predicate that is true when ``key`` falls in any of the ranges."""
    predicates = (
        (
            f"{key} = {low:d}"
            if low == high
            else f"({key} >= {low:d} AND {key} <= {high:d})"
        )
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")
