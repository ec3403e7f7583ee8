"""Time and key bounds of a batch, used to prune table scans."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.functions.clock import HOURS_PER_DAY, hour_number
from gaugeline.operators.selection import Ranges, compute_id_ranges
from gaugeline.runtime import run_concurrently

_CALENDAR_HOURS = range(date.max.toordinal() * HOURS_PER_DAY)


@dataclass(frozen=True)
class DataBounds:
    """A batch's hourly buckets and ``key`` ranges, and whether it contains null timestamps."""

    hours: frozenset[int]
    has_untimed: bool
    key: str
    ranges: Ranges

    @classmethod
    def of(cls, df: DataFrame, time_column: str, key: str) -> DataBounds:
        """Compute the bounds of ``df``. It is scanned twice, so it should be materialized first."""
        hours_df = df.select(hour_number(col(time_column))).distinct()
        rows, ranges = run_concurrently(
            df.sparkSession, hours_df.collect, lambda: compute_id_ranges(df, key)
        )
        hours = frozenset(hour for (hour,) in rows)
        return cls(hours - {None}, None in hours, key, ranges)

    @property
    def days(self) -> set[date]:
        hours = (hour for hour in self.hours if hour in _CALENDAR_HOURS)
        return {date.fromordinal(hour // HOURS_PER_DAY + 1) for hour in hours}

    def widened(self, hours: int) -> DataBounds:
        """Return a copy with each hourly bucket padded by ``hours`` on both sides."""
        offsets = range(-hours, hours + 1)
        return replace(
            self, hours=frozenset(hour + n for hour in self.hours for n in offsets)
        )

    def whole_days(self) -> DataBounds:
        day_starts = {hour - hour % HOURS_PER_DAY for hour in self.hours}
        hours = (
            day_start + n for day_start in day_starts for n in range(HOURS_PER_DAY)
        )
        return replace(self, hours=frozenset(hours))
