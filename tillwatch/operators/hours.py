"""Filter by a set of hours, with predicate pushdown to the Parquet scan."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import utc
from tillwatch.operators.skew import join_lookup

HOURS_PER_DAY = 24
MAX_RANGES = 32


@dataclass(frozen=True)
class HourSet:
    """A set of hours stored as one bitmask per UTC day. The None key represents null timestamps.

    The set is therefore no larger than a table's list of date partitions. The filter holds up to
    `MAX_RANGES` time ranges. More fragmented sets are merged into that many covering ranges, and
    a join then selects the exact hours.
    """

    by_day: Mapping[date | None, int]

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> HourSet:
        """Build the set of hours present in `time_column`."""
        return cls(
            dict(
                df.groupBy(utc.date_of(time_column))
                .agg(F.bit_or(_hour_bitmask(time_column)))
                .collect()
            )
        )

    @classmethod
    def of_days(cls, days: Iterable[date | None]) -> HourSet:
        return cls(dict.fromkeys(days, (1 << HOURS_PER_DAY) - 1))

    def __bool__(self) -> bool:
        return bool(self.by_day)

    @property
    def days(self) -> set[date | None]:
        return set(self.by_day)

    def inside(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows whose `time_column` falls within these hours."""
        candidates = df.filter(self._cover(time_column))
        if len(self._ranges) <= MAX_RANGES:
            return candidates
        return (
            self._marked(candidates, time_column).filter("_inside").select(df.columns)
        )

    def outside(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows whose `time_column` falls outside these hours."""
        if len(self._ranges) <= MAX_RANGES:
            return df.filter(~self._cover(time_column))
        return self._marked(df, time_column).filter("NOT _inside").select(df.columns)

    @cached_property
    def _ranges(self) -> list[list[int]]:
        """The contiguous [start, end) ranges, in hours since the epoch."""
        ranges: list[list[int]] = []
        for day in sorted(self.days - {None}):
            day_start = (day - utc.EPOCH.date()).days * HOURS_PER_DAY
            for hour in (
                day_start + n for n in range(HOURS_PER_DAY) if self.by_day[day] >> n & 1
            ):
                if ranges and ranges[-1][1] == hour:
                    ranges[-1][1] += 1
                else:
                    ranges.append([hour, hour + 1])
        return ranges

    def _cover(self, time_column: str) -> Column:
        """Build a predicate of at most `MAX_RANGES` ranges by merging across the smallest gaps."""
        ranges = self._ranges
        micros_per_hour = utc.micros(utc.HOUR)
        gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
        split_indices = sorted(heapq.nlargest(MAX_RANGES - 1, gaps, key=gaps.get))
        predicates = [
            f"{time_column} >= timestamp_micros({ranges[start][0] * micros_per_hour})"
            f" AND {time_column} < timestamp_micros({ranges[end - 1][1] * micros_per_hour})"
            for start, end in zip([0, *split_indices], [*split_indices, len(ranges)])
            if ranges
        ]
        in_range = F.expr(" OR ".join(predicates) or "false")
        return (
            F.isnull(time_column) | in_range
            if None in self.by_day
            else F.isnotnull(time_column) & in_range
        )

    def _marked(self, df: DataFrame, time_column: str) -> DataFrame:
        day_masks = df.sparkSession.createDataFrame(
            list(self.by_day.items()), "_day date, _hours int"
        )
        joined = join_lookup(
            df.withColumn("_day", utc.date_of(time_column)), day_masks, ["_day"], "left"
        )
        is_set = (
            F.coalesce("_hours", F.lit(0)).bitwiseAND(_hour_bitmask(time_column)) != 0
        )
        return joined.withColumn(
            "_inside", F.coalesce(is_set, F.lit(None in self.by_day))
        )


def _hour_bitmask(time_column: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1), utc.hour_of_day(time_column).cast("int")
    )
