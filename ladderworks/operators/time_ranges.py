"""Build pushdown filters that restrict a Parquet scan to the time ranges present in a batch.

A batch contains mostly recent rows, plus a few redeliveries from days ago. A single filter from its minimum to its
maximum timestamp would scan those days in full.
"""

from datetime import timedelta
from heapq import nlargest
from itertools import accumulate, batched, chain
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.times import to_micros, period_index

MAX_RANGES = 32
_PERIOD = timedelta(minutes=30)
# Periods map to this many slots to bound the rows collected to the driver. A collision only widens a range.
_SLOTS = 4_096


def merge_ranges(
    spans: list[tuple[int, int]], max_ranges: int, min_gap: int
) -> list[tuple[int, ...]]:
    """Merge spans into at most ``max_ranges`` ascending ranges, splitting at the largest gaps over ``min_gap``."""
    if not spans:
        return []
    starts, ends = zip(*sorted(spans))
    running_max_ends = list(accumulate(ends, max))
    gaps = [
        (end, start)
        for end, start in zip(running_max_ends, starts[1:])
        if start - end > min_gap
    ]
    largest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([starts[0], *chain(*largest_gaps), running_max_ends[-1]], 2))


class TimeRanges:
    """A bounded set of time ranges covering the given spans (inclusive, in epoch microseconds)."""

    def __init__(self, spans: list[tuple[int, int]]):
        self._ranges = merge_ranges(spans, MAX_RANGES, to_micros(_PERIOD))

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> Self:
        """Build ranges that cover every value of a non-null timestamp column."""
        micros = F.unix_micros(time_col)
        slot = F.pmod(period_index(time_col, _PERIOD), F.lit(_SLOTS))
        spans = df.groupBy(slot).agg(F.min(micros), F.max(micros)).collect()
        return cls([(start, end) for _, start, end in spans])

    def cover(
        self,
        time_col: str,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> Column:
        """Return a predicate matching timestamps in any of the ranges, padded by ``before`` and ``after``."""
        return self.overlap(time_col, time_col, before, after)

    def overlap(
        self, start_col: str, end_col: str, before: timedelta, after: timedelta
    ) -> Column:
        """Like ``cover``, but match rows whose interval from ``start_col`` to ``end_col`` overlaps a padded range."""
        predicates = (
            f"({end_col} >= timestamp_micros({start - to_micros(before)}L) "
            f"AND {start_col} <= timestamp_micros({end + to_micros(after)}L))"
            for start, end in self._ranges
        )
        return F.expr(" OR ".join(predicates) or "false")
