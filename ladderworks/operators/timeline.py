"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by player sorts all of the most active player's rows in one task. ``Timeline`` splits hot keys
into consecutive slices and evaluates the window within each. Each slice is also aggregated to a single row, and
these partial aggregates are merged into the local results of the key's other slices. Other keys are not split, so
the rows are shuffled once, as with a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ladderworks.functions.binding import let
from ladderworks.operators.skew import (
    SAMPLES_PER_BUCKET,
    collection_literal,
    estimate_hot_key_buckets,
    sample_for_buckets,
)

_SLICE = "_slice"
_POSITION = "_place"
_CARRIED = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row. Null values are ignored."""

    fold: Literal["nearest", "max", "sum"]
    value: Column
    includes_row: bool
    backwards: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Apply the aggregate to ``value`` over a window."""
        if self.fold == "nearest":
            return F.last(value, ignorenulls=True).over(window)
        return (F.max(value) if self.fold == "max" else F.sum(value)).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate for an entire slice."""
        if self.fold == "nearest":
            agg_func = F.min_by if self.backwards else F.max_by
            return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))
        return F.max(self.value) if self.fold == "max" else F.sum(self.value)

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates, which must be ordered from nearest to farthest from the current row."""
        if self.fold == "sum":
            return sum(F.coalesce(partial, F.lit(0)) for partial in partials)
        return (
            F.greatest(*partials)
            if self.fold == "max" and len(partials) > 1
            else F.coalesce(*partials)
        )


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate("nearest", value, includes_row=False)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate("nearest", value, includes_row=False, backwards=True)


def highest_before(value: Column) -> RunningAggregate:
    """Return the running maximum, excluding the current row."""
    return RunningAggregate("max", value, includes_row=False)


def sum_so_far(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate("sum", value, includes_row=True)


def sum_from_here(value: Column) -> RunningAggregate:
    """Return the reverse cumulative sum, from the current row to the last."""
    return RunningAggregate("sum", value, includes_row=True, backwards=True)


def _count_at_or_below(boundaries: list[tuple], sort_key: Column) -> Column:
    """Count the sorted ``boundaries`` that are at or below ``sort_key``, using binary search."""
    boundary_array = collection_literal(boundaries, "array<array<bigint>>")
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(boundary_array, acc + step - 1) <= target, acc + step
            ).otherwise(acc),
        )

    return let(sort_key, binary_search)


class Timeline:
    """Computes running aggregates per key, ordered by integer or timestamp columns with nulls first.

    ``sample_from`` is read twice to choose slice boundaries, or once if its row count is passed as ``total``. Any
    DataFrame with the key and order columns gives correct results, so pass the cheapest one whose distribution
    matches the rows to be scanned.
    """

    def __init__(
        self,
        sample_from: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        dtypes = dict(sample_from.dtypes)
        key_hash = F.xxhash64(*keys)
        order_exprs = [
            (
                F.unix_micros(name)
                if dtypes[name] == "timestamp"
                else F.col(name).cast("bigint")
            )
            for name in order
        ]
        sample = sample_for_buckets(sample_from.select(key_hash, *order_exprs), total)
        hot_keys = estimate_hot_key_buckets(sample)
        boundaries = sorted(
            row for row in sample if row[0] in hot_keys and None not in row
        )[::SAMPLES_PER_BUCKET]
        self._is_hot = key_hash.isin(list(hot_keys)) if boundaries else None
        if boundaries:
            self._slice = F.when(
                self._is_hot,
                _count_at_or_below(boundaries, F.array(key_hash, *order_exprs)),
            ).otherwise(0)

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named running aggregate."""
        if self._is_hot is None:
            return rows.withColumns(
                {
                    name: agg.combine(self._within(self._keys, agg))
                    for name, agg in aggregates.items()
                }
            )
        partition_cols = [*self._keys, _SLICE]
        sliced = rows.withColumn(_SLICE, self._slice)
        local_results = sliced.withColumns(
            {
                name: self._within(partition_cols, agg)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: there are at most two slices per bucket and skew.MAX_SHARES buckets.
        carryover = F.broadcast(self._carried(sliced.filter(self._is_hot), aggregates))
        joined = local_results.withColumn(_POSITION, F.struct(*partition_cols)).join(
            carryover, _POSITION, "left"
        )
        return joined.withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"{_CARRIED}.{name}"))
                for name, agg in aggregates.items()
            }
        ).drop(_SLICE, _POSITION, _CARRIED)

    def _within(self, partition_cols: Sequence[str], agg: RunningAggregate) -> Column:
        return agg.over(
            agg.value,
            _cumulative_window(
                partition_cols, self._order, agg.backwards, agg.includes_row
            ),
        )

    def _carried(
        self, hot_rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice, compute every aggregate over the preceding slices, or the following ones if ``backwards``."""
        sort_key = F.struct(*self._order)
        partials = hot_rows.groupBy(*self._keys, _SLICE).agg(
            *(agg.of_slice(sort_key).alias(name) for name, agg in aggregates.items())
        )
        carryover_cols = (
            agg.over(
                F.col(name),
                _cumulative_window(self._keys, [_SLICE], agg.backwards, False),
            ).alias(name)
            for name, agg in aggregates.items()
        )
        return partials.select(
            F.struct(*self._keys, _SLICE).alias(_POSITION),
            F.struct(*carryover_cols).alias(_CARRIED),
        )


def _cumulative_window(
    partition_cols: Sequence[str],
    order: Sequence[str],
    descending: bool,
    include_current: bool,
) -> WindowSpec:
    """Build an expanding window in either direction. Avoids UNBOUNDED FOLLOWING, which is quadratic in Spark."""
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
