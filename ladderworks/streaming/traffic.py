"""Exact update counts per time window.

Both aggregation jobs rewrite a window in every batch that affects it, so open windows stay up to date and the
latest windows are emitted without waiting for them to close.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions.times import (
    format_duration,
    to_micros,
    period_start,
    shift_timestamp,
)
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.time_ranges import TimeRanges
from ladderworks.schema import COUNTERS, TABLE_SCHEMAS, double_columns_ddl
from ladderworks.session import run_concurrently
from ladderworks.sources.stores import AppendStore, ReplaceStore
from ladderworks.streaming.job import StreamJob

CLOCK_SKEW_TOLERANCE = timedelta(minutes=10)
FLOOD_WINDOW = timedelta(minutes=10)
FLOOD_SLIDE = timedelta(minutes=5)
FLOOD_THRESHOLD = 6
_HOUR = timedelta(hours=1)
# Larger blocks duplicate fewer updates across adjacent blocks, but make every row wider.
_WINDOWS_PER_BLOCK = 6


def is_on_time(tolerance: timedelta = CLOCK_SKEW_TOLERANCE) -> Column:
    """Return true if an update has a non-null send time within ``tolerance`` of its arrival, and false otherwise."""
    skew_micros = F.abs(F.unix_micros("received_at") - F.unix_micros("sent_at"))
    return F.isnotnull("sent_at") & (skew_micros <= to_micros(tolerance))


class OffTimeUpdates(StreamJob):
    """Stores the side output of ``HourlyTraffic``: updates excluded for arriving late or having invalid timestamps."""

    def __init__(self, spark: SparkSession, store: str):
        self.updates = ReplaceStore(
            spark, f"{store}/off_time", TABLE_SCHEMAS["stat_updates"], ["seq"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_named_updates(stream_df).filter(~is_on_time())

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.updates.put(batch_df.distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.updates.read()


class HourlyTraffic(StreamJob):
    """Counts on-time updates and their distinct players per UTC hour of send time and tier.

    Each batch recomputes the hours it affects from the stored updates, so updates can be processed out of order and
    arbitrarily late.
    """

    def __init__(self, spark: SparkSession, store: str):
        update_schema = "hour_start timestamp, tier string, player string, seq bigint"
        self._updates = AppendStore(
            spark, f"{store}/updates", update_schema, ["hour_start"]
        )
        counts_schema = (
            "hour_start timestamp, tier string, updates bigint, players bigint"
        )
        self.hours = ReplaceStore(
            spark, f"{store}/hours", counts_schema, ["hour_start", "tier"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour_start = period_start("sent_at", _HOUR).alias("hour_start")
        return (
            filter_named_updates(stream_df)
            .filter(is_on_time())
            .select(hour_start, "tier", "player", "seq")
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.hours.put(
                self._recount(batch_df, self._updates.before(batch_id).read()), batch_id
            ),
            lambda: self._updates.append(batch_df, batch_id),
        )

    @staticmethod
    def _recount(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        affected_df = history_df.filter(
            TimeRanges.of(batch_df, "hour_start").cover("hour_start")
        )
        player_counts_df = (
            batch_df.unionByName(affected_df)
            .distinct()
            .groupBy("hour_start", "tier", "player")
            .count()
        )
        return player_counts_df.groupBy("hour_start", "tier").agg(
            F.sum("count").alias("updates"), F.count("*").alias("players")
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def _count_updates_per_window(updates_df: DataFrame) -> DataFrame:
    """Count ``updates`` and their ``distinct_totals`` per ``player`` and ``window_start``.

    Consecutive sliding windows are aggregated as one block, with a column per window. An update is therefore
    duplicated only where two blocks overlap, rather than once for every window that contains it.
    """
    count_exprs = []
    window_exprs = []
    offset = F.col("offset")
    for index in range(_WINDOWS_PER_BLOCK):
        col_name = f"in_window_{index}"
        start_offset = index * FLOOD_SLIDE
        window_start = shift_timestamp("block_start", start_offset)
        count_exprs.append(
            F.count_if(
                (offset >= to_micros(start_offset))
                & (offset < to_micros(start_offset + FLOOD_WINDOW))
            ).alias(col_name)
        )
        window_exprs.append(
            {
                "window_start": window_start,
                "updates": F.sum(col_name),
                "distinct_totals": F.count_if(F.col(col_name) > 0),
            }
        )
    block_slide = _WINDOWS_PER_BLOCK * FLOOD_SLIDE
    block = F.window(
        "received_at",
        format_duration(block_slide + FLOOD_WINDOW - FLOOD_SLIDE),
        format_duration(block_slide),
    )
    totals_df = (
        updates_df.withColumn("block_start", block["start"])
        .withColumn(
            "offset", F.unix_micros("received_at") - F.unix_micros("block_start")
        )
        .groupBy("player", "block_start", *COUNTERS)
        .agg(*count_exprs)
    )
    return (
        totals_df.groupBy("player", "block_start")
        .agg(explode_variants(window_exprs))
        .filter("updates > 0")
        .drop("block_start")
    )


class FloodWatch(StreamJob):
    """Alerts on players with at least ``min_updates`` updates in a sliding window of arrival time.

    Alerts include the number of distinct totals. Each batch recomputes the windows it affects from the stored
    updates, so late data is never dropped.
    """

    inputs = ("seq", "received_at", "player", *COUNTERS)

    def __init__(
        self, spark: SparkSession, store: str, min_updates: int = FLOOD_THRESHOLD
    ):
        self._min_updates = min_updates
        update_schema = f"seq bigint, received_at timestamp, player string, {double_columns_ddl(COUNTERS)}"
        self._updates = AppendStore(
            spark, f"{store}/updates", update_schema, ["received_at"]
        )
        alert_schema = "player string, window_start timestamp, updates bigint, distinct_totals bigint"
        self.alerts = ReplaceStore(
            spark, f"{store}/alerts", alert_schema, ["window_start", "player"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_named_updates(stream_df).select(*self.inputs)

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.alerts.put(
                self._floods(batch_df, self._updates.before(batch_id).read()), batch_id
            ),
            lambda: self._updates.append(batch_df, batch_id),
        )

    def _floods(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        affected_ranges = TimeRanges.of(batch_df, "received_at")
        deliveries_df = batch_df.unionByName(
            history_df.filter(
                affected_ranges.cover("received_at", FLOOD_WINDOW, FLOOD_WINDOW)
            )
        )
        return (
            _count_updates_per_window(deliveries_df.distinct())
            .filter(affected_ranges.cover("window_start", before=FLOOD_WINDOW))
            .filter(F.col("updates") >= self._min_updates)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
