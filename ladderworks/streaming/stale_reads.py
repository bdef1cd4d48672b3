"""Detect lookups whose result was already stale or became stale shortly afterwards."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions.times import period_index, shift_timestamp
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.skew import salted_join
from ladderworks.operators.time_ranges import TimeRanges
from ladderworks.operators.timeline import Timeline, following, sum_from_here
from ladderworks.session import cached, run_concurrently
from ladderworks.sources.stores import AppendStore, ReplaceStore
from ladderworks.streaming.job import StreamJob

STALE_READ_WINDOW = timedelta(minutes=10)

# Tie-break order for markers with the same timestamp: window start, update sent, update received, lookup.
_NEARS, _TAKES_OFF, _LANDS, _ASKS = range(4)


def union_lookups_and_updates(lookups: DataFrame, updates: DataFrame) -> DataFrame:
    """Union lookups and updates into a single event stream for ``StaleReadWatch``."""
    lookup_events = lookups.select(
        F.col("asked_at").alias("at"),
        F.lit(True).alias("is_lookup"),
        F.col("lookup_id").alias("id"),
        "player",
    )
    update_events = filter_named_updates(updates).select(
        F.col("received_at").alias("at"),
        F.lit(False).alias("is_lookup"),
        F.col("seq").alias("id"),
        "player",
        "sent_at",
    )
    return lookup_events.unionByName(update_events, allowMissingColumns=True)


class StaleReadWatch(StreamJob):
    """Counts the player's updates received shortly after each lookup, and how many were already in flight.

    A stream-stream join would pair every lookup for a hot player key with each of that player's updates. This job
    uses a sweep line instead: each update adds markers to the player's timeline at its window start, send time and
    arrival time, and each lookup sums the markers that follow it. Every batch recomputes the lookups it can affect,
    so either stream may lag the other by any amount.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        window_duration: timedelta = STALE_READ_WINDOW,
    ):
        self._within = window_duration
        event_schema = "at timestamp, is_lookup boolean, id bigint, player string, sent_at timestamp"
        self._events = AppendStore(spark, f"{store}/events", event_schema, ["at"])
        result_schema = "lookup_id bigint, updates_after bigint, in_flight bigint, outdated_at timestamp"
        self.verdicts = ReplaceStore(
            spark, f"{store}/verdicts", result_schema, ["lookup_id"]
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            df.sparkSession,
            lambda: self._judge(df, batch_id),
            lambda: self._events.append(df, batch_id),
        )

    def _judge(self, df: DataFrame, batch_id: str) -> None:
        step = F.col("step")
        with cached(
            self._events_that_matter(df, self._events.before(batch_id).read())
        ) as events:
            markers = self._marks(events)
            totals = Timeline(markers, ["player"], ["at", "step", "id"]).scan(
                markers,
                updates_after=sum_from_here(
                    F.when(step == _LANDS, 1).when(step == _NEARS, -1)
                ),
                in_flight=sum_from_here(
                    F.when(step == _LANDS, 1).when(step == _TAKES_OFF, -1)
                ),
                outdated_at=following(F.when(step == _LANDS, F.col("at"))),
            )
            results = totals.filter(step == _ASKS).withColumns(
                {
                    "lookup_id": F.col("id"),
                    "outdated_at": F.when(
                        F.col("updates_after") > 0, F.col("outdated_at")
                    ),
                }
            )
            self.verdicts.put(results, batch_id)

    def _events_that_matter(self, df: DataFrame, stored_events: DataFrame) -> DataFrame:
        """Return the lookups that a batch can affect and the updates received near them, deduplicated."""
        batch_ranges = TimeRanges.of(df, "at")
        events = df.unionByName(
            stored_events.filter(batch_ranges.cover("at", self._within, self._within))
        )
        lookups = events.filter(
            F.col("is_lookup") & batch_ranges.cover("at", before=self._within)
        )
        period = period_index("at", self._within)
        lookup_keys = lookups.select(
            "player", F.explode(F.array(period, period + 1)).alias("period")
        ).distinct()
        updates = events.filter(~F.col("is_lookup")).withColumn("period", period)
        matched_updates = salted_join(
            updates.distinct(),
            lookup_keys,
            ["player", "period"],
            spread_by=["id"],
            sample_from=updates,
        )
        return lookups.distinct().unionByName(matched_updates.drop("period"))

    def _marks(self, events: DataFrame) -> DataFrame:
        arrival_time = F.col("at")
        window_start = shift_timestamp(arrival_time, -self._within)
        in_flight_start = F.greatest(window_start, F.least("sent_at", arrival_time))

        def build_marker(step: int, timestamp: Column) -> dict[str, Column]:
            return {"step": F.lit(step), "at": timestamp}

        markers = explode_variants(
            [
                build_marker(_NEARS, window_start),
                build_marker(_TAKES_OFF, in_flight_start),
                build_marker(_LANDS, arrival_time),
                build_marker(_ASKS, arrival_time),
            ]
        )
        return events.select("player", "id", "is_lookup", markers).filter(
            (F.col("step") == _ASKS) == F.col("is_lookup")
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()
