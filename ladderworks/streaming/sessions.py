"""Sessionize updates by send time. Arbitrarily late updates can still extend or merge sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderworks.functions.numbers import is_finite
from ladderworks.functions.times import period_index, shift_timestamp
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.time_ranges import TimeRanges
from ladderworks.session import cached, run_concurrently
from ladderworks.sources.stores import AppendStore, ReplaceStore
from ladderworks.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)

_READING_SCHEMA = "struct<sent_at: timestamp, seq: bigint, matches: double>"
# The aggregate function for each column when merging partial sessions.
_SESSION_AGGREGATIONS = {
    "session_end": F.max,
    "updates": F.sum,
    "opening": F.min,
    "closing": F.max,
}


class PlaySessions(StreamJob):
    """Groups updates into sessions by inactivity gap and computes the matches played in each.

    Spark's session window would either need a watermark, dropping late updates, or rewrite all sessions on every
    batch. Instead, each batch is pre-aggregated into partial sessions no longer than the gap, which cannot span a
    session boundary. These are merged with nearby stored sessions, and only changed sessions are written.
    """

    inputs = ("seq", "player", "matches", "sent_at", "received_at")

    def __init__(self, spark: SparkSession, store: str, gap: timedelta = SESSION_GAP):
        self._gap = gap
        session_schema = (
            "player string, session_start timestamp, session_end timestamp, updates bigint, "
            f"opening {_READING_SCHEMA}, closing {_READING_SCHEMA}, is_absorbed boolean"
        )
        self.sessions = ReplaceStore(
            spark, f"{store}/sessions", session_schema, ["session_start", "player"]
        )
        self._counted = AppendStore(
            spark,
            f"{store}/counted",
            "seq bigint, received_at timestamp",
            ["received_at"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_named_updates(stream)
            .filter(F.isnotnull("sent_at"))
            .select(*self.inputs)
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        processed = (
            self._counted.before(batch_id)
            .read()
            .filter(TimeRanges.of(df, "received_at").cover("received_at"))
        )
        with cached(df.distinct().join(processed, "seq", "left_anti")) as new_updates:
            changed_sessions = self._changed_sessions(
                self._sessions_near(df, batch_id), self._stretches(new_updates)
            )
            run_concurrently(
                df.sparkSession,
                lambda: self.sessions.put(changed_sessions, batch_id),
                lambda: self._counted.append(new_updates, batch_id),
            )

    def _sessions_near(self, updates: DataFrame, batch_id: str) -> DataFrame:
        """Return the stored sessions within one gap of the time range of their player's updates.

        Filtering before versions are deduplicated is safe because a session's time range only grows.
        """
        player_ranges = updates.groupBy(F.col("player").alias("sender")).agg(
            shift_timestamp(F.min("sent_at"), -self._gap).alias("earliest"),
            shift_timestamp(F.max("sent_at"), self._gap).alias("latest"),
        )
        overlaps = (F.col("session_end") >= F.col("earliest")) & (
            F.col("session_start") <= F.col("latest")
        )
        join_condition = (F.col("player") == F.col("sender")) & overlaps
        time_filter = TimeRanges.of(updates, "sent_at").overlap(
            "session_start", "session_end", self._gap, self._gap
        )
        snapshot = self.sessions.before(batch_id)
        candidates = snapshot.read(
            lambda versions: versions.filter(time_filter).join(
                player_ranges, join_condition, "left_semi"
            )
        )
        return candidates.filter(~F.col("is_absorbed")).drop("is_absorbed")

    def _stretches(self, updates: DataFrame) -> DataFrame:
        reading = F.when(is_finite("matches"), F.struct("sent_at", "seq", "matches"))
        partial_sessions = updates.groupBy(
            "player", period_index("sent_at", self._gap).alias("period")
        ).agg(
            F.min("sent_at").alias("session_start"),
            F.max("sent_at").alias("session_end"),
            F.count("*").alias("updates"),
            F.min(reading).alias("opening"),
            F.max(reading).alias("closing"),
        )
        return partial_sessions.drop("period")

    def _changed_sessions(
        self, stored: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return the sessions with new updates, plus ``is_absorbed`` tombstones for the stored ones they supersede."""
        combined = stored.withColumn("is_new", F.lit(False)).unionByName(
            partial_sessions.withColumn("is_new", F.lit(True))
        )
        player_window = Window.partitionBy("player").orderBy("session_start", "is_new")
        previous_max_end = F.max("session_end").over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        start = F.col("session_start")
        new_session_start = F.when(
            start <= shift_timestamp(previous_max_end, self._gap), None
        ).otherwise(start)
        session_window = Window.partitionBy("player", "merged_start")
        merged = (
            combined.withColumn("opens", new_session_start)
            .withColumn("merged_start", F.max("opens").over(player_window))
            .withColumns(
                {
                    **{
                        name: agg_func(name).over(session_window)
                        for name, agg_func in _SESSION_AGGREGATIONS.items()
                    },
                    "has_changed": F.max("is_new").over(session_window),
                    "is_absorbed": F.isnull("opens"),
                }
            )
        )
        return merged.filter(
            F.col("has_changed") & ~(F.col("is_absorbed") & F.col("is_new"))
        )

    def result(self) -> DataFrame:
        matches_played = (F.col("closing.matches") - F.col("opening.matches")).alias(
            "matches_played"
        )
        sessions = self.sessions.read().filter(~F.col("is_absorbed"))
        return sessions.select(
            "player", "session_start", "session_end", "updates", matches_played
        )
