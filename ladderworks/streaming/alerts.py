"""Alerts that compare each update with the same player's history.

A stateful Python function would route all of a player's updates through one task. These jobs instead store one state
row per player and scan it on a timeline with the batch, so a hot player key is distributed across the cluster.
They expect each player's updates in order, apart from redeliveries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderworks.functions.metrics import filter_reportable
from ladderworks.functions.numbers import is_finite
from ladderworks.functions.times import period_index, shift_timestamp
from ladderworks.ingest.updates import arrival_order, filter_named_updates
from ladderworks.operators.timeline import Timeline, highest_before
from ladderworks.session import run_concurrently
from ladderworks.sources.stores import AppendStore, LookupStore, ReplaceStore
from ladderworks.streaming.job import StreamJob

INACTIVITY_TIMEOUT = timedelta(hours=72)


def _with_previous_max(
    state_df: DataFrame, updates: DataFrame, batch_df: DataFrame, value: Column
) -> DataFrame:
    """Add ``highest``, the maximum over each player's preceding rows. The state row sorts first regardless of seq."""
    timeline = Timeline(
        batch_df.withColumn("step", F.lit(1)), ["player"], ["step", "seq"]
    )
    combined = state_df.withColumn("step", F.lit(0)).unionByName(
        updates.withColumn("step", F.lit(1))
    )
    return timeline.scan(combined, highest=highest_before(value))


def _max_received_at(df: DataFrame) -> Column:
    """Return the latest ``received_at`` as a literal, so Parquet predicate pushdown can skip older data."""
    (max_micros,) = df.agg(F.max(F.unix_micros("received_at"))).first()
    return F.timestamp_micros(F.lit(max_micros).cast("bigint"))


class PersonalBests(StreamJob):
    """Emits an announcement for every update whose K/D exceeds the player's previous best."""

    inputs = ("seq", "player", "kills", "deaths")

    def __init__(self, spark: SparkSession, store: str):
        schema = "seq bigint, player string, kd_ratio double"
        self.announcements = AppendStore(
            spark, f"{store}/announcements", f"{schema}, previous_best double", ["seq"]
        )
        self.bests = LookupStore(
            spark, f"{store}/bests", schema, ["player"], order_type="double"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_reportable(filter_named_updates(stream), "kd_ratio").select(
            *self.bests.columns
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            df.sparkSession,
            lambda: self.announcements.append(self._new_bests(df, batch_id), batch_id),
            lambda: self.bests.upsert(df, batch_id, F.col("kd_ratio")),
        )

    def _new_bests(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Return new personal bests. Redeliveries cannot exceed the stored best, and ties go to the earliest update."""
        kd_ratio = F.col("kd_ratio")
        deduplicated = df.groupBy("player", kd_ratio).agg(F.min("seq").alias("seq"))
        compared = _with_previous_max(
            self.bests.before(batch_id).read_touched(df), deduplicated, df, kd_ratio
        )
        return compared.filter(kd_ratio > F.col("highest")).withColumnRenamed(
            "highest", "previous_best"
        )

    def result(self) -> DataFrame:
        return self.announcements.read()


class RollbackWatch(StreamJob):
    """Alerts on updates that decrease a match total: ``late`` if sent before the previous update, else ``reset``."""

    inputs = ("player", "seq", "matches", "sent_at")

    def __init__(self, spark: SparkSession, store: str):
        alert_schema = "seq bigint, player string, matches double, previous_matches double, previous_seq bigint, cause string"
        self.alerts = AppendStore(spark, f"{store}/alerts", alert_schema, ["seq"])
        state_schema = "player string, seq bigint, matches double, sent_at timestamp"
        self._latest = LookupStore(spark, f"{store}/latest", state_schema, ["player"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Seed the state with stored records as the baseline for each player's first update. Idempotent."""
        self._latest.load(
            snapshot.filter(is_finite("matches")).withColumn(
                "seq", F.lit(None).cast("bigint")
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_named_updates(stream)
            .filter(is_finite("matches"))
            .select(*self.inputs)
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            df.sparkSession,
            lambda: self.alerts.append(self._rollbacks(df, batch_id), batch_id),
            lambda: self._latest.upsert(df, batch_id, F.col("seq")),
        )

    def _rollbacks(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Find rollbacks by comparing each update with the highest-seq preceding row, which also detects redelivery."""
        state_df = self._latest.before(batch_id).read_touched(df)
        compared = _with_previous_max(
            state_df, df.distinct(), df, F.struct("seq", "matches", "sent_at")
        )
        is_new = F.isnull("highest.seq") | (F.col("highest.seq") < F.col("seq"))
        return compared.filter(
            is_new & (F.col("matches") < F.col("highest.matches"))
        ).withColumns(
            {
                "previous_matches": F.col("highest.matches"),
                "previous_seq": F.col("highest.seq"),
                "cause": F.when(
                    F.col("sent_at") < F.col("highest.sent_at"), "late"
                ).otherwise("reset"),
            }
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class SilenceWatch(StreamJob):
    """Opens an alert when a player exceeds the inactivity timeout, and closes it on their next update.

    Timeouts are measured in stream time: the maximum ``received_at`` seen so far.
    """

    inputs = ("player", "received_at", "seq")

    def __init__(
        self, spark: SparkSession, store: str, timeout: timedelta = INACTIVITY_TIMEOUT
    ):
        self._silence = timeout
        alert_schema = "last_seq bigint, player string, silent_since timestamp, returned_at timestamp"
        self.alerts = ReplaceStore(spark, f"{store}/alerts", alert_schema, ["last_seq"])
        self._latest = LookupStore(
            spark,
            f"{store}/latest",
            "player string, received_at timestamp, seq bigint",
            ["player"],
            order_type="struct<received_at: timestamp, seq: bigint>",
        )
        # Index arrivals by time to find the players who time out in a batch, and track each batch's stream time.
        self._by_time = AppendStore(
            spark,
            f"{store}/by_time",
            "received_at timestamp, player string",
            ["received_at"],
        )
        self._clock = ReplaceStore(
            spark, f"{store}/clock", "received_at timestamp", [], order_type="timestamp"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_named_updates(stream).select(*self.inputs)

    def write(self, df: DataFrame, batch_id: str) -> None:
        last_arrivals = df.groupBy("player").agg(
            F.max("received_at").alias("received_at")
        )
        run_concurrently(
            df.sparkSession,
            lambda: self._write_alerts(df, batch_id),
            lambda: self._latest.upsert(df, batch_id, arrival_order()),
            lambda: self._by_time.append(
                last_arrivals.sortWithinPartitions("received_at"), batch_id
            ),
            lambda: self._clock.upsert(df, batch_id, F.col("received_at")),
        )

    def _write_alerts(self, df: DataFrame, batch_id: str) -> None:
        """Update alerts for players who appear in the batch or time out during it."""
        arrivals = self._by_time.before(batch_id).read()
        previous_time = _max_received_at(self._clock.before(batch_id).read())
        current_time = F.greatest(previous_time, _max_received_at(df))
        expiring = arrivals.filter(
            F.col("received_at").between(
                *(
                    shift_timestamp(ts, -self._silence)
                    for ts in (previous_time, current_time)
                )
            )
        )
        state_df = self._latest.before(batch_id).read_touched(
            df.select("player").union(expiring.select("player"))
        )
        self.alerts.put(
            self._changed_alerts(state_df, df, previous_time, current_time), batch_id
        )

    def _changed_alerts(
        self,
        state_df: DataFrame,
        df: DataFrame,
        previous_time: Column,
        current_time: Column,
    ) -> DataFrame:
        """Return the alerts that this batch opens or closes.

        Updates are bucketed into periods as long as the timeout. No gap within a period can exceed the timeout, so
        only the first and last arrival per player and period are needed.
        """
        periods = df.groupBy("player", period_index("received_at", self._silence)).agg(
            F.min("received_at").alias("first_at"), F.max(arrival_order()).alias("last")
        )
        activity = periods.select("player", "first_at", "last").unionByName(
            state_df.select("player", arrival_order().alias("last")),
            allowMissingColumns=True,
        )
        is_state_row = F.isnull("first_at")
        player_window = Window.partitionBy("player")
        last_processed = F.max(F.when(is_state_row, F.col("last"))).over(player_window)
        flagged = activity.withColumn(
            "counts",
            is_state_row | last_processed.isNull() | (F.col("last") > last_processed),
        )
        gaps = flagged.filter("counts").withColumn(
            "returned_at", F.lead("first_at").over(player_window.orderBy("last"))
        )
        deadline = shift_timestamp("last.received_at", self._silence)
        is_still_open = (
            is_state_row & F.isnull("returned_at") & (previous_time > deadline)
        )
        return gaps.filter(
            (F.coalesce("returned_at", current_time) > deadline) & ~is_still_open
        ).withColumns(
            {"last_seq": F.col("last.seq"), "silent_since": F.col("last.received_at")}
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
