"""Current records and dashboard metrics maintained from the update stream.

Each job keeps one row per player. Values are selected by ``seq`` or by time, which tolerates redelivered and
out-of-order updates, and map-side aggregation handles hot player keys. Rows never expire, because an inactive player
can still move up the rankings.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.analytics.dashboard import LEADERBOARD_SIZE, POSITIVE_KD
from ladderworks.functions.metrics import reportable, with_metrics, zero_safe
from ladderworks.functions.numbers import is_finite, is_nonzero
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.ranks import top_rows
from ladderworks.schema import RECORD, RECORD_DDL
from ladderworks.session import cached, run_concurrently
from ladderworks.sources.stores import (
    LookupStore,
    ReplaceStore,
    SnapshotStore,
    CountStore,
)
from ladderworks.streaming.job import StreamJob


class _LiveBoard(StreamJob):
    """Base class for aggregates over all players, updated incrementally from only the players in each batch."""

    def __init__(self, spark: SparkSession, store: str, player_schema: str):
        self._players = LookupStore(
            spark, f"{store}/players", player_schema, ["player"]
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy("player").agg(*self._latest())

    def write(self, df: DataFrame, batch_id: str) -> None:
        # Emit each state row twice: to merge into the player's new row (n = 1) and as a retraction (n = -1).
        state_df = (
            self._players.before(batch_id)
            .read_touched(df)
            .withColumn("n", F.explode(F.lit([1, -1])))
        )
        changes = (
            df.withColumn("n", F.lit(1))
            .unionByName(state_df)
            .groupBy("player", "n")
            .agg(*self._latest())
        )
        with cached(changes):
            run_concurrently(
                df.sparkSession,
                lambda: self._players.put(changes.filter("n = 1"), batch_id),
                lambda: self._refresh(changes, batch_id),
            )

    @abstractmethod
    def _latest(self) -> list[Column]:
        """Return the aggregate expressions that reduce a player's rows to one row with the same columns."""

    @abstractmethod
    def _refresh(self, changes: DataFrame, batch_id: str) -> None:
        """Apply the affected players' new rows (``n = 1``) and retract their previous rows (``n = -1``)."""


class LiveTierKpis(_LiveBoard):
    """Maintains zero-safe K/D KPIs per tier, taking all fields from each player's latest update.

    The KPIs are derived from player counts grouped by tier and two-decimal K/D.
    """

    inputs = ("seq", "player", "tier", "kills", "deaths")

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(
            spark, store, "player string, seq bigint, tier string, kd_ratio double"
        )
        self._counts = CountStore(
            spark, f"{store}/counts", "tier string, kd_ratio double"
        )
        self.figures = SnapshotStore(spark, f"{store}/figures")

    def transform(self, stream: DataFrame) -> DataFrame:
        kd_ratio = F.when(is_finite("kills", "deaths"), zero_safe("kd_ratio"))
        return filter_named_updates(stream).select(
            "player", "seq", "tier", kd_ratio.alias("kd_ratio")
        )

    def _latest(self) -> list[Column]:
        return [
            F.max_by(name, "seq").alias(name) for name in ("seq", "tier", "kd_ratio")
        ]

    def _refresh(self, changes: DataFrame, batch_id: str) -> None:
        self._counts.add(changes.filter(F.isnotnull("tier")), batch_id)
        kd_ratio = F.col("kd_ratio")
        player_count = F.col("n")
        kpi_exprs = (
            F.sum(player_count).alias("players"),
            (
                F.sum(kd_ratio * player_count)
                / F.sum(F.when(kd_ratio.isNotNull(), player_count))
            ).alias("avg_kd"),
            F.max(kd_ratio).alias("top_kd"),
            F.sum(F.when(kd_ratio > POSITIVE_KD, player_count).otherwise(0)).alias(
                "positive_kd"
            ),
        )
        self.figures.replace(
            {"tiers": self._counts.read().groupBy("tier").agg(*kpi_exprs)}, batch_id
        )

    def result(self) -> DataFrame:
        schema = "tier string, players bigint, avg_kd double, top_kd double, positive_kd bigint"
        return self.figures.read("tiers", schema)


class LiveLeaderboard(_LiveBoard):
    """Maintains the top players by their latest guarded K/D. Ties go to the player who was seen first.

    Player counts per K/D give a lower bound for the leaderboard, so only scores at or above it are read.
    """

    inputs = ("seq", "player", "kills", "deaths")

    def __init__(self, spark: SparkSession, store: str, size: int = LEADERBOARD_SIZE):
        schema = "kd_ratio double, player string, first_seq bigint, score_seq bigint"
        super().__init__(spark, store, schema)
        self._size = size
        self._counts = CountStore(spark, f"{store}/counts", "kd_ratio double")
        self._scores = CountStore(spark, f"{store}/scores", schema)
        self.board = SnapshotStore(spark, f"{store}/board")

    def transform(self, stream: DataFrame) -> DataFrame:
        score_seq = F.when(is_nonzero(F.col("kills"), F.col("deaths")), F.col("seq"))
        scored = with_metrics(filter_named_updates(stream), reportable, "kd_ratio")
        return scored.select(
            "player",
            "kd_ratio",
            F.col("seq").alias("first_seq"),
            score_seq.alias("score_seq"),
        )

    def _latest(self) -> list[Column]:
        return [
            F.max_by("kd_ratio", "score_seq").alias("kd_ratio"),
            F.min("first_seq").alias("first_seq"),
            F.max("score_seq").alias("score_seq"),
        ]

    def _refresh(self, changes: DataFrame, batch_id: str) -> None:
        scored = changes.filter(F.isnotnull("kd_ratio"))
        spark = changes.sparkSession
        run_concurrently(
            spark,
            lambda: self._counts.add(scored, batch_id),
            lambda: self._scores.add(scored, batch_id),
        )
        top_ratios = self._counts.read().orderBy(F.desc("kd_ratio")).take(self._size)
        candidates = self._scores.read().filter(
            F.col("kd_ratio") >= top_ratios[-1].kd_ratio if top_ratios else F.lit(False)
        )
        leaders = top_rows(candidates, [F.desc("kd_ratio"), "first_seq"], self._size)
        self.board.replace(
            {"leaders": leaders.select("place", "player", "kd_ratio", "score_seq")},
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.board.read(
            "leaders", "place int, player string, kd_ratio double, score_seq bigint"
        )


class EventTimeSnapshot(StreamJob):
    """Maintains each player's latest record by event time, so late data cannot overwrite newer totals.

    Event time is the send time capped at the arrival time; otherwise a sender's clock running ahead would block all
    later updates.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str):
        schema = f"player string, seq bigint, event_time timestamp, {RECORD_DDL}, differs_from_arrival boolean"
        self.players = ReplaceStore(spark, f"{store}/players", schema, ["player"])

    def transform(self, stream: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct(
                F.least("sent_at", "received_at").alias("event_time"), "seq", *RECORD
            )
        )
        players = (
            filter_named_updates(stream)
            .groupBy("player")
            .agg(latest.alias("newest"), F.max("seq").alias("last_seq"))
        )
        differs_from_arrival = F.col("newest.seq") != F.col("last_seq")
        return players.select(
            "player", "newest.*", differs_from_arrival.alias("differs_from_arrival")
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        self.players.put(df, batch_id)

    def result(self) -> DataFrame:
        return self.players.read()
