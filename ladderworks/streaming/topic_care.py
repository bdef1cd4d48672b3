"""Topic maintenance jobs: message archiving, validation and traffic metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions.times import period_start
from ladderworks.ingest import messages
from ladderworks.ingest.messages import POSITION_COLUMNS
from ladderworks.operators.time_ranges import TimeRanges
from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.session import run_concurrently
from ladderworks.sources.daily_log import DailyLog
from ladderworks.sources.stores import AppendStore, ReplaceStore
from ladderworks.streaming.consumers import Quarantine
from ladderworks.streaming.job import TopicJob

TRAFFIC_COUNT_INTERVAL = timedelta(seconds=10)


def _open_message_log(spark: SparkSession, path: str) -> DailyLog:
    return DailyLog(
        spark,
        path,
        TABLE_SCHEMAS["stat_messages"],
        POSITION_COLUMNS,
        "broker_time",
        "broker_day",
    )


class TopicArchiver(TopicJob):
    """Archives every message, even malformed ones, exactly once in a table partitioned by UTC arrival date."""

    def __init__(self, spark: SparkSession, store: str):
        self.archive = _open_message_log(spark, f"{store}/archive")

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.archive.add(batch_df)

    def result(self) -> DataFrame:
        """Return the archived message count, offset range and payload size per day and topic partition."""
        return (
            self.archive.read()
            .groupBy("broker_day", "partition_no")
            .agg(
                F.count("*").alias("messages"),
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias(
                    "payload_bytes"
                ),
            )
        )


class MessageScreen(TopicJob):
    """Writes valid messages to the accepted table and quarantines the rest so they cannot block a consumer."""

    def __init__(self, spark: SparkSession, store: str):
        self.accepted = _open_message_log(spark, f"{store}/accepted")
        self.quarantine = Quarantine(spark, f"{store}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages.decode(stream_df).drop("members", "player")

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.accepted.add(messages.accepted(batch_df)),
            lambda: self.quarantine.add(batch_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the rejected messages with hex-encoded payloads."""
        return self.quarantine.read().select(
            *POSITION_COLUMNS,
            "broker_time",
            "reason",
            F.hex("payload").alias("payload_hex"),
        )


class TrafficLedger(TopicJob):
    """Counts deliveries, messages, accepted messages and players per interval of broker time.

    Each batch recomputes the intervals it affects, so redeliveries are counted correctly however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        interval: timedelta = TRAFFIC_COUNT_INTERVAL,
    ):
        self._interval = interval
        delivery_schema = "batch_start timestamp, partition_no bigint, log_offset bigint, player string"
        self._receipts = AppendStore(
            spark, f"{store}/receipts", delivery_schema, ["batch_start"]
        )
        counts_schema = "batch_start timestamp, deliveries bigint, messages bigint, accepted bigint, players bigint"
        self.ledger = ReplaceStore(
            spark, f"{store}/ledger", counts_schema, ["batch_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        batch_start = period_start("broker_time", self._interval).alias("batch_start")
        return messages.decode(stream_df).select(
            batch_start, *POSITION_COLUMNS, "player"
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.ledger.put(
                self._recount(batch_df, self._receipts.before(batch_id).read()),
                batch_id,
            ),
            lambda: self._receipts.append(batch_df, batch_id),
        )

    def _recount(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return (
            batch_df.unionByName(
                history_df.filter(
                    TimeRanges.of(batch_df, "batch_start").cover("batch_start")
                )
            )
            .groupBy(*self._receipts.columns)
            .count()
            .groupBy("batch_start")
            .agg(
                F.sum("count").alias("deliveries"),
                F.count("*").alias("messages"),
                F.count("player").alias("accepted"),
                F.count_distinct("player").alias("players"),
            )
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
