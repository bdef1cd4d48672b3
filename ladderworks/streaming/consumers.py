"""Topic consumers that build player records, each with its own metric definitions and upsert semantics."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions import json_text
from ladderworks.functions.metrics import (
    ZERO_SAFE_METRICS,
    guarded,
    with_metrics,
    zero_safe,
)
from ladderworks.functions.numbers import finite_or_null
from ladderworks.functions.times import iso_text
from ladderworks.ingest import messages
from ladderworks.ingest.messages import (
    ARRIVAL_COLUMNS,
    ARRIVAL_TYPE,
    POSITION_COLUMNS,
    token,
)
from ladderworks.operators.latest import FIELD_ORDERS
from ladderworks.operators.ranks import with_row_numbers
from ladderworks.schema import METRICS, RECORD, RECORD_DDL, double_columns_ddl
from ladderworks.session import run_concurrently
from ladderworks.sources.mongo import Upsert
from ladderworks.sources.stores import MergeStore, ReplaceStore
from ladderworks.streaming.job import TopicJob

# The schema of a zero-safe record, in stored column order.
ZERO_SAFE_RECORD_SCHEMA = (
    "player string, kills double, deaths double, assists double, headshots double, damage double, "
    "damage_received double, tier string, matches double, traded double, kd_ratio double, damage_per_kill double, "
    "headshot_percentage double, processing_time timestamp, processed_at string"
)


class Quarantine(ReplaceStore):
    """Dead-letter store for rejected messages with their raw payload and reason, keyed by partition and offset."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "partition_no bigint, log_offset bigint, broker_time timestamp, reason string, payload binary"
        super().__init__(spark, path, schema, POSITION_COLUMNS)

    def add(self, decoded: DataFrame, batch_id: str) -> None:
        """Quarantine the rejected messages in a decoded batch."""
        self.put(messages.rejected(decoded).select(*self.columns).distinct(), batch_id)


def payload_if_rejected() -> Column:
    """Return the payload for rejected messages and null otherwise, as only the quarantine needs it."""
    return F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")


@cache
def _passthrough_columns() -> dict[str, Column]:
    return {
        "tier": json_text.as_string(token("tier")),
        # A tier that is present but not a string clears the stored value.
        "has_tier": token("tier").isNotNull(),
        "timestamp": json_text.as_json(token("timestamp")),
        "sent_epoch": finite_or_null(json_text.as_number(token("timestamp"))),
        "has_sent_epoch": token("timestamp").isNotNull(),
        "members": messages.extra_members(),
        **{
            name: F.coalesce(name, json_text.as_number(token(name))) for name in METRICS
        },
    }


def build_guarded_records(decoded: DataFrame) -> DataFrame:
    """Add cleaned fields and guarded metrics to decoded messages, keeping only the extra fields in ``members``.

    A skipped metric falls back to the message's numeric field of the same name.
    """
    return with_metrics(
        messages.with_clean_counters(decoded), guarded, *METRICS
    ).withColumns(_passthrough_columns())


class GuardedConsumer(TopicJob):
    """Cleans each message, derives the five guarded metrics and merges it into the player's record field by field.

    ``timestamp`` is stored as raw JSON text and, if it is a finite number, also as ``sent_epoch``, which sorts
    chronologically. Unknown keys are stored in ``extras``, one row per key, to keep the record size bounded.
    """

    def __init__(self, spark: SparkSession, store: str):
        player_schema = f"player string, {RECORD_DDL}, {double_columns_ddl(METRICS)}, timestamp string, sent_epoch double"
        extras_schema = (
            f"player string, field_name string, {messages.VALUE_COLUMNS_DDL}"
        )
        self.players = MergeStore(
            spark, f"{store}/players", player_schema, ["player"], ARRIVAL_TYPE
        )
        self.extras = ReplaceStore(
            spark,
            f"{store}/extras",
            extras_schema,
            ["player", "field_name"],
            ARRIVAL_TYPE,
        )
        self.quarantine = Quarantine(spark, f"{store}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        records = build_guarded_records(messages.decode(stream))
        fields = [*self.players.columns, "has_tier", "has_sent_epoch"]
        return records.select(
            *ARRIVAL_COLUMNS, *fields, "members", "reason", payload_if_rejected()
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        arrival_order = F.struct(*ARRIVAL_COLUMNS)
        run_concurrently(
            df.sparkSession,
            lambda: self.players.upsert(messages.accepted(df), batch_id, arrival_order),
            lambda: self.extras.upsert(
                messages.extract_extra_fields(df), batch_id, arrival_order
            ),
            lambda: self.quarantine.add(df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.players.read().select("player", *RECORD, *METRICS)

    def newest_first(self) -> DataFrame:
        """Return all records with a ``place`` rank by descending send time, nulls last, breaking ties by player."""
        return with_row_numbers(
            self.players.read(), [F.desc_nulls_last("sent_epoch"), "player"]
        )

    def upserts(self) -> list[Upsert]:
        """Return the upserts that sync a document collection: non-null fields first, then cleared fields.

        The connector requires a fixed schema, so ``timestamp`` is the numeric send time. Unknown keys and non-numeric
        send times are stored as JSON text in the ``extras`` sub-document.
        """
        players = self.players.read_with_orders()
        invalid_timestamps = players.filter(
            F.isnotnull("timestamp") & F.isnull("sent_epoch")
        )
        extra_fields = self.extras.read().select("player", "field_name", "value_json")
        extra_fields = extra_fields.union(
            invalid_timestamps.select("player", F.lit("timestamp"), "timestamp")
        )
        extras_map = F.map_from_entries(
            F.collect_list(F.struct("field_name", "value_json"))
        )
        documents = players.join(
            extra_fields.groupBy("player").agg(extras_map.alias("extras")),
            "player",
            "left",
        )
        cleared_tiers = players.filter(
            F.isnull("tier") & F.isnotnull(f"{FIELD_ORDERS}.tier")
        )
        timestamp_col = F.col("sent_epoch").alias("timestamp")
        return [
            Upsert(
                documents.select("player", *RECORD, *METRICS, timestamp_col, "extras"),
                sets_nulls=False,
            ),
            Upsert(cleared_tiers.select("player", "tier"), sets_nulls=True),
            Upsert(invalid_timestamps.select("player", timestamp_col), sets_nulls=True),
        ]


def build_zero_safe_records(decoded: DataFrame, clock: Column) -> DataFrame:
    """Add typed fields, zero-safe metrics and the processing time to decoded messages."""
    records = messages.with_typed_fields(decoded).withColumn("processing_time", clock)
    return with_metrics(records, zero_safe, *ZERO_SAFE_METRICS).withColumn(
        "processed_at", iso_text("processing_time")
    )


class ZeroSafeConsumer(TopicJob):
    """Parses each message with a fixed schema, derives the three zero-safe metrics and replaces the player's row.

    ``clock`` supplies the processing time and defaults to the batch timestamp.
    """

    takes_new_only = True

    def __init__(self, spark: SparkSession, store: str, clock: Column | None = None):
        self._clock = F.current_timestamp() if clock is None else clock
        self.players = ReplaceStore(
            spark, f"{store}/players", ZERO_SAFE_RECORD_SCHEMA, ["player"], ARRIVAL_TYPE
        )
        self.quarantine = Quarantine(spark, f"{store}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        records = build_zero_safe_records(messages.decode(stream), self._clock)
        return records.select(
            *ARRIVAL_COLUMNS, *self.players.columns, "reason", payload_if_rejected()
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            df.sparkSession,
            lambda: self.players.upsert(
                messages.accepted(df), batch_id, F.struct(*ARRIVAL_COLUMNS)
            ),
            lambda: self.quarantine.add(df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.players.read()

    def upserts(self) -> list[Upsert]:
        """Return the full-row upserts that sync a document collection. Nulls overwrite existing values."""
        return [Upsert(self.result(), sets_nulls=True)]
