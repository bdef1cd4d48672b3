"""Queries over the raw message topic (``stat_messages``)."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.analytics import topic_audits
from ladderworks.ingest import messages
from ladderworks.ingest.messages import POSITION_COLUMNS
from ladderworks.jobs.dashboards import refresh_from_store
from ladderworks.schema import COUNTERS
from ladderworks.session import work_folder
from ladderworks.sources.tables import read_table
from ladderworks.streaming.backfill import backfill_topic
from ladderworks.streaming.consumers import GuardedConsumer, ZeroSafeConsumer
from ladderworks.streaming.serving import RecordServer
from ladderworks.streaming.topic_care import MessageScreen, TopicArchiver, TrafficLedger

SUBSCRIBED_AT = datetime(2025, 3, 5, tzinfo=UTC)


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_messages")


def messages_parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into flat columns using the fixed schema. Malformed fields and messages produce nulls."""
    decoded_df = messages.decode(
        messages.deduplicate_messages(_read_topic(spark, data_dir))
    )
    return messages.with_typed_fields(decoded_df).select(
        *POSITION_COLUMNS, "player", *messages.TYPED_FIELDS
    )


def parse_json_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level key of each parseable message with its JSON type and value, without assuming a schema."""
    entries_df = messages.explode_entries(
        messages.decode(messages.deduplicate_messages(_read_topic(spark, data_dir))),
        *POSITION_COLUMNS,
    )
    return messages.with_values(entries_df)


def message_counters_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned counters of each accepted message: null if missing, 0 if unparseable."""
    accepted_df = messages.accepted(
        messages.decode(messages.deduplicate_messages(_read_topic(spark, data_dir)))
    )
    return messages.with_clean_counters(accepted_df).select(
        *POSITION_COLUMNS, "player", *COUNTERS, "unreadable"
    )


def extra_fields_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest value for every field that is not in the schema."""
    return messages.merge_extra_fields(_read_topic(spark, data_dir))


def parser_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day and counter, the values that typed parsing loses and that cleaning recovers or sets to zero."""
    return topic_audits.audit_parse_outcomes(_read_topic(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the topic, and when each was first and last seen."""
    return topic_audits.audit_schema_drift(_read_topic(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and redelivered messages per partition."""
    return topic_audits.audit_partition_health(_read_topic(spark, data_dir))


def guarded_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets through the guarded consumer and return the stored records."""
    work_dir = work_folder(spark, "guarded-consumer")
    return backfill_topic(
        GuardedConsumer(spark, work_dir), _read_topic(spark, data_dir), work_dir
    )


def consumer_store_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the guarded consumer and rank all stored records by send time, newest first."""
    work_dir = work_folder(spark, "newest-first")
    consumer = GuardedConsumer(spark, work_dir)
    backfill_topic(consumer, _read_topic(spark, data_dir), work_dir)
    return consumer.newest_first().select("place", "player", "tier", "sent_epoch")


def live_record_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a document collection and return each player's full current record."""
    work_dir = work_folder(spark, "served-records")
    return backfill_topic(
        RecordServer(spark, work_dir), _read_topic(spark, data_dir), work_dir
    )


def topic_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the guarded consumer, refresh all panels from its store and return the KPI row."""
    work_dir = work_folder(spark, "live-dashboard")
    consumer = GuardedConsumer(spark, f"{work_dir}/store")
    backfill_topic(consumer, _read_topic(spark, data_dir), work_dir)
    return refresh_from_store(consumer.players, f"{work_dir}/panels").read("kpis")


def zero_safe_stream_job(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Run the zero-safe consumer on messages from ``subscribed_at`` onward, using broker time as processing time."""
    work_dir = work_folder(spark, "zero-safe-consumer")
    consumer = ZeroSafeConsumer(spark, work_dir, clock=F.col("broker_time"))
    return backfill_topic(
        consumer, _read_topic(spark, data_dir), work_dir, subscribed_at
    )


def topic_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by day, resuming across restarts, and return a summary of the archive."""
    work_dir = work_folder(spark, "topic-archive")
    return backfill_topic(
        TopicArchiver(spark, work_dir), _read_topic(spark, data_dir), work_dir
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages and return the quarantined ones with their rejection reasons."""
    work_dir = work_folder(spark, "message-screen")
    return backfill_topic(
        MessageScreen(spark, work_dir), _read_topic(spark, data_dir), work_dir
    )


def micro_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count deliveries, messages and players per ten-second window."""
    work_dir = work_folder(spark, "traffic-ledger")
    return backfill_topic(
        TrafficLedger(spark, work_dir), _read_topic(spark, data_dir), work_dir
    )
