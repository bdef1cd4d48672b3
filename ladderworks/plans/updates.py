"""Batch queries over the update log (``stat_updates``): metrics, upserts and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.analytics import dashboard, update_audits
from ladderworks.functions.display import summary_line
from ladderworks.functions.metrics import (
    ZERO_SAFE_METRICS,
    guarded,
    get_required_counters,
    with_metrics,
    zero_safe,
)
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates
from ladderworks.jobs.player_store import STORED_FIELDS, PlayerStore, compact_updates
from ladderworks.jobs.publishing import publish_updates
from ladderworks.operators import latest
from ladderworks.schema import METRICS, RECORD
from ladderworks.session import work_folder
from ladderworks.sources.replay import ReplayTable
from ladderworks.sources.stores import MergeStore, ReplaceStore
from ladderworks.sources.tables import read_table, write_table
from ladderworks.sources.topics import FolderTopic


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_updates")


def _deduplicate_metric_inputs(
    updates: DataFrame, metrics: tuple[str, ...]
) -> DataFrame:
    return deduplicate_updates(updates, "player", *get_required_counters(*metrics))


def guarded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five guarded metrics for each update."""
    updates = _deduplicate_metric_inputs(_updates(spark, data_dir), METRICS)
    return with_metrics(updates, guarded, *METRICS).select("seq", "player", *METRICS)


def zero_safe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three zero-safe metrics for each update."""
    updates = _deduplicate_metric_inputs(_updates(spark, data_dir), ZERO_SAFE_METRICS)
    return with_metrics(updates, zero_safe, *ZERO_SAFE_METRICS).select(
        "seq", "player", *ZERO_SAFE_METRICS
    )


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line processing summary for each update with a non-null player."""
    metrics = ("kd_ratio", "headshot_percentage", "impact_score")
    updates = with_metrics(
        _deduplicate_metric_inputs(
            filter_named_updates(_updates(spark, data_dir)), metrics
        ),
        guarded,
        *metrics,
    )
    return updates.select(
        "seq", summary_line(F.col("player"), *map(F.col, metrics)).alias("summary")
    )


def tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current performance across tiers after merging each player's updates."""
    return dashboard.compare_tiers(
        dashboard.merge_player_updates(_updates(spark, data_dir))
    )


def merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest non-null value for every field and guarded metric, without using a store."""
    fields = [*RECORD, *METRICS]
    metrics_df = with_metrics(
        filter_named_updates(_updates(spark, data_dir)), guarded, *METRICS
    )
    return latest.merge_latest(metrics_df, ["player"], F.col("seq"), fields).select(
        "player", *fields
    )


def replace_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest update as a full row with its zero-safe metrics, without using a store."""
    records = latest.replace_latest(
        filter_named_updates(_updates(spark, data_dir)),
        ["player"],
        F.col("seq"),
        RECORD,
    )
    return with_metrics(records, zero_safe, *ZERO_SAFE_METRICS).select(
        "player", *RECORD, *ZERO_SAFE_METRICS
    )


def _run_upserts(
    spark: SparkSession, data_dir: str, kind: type[MergeStore | ReplaceStore]
) -> DataFrame:
    initial_df = read_table(spark, data_dir, "player_stats")
    work_dir = work_folder(spark, "player-store")
    store = PlayerStore(spark, work_dir, kind)
    store.load(initial_df)
    batches = list(
        ReplayTable(_updates(spark, data_dir), "seq", f"{work_dir}/batches").batches()
    )
    # Replay the last batch under a new batch ID to simulate redelivery after a lost acknowledgement.
    for batch_index, updates in enumerate(batches + batches[-1:]):
        store.apply(updates, f"batch.{batch_index}")
    return store.changes_since(initial_df)


def store_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates in batches into a copy of the stored records and report the action taken on each record."""
    action = (
        F.when(F.col("is_inserted"), "inserted")
        .when(F.col("differs"), "updated")
        .otherwise("unchanged")
    )
    records = _run_upserts(spark, data_dir, MergeStore)
    return records.select(
        "player", *STORED_FIELDS, action.alias("action"), "first_seq", "last_seq"
    )


def store_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates as full rows into a copy of the stored records and count the fields overwritten with null."""
    action = (
        F.when(F.col("is_inserted"), "inserted")
        .when(F.isnull("last_seq"), "kept")
        .otherwise("replaced")
    )
    records = _run_upserts(spark, data_dir, ReplaceStore)
    return records.select(
        "player", *STORED_FIELDS, action.alias("action"), "last_seq", "cleared"
    )


def update_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the updates needed to rebuild every record, write them to a new table and return it."""
    compacted_df = compact_updates(_updates(spark, data_dir))
    return write_table(compacted_df, work_folder(spark, "compacted-log"))


def updates_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the updates, keyed by player, to a new file-based topic and read the messages back as strings."""
    topic = FolderTopic(spark, work_folder(spark, "republished"))
    publish_updates(_updates(spark, data_dir), topic)
    key, payload = (F.col(name).cast("string") for name in ("message_key", "payload"))
    field_names = F.array_join(F.sort_array(F.json_object_keys(payload)), ",").alias(
        "field_names"
    )
    return topic.read(beside="seq bigint").select(
        "seq", key, field_names, payload, "partition_no", "log_offset"
    )


def rounding_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose K/D depends on the rounding mode."""
    return update_audits.find_rounding_differences(_updates(spark, data_dir))


def metric_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and why the guarded and zero-safe metrics differ."""
    return update_audits.compare_metric_definitions(_updates(spark, data_dir))


def merge_replace_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters that a field-level merge preserves but a full-row replace would overwrite with null."""
    return update_audits.find_counters_lost_by_replace(_updates(spark, data_dir))


def stale_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged metrics that differ from the values recomputed from the merged counters."""
    return update_audits.find_stale_metrics(_updates(spark, data_dir))


def counter_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the updates that violate the data quality assumptions behind the metrics."""
    return update_audits.audit_counter_quality(
        _updates(spark, data_dir), read_table(spark, data_dir, "tier_ladder")
    )
