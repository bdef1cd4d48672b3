"""Publish stats files and typed updates as JSON messages, keyed by player to preserve per-player ordering."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.json_text import encode_object
from ladderworks.functions.times import to_epoch_seconds
from ladderworks.ingest import feeds
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates
from ladderworks.operators.timeline import Timeline, sum_so_far
from ladderworks.schema import FIELDS, MESSAGE_FIELDS
from ladderworks.session import cached, materialize, run_concurrently
from ladderworks.sources.tables import write_table
from ladderworks.sources.topics import Topic

# Interval between the timestamps of consecutive messages from the same file.
SECONDS_BETWEEN_MESSAGES = 0.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishRejects:
    """Files and rows rejected during publishing, read back from the report directory."""

    files: DataFrame
    rows: DataFrame


def with_send_times(valid_df: DataFrame) -> DataFrame:
    """Add ``timestamp`` to valid feed rows: the file's drop time plus a fixed interval per preceding row in the file."""
    numbered_df = Timeline(valid_df, ["file_id"], ["line_no"]).scan(
        valid_df, row_no=sum_so_far(F.lit(1))
    )
    send_time = (
        to_epoch_seconds("dropped_at")
        + (F.col("row_no") - 1) * SECONDS_BETWEEN_MESSAGES
    )
    return numbered_df.withColumn("timestamp", send_time).drop("row_no")


def publish_files(
    files_df: DataFrame, lines_df: DataFrame, topic: Topic, report_path: str
) -> PublishRejects:
    """Publish one message per valid row of every listed ten-column file, in feed order.

    Counters are cleaned first so that fixed-schema consumers do not lose values with thousands separators. An empty
    tier is sent as null, which clears the stored tier. Missing and rejected files, and invalid rows with their file
    ID and line number, are written to a new directory at ``report_path``.
    """
    summary_df = materialize(feeds.summarise_files(lines_df))
    rejected_files_df = feeds.find_rejected_files(
        files_df, feeds.get_header_lines(summary_df)
    )
    with cached(feeds.parse_rows(lines_df, files_df, summary_df)) as parsed_df:
        records_df = feeds.with_clean_counters(
            with_send_times(feeds.filter_valid_rows(parsed_df))
        )
        *report_dfs, _ = run_concurrently(
            files_df.sparkSession,
            lambda: write_table(rejected_files_df, f"{report_path}/files"),
            lambda: write_table(
                feeds.filter_invalid_rows(parsed_df), f"{report_path}/rows"
            ),
            lambda: topic.publish(
                records_df,
                "player",
                encode_object(*MESSAGE_FIELDS, keep_nulls=True),
                feeds.FEED_ORDER,
            ),
        )
    log.info("files and rows that were not published are listed in %s", report_path)
    return PublishRejects(*report_dfs)


def publish_updates(updates_df: DataFrame, topic: Topic) -> None:
    """Publish deduplicated updates with a non-null player in ``seq`` order, omitting null fields."""
    records_df = deduplicate_updates(
        filter_named_updates(updates_df),
        *FIELDS,
        to_epoch_seconds("sent_at").alias("timestamp"),
    )
    topic.publish(records_df, "player", encode_object(*MESSAGE_FIELDS), ["seq"])
