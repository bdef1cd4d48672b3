"""Ingest stats files from a landing directory into a player store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.ingest import feeds
from ladderworks.schema import RECORD_DDL
from ladderworks.session import cached, run_concurrently
from ladderworks.sources.csv_files import number_lines
from ladderworks.sources.stores import AppendStore, ReplaceStore
from ladderworks.streaming.job import StreamJob


class FeedLoader(StreamJob):
    """Maintains each player's latest row and row count across all files.

    The input stream has ``file_id, dropped_at, line_no, line_text``, with all lines of a file in one batch.
    Processed files are tracked so that redelivered files are skipped.
    """

    def __init__(self, spark: SparkSession, store: str):
        schema = f"player string, file_id bigint, line_no bigint, {RECORD_DDL}, times_seen bigint"
        self.players = ReplaceStore(
            spark,
            f"{store}/players",
            schema,
            ["player"],
            feeds.FEED_ORDER_TYPE,
            summed=["times_seen"],
        )
        self.finished = AppendStore(
            spark,
            f"{store}/finished",
            "file_id bigint, dropped_at timestamp",
            ["file_id"],
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        batch_files = (
            df.filter(F.col("line_no") == 0).select("file_id", "dropped_at").distinct()
        )
        new_files = batch_files.join(
            self.finished.before(batch_id).read(), "file_id", "left_anti"
        )
        parsed = feeds.parse_player_rows(
            df.select("file_id", "line_no", "line_text"), new_files
        )
        records = feeds.with_clean_counters(parsed.distinct()).withColumn(
            "times_seen", F.lit(1)
        )
        run_concurrently(
            df.sparkSession,
            lambda: self.players.upsert(records, batch_id, F.struct(*feeds.FEED_ORDER)),
            lambda: self.finished.append(new_files, batch_id),
        )

    def result(self) -> DataFrame:
        return self.players.read()


class CsvFolderLoader(FeedLoader):
    """A ``FeedLoader`` for the raw text from ``csv_files.stream_text``."""

    def write(self, df: DataFrame, batch_id: str) -> None:
        with cached(number_lines(df)) as lines:
            super().write(lines, batch_id)
