"""Queries over the stats files (``feed_files``, ``feed_lines``) and the uploaded reports (``report_lines``)."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.analytics import dashboard
from ladderworks.ingest import feeds, messages, reports
from ladderworks.jobs.dashboards import refresh_from_reports
from ladderworks.jobs.end_to_end import run_pipeline
from ladderworks.jobs.publishing import publish_files
from ladderworks.operators.skew import salted_join
from ladderworks.schema import FIELDS, RECORD
from ladderworks.session import work_folder
from ladderworks.sources.tables import read_table
from ladderworks.sources.topics import FolderTopic
from ladderworks.streaming.backfill import backfill
from ladderworks.streaming.csv_folder import FeedLoader


def _read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_files"), read_table(
        spark, data_dir, "feed_lines"
    )


def _read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.read_rows(read_table(spark, data_dir, "report_lines"))


def feed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all ten-column stats files as string columns, named by position."""
    rows = feeds.parse_rows(read_table(spark, data_dir, "feed_lines"))
    return feeds.filter_valid_rows(rows).select("file_id", "line_no", *FIELDS)


def feed_counters_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all listed stats files with numeric counters: NaN if empty, 0 if unparseable."""
    files, lines = _read_feed(spark, data_dir)
    valid_rows = feeds.filter_valid_rows(feeds.parse_rows(lines, files))
    return feeds.with_clean_counters(valid_rows).select(
        "file_id", "line_no", "player", *RECORD
    )


def feed_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpublishable rows of ten-column stats files with a rejection reason, so the sender can fix them."""
    return feeds.filter_invalid_rows(
        feeds.parse_rows(read_table(spark, data_dir, "feed_lines"))
    )


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listed files that are missing, empty, duplicate an earlier file, or have a bad column count or bad rows."""
    return feeds.validate_files(*_read_feed(spark, data_dir))


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players that violate the one-row-per-player constraint within a stats file."""
    return feeds.find_duplicate_players(read_table(spark, data_dir, "feed_lines"))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that loading the stats files would apply to the store."""
    return feeds.reconcile(
        *_read_feed(spark, data_dir), read_table(spark, data_dir, "player_stats")
    )


def csv_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stats files to a new topic folder, and read its messages back."""
    work_dir = work_folder(spark, "publish")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    publish_files(*_read_feed(spark, data_dir), topic, f"{work_dir}/unpublished")
    return messages.with_typed_fields(messages.decode(topic.read())).select(
        "player", *messages.TYPED_FIELDS
    )


def csv_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stats files into a landing directory in small batches and return the resulting player store."""
    files, lines = _read_feed(spark, data_dir)
    timestamped_lines = salted_join(
        lines, files.select("file_id", "dropped_at"), ["file_id"], spread_by=["line_no"]
    )
    work_dir = work_folder(spark, "feed-loader")
    return backfill(FeedLoader(spark, work_dir), timestamped_lines, "file_id", work_dir)


def csv_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the stats files through the topic and store to the tier comparison."""
    return run_pipeline(*_read_feed(spark, data_dir), work_folder(spark, "end-to-end"))


def dashboard_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard for each uploaded report and return the KPI rows."""
    lines = read_table(spark, data_dir, "report_lines")
    return refresh_from_reports(lines, work_folder(spark, "report-dashboards")).read(
        "kpis"
    )


def csv_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploaded report rows, with the dashboard columns resolved by header name plus all other cells."""
    return reports.read_whole_rows(read_table(spark, data_dir, "report_lines"))


def report_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of each uploaded report, cast to the type inferred from all values in its column."""
    return reports.typed_cells(read_table(spark, data_dir, "report_lines"))


def report_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard for each uploaded report and return the KPI cards with label and display text."""
    lines = read_table(spark, data_dir, "report_lines")
    return refresh_from_reports(lines, work_folder(spark, "report-dashboards")).read(
        "kpi_cards"
    )


def report_kd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a K/D histogram with 30 equal-width bins for each uploaded report."""
    return dashboard.kd_histogram(_read_report_rows(spark, data_dir), ["report_id"])


def report_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points for each uploaded report."""
    return dashboard.scatter_points(
        _read_report_rows(spark, data_dir), ["report_id", "line_no"]
    )


def report_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows of each uploaded report for whichever of the three leaderboard metrics it contains."""
    return dashboard.build_leaderboards(
        _read_report_rows(spark, data_dir), "line_no", ["report_id"]
    )


def report_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean metrics per tier for each uploaded report that has tier and K/D columns."""
    return dashboard.build_tier_panel(_read_report_rows(spark, data_dir), ["report_id"])


def report_player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each uploaded report, formatted for display."""
    rows = reports.read_first_rows(
        read_table(spark, data_dir, "report_lines"), dashboard.TABLE_ROWS
    )
    return dashboard.format_display_rows(rows, "report_id", "row_no")


def report_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded report, using all values in each column."""
    return reports.infer_types(read_table(spark, data_dir, "report_lines"))
