"""The command line: one command per job."""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.analytics.lookups import find_player
from ladderworks.ingest import feeds, messages, reports
from ladderworks.jobs.dashboards import (
    export_report,
    refresh_from_records,
    refresh_from_reports,
    refresh_from_store,
)
from ladderworks.jobs.end_to_end import run_pipeline
from ladderworks.jobs.publishing import publish_files
from ladderworks.operators.latest import FIRST_ORDER
from ladderworks.plans.catalog import QUERIES
from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.session import build_session
from ladderworks.sources.csv_files import read_csv_files, stream_text
from ladderworks.sources.files import Folder
from ladderworks.sources.stores import GrowingStore, SnapshotStore
from ladderworks.sources.tables import create_small_dataframe, read_table_stream
from ladderworks.sources.topics import open_topic
from ladderworks.streaming.alerts import PersonalBests, RollbackWatch, SilenceWatch
from ladderworks.streaming.consumers import GuardedConsumer, ZeroSafeConsumer
from ladderworks.streaming.csv_folder import CsvFolderLoader
from ladderworks.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from ladderworks.streaming.live_boards import (
    EventTimeSnapshot,
    LiveLeaderboard,
    LiveTierKpis,
)
from ladderworks.streaming.serving import RecordServer
from ladderworks.streaming.sessions import PlaySessions
from ladderworks.streaming.stale_reads import StaleReadWatch, union_lookups_and_updates
from ladderworks.streaming.topic_care import MessageScreen, TopicArchiver, TrafficLedger
from ladderworks.streaming.traffic import FloodWatch, HourlyTraffic, OffTimeUpdates

CONSUMERS = {"guarded": GuardedConsumer, "zero-safe": ZeroSafeConsumer}
TOPIC_JOBS = {
    **CONSUMERS,
    "serve": RecordServer,
    "archive": TopicArchiver,
    "screen": MessageScreen,
    "ledger": TrafficLedger,
}
UPDATE_JOBS = {
    "tier-kpis": LiveTierKpis,
    "leaderboard": LiveLeaderboard,
    "snapshot": EventTimeSnapshot,
    "hourly-traffic": HourlyTraffic,
    "off-time": OffTimeUpdates,
    "floods": FloodWatch,
    "sessions": PlaySessions,
    "silences": SilenceWatch,
    "personal-bests": PersonalBests,
    "rollbacks": RollbackWatch,
    "stale-reads": StaleReadWatch,
}
JOBS = {**TOPIC_JOBS, **UPDATE_JOBS, "load-folder": CsvFolderLoader}

_PATH_HELP = {
    "files": "folder of CSV files",
    "report": "CSV file with a header",
    "topic": "topic folder, or kafka://<servers>/<name>[?<connector options>]",
    "store": "folder of the job's tables",
    "checkpoint": "folder in which the job records its position, to resume from",
    "output": "folder to write to",
    "updates": "folder in which Parquet files of updates land",
    "tables": "folder of the standard tables",
}


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check stats files before publishing them."""
    feeds.validate_files(
        *read_csv_files(spark, args.files, args.manifest)
    ).write.parquet(args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish stats files to a topic, and list what was left out in the output folder."""
    publish_files(
        *read_csv_files(spark, args.files, args.manifest),
        open_topic(spark, args.topic),
        args.output,
    )


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send hand-written JSON messages to a topic."""
    payloads = create_small_dataframe(
        spark, "seq bigint, payload binary", enumerate(map(str.encode, args.message))
    )
    open_topic(spark, args.topic).publish(
        messages.decode(payloads), "player", F.col("payload"), ["seq"]
    )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a topic. The zero-safe consumer takes new messages only, the others all."""
    job = TOPIC_JOBS[args.job](spark, args.store)
    topic = open_topic(spark, args.topic, args.batch_limit)
    job.subscribe(topic, args.checkpoint, args.interval, args.since).awaitTermination()


def load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed stats files into a player store as they land in a folder."""
    stream = stream_text(spark, args.files, args.files_per_batch)
    CsvFolderLoader(spark, args.store).start(
        stream, args.checkpoint, args.interval
    ).awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on typed updates."""
    job = UPDATE_JOBS[args.job](spark, args.store)
    stream = read_table_stream(
        spark, args.updates, TABLE_SCHEMAS["stat_updates"], args.files_per_batch
    )
    if isinstance(job, RollbackWatch) and args.records:
        job.start_from(spark.read.parquet(args.records))
    if isinstance(job, StaleReadWatch):
        if not args.lookups:
            raise SystemExit("stale-reads needs --lookups")
        stream = union_lookups_and_updates(
            read_table_stream(spark, args.lookups, TABLE_SCHEMAS["player_lookups"]),
            stream,
        )
    job.start(stream, args.checkpoint, args.interval).awaitTermination()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard from a Parquet table of player records, or from a consumer's store."""
    if args.consumer:
        refresh_from_store(
            _open_existing_job(spark, args.consumer, args.store).players, args.output
        )
    else:
        refresh_from_records(spark.read.parquet(args.store), args.output)


def report_dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboards of uploaded CSV reports."""
    files, lines = read_csv_files(spark, args.files, args.manifest)
    listed, lines = (
        rows.withColumnRenamed("file_id", "report_id") for rows in (files, lines)
    )
    refresh_from_reports(lines, args.output, listed)


def write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's CSV report from a Parquet table of player records, or from a consumer's store."""
    if args.consumer:
        records = _open_existing_job(
            spark, args.consumer, args.store
        ).players.read_with_orders()
        report = export_report(records, args.output, position=FIRST_ORDER)
    else:
        report = export_report(spark.read.parquet(args.store), args.output)
    print(report.folder())


def load_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one CSV report as a Parquet table with all its columns, each of the type that its values call for."""
    files, lines = read_csv_files(spark, args.report)
    found = files.take(2)
    if len(found) != 1:
        raise SystemExit(f"{args.report} must be a single file that is not empty")
    reports.typed_table(
        lines.withColumnRenamed("file_id", "report_id"), found[0].file_id
    ).write.parquet(args.output)


def newest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the guarded consumer's records numbered from the newest send time, or show the first."""
    _write_or_show(
        _open_existing_job(spark, "guarded", args.store).newest_first(), args.output
    )


def run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every stage from stats files to the comparison of tiers, keeping all that they make in the output folder."""
    tiers = run_pipeline(*read_csv_files(spark, args.files, args.manifest), args.output)
    panels = SnapshotStore(spark, f"{args.output}/panels")
    panels.replace({"tier_comparison": tiers}, uuid.uuid4().hex)
    written = panels.read("tier_comparison")
    written.orderBy("tier").show(written.count())


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a consumer's records into MongoDB, at the address in spark.mongodb.write.connection.uri."""
    for upsert in _open_existing_job(spark, args.consumer, args.store).upserts():
        upsert.write(args.database, args.collection)


def result(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a streaming job's main table as plain Parquet, or show its first rows."""
    _write_or_show(
        _open_existing_job(spark, args.job, args.store).result(), args.output
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the record that a consumer has stored under exactly this name."""
    consumer = _open_existing_job(spark, args.consumer, args.store)
    find_player(consumer.players.read(), args.player).show(
        truncate=False, vertical=True
    )
    if isinstance(consumer, GuardedConsumer):
        find_player(consumer.extras.read(), args.player).select(
            "field_name", "value_json"
        ).show(truncate=80)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite each table of a stopped job as one part, and list the folders that are no longer needed."""
    for store in _open_existing_job(spark, args.job, args.store).stores():
        if isinstance(store, GrowingStore):
            store.compact()
        for folder in store.superseded():
            print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result or show the first rows."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _open_existing_job(spark: SparkSession, name: str, store: str) -> StreamJob:
    """A store that is not there reads as empty, which would let a mistyped path blank a dashboard."""
    if not Folder(spark, store).names():
        raise SystemExit(f"there is no store at {store}")
    return JOBS[name](spark, store)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="ladderworks", description="Player statistics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        if "checkpoint" in paths:
            command.add_argument(
                "--interval",
                default=DEFAULT_TRIGGER_INTERVAL,
                help="between batches (%(default)s)",
            )
            command.add_argument(
                "--once",
                dest="interval",
                action="store_const",
                help="process what is there and stop",
            )
        elif "files" in paths:
            command.add_argument(
                "--manifest",
                help="CSV list of the expected files: file_id,file_path,dropped_at",
            )
        return command

    add(validate, "files", "output")
    add(publish, "files", "topic", "output")
    add(send, "topic").add_argument("message", nargs="+")
    command = add(consume, "topic", "store", "checkpoint")
    command.add_argument("job", choices=TOPIC_JOBS)
    command.add_argument(
        "--since", type=_instant, help="skip messages that arrived before this ISO time"
    )
    command.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka messages, in one batch"
    )
    add(load_folder, "files", "store", "checkpoint").add_argument(
        "--files-per-batch", type=int
    )
    command = add(watch, "updates", "store", "checkpoint")
    command.add_argument("job", choices=UPDATE_JOBS)
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--records", help="for rollbacks: Parquet table of player records to start from"
    )
    command.add_argument(
        "--lookups",
        help="for stale-reads: folder in which Parquet files of lookups land",
    )
    add(dashboard, "store", "output").add_argument(
        "--consumer", choices=CONSUMERS, help="which one wrote the store"
    )
    add(report_dashboards, "files", "output")
    add(write_report, "store", "output").add_argument(
        "--consumer", choices=CONSUMERS, help="which one wrote the store"
    )
    add(load_report, "report", "output")
    add(newest, "store").add_argument("--output", help=_PATH_HELP["output"])
    add(run_all, "files", "output")
    command = add(export, "store")
    command.add_argument("consumer", choices=CONSUMERS)
    command.add_argument("--database", required=True)
    command.add_argument("--collection", required=True)
    command = add(result, "store")
    command.add_argument("job", choices=JOBS)
    command.add_argument("--output", help=_PATH_HELP["output"])
    command = add(lookup, "store")
    command.add_argument("consumer", choices=CONSUMERS)
    command.add_argument("player")
    add(compact, "store").add_argument("job", choices=JOBS)
    command = add(query, "tables")
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--output", help=_PATH_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, on the active session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
