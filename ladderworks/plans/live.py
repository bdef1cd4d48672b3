"""Streaming jobs over the update log. Each replays the full log as a stream, restarting during the replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladderworks.schema import RECORD
from ladderworks.session import work_folder
from ladderworks.sources.replay import ZERO_INTERVAL, ReplayTable, replay
from ladderworks.sources.tables import read_table
from ladderworks.streaming.alerts import PersonalBests, RollbackWatch, SilenceWatch
from ladderworks.streaming.backfill import backfill
from ladderworks.streaming.live_boards import (
    EventTimeSnapshot,
    LiveLeaderboard,
    LiveTierKpis,
)
from ladderworks.streaming.sessions import PlaySessions
from ladderworks.streaming.stale_reads import StaleReadWatch, union_lookups_and_updates
from ladderworks.streaming.traffic import FloodWatch, HourlyTraffic, OffTimeUpdates


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_updates")


def stream_live_tier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute K/D KPIs per tier, refreshed after each micro-batch."""
    work_dir = work_folder(spark, "live-tiers")
    return backfill(
        LiveTierKpis(spark, work_dir), _updates(spark, data_dir), "seq", work_dir
    )


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five players by K/D, refreshed after each micro-batch."""
    work_dir = work_folder(spark, "live-leaderboard")
    return backfill(
        LiveLeaderboard(spark, work_dir), _updates(spark, data_dir), "seq", work_dir
    )


def stream_event_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest record by event (send) time."""
    work_dir = work_folder(spark, "event-time-snapshot")
    return backfill(
        EventTimeSnapshot(spark, work_dir), _updates(spark, data_dir), "seq", work_dir
    )


def stream_hourly_tier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time updates and active players per hour and tier. Route all other updates to a side table."""
    work_dir = work_folder(spark, "hourly-traffic")
    source = ReplayTable(
        _updates(spark, data_dir), "received_at", f"{work_dir}/landing"
    )
    jobs = {
        "hours": HourlyTraffic(spark, work_dir),
        "off_time": OffTimeUpdates(spark, work_dir),
    }
    stream = source.stream()
    start_fns = (
        partial(job.start, stream, f"{work_dir}/checkpoint/{name}", ZERO_INTERVAL)
        for name, job in jobs.items()
    )
    replay([source], *start_fns)
    return jobs["hours"].result()


def stream_flooding_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players and 10-minute windows whose update count reaches the flood threshold."""
    work_dir = work_folder(spark, "floods")
    return backfill(
        FloodWatch(spark, work_dir), _updates(spark, data_dir), "received_at", work_dir
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's updates and compute the matches played per session."""
    work_dir = work_folder(spark, "sessions")
    return backfill(
        PlaySessions(spark, work_dir),
        _updates(spark, data_dir),
        "received_at",
        work_dir,
    )


def stream_silent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for players with no updates for three days, and when activity resumed."""
    work_dir = work_folder(spark, "silences")
    return backfill(
        SilenceWatch(spark, work_dir),
        _updates(spark, data_dir),
        "received_at",
        work_dir,
    )


def stream_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates where a player's K/D exceeds their previous best."""
    work_dir = work_folder(spark, "personal-bests")
    return backfill(
        PersonalBests(spark, work_dir), _updates(spark, data_dir), "seq", work_dir
    )


def stream_counter_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect updates that decrease a player's match count, using the stored records as initial state."""
    work_dir = work_folder(spark, "rollbacks")
    monitor = RollbackWatch(spark, work_dir)
    monitor.start_from(read_table(spark, data_dir, "player_stats"))
    return backfill(monitor, _updates(spark, data_dir), "seq", work_dir)


def stream_stale_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lookup, count the updates that made its result stale within 10 minutes."""
    work_dir = work_folder(spark, "stale-reads")
    updates = ReplayTable(
        _updates(spark, data_dir).drop(*RECORD),
        "received_at",
        f"{work_dir}/landing/updates",
    )
    requests = read_table(spark, data_dir, "player_lookups")
    lookups = ReplayTable(
        requests, "asked_at", f"{work_dir}/landing/lookups", updates.pieces
    )
    monitor = StaleReadWatch(spark, work_dir)
    events = union_lookups_and_updates(lookups.stream(), updates.stream())
    replay(
        [lookups, updates],
        partial(monitor.start, events, f"{work_dir}/checkpoint", ZERO_INTERVAL),
    )
    return monitor.result()
