"""Test streaming jobs against redelivery, out-of-order data, restarts and failed writes."""

import itertools
import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ladderworks.plans import files_sql, live_sql, topic_sql
from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.sources.files import Folder
from ladderworks.sources.tables import read_table, read_table_stream
from ladderworks.sources.topics import FolderTopic
from ladderworks.streaming.alerts import PersonalBests, RollbackWatch, SilenceWatch
from ladderworks.streaming.backfill import backfill
from ladderworks.streaming.consumers import GuardedConsumer, ZeroSafeConsumer
from ladderworks.streaming.csv_folder import FeedLoader
from ladderworks.streaming.live_boards import (
    EventTimeSnapshot,
    LiveLeaderboard,
    LiveTierKpis,
)
from ladderworks.streaming.sessions import PlaySessions
from ladderworks.streaming.stale_reads import StaleReadWatch, union_lookups_and_updates
from ladderworks.streaming.topic_care import MessageScreen, TopicArchiver, TrafficLedger
from ladderworks.streaming.traffic import FloodWatch, HourlyTraffic, OffTimeUpdates
from tests.support import (
    assert_same_rows,
    at,
    split_into_batches,
    list_parquet_files,
    run_batches,
    create_dataframe,
    message,
    count_rows_read,
    count_rows_shuffled,
    run_sql,
    settings_of,
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Limit shuffle partitions: each one writes several files per batch, and these tests run many batches."""
    with settings_of(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def split_out_of_order(df, *columns: str) -> list:
    """Split a DataFrame into three out-of-order batches by hashing the given columns."""
    return [
        df.filter(F.pmod(F.xxhash64(*columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "identity", "sql"),
    [
        (
            GuardedConsumer,
            "stat_messages",
            "log_offset",
            topic_sql.GUARDED_CONSUMER_JOB,
        ),
        (MessageScreen, "stat_messages", "log_offset", topic_sql.MESSAGE_QUARANTINE),
        (TopicArchiver, "stat_messages", "log_offset", topic_sql.TOPIC_BACKFILL_RESUME),
        (LiveTierKpis, "stat_updates", "seq", live_sql.STREAM_LIVE_TIER_KPIS),
        (LiveLeaderboard, "stat_updates", "seq", live_sql.STREAM_LIVE_LEADERBOARD),
        (EventTimeSnapshot, "stat_updates", "seq", live_sql.STREAM_EVENT_TIME_SNAPSHOT),
        (PlaySessions, "stat_updates", "seq", live_sql.STREAM_PLAYER_SESSIONS),
        (FloodWatch, "stat_updates", "seq", live_sql.STREAM_FLOODING_PLAYERS),
        (HourlyTraffic, "stat_updates", "seq", live_sql.STREAM_HOURLY_TIER_TRAFFIC),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_reordering_and_redelivery(
    spark, awkward_dir, tmp_path, job_type, table, identity, sql
):
    job = job_type(spark, tmp_path)
    first, second, third = split_out_of_order(
        read_table(spark, awkward_dir, table), identity
    )
    run_batches(job, tmp_path, first, second, third.union(first))
    assert_same_rows(job.result(), run_sql(sql, awkward_dir), tolerance=1e-12)


@pytest.mark.parametrize(
    ("job_type", "order", "sql"),
    [
        (HourlyTraffic, "received_at", live_sql.STREAM_HOURLY_TIER_TRAFFIC),
        (FloodWatch, "received_at", live_sql.STREAM_FLOODING_PLAYERS),
        (PlaySessions, "received_at", live_sql.STREAM_PLAYER_SESSIONS),
        (SilenceWatch, "received_at", live_sql.STREAM_SILENT_PLAYERS),
        (LiveLeaderboard, "seq", live_sql.STREAM_LIVE_LEADERBOARD),
        (EventTimeSnapshot, "seq", live_sql.STREAM_EVENT_TIME_SNAPSHOT),
        (PersonalBests, "seq", live_sql.STREAM_PERSONAL_BESTS),
        (RollbackWatch, "seq", live_sql.STREAM_COUNTER_ROLLBACKS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_redelivery_and_crash_after_each_write(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, order, sql
):
    job = job_type(spark, tmp_path)
    if job_type is RollbackWatch:
        job.start_from(read_table(spark, awkward_dir, "player_stats"))
    first, second, third = split_into_batches(
        read_table(spark, awkward_dir, "stat_updates"), order
    )
    run_batches(job, tmp_path, first)

    def mark_and_crash(folder: Folder, name: str, original_mark=Folder.mark) -> None:
        original_mark(folder, name)
        raise OSError("power cut")

    second.write.mode("append").parquet(f"{tmp_path}/landing")
    stream = read_table_stream(spark, f"{tmp_path}/landing", second.schema.toDDL())
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", mark_and_crash)
        for crash_count in itertools.count():
            try:
                job_type(spark, tmp_path).catch_up(stream, f"{tmp_path}/checkpoint")
                break
            except StreamingQueryException as error:
                assert "power cut" in str(error)
    assert crash_count > 0
    run_batches(job, tmp_path, third.union(first).union(second))
    assert_same_rows(job.result(), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("job_type", "order", "main_table", "sql"),
    [
        (PlaySessions, "received_at", "sessions", live_sql.STREAM_PLAYER_SESSIONS),
        (SilenceWatch, "received_at", "alerts", live_sql.STREAM_SILENT_PLAYERS),
        (PersonalBests, "seq", "announcements", live_sql.STREAM_PERSONAL_BESTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_retry_is_unaffected_by_state_from_failed_attempt(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, order, main_table, sql
):
    job = job_type(spark, tmp_path)
    first, second = split_into_batches(
        read_table(spark, awkward_dir, "stat_updates"), order, pieces=2
    )
    run_batches(job, tmp_path, first)

    def fail_on_main_table(
        folder: Folder, name: str, original_mark=Folder.mark
    ) -> None:
        if folder.path.endswith(main_table):
            raise OSError("disk full")
        original_mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Folder, "mark", fail_on_main_table)
        run_batches(job, tmp_path, second)
    run_batches(job, tmp_path, second.limit(0))
    assert_same_rows(job.result(), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("renames_at_once", "expected"), [(True, [0, 1, 0, 1]), (False, [0, 0, 0, 0])]
)
def test_backfill_keeps_query_running_only_with_atomic_renames(
    spark, tmp_path, monkeypatch, renames_at_once, expected
):
    queries, active_query_counts = [], []

    class MonitorSpy(PersonalBests):
        def start(self, *args):
            queries.append(super().start(*args))
            return queries[-1]

    def rename_spy(
        folder: Folder, name: str, new_name: str, original_rename=Folder.rename
    ) -> None:
        active_query_counts.append(sum(query.isActive for query in queries))
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_spy)
    monkeypatch.setattr(Folder, "renames_at_once", lambda folder: renames_at_once)
    improving_updates = create_dataframe(
        spark,
        "stat_updates",
        [
            {"seq": seq, "player": "a", "kills": seq, "deaths": 1}
            for seq in range(1, 21)
        ],
    )
    personal_bests = backfill(
        MonitorSpy(spark, tmp_path), improving_updates, "seq", str(tmp_path), pieces=4
    )
    assert_same_rows(personal_bests.select("seq"), [(seq,) for seq in range(2, 21)])
    assert active_query_counts == expected


def test_hourly_traffic_counts_updates_arriving_weeks_late(spark, tmp_path):
    job = HourlyTraffic(spark, tmp_path)
    for seq, player, hour in [
        (0, "a", 0),
        (1, "a", 600),
        (2, "a", 0),
        (3, "b", 0),
        (0, "a", 0),
    ]:
        update = {
            "seq": seq,
            "player": player,
            "sent_at": at(hours=hour),
            "received_at": at(hours=hour),
        }
        run_batches(
            job, tmp_path, create_dataframe(spark, "stat_updates", [update] * 50)
        )
    assert_same_rows(job.result(), [(at(), None, 3, 2), (at(hours=600), None, 1, 1)])


def test_catch_up_reports_batches_beyond_recent_progress_limit(spark, tmp_path):
    updates = create_dataframe(
        spark, "stat_updates", [{"seq": seq, "player": "a"} for seq in range(6)]
    )
    updates.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    stream = read_table_stream(
        spark, f"{tmp_path}/landing", TABLE_SCHEMAS["stat_updates"], files_per_batch=1
    )
    with settings_of(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        assert OffTimeUpdates(spark, tmp_path).catch_up(
            stream, f"{tmp_path}/checkpoint"
        ) == dict.fromkeys(range(6), 1)


def test_leaderboard_is_emptied_when_last_player_drops_out(spark, tmp_path):
    job = LiveLeaderboard(spark, tmp_path)
    for seq, kills, expected_count in ((1, 9.0, 1), (2, math.nan, 0)):
        run_batches(
            job,
            tmp_path,
            create_dataframe(
                spark,
                "stat_updates",
                [{"seq": seq, "player": "a", "kills": kills, "deaths": 1}],
            ),
        )
        assert job.result().count() == expected_count


def test_traffic_counter_counts_duplicates_across_batches(spark, awkward_dir, tmp_path):
    messages = read_table(spark, awkward_dir, "stat_messages")
    job = TrafficLedger(spark, tmp_path)
    run_batches(job, tmp_path, *split_out_of_order(messages, "_metadata.row_index"))
    assert_same_rows(job.result(), run_sql(topic_sql.MICRO_BATCH_COUNTS, awkward_dir))


def test_stale_reads_are_detected_when_either_stream_lags(spark, awkward_dir, tmp_path):
    lookups, updates = (
        read_table(spark, awkward_dir, name)
        for name in ("player_lookups", "stat_updates")
    )
    job = StaleReadWatch(spark, tmp_path)
    early, middle, late = split_into_batches(
        union_lookups_and_updates(lookups, updates), "at"
    )
    run_batches(job, tmp_path, late.union(middle.filter("is_lookup")), early, middle)
    assert_same_rows(job.result(), run_sql(live_sql.STREAM_STALE_READS, awkward_dir))


def test_resent_files_are_counted_once(spark, awkward_dir, tmp_path):
    files, lines = (
        read_table(spark, awkward_dir, name) for name in ("feed_files", "feed_lines")
    )
    job = FeedLoader(spark, tmp_path)
    first, second, third = split_into_batches(lines.join(files, "file_id"), "file_id")
    run_batches(job, tmp_path, third.union(third), first, second.union(first))
    assert_same_rows(job.result(), run_sql(files_sql.CSV_FOLDER_STREAM, awkward_dir))


def test_every_message_is_accepted_or_rejected_once(spark, awkward_dir, tmp_path):
    messages = read_table(spark, awkward_dir, "stat_messages")
    job = MessageScreen(spark, tmp_path)
    columns = ["partition_no", "log_offset", "payload"]
    run_batches(job, tmp_path, messages, messages)
    processed_messages = (
        job.accepted.read().select(columns).union(job.quarantine.read().select(columns))
    )
    assert_same_rows(processed_messages, messages.select(columns).distinct())


def test_restart_without_new_data_writes_nothing(spark, tmp_path):
    job = TopicArchiver(spark, tmp_path)
    assert run_batches(
        job,
        tmp_path,
        create_dataframe(
            spark, "stat_messages", [message(1, at()), message(2, at(days=1))]
        ),
    ) == {0: 2}
    files_before_restart = list_parquet_files(tmp_path)
    assert (
        job.catch_up(
            FolderTopic(spark, tmp_path / "landing").stream_all(),
            f"{tmp_path}/checkpoint",
        )
        == {}
    )
    assert list_parquet_files(tmp_path) == files_before_restart


def test_guarded_consumer_keeps_stale_metrics_send_time_and_unknown_keys(
    spark, tmp_path
):
    job = GuardedConsumer(spark, tmp_path)
    full_message = message(
        1,
        at(),
        player="a",
        tier="Gold",
        kills="20",
        deaths=10,
        timestamp=1.5,
        realm="north",
        level=3,
    )
    partial_message = message(
        2,
        at(),
        player="a",
        kills=12,
        deaths=0,
        impact_score=9,
        timestamp="soon",
        realm=None,
    )
    run_batches(
        job,
        tmp_path,
        *(
            create_dataframe(spark, "stat_messages", [row, message(3, at())])
            for row in (full_message, partial_message)
        ),
    )
    players = job.players.read().select(
        "tier", "kills", "deaths", "kd_ratio", "impact_score", "timestamp"
    )
    assert_same_rows(players, [("Gold", 12.0, 0.0, 2.0, 9.0, '"soon"')])
    assert_same_rows(
        job.extras.read().select("field_name", "value_json"),
        [("level", "3"), ("realm", "null")],
    )
    assert_same_rows(
        job.quarantine.read().select("log_offset", "reason"), [(3, "missing_player")]
    )


def test_subscription_skips_history_but_reads_messages_sent_during_downtime(
    spark, tmp_path
):
    topic = FolderTopic(spark, tmp_path / "topic")
    checkpoint = f"{tmp_path}/checkpoint"
    job = ZeroSafeConsumer(spark, tmp_path / "store")

    def publish_message(offset: int, player: str, age: timedelta) -> None:
        rows = [message(offset, datetime.now(UTC) - age, player=player)]
        create_dataframe(spark, "stat_messages", rows).write.mode("append").parquet(
            topic.path
        )

    publish_message(1, "before", timedelta(minutes=1))
    job.catch_up(topic.stream_new(checkpoint), checkpoint)
    assert not (tmp_path / "store").exists()
    publish_message(2, "meanwhile", timedelta())
    job.catch_up(topic.stream_new(checkpoint), checkpoint)
    assert_same_rows(job.result().select("player"), [("meanwhile",)])


def test_new_checkpoint_is_not_treated_as_retry(spark, tmp_path):
    job = OffTimeUpdates(spark, tmp_path / "store")
    for seq in (1, 2):
        late = {
            "seq": seq,
            "player": "a",
            "sent_at": at(minutes=-11),
            "received_at": at(),
        }
        on_time = late | {"seq": 10 + seq, "sent_at": at(minutes=-10)}
        run_batches(
            job,
            tmp_path / f"run{seq}",
            create_dataframe(spark, "stat_updates", [late, late, on_time]),
        )
    assert_same_rows(job.result().select("seq"), [(1,), (2,)])


def test_running_query_replaces_leader_whose_score_drops(spark, tmp_path):
    def append_update(seq: int, player: str, kills: int) -> None:
        update = {
            "seq": seq,
            "player": player,
            "kills": kills,
            "deaths": 1,
            "received_at": at(),
        }
        create_dataframe(spark, "stat_updates", [update]).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )

    append_update(1, "leader", 9)
    append_update(2, "idle", 5)
    job = LiveLeaderboard(spark, tmp_path, size=1)
    schema = create_dataframe(spark, "stat_updates", []).schema.toDDL()
    query = job.start(
        read_table_stream(spark, f"{tmp_path}/landing", schema),
        f"{tmp_path}/checkpoint",
        "50 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert job.result().first().player == "leader"
        append_update(3, "leader", 2)
        query.processAllAvailable()
        assert job.result().first().player == "idle"
    finally:
        query.stop()


def test_inactivity_alert_opens_after_timeout_and_closes_when_player_returns(
    spark, tmp_path
):
    job = SilenceWatch(spark, tmp_path)

    def process_update(seq: int, player: str, received_at: datetime):
        update = {"seq": seq, "player": player, "received_at": received_at}
        run_batches(job, tmp_path, create_dataframe(spark, "stat_updates", [update]))
        return job.result()

    assert_same_rows(process_update(1, "quiet", at()), [])
    assert_same_rows(process_update(2, "busy", at(hours=72)), [])
    assert_same_rows(
        process_update(3, "busy", at(hours=72, microseconds=1)),
        [(1, "quiet", at(), None)],
    )
    assert_same_rows(
        process_update(4, "quiet", at(hours=80)), [(1, "quiet", at(), at(hours=80))]
    )


@pytest.mark.parametrize(
    "job_type",
    [LiveLeaderboard, LiveTierKpis, PersonalBests, RollbackWatch, SilenceWatch],
)
def test_small_batch_reads_stay_bounded_with_ten_times_the_players(
    spark, tmp_path, job_type
):
    def generate_updates(count: int, first_seq: int):
        row_id = F.col("id")
        return spark.range(count, numPartitions=2).select(
            (row_id + first_seq).alias("seq"),
            row_id.cast("string").alias("player"),
            F.lit("Gold").alias("tier"),
            (row_id % 50 + 10_000 / (row_id + 1)).alias("kills"),
            *(F.lit(10.0).alias(name) for name in ("deaths", "matches")),
            *(
                F.lit(at(milliseconds=first_seq)).alias(name)
                for name in ("sent_at", "received_at")
            ),
        )

    def measure_rows_read(num_players: int) -> int:
        job = job_type(spark, folder := f"{tmp_path}/{num_players}")
        run_batches(job, folder, generate_updates(num_players, 0))
        return count_rows_read(
            spark, lambda: run_batches(job, folder, generate_updates(3, num_players))
        )

    small_state_reads = measure_rows_read(10_000)
    large_state_reads = measure_rows_read(100_000)
    assert 0 < large_state_reads < min(2.5 * small_state_reads, 5_000)


def test_updates_are_not_shuffled_once_per_flood_window(spark, tmp_path):
    updates = [
        {"seq": seq, "player": str(seq), "received_at": at(minutes=seq)}
        for seq in range(600)
    ]
    job = FloodWatch(spark, tmp_path, min_updates=1)
    # Disable codegen fallback, which would mask compilation errors by switching to slower interpreted execution.
    with settings_of(spark, {"spark.sql.codegen.fallback": "false"}):
        rows_shuffled = count_rows_shuffled(
            spark,
            lambda: run_batches(
                job, tmp_path, create_dataframe(spark, "stat_updates", updates)
            ),
        )
    assert len(updates) <= rows_shuffled < 3.5 * len(updates)
    assert job.result().count() == 2 * len(updates)


@pytest.mark.parametrize("min_updates", [0, 6])
def test_flood_counts_are_exact_for_window_boundaries_and_edge_cases(
    spark, tmp_path, min_updates
):
    # Synthetic updates at and just before window boundaries near the epoch, with edge-case values, duplicates and a reused seq.
    boundaries = [datetime.fromtimestamp(300 * step, UTC) for step in range(-10, 10)]
    timestamps = [
        boundary - timedelta(microseconds=offset)
        for boundary in boundaries[2:]
        for offset in (0, 1)
    ] * 3
    values = zip(
        itertools.cycle([*"aaaaa", "", None]),
        timestamps,
        itertools.cycle([None, math.nan, 0.0, -0.0, 7.0]),
    )
    updates = [
        dict(seq=seq, player=name, received_at=timestamp, kills=kills)
        for seq, (name, timestamp, kills) in enumerate(values)
    ]
    updates.append(updates[0] | {"kills": 8.0})
    expected = []
    for player, start in itertools.product(["a", ""], boundaries):
        end = start + timedelta(minutes=10)
        kill_totals = [
            row["kills"]
            for row in updates
            if row["player"] == player and start <= row["received_at"] < end
        ]
        if kill_totals and len(kill_totals) >= min_updates:
            expected.append((player, start, len(kill_totals), len(set(kill_totals))))
    job = FloodWatch(spark, tmp_path, min_updates)
    run_batches(
        job,
        tmp_path,
        *(
            create_dataframe(spark, "stat_updates", rows)
            for rows in ([], updates[::2] * 2, updates[1::2], updates[:3])
        ),
    )
    assert expected
    assert_same_rows(job.result(), expected)
