"""Test the publishing, player store and dashboard jobs."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ladderworks.analytics import dashboard, lookups
from ladderworks.ingest.ladder import MAX_TIERS, join_ladder, collect_tiers_by_rank
from ladderworks.jobs.dashboards import refresh_from_records, refresh_from_reports
from ladderworks.jobs.end_to_end import run_pipeline
from ladderworks.jobs.player_store import PlayerStore, compact_updates
from ladderworks.jobs.publishing import publish_files
from ladderworks.plans import files_sql, players_sql
from ladderworks.plans.players import players_in_tier, top_kd
from ladderworks.plans.updates import updates_republish
from ladderworks.schema import COUNTERS, FIELDS, MESSAGE_FIELDS
from ladderworks.sources.tables import read_table, write_table
from ladderworks.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    get_physical_plan,
    count_rows_read,
    run_sql,
    values_equal,
    settings_of,
    to_tuples,
)

HEADER = ",".join(FIELDS)


def build_line_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    ]


def test_publishing_reports_rejected_files_and_rows(spark, tmp_path):
    rows = ['a,1,2,3,,5,"1,155",7,junk', "", 'b,"12,4', "c" + "," * 10, ",1"]
    lines_df = create_dataframe(
        spark,
        "feed_lines",
        build_line_rows(
            {1: [HEADER, *rows], 2: ["too,narrow", "d,1"], 9: [HEADER, "e"]}
        ),
    )
    files_df = create_dataframe(
        spark,
        "feed_files",
        [(file_id, f"{file_id}.csv", at()) for file_id in (1, 2, 3)],
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    rejected = publish_files(files_df, lines_df, topic, f"{tmp_path}/report")
    assert_same_rows(
        rejected.files.select("file_id", "fault"), [(2, "wrong_width"), (3, "missing")]
    )
    assert_same_rows(
        rejected.rows,
        [(1, 3, "unclosed_quote", rows[2]), (1, 4, "too_many_cells", rows[3])],
    )
    first, second = sorted(
        (json.loads(row.payload) for row in topic.read().collect()),
        key=lambda m: m["timestamp"],
    )
    assert first == dict(
        zip(
            MESSAGE_FIELDS, ["a", 1, 2, 3, None, 5, 1155, 7, 0, "NaN", at().timestamp()]
        )
    )
    assert (second["player"], second["timestamp"]) == (None, at().timestamp() + 0.5)


def test_publishing_preserves_duplicates_and_handles_malformed_input(spark, tmp_path):
    # Synthetic files covering a duplicate header, a duplicate listing, a null header, a missing header and a null ID.
    edge_case_rows = [
        (1, 0, HEADER),
        (4, 1, "d"),
        (None, 0, HEADER),
        (None, 1, "e"),
        (2, None, "f"),
        (2, -1, "g"),
    ]
    lines_df = create_dataframe(
        spark,
        "feed_lines",
        build_line_rows({1: [HEADER, "a", None], 2: [HEADER, "b"], 3: [None, "c"]})
        + edge_case_rows,
    )
    files_df = create_dataframe(
        spark,
        "feed_files",
        [(file_id, f"{file_id}.csv", at()) for file_id in (1, 2, 2, 3, 4, None)],
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    assert (
        publish_files(
            files_df, lines_df.limit(0), topic, f"{tmp_path}/empty"
        ).files.count()
        == 6
    )
    rejected = publish_files(files_df, lines_df, topic, f"{tmp_path}/report")
    assert_same_rows(
        rejected.files.select("file_id", "fault"),
        [(3, "missing"), (4, "missing"), (None, "missing")],
    )
    assert_same_rows(rejected.rows, [])
    assert_same_rows(topic.read().select("message_key"), [(b"a",), (b"b",)] * 2)


def test_publishing_scans_lines_only_twice(spark, tmp_path):
    lines_by_file = {file_id: [HEADER, *["a"] * 200] for file_id in range(100)}
    lines_df = write_table(
        create_dataframe(spark, "feed_lines", build_line_rows(lines_by_file)),
        f"{tmp_path}/lines",
    )
    files_df = create_dataframe(
        spark,
        "feed_files",
        [(file_id, f"{file_id}.csv", at()) for file_id in lines_by_file],
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    assert (
        count_rows_read(
            spark,
            lambda: publish_files(files_df, lines_df, topic, f"{tmp_path}/report"),
        )
        < 2.1 * lines_df.count()
    )
    assert topic.read().count() == 20_000


def test_republished_updates_round_trip_in_order(spark, data_dir):
    sql = "SELECT DISTINCT *, epoch_us(sent_at) / 1e6 AS timestamp FROM stat_updates WHERE player IS NOT NULL"
    updates = sorted(
        run_sql(sql, data_dir).to_pylist(), key=lambda update: update["seq"]
    )
    messages = sorted(updates_republish(spark, data_dir).collect())
    positions_by_key = defaultdict(list)
    for update, message in zip(updates, messages, strict=True):
        expected = {
            name: update[name] for name in MESSAGE_FIELDS if update[name] is not None
        }
        actual = json.loads(message.payload)
        assert (message.seq, message.message_key) == (update["seq"], update["player"])
        assert message.field_names.split(",") == sorted(expected) == sorted(actual)
        assert all(
            values_equal(
                float(actual[name]) if name in COUNTERS else actual[name],
                expected[name],
            )
            for name in expected
        )
        positions_by_key[message.message_key].append(
            (message.partition_no, message.log_offset)
        )
    assert all(
        positions == sorted(positions) and positions[0][0] == positions[-1][0]
        for positions in positions_by_key.values()
    )
    assert len(
        {position for positions in positions_by_key.values() for position in positions}
    ) == len(messages)


def test_republishing_all_files_does_not_change_pipeline_result(
    spark, awkward_dir, tmp_path
):
    files_df, lines_df = (
        read_table(spark, awkward_dir, name) for name in ("feed_files", "feed_lines")
    )
    run_pipeline(files_df, lines_df, str(tmp_path))
    rerun_df = run_pipeline(files_df, lines_df, str(tmp_path))
    assert_same_rows(
        rerun_df, run_sql(files_sql.CSV_TO_DASHBOARD_JOB, awkward_dir), tolerance=1e-12
    )
    messages_per_run = run_sql(files_sql.CSV_PUBLISH_JOB, awkward_dir).num_rows
    assert FolderTopic(spark, tmp_path / "topic").read().count() == 2 * messages_per_run


def test_updates_with_null_player_are_quarantined(spark, tmp_path):
    store = PlayerStore(spark, tmp_path)
    updates_df = create_dataframe(
        spark, "stat_updates", [{"seq": 1, "kills": 3}] * 2 + [{"seq": 2, "player": ""}]
    )
    store.apply(updates_df, "first")
    store.apply(updates_df, "again")
    assert_same_rows(store.quarantine.read().select("seq", "kills"), [(1, 3.0)])
    assert_same_rows(
        lookups.find_player(store.players.read(), "").select("player"), [("",)]
    )


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compact_updates(read_table(spark, awkward_dir, "stat_updates"))
    assert get_physical_plan(compacted_df).count("FileScan") == 1
    assert_same_rows(compact_updates(compacted_df.drop("supplies")), compacted_df)


def test_refreshed_panels_match_reference_sql_and_replace_previous_snapshot(
    spark, awkward_dir, tmp_path
):
    players_df = read_table(spark, awkward_dir, "player_stats")
    refresh_from_records(players_df.limit(3), tmp_path)
    panels = refresh_from_records(players_df, tmp_path)
    sql_by_panel = {
        "kpis": players_sql.DASHBOARD_STORE_JOB,
        "kd_histogram": players_sql.KD_HISTOGRAM,
        "scatter_points": players_sql.SCATTER_POINTS,
        "player_table": players_sql.PLAYER_TABLE,
        "top_kd_ratio": players_sql.TOP_KD,
        "top_headshot_percentage": players_sql.TOP_HEADSHOT,
        "top_impact_score": players_sql.TOP_IMPACT,
    }
    assert set(panels.names()) == {*sql_by_panel, "tier_comparison", "kpi_cards"}
    assert panels.read("kpi_cards").filter(
        "label = 'TOTAL PLAYERS'"
    ).first().shown == str(players_df.count())
    for name, sql in sql_by_panel.items():
        assert_same_rows(panels.read(name), run_sql(sql, awkward_dir), tolerance=1e-12)


def test_report_refresh_skips_panels_with_missing_columns(spark, tmp_path):
    full_report_rows = ["a,Gold,2.0,40,150", "b,Gold,1.0,20,140", "c,Iron,0.5,20,180"]
    full_report_rows += ["d,Iron,2,,100", "e,,3,50,120", "f,Gold,NaN,10,160"]
    reports = {
        1: [
            "player,tier,kd_ratio,headshot_percentage,damage_per_kill",
            *full_report_rows,
        ],
        2: ["impact_score,player,tier", "7.25,g,Gold"],
        3: ["kd_ratio"],
    }
    panels = refresh_from_reports(
        create_dataframe(spark, "report_lines", build_line_rows(reports)), tmp_path
    )
    expected_kpis = [
        (1, 6, 1.7, 28.0, 3.0, 3),
        (2, 1, 0.0, 0.0, 0.0, 0),
        (3, 0, None, 0.0, None, 0),
    ]
    assert_same_rows(panels.read("kpis").drop("display_columns"), expected_kpis)
    expected_tiers = [
        (1, "Gold", 3, 1.5, 23.33, 150.0),
        (1, "Iron", 2, 1.25, 20.0, 140.0),
    ]
    assert_same_rows(panels.read("tier_comparison"), expected_tiers)
    expected_leaderboards = {
        "top_kd_ratio": "eadbc",
        "top_headshot_percentage": "eabcf",
        "top_impact_score": "g",
    }
    for name, players in expected_leaderboards.items():
        assert (
            "".join(
                row.player
                for row in panels.read(name).orderBy("report_id", "place").collect()
            )
            == players
        )
    non_empty_bins_df = (
        panels.read("kd_histogram")
        .filter("players > 0")
        .select("report_id", "bin_no", "players")
    )
    assert_same_rows(non_empty_bins_df, [(1, 1, 1), (1, 7, 1), (1, 19, 2), (1, 30, 1)])
    point_counts_df = (
        panels.read("scatter_points").groupBy("report_id", "chart").count()
    )
    assert_same_rows(point_counts_df, [(1, "accuracy", 4), (1, "damage", 5)])
    assert panels.read("player_table").count() == 7


def test_builds_panels_from_partial_schema(spark):
    players_df = create_dataframe(
        spark,
        "no int, player string, kd_ratio double",
        [(1, "a", math.nan), (2, "b", 1.5), (3, "c", 1.5)],
    )
    panels = dashboard.panels(players_df, "no")
    assert set(panels) == {"player_table", "kd_histogram", "top_kd_ratio"}
    assert to_tuples(dashboard.kpis(players_df)) == [(3, 1.5, 0.0, 1.5, 2)]
    assert_same_rows(
        panels["top_kd_ratio"],
        [(1, "b", 1.5, "1.50"), (2, "c", 1.5, "1.50"), (3, "a", None, None)],
    )
    assert_same_rows(
        panels["kd_histogram"],
        [(bin_no, 1.5, 1.5, 2 * (bin_no == 1)) for bin_no in range(1, 31)],
    )


def test_filters_and_projections_are_pushed_down(spark, awkward_dir):
    assert "EqualTo(tier,Jasper 2)" in get_physical_plan(
        players_in_tier(spark, awkward_dir)
    )
    assert (
        "struct<player:string,kills:double,deaths:double,doc_id:bigint>"
        in get_physical_plan(top_kd(spark, awkward_dir))
    )


def test_ladder_is_broadcast_or_collected_only_within_size_limits(spark, awkward_dir):
    players_df, ladder_df = (
        read_table(spark, awkward_dir, name) for name in ("player_stats", "tier_ladder")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_ladder(players_df, ladder_df, "left")
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "BroadcastHashJoin" not in get_physical_plan(
            join_ladder(players_df, ladder_df, "left")
        )
    with pytest.raises(ValueError, match="at most"):
        collect_tiers_by_rank(
            spark.range(MAX_TIERS + 1).select(F.col("id").alias("tier_rank"))
        )
