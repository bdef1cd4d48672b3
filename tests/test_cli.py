"""Test the CLI using CSV files on disk."""

import json
import os
from pathlib import Path

import pytest

from ladderworks.cli import main
from ladderworks.plans.catalog import QUERIES
from ladderworks.schema import FIELDS
from ladderworks.sources.stores import SnapshotStore
from ladderworks.streaming.alerts import RollbackWatch
from ladderworks.streaming.consumers import ZeroSafeConsumer
from ladderworks.streaming.csv_folder import CsvFolderLoader
from tests.support import assert_same_rows, at, create_dataframe


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@name`` to a path under ``tmp_path``."""

    def run_command(command: str, *extra_args: str) -> None:
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
            + list(extra_args)
        )

    return run_command


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a stats file to ``@drop`` and sets its modification time to the given hour."""
    (tmp_path / "drop").mkdir()

    def write_csv(
        name: str, hour: int, *rows: str, header: str = ",".join(FIELDS)
    ) -> None:
        path = tmp_path / "drop" / name
        path.write_text("\n".join([header, *rows]) + "\n")
        os.utime(path, (at(hours=hour).timestamp(),) * 2)

    return write_csv


def test_builds_dashboard_from_published_files_and_manual_messages(
    spark, tmp_path, run, drop
):
    drop("later.csv", 2, 'ana,5,1,8,Gold,1,20,2,10,"3,000"')
    drop("earlier.csv", 1, "ana,1,1,1,Iron,1,1,1,1,1", "bo,4,1,6,Gold,1,12,1,0,1800")
    run("publish --files @drop --topic @topic --output @unpublished")
    run(
        "send --topic @topic",
        json.dumps({"player": "cy", "kills": 30, "deaths": 3}),
        "no json",
    )
    run("consume guarded --topic @topic --store @guarded --checkpoint @first --once")
    run("dashboard --consumer guarded --store @guarded --output @panels")
    leaderboard_df = (
        SnapshotStore(spark, tmp_path / "panels")
        .read("top_kd_ratio")
        .select("place", "player", "shown")
    )
    assert_same_rows(
        leaderboard_df, [(1, "cy", "10.00"), (2, "ana", "2.00"), (3, "bo", None)]
    )

    run(
        "consume zero-safe --topic @topic --store @zero-safe --checkpoint @second --since 2025-01-01 --once"
    )
    records_df = (
        ZeroSafeConsumer(spark, tmp_path / "zero-safe")
        .result()
        .select("player", "kd_ratio")
    )
    assert_same_rows(records_df, [("cy", 10.0), ("ana", 2.0), ("bo", 12.0)])


def test_store_compact_result_and_lookup_commands(spark, tmp_path, run, capsys):
    for kills in (10, 30):
        run(
            "send --topic @topic",
            json.dumps({"player": "ana", "kills": kills, "deaths": 4}),
        )
    run(
        "consume guarded --topic @topic --store @store --checkpoint @checkpoint --batch-limit 1 --once"
    )
    part_dirs = set((tmp_path / "store" / "players").iterdir())
    assert len(part_dirs) == 2

    run("compact guarded --store @store")
    listed_dirs = set(map(Path, capsys.readouterr().out.splitlines()))
    assert part_dirs <= listed_dirs and all(folder.exists() for folder in listed_dirs)
    run("result guarded --store @store --output @players")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/players").select("player", "kd_ratio"),
        [("ana", 7.5)],
    )
    run("lookup guarded ana --store @store")
    assert "kd_ratio|7.5" in capsys.readouterr().out.replace(" ", "")


def test_dashboard_exits_without_writing_when_store_is_missing(tmp_path, run):
    with pytest.raises(SystemExit, match="no store"):
        run("dashboard --consumer guarded --store @nowhere --output @panels")
    assert not (tmp_path / "panels").exists()


def test_run_all_executes_full_pipeline(run, drop, capsys):
    drop("only.csv", 1, "ana,5,1,8,Gold,1,20,2,10,3000")
    run("run-all --files @drop --output @flow")
    assert "|Gold|1|2.0|40.0|150.0|" in capsys.readouterr().out.replace(" ", "")


def test_validate_reports_status_of_each_file(spark, tmp_path, run, drop):
    drop("first.csv", 1, "ana")
    drop("again.csv", 2, "ana")
    drop("narrow.csv", 3, header="player;kills")
    run("validate --files @drop --output @verdicts")
    validation_df = spark.read.parquet(f"{tmp_path}/verdicts").selectExpr(
        "status", "short_rows", "resend_of IS NOT NULL"
    )
    assert_same_rows(
        validation_df, [("ok", 1, False), ("ok", 1, True), ("wrong_width", 0, False)]
    )


def test_load_folder_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, run, drop
):
    command = "load-folder --files @drop --store @store --checkpoint @checkpoint --files-per-batch 1 --once"
    drop("new.csv", 1_000, "ana,1,1,1,Iron", "", "ana,1,1,1,Gold")
    run(command)
    drop("old.csv", 1, "ana,1,1,1,Tin", "bo")
    run(command)
    players_df = (
        CsvFolderLoader(spark, tmp_path / "store")
        .result()
        .select("player", "line_no", "tier", "times_seen")
    )
    assert_same_rows(players_df, [("ana", 3, "Gold", 3), ("bo", 2, None, 1)])


def test_builds_dashboards_from_uploaded_reports(spark, tmp_path, run, drop):
    drop("upload.csv", 1, "1.5,ana", "0.5,bo", header="kd_ratio,player")
    run("report-dashboards --files @drop --output @panels")
    panels = SnapshotStore(spark, tmp_path / "panels")
    (row,) = panels.read("kpis").join(panels.read("reports"), "report_id").collect()
    assert (row.file_path.rsplit("/")[-1], row.avg_kd, row.display_columns) == (
        "upload.csv",
        1.0,
        "player,kd_ratio",
    )


def test_watch_initializes_state_from_stored_records(spark, tmp_path, run):
    create_dataframe(
        spark, "player_stats", [{"player": "ana", "matches": 9}]
    ).write.parquet(f"{tmp_path}/records")
    create_dataframe(
        spark, "stat_updates", [{"seq": 1, "player": "ana", "matches": 2}]
    ).write.parquet(f"{tmp_path}/updates")
    run(
        "watch rollbacks --updates @updates --records @records --store @store --checkpoint @checkpoint --once"
    )
    assert_same_rows(
        RollbackWatch(spark, tmp_path / "store").result(),
        [(1, "ana", 2.0, 9.0, None, "reset")],
    )


def test_runs_query_by_name(spark, tmp_path, run, awkward_dir):
    run("query top_kd --output @result --tables", awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_docs_list_every_query_with_its_docstring():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []
