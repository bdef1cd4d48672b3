"""Test reading and writing CSV reports against hand-computed values."""

import csv
import math
from pathlib import Path

import pytest
from ladderworks.cli import main
from ladderworks.jobs.dashboards import export_report
from tests.support import create_dataframe, settings_of, to_tuples


def report(spark, *lines: str):
    return create_dataframe(
        spark,
        "report_lines",
        [(1, line_no, line) for line_no, line in enumerate(lines)],
    )


def test_export_preserves_names_and_order_and_overwrites_previous_export(
    spark, tmp_path
):
    # Synthetic names that CSV readers often parse incorrectly.
    names = [
        " pad ",
        "a,b",
        '"q"',
        'a""',
        "back\\",
        '\\"',
        "l\nf",
        "c\rr",
        "c\r\nl",
        "\n",
        "NA",
        "null",
        "#x",
        "é",
    ]
    records = [
        {"player": name, "tier": "", "kills": 1e21, "deaths": 8, "assists": math.nan}
        for name in names
    ]
    stats_df = create_dataframe(
        spark,
        "player_stats",
        [record | {"doc_id": -i} for i, record in enumerate(reversed(records))],
    )
    assert export_report(stats_df.limit(0), str(tmp_path)).read().isEmpty()
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = export_report(stats_df, str(tmp_path))
        rows = to_tuples(
            export.read()
            .orderBy("row_no")
            .select("row_no", "player", "kd_ratio", "tier", "assists")
        )
    assert rows == [
        (row_no, name, 1.25e20, None, None)
        for row_no, name in enumerate(names, start=1)
    ]
    part_files = sorted(Path(export.folder()).glob("part-*"))
    players = []
    for path in part_files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            players += [row["player"] for row in csv.DictReader(csv_file)]
    assert len(part_files) > 1 and players == names
