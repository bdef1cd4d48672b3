"""Test history, audit, file and dashboard queries on small synthetic inputs against hand-calculated results."""

import json
from datetime import date
from math import inf, nan

import pytest

from ladderworks.jobs.dashboards import refresh_from_records
from ladderworks.plans.catalog import QUERIES
from ladderworks.schema import COUNTERS
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, at, create_dataframe, message, run_sql

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def build_update_log(fields: str, *rows: tuple) -> list[dict]:
    """Build updates numbered from 1, each delivered twice. The defaults are player ``a`` and Monday."""
    updates = [
        {"seq": seq, "player": "a", **dict(zip(fields.split(), row))}
        for seq, row in enumerate(rows, start=1)
    ]
    return [
        update | {"received_at": at(days=update.get("day", 0))} for update in updates
    ] * 2


def stored(fields: str, *rows: tuple) -> list[dict]:
    return [
        {"doc_id": doc_id, **dict(zip(fields.split(), row))}
        for doc_id, row in enumerate(rows)
    ]


def build_line_rows(id_column: str, *files: list[str]) -> list[dict]:
    """Build one row per line of each file, with file IDs starting at 1."""
    return [
        {id_column: file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines)
    ]


def test_non_finite_counter_clears_kd_and_zero_preserves_it(run):
    monday_rows = [(0, "a", 20, 10), (0, "b", 5, inf), (0, "c", 500, -inf)]
    updates = build_update_log(
        "day player kills deaths",
        *monday_rows,
        (1, "a", 90, 0),
        (1, "b", 1, 1),
        (2, "a", 30, inf),
    )
    expected = [
        (MONDAY, 3, 3, 2.0, 2.0, 1),
        (TUESDAY, 3, 0, 1.5, 2.0, 1),
        (WEDNESDAY, 3, 0, 1.0, 1.0, 0),
    ]
    assert_same_rows(run("daily_kpi_history", stat_updates=updates), expected)


def test_daily_leaderboards_break_ties_by_name_and_drop_nan_scores(run):
    updates = build_update_log(
        "day player kills assists damage",
        (0, "a", 1, 1, 1000),
        (0, "B", 1, 1, 1000),
        (1, "B", nan, 1, 1),
    )
    leaderboards_df = run("daily_leaderboard_history", stat_updates=updates)
    expected = [
        (MONDAY, 1, "B", 1.0, None),
        (MONDAY, 2, "a", 1.0, None),
        (TUESDAY, 1, "a", 1.0, 2),
    ]
    assert_same_rows(
        leaderboards_df.select(
            "received_day", "place", "player", "impact_score", "previous_place"
        ),
        expected,
    )


def test_version_history_distinguishes_null_from_nan_and_treats_reverts_as_new_versions(
    run,
):
    versions_df = run(
        "player_version_history",
        stat_updates=build_update_log(
            "day kills", (0, nan), (1, nan), (2, None), (3, nan)
        ),
    )
    expected = [
        (1, 1, nan, at(days=2), 2),
        (2, 3, None, at(days=3), 1),
        (3, 4, nan, None, 1),
    ]
    assert_same_rows(
        versions_df.select("version_no", "first_seq", "kills", "valid_to", "updates"),
        expected,
    )


def test_daily_gains_use_latest_tied_update_and_handle_counter_resets(run):
    rows = [
        (at(), 9, 9, 9),
        (at(), 10, 50, 40),
        (at(days=1), 12, 49, 45),
        (at(days=1), 99, inf, 1),
    ]
    updates = build_update_log(
        "sent_at matches kills deaths",
        *rows,
        (at(days=2), 1, 7, 6),
        (None, 500, 500, 500),
    )
    expected = [
        ("a", TUESDAY, MONDAY, False, 2.0, -1.0, 5.0),
        ("a", WEDNESDAY, TUESDAY, True, 1.0, 7.0, 6.0),
    ]
    assert_same_rows(run("daily_player_gains", stat_updates=updates), expected)


def test_recent_form_lookback_is_exactly_one_week(run):
    updates = build_update_log(
        "day matches kills deaths",
        (0, 1, 10, 5),
        (1, 2, nan, 5),
        (7, 3, 16, 5),
        (8, 4, 15, 9),
    )
    expected = [(1, "a", 1, 0.0, None), (3, "a", 1, 2.0, 6.0), (4, "a", 3, 1.0, None)]
    assert_same_rows(run("recent_form", stat_updates=updates), expected)


def test_tier_transitions_skip_null_and_unknown_tiers(run, empty_dir):
    low, high = run_sql(
        "SELECT tier FROM tier_ladder ORDER BY tier_rank LIMIT 2", empty_dir
    )["tier"].to_pylist()
    transitions_df = run(
        "tier_transitions",
        stat_updates=build_update_log(
            "tier", (low,), (None,), (f" {low}",), (high,), (low,), (high,)
        ),
    )
    assert_same_rows(transitions_df, [(low, high, 1, 2, 1), (high, low, -1, 1, 1)])


def test_merge_keeps_nan_and_stale_metrics_but_replace_does_not(run):
    updates = build_update_log(
        "kills deaths traded",
        (20, 10, 1),
        (None, None, nan),
        (30, 0, None),
        (30, 0, None),
    )
    assert_same_rows(
        run("merge_replace_diff", stat_updates=updates), [("a", "traded", nan, 2, 4, 2)]
    )
    assert_same_rows(
        run("stale_metrics_audit", stat_updates=updates),
        [("a", "kd_ratio", 2.0, 1, None)],
    )
    assert_same_rows(
        run("merge_latest", stat_updates=updates).select("traded", "kd_ratio"),
        [(nan, 2.0)],
    )
    assert_same_rows(
        run("replace_latest", stat_updates=updates).select("traded", "kd_ratio"),
        [(None, 30.0)],
    )


def test_quality_rules_skip_non_finite_counters(run):
    overrides = [
        {"kills": -inf},
        {"headshots": nan},
        {"headshots": 1.5},
        {"deaths": 10},
        {"deaths": 11},
        {"traded": -1},
    ]
    overrides += [{"damage": None, "player": None, "tier": "?"}]
    valid_update = {"player": "a", "received_at": at(), **dict.fromkeys(COUNTERS, 1)}
    updates = [
        valid_update | override | {"seq": seq} for seq, override in enumerate(overrides)
    ]
    assert_same_rows(
        run("counter_quality_report", stat_updates=updates * 2),
        [(MONDAY, 7, 1, 1, 2, 1, 1, 1, 1, 1)],
    )


def test_audits_report_rounding_and_metric_definition_differences(run):
    updates = build_update_log(
        "kills deaths", (1, 8), (-107, 40), (1, 3), (inf, 8), (5, 0), (5, 0.5)
    )
    expected = [(1, 0.125, 0.12, 0.13, 0.12), (2, -2.675, -2.67, -2.68, -2.68)]
    assert_same_rows(run("rounding_rule_audit", stat_updates=updates), expected)
    outcomes_df = run("metric_definition_gap", stat_updates=updates).filter(
        "metric = 'kd_ratio'"
    )
    expected = [
        ("rounding", 2),
        ("same", 1),
        ("no_input", 1),
        ("zero_skipped", 1),
        ("divisor", 1),
    ]
    assert_same_rows(outcomes_df.select("outcome", "updates"), expected)


def test_topic_audits_count_offset_gaps_duplicates_and_value_types(run):
    kills_by_offset = {3: nan, 4: "1,200", 7: True, 8: None, 10: "NaN"}
    messages = [
        message(offset, at(), player="a", kills=kills)
        for offset, kills in [*kills_by_offset.items(), (3, nan), (3, nan)]
    ]
    assert_same_rows(
        run("topic_partition_audit", stat_messages=messages),
        [(0, 7, 5, 1, 3, 10, 2, 3, 2)],
    )
    losses_df = run("parser_loss_audit", stat_messages=messages).filter(
        "counter_name IN ('kills', 'deaths')"
    )
    assert_same_rows(
        losses_df, [(MONDAY, "kills", 0, 2, 2, 1), (MONDAY, "deaths", 5, 0, 0, 0)]
    )
    type_counts_df = (
        run("message_schema_drift", stat_messages=messages)
        .filter("field_name = 'kills'")
        .select("kind", "messages")
    )
    assert_same_rows(
        type_counts_df, [("number", 1), ("string", 2), ("boolean", 1), ("null", 1)]
    )


def test_dynamic_json_parsing_preserves_values_of_each_type(run):
    fields = {
        "yes": True,
        "no": False,
        "list": [1, "two", None],
        "object": {"a": {"b": '"'}},
        "text": "[x]",
        "n": 1.5,
    }
    entries = run(
        "parse_json_dynamic", stat_messages=[message(1, at(), **fields)]
    ).collect()
    assert {
        entry.field_name: json.loads(entry.value_json) for entry in entries
    } == fields


def test_overflowed_percentage_ranks_first_on_leaderboard(run):
    players = stored(
        "player headshots kills",
        ("none", inf, 1),
        ("first", 1, 2),
        ("second", 2, 4),
        ("vast", 1e308, 1),
    )
    leaderboard_df = run("top_headshot", player_stats=players).select(
        "place", "player", "headshot_percentage"
    )
    assert_same_rows(
        leaderboard_df,
        [(1, "vast", inf), (2, "first", 50.0), (3, "second", 50.0), (4, "none", None)],
    )


def test_correlation_does_not_overflow_on_large_values(run):
    players = stored(
        "player kills deaths damage", ("a", 1, 1, 1), ("b", 2, 1, 4), ("c", 3, 1, 3e199)
    )
    correlations_df = run("metric_correlations", player_stats=players).select(
        "chart", "pearson", "spearman"
    )
    assert_same_rows(correlations_df, [("damage", round(3**0.5 / 2, 8), 1.0)])


def test_correlation_excludes_overflowed_points(run):
    collinear_rows = ("a", 1, 1, 1), ("b", 2, 1, 4), ("c", 3, 1, 9)
    players = stored(
        "player kills deaths headshots", *collinear_rows, ("vast", 1, 1, 1e308)
    )
    correlations_df = run("metric_correlations", player_stats=players).select(
        "chart", "pearson", "spearman"
    )
    assert_same_rows(correlations_df, [("accuracy", 1.0, 1.0)])


def test_parses_numbers_of_arbitrary_length(run):
    payload = b'{"player": "a", "kills": 1.%s, "deaths": %s}' % (
        b"0" * 2_000,
        b"9" * 2_000,
    )
    cleaned_df = run(
        "message_counters_clean",
        stat_messages=[message(1, at()) | {"payload": payload}],
    )
    assert_same_rows(cleaned_df.select("kills", "deaths"), [(1.0, inf)])


def test_scatter_points_and_mean_include_overflowed_percentage(run):
    players = stored(
        "player headshots kills deaths",
        ("none", inf, 3, 1),
        ("plain", 1, 2, 1),
        ("vast", 1e308, 1, 1),
    )
    points_df = run("scatter_points", player_stats=players).select(
        "player", "x", "kd_ratio"
    )
    assert_same_rows(points_df, [("plain", 50.0, 2.0), ("vast", inf, 1.0)])
    assert_same_rows(
        run("dashboard_store_job", player_stats=players), [(3, 2.0, inf, 3.0, 2)]
    )


def test_leaderboard_matches_top_kd_kpi_when_stored_kd_is_infinite(spark, tmp_path):
    columns = (
        "doc_id bigint, player string, kd_ratio double, headshot_percentage double"
    )
    rows = [
        (1, "a", inf, inf, 1.0, 1.0),
        (2, "b", 2.0, 10.0, 1.0, 1.0),
        (3, "c", nan, nan, 1.0, 1.0),
    ]
    records_df = create_dataframe(
        spark, f"{columns}, damage_per_kill double, impact_score double", rows
    )
    panels = refresh_from_records(records_df, str(tmp_path))
    assert_same_rows(panels.read("kpis"), [(3, 2.0, 10.0, 2.0, 1)])
    leaderboard_df = panels.read("top_kd_ratio").select("place", "player", "kd_ratio")
    assert_same_rows(leaderboard_df, [(1, "b", 2.0), (2, "a", None), (3, "c", None)])


def test_every_stats_file_row_is_cleaned_or_rejected(run):
    mixed_line = 'ann,"1,200",,junk,Flint 1,-1,inf,2.5,0,7'
    too_wide_line = "cy" + ",1" * 10
    lines = build_line_rows(
        "file_id",
        ["a,b,c,d,e,f,g,h,i,j", mixed_line, "bob,3", "", '"cut,1', too_wide_line],
        ["a,b", "dee,1"],
    )
    files = [
        {"file_id": file_id, "file_path": "stats.csv", "dropped_at": at()}
        for file_id in (1, 2)
    ]
    expected = [
        (1, 1, "ann", "Flint 1", 1200.0, nan, 0.0, -1.0, inf, 2.5, 0.0, 7.0),
        (1, 2, "bob", None, 3.0, *[nan] * 7),
    ]
    assert_same_rows(
        run("feed_counters_clean", feed_files=files, feed_lines=lines), expected
    )
    expected_rejected = [
        (1, 4, "unclosed_quote", '"cut,1'),
        (1, 5, "too_many_cells", too_wide_line),
    ]
    assert_same_rows(run("feed_rejected_rows", feed_lines=lines), expected_rejected)


def test_histogram_bins_are_per_report_and_include_lower_edge(run):
    lines = build_line_rows(
        "report_id",
        ["kd_ratio", "0", "0.3", "0.3", "0.29", "3", "NaN", "inf"],
        ["kd_ratio", "7", "7"],
    )
    non_empty_bins_df = run("report_kd_histogram", report_lines=lines).filter(
        "players > 0"
    )
    first_report_bins = [
        (1, 1, 0.0, 0.1, 1),
        (1, 3, 0.2, 0.3, 1),
        (1, 4, 0.3, 0.4, 2),
        (1, 30, 2.9, 3.0, 1),
    ]
    assert_same_rows(non_empty_bins_df, [*first_report_bins, (2, 1, 7.0, 7.0, 2)])


def test_report_queries_skip_panels_with_missing_columns(run):
    rows = ["a,Flint,1,9", "b,Flint,NaN,9", "c,Flint,1.25,", "d,,1.25,inf", "e,flint,,"]
    lines = build_line_rows(
        "report_id",
        ["player,tier,kd_ratio,damage_per_kill", *rows],
        ["player,tier", "z,Flint"],
    )
    expected_rankings = [
        (1, "c", 1.25),
        (2, "d", 1.25),
        (3, "a", 1.0),
        (4, "b", None),
        (5, "e", None),
    ]
    assert_same_rows(
        run("report_leaderboards", report_lines=lines),
        [(1, "kd_ratio", *ranking) for ranking in expected_rankings],
    )
    expected_tiers = [
        (1, "Flint", 3, 1.12, None, 9.0),
        (1, "flint", 1, None, None, None),
    ]
    assert_same_rows(run("report_tier_comparison", report_lines=lines), expected_tiers)
    expected_points = [(1, 1, "damage", "a", 9.0, 1.0, "Flint", None)]
    assert_same_rows(run("report_scatter_points", report_lines=lines), expected_points)


def test_missing_metrics_are_formatted_as_nan_and_excluded_from_tier_comparison(run):
    records = [
        ("a", "Flint", 1, 8, 1, 2.5),
        ("b", "Flint", inf, 1, 1, 1),
        ("c", "Flint", 3, 0, nan, 10.5),
    ]
    players = stored(
        "player tier kills deaths headshots damage",
        *records,
        ("d", None, 107, 40, None, None),
    )
    formatted_rows = [
        ("0.12", "100.0%", "2"),
        ("nan", "nan%", "nan"),
        ("nan", "nan%", "4"),
        ("2.67", "nan%", "nan"),
    ]
    metrics = "kd_ratio", "headshot_percentage", "damage_per_kill"
    for query_name, index_column, start_index in (
        ("format_metrics", "doc_id", 0),
        ("player_table", "row_no", 1),
    ):
        result_df = run(query_name, player_stats=players).select(index_column, *metrics)
        assert_same_rows(
            result_df,
            [
                (index, *values)
                for index, values in enumerate(formatted_rows, start=start_index)
            ],
        )
    assert_same_rows(
        run("store_tier_comparison", player_stats=players),
        [("Flint", 3, 0.12, 100.0, 3.0)],
    )
