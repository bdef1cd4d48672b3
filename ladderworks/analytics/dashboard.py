"""Dashboard datasets: KPIs, K/D distribution, scatter charts, player table, leaderboards and tier comparison.

The ``players`` argument holds metrics plus any other available columns. ``keys`` lists the grouping columns that
identify independent dashboards, so that thousands of uploaded reports can be processed by the same Spark jobs.
Null and NaN metrics are skipped everywhere. A metric that overflows from finite counters is treated as infinite,
except in the tier comparison, which skips it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.display import fixed_decimals, shown
from ladderworks.functions.metrics import guarded, reportable, with_metrics
from ladderworks.functions.numbers import (
    all_of,
    any_of,
    finite_or_null,
    is_finite,
    read_number,
)
from ladderworks.functions.rounding import to_hundredths, rounded_mean
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.columns import existing_columns, explode_variants
from ladderworks.operators.latest import merge_latest
from ladderworks.operators.ranks import top_rows, value_counts
from ladderworks.operators.skew import with_group_totals
from ladderworks.session import materialize

POSITIVE_KD = 1.0
HISTOGRAM_BINS = 30
TABLE_ROWS = 20
LEADERBOARD_SIZE = 5

TIER_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill")
PANEL_METRICS = (*TIER_METRICS, "impact_score")

# Player table columns, in display order.
DISPLAY_COLUMNS = ("player", *PANEL_METRICS, "tier", "kills", "deaths")

# The x-axis metric of each scatter chart. The y-axis is always K/D.
CHARTS = {"accuracy": "headshot_percentage", "damage": "damage_per_kill"}

# Maps each leaderboard metric to the counters displayed with it.
LEADERBOARD_COLUMNS = {
    "kd_ratio": ("kills", "deaths"),
    "headshot_percentage": ("kills", "headshots"),
    "impact_score": ("kills", "assists"),
}


class KpiCard(NamedTuple):
    """Display format of a KPI."""

    label: str
    decimals: int
    suffix: str = ""


KPI_CARDS = {
    "total_players": KpiCard("TOTAL PLAYERS", 0),
    "avg_kd": KpiCard("AVG K/D RATIO", 2),
    "avg_headshot": KpiCard("AVG HEADSHOT %", 1, "%"),
    "top_kd": KpiCard("TOP K/D RATIO", 2),
    "positive_kd": KpiCard("POSITIVE K/D", 0),
}


def with_panel_metrics(records: DataFrame) -> DataFrame:
    """Derive any dashboard metric columns that are missing from the records.

    Non-finite values in existing metric columns become null, because their source counters can no longer be validated.
    """
    existing_metrics = {
        name: finite_or_null(F.col(name))
        for name in existing_columns(records, PANEL_METRICS)
    }
    missing_metrics = (name for name in PANEL_METRICS if name not in existing_metrics)
    return with_metrics(
        records.withColumns(existing_metrics), reportable, *missing_metrics
    )


def merge_player_updates(updates: DataFrame) -> DataFrame:
    """Return each player's tier and ``TIER_METRICS`` after a field-level merge of the update log.

    Metrics are derived per update and merged like any other field, so a skipped metric keeps its previous value.
    """
    derived = with_metrics(filter_named_updates(updates), guarded, *TIER_METRICS)
    return merge_latest(derived, ["player"], F.col("seq"), ["tier", *TIER_METRICS])


def has_columns(players: DataFrame, *names: str) -> Column:
    """Return a predicate for rows whose dashboard has all the given columns, using ``layout`` for uploaded reports."""
    if "layout" in players.columns:
        return all_of(F.col(f"layout.{name}") > 0 for name in names)
    return F.lit(set(names) <= set(players.columns))


def kd_aggregates(kd_ratio: Column) -> list[Column]:
    """Return the ``avg_kd``, ``top_kd`` and ``positive_kd`` aggregates. The mean is over players, not a ratio of totals."""
    return [
        F.avg(kd_ratio).alias("avg_kd"),
        F.max(kd_ratio).alias("top_kd"),
        F.count_if(kd_ratio > POSITIVE_KD).alias("positive_kd"),
    ]


def _aggregate_kpis(players: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics = {
        name: (
            F.nanvl(name, F.lit(None))
            if name in players.columns
            else F.lit(None).cast("double")
        )
        for name in ("kd_ratio", "headshot_percentage")
    }
    return (
        players.withColumns(metrics)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_players"),
            F.avg("headshot_percentage").alias("avg_headshot"),
            *kd_aggregates(F.col("kd_ratio")),
        )
    )


def _kpi_columns(source: DataFrame) -> list[Column]:
    """Return the KPI columns. An average or maximum is 0 if its source column is missing, and null if it has no values."""
    has_kd = has_columns(source, "kd_ratio")
    has_headshots = has_columns(source, "headshot_percentage")
    return [
        F.coalesce("total_players", F.lit(0)).alias("total_players"),
        F.when(has_kd, F.col("avg_kd")).otherwise(0.0).alias("avg_kd"),
        F.when(has_headshots, F.col("avg_headshot"))
        .otherwise(0.0)
        .alias("avg_headshot"),
        F.when(has_kd, F.col("top_kd")).otherwise(0.0).alias("top_kd"),
        F.coalesce("positive_kd", F.lit(0)).alias("positive_kd"),
    ]


def kpis(players: DataFrame) -> DataFrame:
    """Return a single row with the five KPIs, even if the input is empty."""
    return _aggregate_kpis(players, ()).select(*_kpi_columns(players))


def compute_report_kpis(layouts: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Return the KPIs and available display columns of each uploaded report."""
    display_columns = F.concat_ws(
        ",", *(F.when(has_columns(layouts, name), name) for name in DISPLAY_COLUMNS)
    )
    return layouts.join(
        _aggregate_kpis(report_rows, ["report_id"]), "report_id", "left"
    ).select(
        "report_id", *_kpi_columns(layouts), display_columns.alias("display_columns")
    )


def kpi_cards(kpi_values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot each KPI row into five cards, numbered in display order, each with a label and formatted value.

    Means are first rounded to eight decimals so that floating-point summation order cannot change the text.
    """
    rounded_kpis = kpi_values.withColumns(
        {name: F.round(name, 8) for name in ("avg_kd", "avg_headshot")}
    )

    def build_card(card_no: int, name: str) -> dict[str, Column]:
        card = KPI_CARDS[name]
        value = F.col(name).cast("double")
        text = F.concat(
            fixed_decimals(F.coalesce(value, F.lit(math.nan)), card.decimals),
            F.lit(card.suffix),
        )
        return {
            "card_no": F.lit(card_no),
            "label": F.lit(card.label),
            "figure": value,
            "shown": text,
        }

    return rounded_kpis.select(
        *keys,
        explode_variants(
            build_card(i, name) for i, name in enumerate(KPI_CARDS, start=1)
        ),
    )


def positive_kd(players: DataFrame, threshold: float = POSITIVE_KD) -> DataFrame:
    """Return the players whose K/D is finite and strictly above the threshold."""
    return players.filter(is_finite("kd_ratio") & (F.col("kd_ratio") > threshold))


def kd_histogram(
    players: DataFrame, keys: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count players per equal-width bin between the minimum and maximum K/D, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. Values are binned in hundredths so that
    floating-point error cannot put a boundary value in the wrong bin.
    """
    counts = value_counts(players, keys, "kd_ratio").filter(is_finite("kd_ratio"))
    scaled = materialize(
        counts.select(*keys, "n", to_hundredths(F.col("kd_ratio")).alias("value"))
    )
    with_range = with_group_totals(
        scaled,
        keys,
        ["value"],
        low=F.min("value"),
        span=F.max("value") - F.min("value"),
    )
    low, span = F.col("low"), F.col("span")
    bin_no = F.when(
        span > 0,
        F.least(F.floor((F.col("value") - low) * bins / span) + 1, F.lit(bins)),
    ).otherwise(1)
    bin_counts = with_range.groupBy(
        *keys, low, span, bin_no.cast("int").alias("bin_no")
    ).agg(F.sum("n").alias("players"))
    # The collected map has at most ``bins`` entries.
    by_bin = F.map_from_entries(F.collect_list(F.struct("bin_no", "players")))
    histograms = bin_counts.groupBy(*keys, low, span).agg(by_bin.alias("by_bin"))

    def bin_edge(edge_index: Column) -> Column:
        return F.round((low + span * edge_index / bins) / 100, 6)

    return histograms.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *keys,
        "bin_no",
        bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
        bin_edge(F.col("bin_no")).alias("upper_edge"),
        F.coalesce(F.col("by_bin")[F.col("bin_no")], F.lit(0)).alias("players"),
    )


def scatter_points(players: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the scatter chart points, with ``tier`` for marker colour and ``kills`` for marker size."""
    if dict(players.dtypes).get("kills") == "string":
        players = players.withColumn(
            "kills", finite_or_null(read_number(F.col("kills")))
        )
    charts = explode_variants(
        {"chart": F.lit(chart), "x": F.col(x_metric), "y": F.col("kd_ratio")}
        for chart, x_metric in CHARTS.items()
        if x_metric in players.columns
    )
    return (
        players.select("*", charts)
        .filter(F.isnotnull("x") & ~F.isnan("x") & is_finite("y"))
        .select(
            *keys,
            "chart",
            *existing_columns(players, ["player"]),
            "x",
            F.col("y").alias("kd_ratio"),
            *existing_columns(players, ["tier", "kills"]),
        )
    )


def get_finite_points(records: DataFrame) -> DataFrame:
    """Return the scatter points usable for line fitting, excluding those that overflowed to infinity."""
    return scatter_points(with_panel_metrics(records)).filter(is_finite("x"))


def format_display_rows(players: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the available display columns. Ratios are formatted as text, with ``nan`` for nulls."""
    ratios = existing_columns(players, TIER_METRICS)
    filled = players.withColumns(
        {name: F.coalesce(name, F.lit(math.nan)) for name in ratios}
    )
    formatted = filled.withColumns({name: shown(name) for name in ratios})
    return formatted.select(*leading_cols, *existing_columns(players, DISPLAY_COLUMNS))


def player_table(
    players: DataFrame,
    order_col: str,
    keys: Sequence[str] = (),
    limit: int = TABLE_ROWS,
) -> DataFrame:
    """Return the first ``limit`` players by ``order_col``, formatted for display."""
    return format_display_rows(
        top_rows(players, [order_col], limit, keys, place="row_no"), *keys, "row_no"
    )


def leaderboard(
    players: DataFrame,
    metric: str,
    order_col: str,
    keys: Sequence[str] = (),
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top players by a metric. Ties are broken by ascending ``order_col``; null and NaN values rank last."""
    scored = players.withColumn(metric, F.nanvl(metric, F.lit(None)))
    return top_rows(scored, [F.desc_nulls_last(metric), order_col], limit, keys).select(
        *keys,
        "place",
        *existing_columns(players, ["player"]),
        metric,
        shown(metric).alias("shown"),
        *existing_columns(players, LEADERBOARD_COLUMNS[metric]),
    )


def compare_tiers(
    players: DataFrame, keys: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Return the player count and metric means per tier. Means are rounded to two decimals by default."""
    metrics = existing_columns(players, TIER_METRICS)
    mean = rounded_mean if rounded else F.avg
    return (
        players.filter(F.isnotnull("tier"))
        .withColumns({name: finite_or_null(F.col(name)) for name in metrics})
        .groupBy(*keys, "tier")
        .agg(
            F.count("*").alias("players"),
            *(mean(F.col(name)).alias(name) for name in metrics),
        )
    )


def _filter_by_available_columns(players: DataFrame, *names: str) -> DataFrame:
    return players.filter(has_columns(players, *names))


def build_leaderboards(
    players: DataFrame,
    order_col: str,
    keys: Sequence[str] = (),
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Compute ``place``, ``player`` and ``score`` in one pass for every ``board`` whose metric the dashboard has."""
    metrics = existing_columns(players, LEADERBOARD_COLUMNS)
    boards = explode_variants(
        {"board": F.lit(metric), "score": F.nanvl(metric, F.lit(None))}
        for metric in metrics
    )
    has_board_metric = any_of(
        (F.col("board") == metric) & has_columns(players, metric) for metric in metrics
    )
    entries = players.select("*", boards).filter(has_board_metric)
    top_entries = top_rows(
        entries, [F.desc_nulls_last("score"), order_col], limit, [*keys, "board"]
    )
    return top_entries.select(*keys, "board", "place", "player", "score")


def build_tier_panel(players: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the tier comparison for dashboards that have both a tier and a K/D column."""
    return compare_tiers(
        _filter_by_available_columns(players, "tier", "kd_ratio"), keys
    )


def panels(
    players: DataFrame, order_col: str, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return all panels below the KPI row, keyed by name. A panel is omitted for dashboards that lack its metric."""
    result, columns = {}, set(players.columns)
    if columns & set(DISPLAY_COLUMNS):
        result["player_table"] = player_table(players, order_col, keys)
    if "kd_ratio" in columns:
        result["kd_histogram"] = kd_histogram(players, keys)
        if columns & set(CHARTS.values()):
            result["scatter_points"] = scatter_points(players, keys)
        if "tier" in columns:
            result["tier_comparison"] = build_tier_panel(players, keys)
    for metric in existing_columns(players, LEADERBOARD_COLUMNS):
        result[f"top_{metric}"] = leaderboard(
            _filter_by_available_columns(players, metric), metric, order_col, keys
        )
    return result
