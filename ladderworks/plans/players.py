"""Queries over the stored player records (``player_stats``): the dashboard, lookups and standings."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.analytics import (
    charts,
    dashboard,
    estimates,
    identity,
    lookups,
    standings,
)
from ladderworks.functions.metrics import filter_reportable
from ladderworks.jobs.dashboards import export_report, refresh_from_records
from ladderworks.session import work_folder
from ladderworks.sources.tables import read_table

DEFAULT_TIER = "Jasper 2"


def _read_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_stats")


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.with_panel_metrics(_read_player_stats(spark, data_dir))


def dashboard_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard panel for the stored players and return the KPI row."""
    return refresh_from_records(
        _read_player_stats(spark, data_dir), work_folder(spark, "dashboard")
    ).read("kpis")


def store_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored players as a dashboard CSV report and read it back."""
    return export_report(
        _read_player_stats(spark, data_dir), work_folder(spark, "report")
    ).read()


def positive_kd_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with a K/D above 1."""
    players = filter_reportable(_read_player_stats(spark, data_dir), "kd_ratio")
    return dashboard.positive_kd(players).select(
        "player", "tier", "kills", "deaths", "kd_ratio"
    )


def kd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players in 30 equal-width K/D bins."""
    return dashboard.kd_histogram(_players(spark, data_dir))


def player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 oldest records, formatted for display."""
    return dashboard.player_table(_players(spark, data_dir), "doc_id")


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the player table's display format, for pagination or export."""
    return dashboard.format_display_rows(_players(spark, data_dir), "doc_id")


def store_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player counts and mean metrics per tier from the store, before any updates are applied."""
    return dashboard.compare_tiers(_players(spark, data_dir))


def top_kd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players by K/D."""
    return dashboard.leaderboard(_players(spark, data_dir), "kd_ratio", "doc_id")


def top_headshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players by headshot percentage."""
    return dashboard.leaderboard(
        _players(spark, data_dir), "headshot_percentage", "doc_id"
    )


def top_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players by impact score."""
    return dashboard.leaderboard(_players(spark, data_dir), "impact_score", "doc_id")


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for both scatter charts."""
    return dashboard.scatter_points(_players(spark, data_dir))


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the accuracy chart's points into a 2D histogram."""
    return charts.build_density_grid(_read_player_stats(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of the accuracy chart with up to 50 points per tier."""
    return charts.sample_by_tier(_read_player_stats(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations for both scatter charts, overall and per league."""
    return charts.correlations(
        _read_player_stats(spark, data_dir), read_table(spark, data_dir, "tier_ladder")
    )


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup against the store by exact match on player name."""
    return lookups.resolve_lookups(
        read_table(spark, data_dir, "player_lookups"),
        _read_player_stats(spark, data_dir),
    )


def players_in_tier(
    spark: SparkSession, data_dir: str, tier: str = DEFAULT_TIER
) -> DataFrame:
    """Return the player records in the given tier."""
    return lookups.filter_by_tier(_read_player_stats(spark, data_dir), tier)


def top_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by kills."""
    return lookups.get_top_players_by_kills(_read_player_stats(spark, data_dir))


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose names differ only in case, whitespace padding or Unicode normalization form."""
    return identity.find_name_variants(_read_player_stats(spark, data_dir))


def tier_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three leaderboards for each tier."""
    return standings.build_tier_leaderboards(_read_player_stats(spark, data_dir))


def league_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and pooled K/D by tier, by league and overall."""
    return standings.league_rollup(
        _read_player_stats(spark, data_dir), read_table(spark, data_dir, "tier_ladder")
    )


def player_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's exact rank and percentile by impact score."""
    return standings.rank_by_impact(_read_player_stats(spark, data_dir))


def headshot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose headshot percentage is a high outlier within their tier."""
    return standings.headshot_outliers(_read_player_stats(spark, data_dir))


def leaderboard_pareto_fronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first five Pareto fronts of players across the three leaderboard metrics."""
    return standings.find_pareto_fronts(_read_player_stats(spark, data_dir))


def clipped_tier_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's baseline damage per kill, excluding outliers."""
    return standings.compute_clipped_baselines(_read_player_stats(spark, data_dir))


def approx_tier_kd_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate K/D percentiles for each tier."""
    return estimates.estimate_tier_kd_percentiles(_read_player_stats(spark, data_dir))
