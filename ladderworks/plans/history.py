"""Queries that track changes in player records and update traffic over time."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.analytics import estimates, history, identity, lookups
from ladderworks.session import work_folder
from ladderworks.sources.tables import read_table, write_table


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_updates")


def recently_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 players whose current records have the latest send times."""
    return lookups.get_latest_records(
        read_table(spark, data_dir, "player_stats"), _updates(spark, data_dir)
    )


def player_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to the player's record as of the request time."""
    requests, player_stats = (
        read_table(spark, data_dir, name) for name in ("player_lookups", "player_stats")
    )
    return lookups.resolve_lookups_as_of(
        requests, player_stats, _updates(spark, data_dir)
    )


def player_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with one version per change in a record's values."""
    return write_table(
        history.versions(_updates(spark, data_dir)),
        work_folder(spark, "version-history"),
    )


def daily_player_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's daily deltas for matches, kills and deaths."""
    return history.compute_daily_deltas(_updates(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's trailing seven-day K/D for each update."""
    return history.recent_form(_updates(spark, data_dir))


def daily_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day snapshots of the K/D KPIs."""
    return history.compute_daily_kpis(_updates(spark, data_dir))


def daily_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of the impact score leaderboard."""
    return history.build_daily_leaderboard(_updates(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotions and demotions between each pair of tiers."""
    return history.count_tier_transitions(
        _updates(spark, data_dir), read_table(spark, data_dir, "tier_ladder")
    )


def tier_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the player count per tier for each of the next 12 weeks."""
    return history.forecast_tiers(
        _updates(spark, data_dir), read_table(spark, data_dir, "tier_ladder")
    )


def renamed_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of renamed players by matching on identical counter totals."""
    return identity.find_renamed_players(_updates(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active player counts."""
    return estimates.active_players(_updates(spark, data_dir))


def approx_returning_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention: how many of each week's players are active in each later week."""
    return estimates.returning_players(_updates(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of send-to-receive latency."""
    return estimates.estimate_delivery_lag(_updates(spark, data_dir))


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: players who account for at least 1% of a day's deliveries."""
    return estimates.find_heavy_hitters(_updates(spark, data_dir))
