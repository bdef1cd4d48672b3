"""Skill models: league prediction, impact weight fitting and imputation of missing headshot percentages."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.metrics import (
    ASSIST_WEIGHT,
    DAMAGE_UNIT,
    DAMAGE_WEIGHT,
    KILL_WEIGHT,
    has_min_matches,
)
from ladderworks.functions.numbers import finite_or_null, is_finite
from ladderworks.ingest.ladder import join_ladder, collect_tiers_by_rank
from ladderworks.models.features import RATES, in_test_fold, per_match_rates
from ladderworks.models.moments import LinearFit
from ladderworks.operators.skew import salted_join
from ladderworks.schema import double_columns_ddl
from ladderworks.sources.tables import create_small_dataframe

# Training values are clipped to these quantiles to limit the influence of outliers.
_CLIP_QUANTILES = (0.01, 0.99)

# Prior strengths, in number of players, for shrinking estimates towards the global value.
_TIER_PRIOR = 3
_WEIGHTS_PRIOR = 20


def _nearest_league(rank: Column, ladder: DataFrame) -> Column:
    """Return the league of the ladder tier closest to ``rank``."""
    tiers = collect_tiers_by_rank(ladder)
    league_cases = (
        F.when(rank <= (lower.tier_rank + upper.tier_rank) / 2, lower.league)
        for lower, upper in pairwise(tiers)
        if lower.league != upper.league
    )
    return F.coalesce(*league_cases, F.lit(tiers[-1].league))


def predict_leagues(player_stats: DataFrame, ladder: DataFrame) -> DataFrame:
    """Return each established player's actual league and the league predicted from their per-match rates.

    Leagues are ordinal, so this regresses tier rank on the rates and takes the nearest tier's league. To measure
    accuracy, 20% of ranked players are excluded from training and marked ``held_out``.
    """
    players = join_ladder(per_match_rates(player_stats), ladder, "left")
    players = players.withColumn("held_out", F.isnotnull("league") & in_test_fold())
    training = players.filter(F.isnotnull("league") & ~F.col("held_out"))
    fit = LinearFit.of(
        training.withColumn("rank", F.col("tier_rank").cast("double")), RATES, "rank"
    )
    predicted = (
        _nearest_league(F.col("rank"), ladder)
        if fit.moments.count
        else F.lit(None).cast("string")
    )
    return players.withColumn("rank", fit.prediction()).select(
        "player", "league", "held_out", predicted.alias("predicted_league")
    )


def fit_impact_weights(player_stats: DataFrame, ladder: DataFrame) -> DataFrame:
    """Regress tier rank on per-match kills, assists and damage, and compare the fit with the preset weights.

    All outputs except the player count are null if the fit is not unique or tier rank is constant.
    """
    units = {"kills": 1, "assists": 1, "damage": DAMAGE_UNIT}
    players = (
        join_ladder(player_stats.filter(is_finite(*units) & has_min_matches()), ladder)
        .withColumns(
            {
                name: F.try_divide(F.col(name) / unit, "matches")
                for name, unit in units.items()
            }
        )
        .withColumn("rank", F.col("tier_rank").cast("double"))
    )
    fit = LinearFit.of(players, list(units), "rank")
    r_squared = fit.explained_by(fit.weights)
    summary = {
        "intercept": fit.intercept,
        **{
            f"{name}_weight": weight
            for name, weight in zip(units, fit.weights.tolist())
        },
        "r_squared": r_squared,
        "preset_r_squared": min(
            fit.explained_by([KILL_WEIGHT, ASSIST_WEIGHT, DAMAGE_WEIGHT]), r_squared
        ),
    }
    is_determined = fit.is_unique and fit.moments.deviations[-1] > 0
    row = (
        fit.moments.count,
        *(value if is_determined else None for value in summary.values()),
    )
    return create_small_dataframe(
        player_stats.sparkSession,
        f"players bigint, {double_columns_ddl(summary)}",
        [row],
    )


def estimate_headshots(player_stats: DataFrame) -> DataFrame:
    """Estimate each established player's headshot percentage from their tier and other counters.

    The estimate is the tier's smoothed mean plus a linear correction for how the player's ratios deviate from the
    tier means. Missing ratios add no correction, and unknown tiers fall back to the global median. 20% of players
    with known headshots are excluded from training and marked ``held_out``.
    """
    ratios = {
        **{
            f"{name}_rate": F.try_divide(name, "matches")
            for name in RATES
            if name != "headshots"
        },
        "damage_per_kill": F.try_divide("damage", "kills"),
        "deaths_per_kill": F.try_divide("deaths", "kills"),
    }
    known_percentage = F.when(
        is_finite("headshots"), F.try_divide("headshots", "kills") * 100
    )
    metrics = {
        name: finite_or_null(value)
        for name, value in (ratios | {"target": known_percentage}).items()
    }
    players = player_stats.filter(
        is_finite("kills") & (F.col("kills") > 0) & has_min_matches()
    ).withColumns(
        {
            **metrics,
            "known_percentage": known_percentage,
            "held_out": known_percentage.isNotNull() & in_test_fold(),
        }
    )
    is_training = is_finite("known_percentage") & ~F.col("held_out")

    probabilities = [_CLIP_QUANTILES[0], 0.5, _CLIP_QUANTILES[1]]
    quantiles = players.filter(is_training).approxQuantile(
        list(metrics), probabilities, 0.001
    )
    quantiles_by_metric = {
        name: values or [0.0] * len(probabilities)
        for name, values in zip(metrics, quantiles)
    }
    clipped = players.withColumns(
        {
            name: F.when(
                F.isnotnull(name), F.greatest(F.lit(low), F.least(name, F.lit(high)))
            )
            - median
            for name, (low, median, high) in quantiles_by_metric.items()
        }
    )
    smoothed_means = (F.sum(name) / (F.count(name) + _TIER_PRIOR) for name in metrics)
    tiers = (
        clipped.filter(is_training)
        .groupBy("tier")
        .agg(F.array(*smoothed_means).alias("usual"))
    )
    tier_means = {
        name: F.coalesce(F.col("usual")[index], F.lit(0.0))
        for index, name in enumerate(metrics)
    }
    centred = salted_join(
        clipped, tiers, ["tier"], "left", spread_by=["player"], sample_from=player_stats
    ).withColumns(
        {
            name: F.coalesce(F.col(name) - value, F.lit(0.0))
            for name, value in tier_means.items()
        }
    )
    fit = LinearFit.of(
        centred.filter(is_training), list(ratios), "target", _WEIGHTS_PRIOR
    )
    _, global_median, _ = quantiles_by_metric["target"]
    estimate = F.when(
        F.lit(fit.moments.count > 0),
        global_median + tier_means["target"] + fit.prediction(),
    )
    return centred.select(
        "player", "known_percentage", "held_out", estimate.alias("estimated_percentage")
    )
