"""Player and tier standings: per-tier leaderboards, exact ranks, medians, outliers and Pareto fronts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.analytics.dashboard import LEADERBOARD_SIZE, LEADERBOARD_COLUMNS
from ladderworks.functions.metrics import (
    filter_reportable,
    has_min_matches,
    reportable,
    with_metrics,
)
from ladderworks.functions.numbers import divide_floor_one
from ladderworks.functions.rounding import to_integer_hundredths
from ladderworks.ingest.ladder import join_ladder
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.pareto import top_fronts
from ladderworks.operators.ranks import (
    median,
    top_rows,
    value_counts,
    with_cumulative_counts,
)
from ladderworks.operators.skew import salted_join
from ladderworks.session import materialize

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
_MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5

CLIP_DEVIATIONS = 3


def build_tier_leaderboards(
    records: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the three leaderboards for each tier, breaking ties in favor of the older record."""
    scored = with_metrics(
        records.filter(F.isnotnull("tier")), reportable, *LEADERBOARD_COLUMNS
    )
    entries = scored.select(
        "tier",
        "player",
        "doc_id",
        explode_variants(
            {"board": F.lit(name), "score": F.col(name)} for name in LEADERBOARD_COLUMNS
        ),
    )
    top_entries = top_rows(
        entries.filter(F.isnotnull("score")),
        [F.desc("score"), "doc_id"],
        size,
        ["tier", "board"],
    )
    return top_entries.select("tier", "board", "place", "player", "score")


def rank_by_impact(records: DataFrame) -> DataFrame:
    """Compute each scored player's exact overall rank, tier rank and cumulative distribution by impact score.

    Ranks are computed per distinct tier and score and then joined back, which avoids sorting the player rows.
    """
    scored = filter_reportable(records, "impact_score").select(
        "player",
        "tier",
        "impact_score",
        F.struct("tier", "impact_score").alias("standing"),
    )
    counts = materialize(value_counts(scored, ["tier"], "impact_score"))
    cumulative_count = F.col("below") + F.col("n")
    rank = F.col("total") - cumulative_count + 1
    overall_ranks = with_cumulative_counts(
        counts.groupBy("impact_score").agg(F.sum("n").alias("n")), [], "impact_score"
    ).select(
        "impact_score",
        rank.alias("overall_place"),
        (cumulative_count / F.col("total")).alias("share_at_or_below"),
    )
    ranks = (
        with_cumulative_counts(counts, ["tier"], "impact_score")
        .join(overall_ranks, "impact_score")
        .select(
            F.struct("tier", "impact_score").alias("standing"),
            "overall_place",
            F.when(F.isnotnull("tier"), rank).alias("tier_place"),
            "share_at_or_below",
        )
    )
    return salted_join(scored, ranks, ["standing"], spread_by=["player"]).drop(
        "standing"
    )


def league_rollup(records: DataFrame, ladder: DataFrame) -> DataFrame:
    """Compute the mean, exact median and pooled K/D per tier, per league and for the whole ladder."""
    grain_keys = {
        "tier": F.col("tier"),
        "league": F.col("league"),
        "ladder": F.lit("all"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "kills", "deaths")]
    by_tier = (
        filter_reportable(records, "kd_ratio")
        .withColumn("n", F.lit(1))
        .groupBy("tier", "kd_ratio")
        .agg(*sum_exprs)
    )
    counts = materialize(
        join_ladder(by_tier, ladder)
        .select(
            "*",
            explode_variants(
                {"grain": F.lit(grain), "group_name": name}
                for grain, name in grain_keys.items()
            ),
        )
        .groupBy("grain", "group_name", "kd_ratio")
        .agg(*sum_exprs)
    )
    return (
        with_cumulative_counts(counts, ["grain", "group_name"], "kd_ratio")
        .groupBy("grain", "group_name")
        .agg(
            F.sum("n").alias("players"),
            (F.sum(F.col("kd_ratio") * F.col("n")) / F.sum("n")).alias("mean_kd"),
            median("kd_ratio").alias("median_kd"),
            divide_floor_one(F.sum("kills"), F.sum("deaths")).alias("pooled_kd"),
        )
    )


def headshot_outliers(
    records: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Find players whose headshot percentage has a modified z-score above ``threshold`` within their tier.

    The score is based on the median absolute deviation (MAD). Players with too few matches are excluded.
    """
    metric = "headshot_percentage"
    players = filter_reportable(
        records.filter(F.isnotnull("tier") & has_min_matches()), metric
    )
    counts = materialize(value_counts(players, ["tier"], metric))
    medians = (
        with_cumulative_counts(counts, ["tier"], metric)
        .groupBy("tier")
        .agg(median(metric).alias("tier_median"))
    )
    deviation = F.col(metric) - F.col("tier_median")
    deviation_counts = (
        counts.join(medians, "tier")
        .groupBy("tier", "tier_median", F.abs(deviation).alias("distance"))
        .agg(F.sum("n").alias("n"))
    )
    tier_stats = (
        with_cumulative_counts(deviation_counts, ["tier"], "distance")
        .groupBy("tier", "tier_median")
        .agg(median("distance").alias("tier_spread"))
    )
    z_score = F.try_divide(_MAD_SCALE * deviation, "tier_spread")
    return (
        salted_join(
            players, tier_stats, ["tier"], spread_by=["player"], sample_from=records
        )
        .select(
            "player",
            "tier",
            metric,
            "tier_median",
            "tier_spread",
            z_score.alias("score"),
        )
        .filter(F.col("score") > threshold)
    )


def find_pareto_fronts(
    records: DataFrame, num_fronts: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the players in the top Pareto fronts of the three leaderboard metrics. Tied players share a front."""
    metrics = list(LEADERBOARD_COLUMNS)
    players = filter_reportable(records, *metrics).select("player", *metrics)
    ranked = salted_join(
        players, top_fronts(players, metrics, num_fronts), metrics, spread_by=["player"]
    )
    return ranked.select("player", "front_no", *metrics)


def _aggregate_tier_stats(counts: DataFrame) -> DataFrame:
    """Compute summary statistics per tier. Sums in integer hundredths are exact, or null on overflow."""
    n, value = F.col("n"), F.col("value")
    hundredths = to_integer_hundredths(value).cast("decimal(18,0)")
    # Shift doubles by the previous lower bound to avoid catastrophic cancellation in the variance.
    offset = value - F.coalesce("low_value", F.lit(0.0))

    def exact_sum(term: Column) -> Column:
        return F.when(F.count(term) == F.count("*"), F.try_sum(term))

    mean_offset = F.sum(offset * n) / F.sum(n)
    return counts.groupBy("tier").agg(
        F.sum(n).alias("kept"),
        F.coalesce(F.max("values"), F.sum(n)).alias("values"),
        (F.sum(value * n) / F.sum(n)).alias("mean_value"),
        (F.sum(offset * offset * n) / F.sum(n) - mean_offset * mean_offset).alias(
            "variance"
        ),
        F.min(value).alias("low_value"),
        F.max(value).alias("high_value"),
        exact_sum(F.try_multiply(hundredths, n)).alias("exact_sum"),
        exact_sum(F.try_multiply(hundredths * hundredths, n)).alias("exact_squares"),
    )


def _is_outlier(value: Column, num_stddevs: int) -> Column:
    """Check whether a value is strictly more than ``num_stddevs`` standard deviations from its tier's mean.

    A value that differs from nine equal ones is exactly three standard deviations from the mean. Floating-point
    error could flip the result at that boundary, so the check uses integer arithmetic unless it overflows.
    """
    count, total = F.col("kept"), F.col("exact_sum")
    scaled_deviation = F.try_subtract(
        F.try_multiply(to_integer_hundredths(value).cast("decimal(18,0)"), count), total
    )
    scaled_variance = F.try_subtract(
        F.try_multiply("exact_squares", count), F.try_multiply(total, total)
    )
    exact_check = F.try_multiply(scaled_deviation, scaled_deviation) > F.try_multiply(
        scaled_variance, F.lit(num_stddevs**2)
    )
    approx_check = (F.col("variance") > 0) & (
        F.abs(value - F.col("mean_value")) > F.sqrt("variance") * num_stddevs
    )
    return (F.col("low_value") < F.col("high_value")) & F.coalesce(
        exact_check, approx_check
    )


def compute_clipped_baselines(
    records: DataFrame, num_stddevs: int = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute each tier's baseline damage per kill by iterative sigma clipping until no outliers remain.

    Iterations run on value counts rather than player rows, and skip tiers that have already converged.
    """
    players = filter_reportable(records.filter(F.isnotnull("tier")), "damage_per_kill")
    counts = materialize(
        value_counts(players, ["tier"], "damage_per_kill").toDF("tier", "value", "n")
    )
    value = F.col("value")
    low = F.col("low_value")
    high = F.col("high_value")
    has_outliers = _is_outlier(low, num_stddevs) | _is_outlier(high, num_stddevs)
    is_inlier = value.between(low, high) & ~_is_outlier(value, num_stddevs)
    remaining = counts.withColumns(
        {"values": F.lit(None).cast("bigint"), "low_value": F.lit(None).cast("double")}
    )
    converged = []
    while True:
        tier_stats = materialize(
            _aggregate_tier_stats(remaining).withColumn("unsettled", has_outliers)
        )
        converged.append(
            tier_stats.filter(~F.col("unsettled")).withColumn(
                "rounds", F.lit(len(converged))
            )
        )
        unconverged = tier_stats.filter("unsettled")
        if unconverged.isEmpty():
            break
        remaining = counts.join(unconverged, "tier").filter(is_inlier)
    removed_count = (F.col("values") - F.col("kept")).alias("removed")
    return reduce(DataFrame.union, converged).select(
        "tier", "kept", removed_count, "rounds", "mean_value", low, high
    )
