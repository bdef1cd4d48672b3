"""Scatter chart summaries for datasets too large to plot: a density grid, a weighted sample, and correlations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.analytics.dashboard import get_finite_points
from ladderworks.functions.metrics import filter_reportable
from ladderworks.functions.rounding import to_hundredths
from ladderworks.ingest.ladder import join_ladder
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.ranks import top_rows, with_cumulative_counts

SAMPLE_PER_TIER = 50
_MIN_CORRELATED_POINTS = 3


def build_density_grid(
    stored: DataFrame, headshot_step: float = 2.0, kd_step: float = 0.1
) -> DataFrame:
    """Bin the accuracy chart into a grid with the player count, total kills and most frequent tier per cell."""

    def bin_index(metric: str, step: float) -> Column:
        return F.floor(to_hundredths(F.col(metric)) / round(step * 100, 9))

    by_tier = (
        filter_reportable(stored, "kd_ratio", "headshot_percentage")
        .groupBy(
            bin_index("headshot_percentage", headshot_step).alias("headshot_cell"),
            bin_index("kd_ratio", kd_step).alias("kd_cell"),
            "tier",
        )
        .agg(F.count("*").alias("n"), F.sum("kills").alias("kills"))
    )
    most_frequent_tier = F.min_by(
        "tier", F.when(F.isnotnull("tier"), F.struct(-F.col("n"), "tier"))
    )
    return by_tier.groupBy("headshot_cell", "kd_cell").agg(
        F.sum("n").alias("players"),
        F.sum("kills").alias("kills"),
        most_frequent_tier.alias("main_tier"),
    )


def sample_by_tier(stored: DataFrame, per_tier: int = SAMPLE_PER_TIER) -> DataFrame:
    """Return a deterministic sample of the accuracy chart, stratified by tier.

    Each tier contributes the players whose names have the lowest SHA-256 hashes. A point's ``weight`` is the number
    of players it represents. Players with a null tier are sampled as one group.
    """
    points = filter_reportable(stored, "kd_ratio", "headshot_percentage").withColumn(
        "group", F.struct("tier")
    )
    sample = top_rows(points, [F.sha2("player", 256)], per_tier, ["tier"])
    weight = F.col("count") / F.least("count", F.lit(per_tier))
    return sample.join(points.groupBy("group").count(), "group").select(
        "player", "tier", "kd_ratio", "headshot_percentage", weight.alias("weight")
    )


def _weighted_correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for the correlation of two mean-centred columns, weighted by ``n``."""
    n, x_col, y_col = F.col("n"), F.col(x), F.col(y)
    denominator = F.sqrt(F.sum(n * x_col * x_col)) * F.sqrt(F.sum(n * y_col * y_col))
    is_defined = (
        (F.sum(n) >= _MIN_CORRELATED_POINTS)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.round(F.try_divide(F.sum(n * x_col * y_col), denominator), 8)
    )


def correlations(stored: DataFrame, ladder: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each chart, per league and overall (null league).

    Identical points are pre-aggregated. Ranks are derived from value counts, which avoids sorting player rows, and
    a heavily skewed value is joined once per distinct point rather than once per player.
    """
    leagues = F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), "league")))
    points = (
        join_ladder(get_finite_points(stored), ladder, "left")
        .select("chart", leagues.alias("league"), "x", F.col("kd_ratio").alias("y"))
        .groupBy(F.struct("chart", "league").alias("group"), "x", "y")
        .agg(F.count("*").alias("n"))
    )
    values = points.select(
        "group",
        "n",
        explode_variants({"axis": F.lit(axis), "value": F.col(axis)} for axis in "xy"),
    )
    counts = values.groupBy("group", "axis", "value").agg(F.sum("n").alias("n"))
    weighted = F.col("value") * F.col("n")
    cumulative_counts = with_cumulative_counts(
        counts, ["group", "axis"], "value", value_sum=weighted, size_sum=F.abs(weighted)
    )
    # Ties get their average rank. Values and ranks are both centred on the group mean, and values are scaled so that
    # their squares cannot overflow.
    centred = cumulative_counts.select(
        F.struct("group", "axis", "value").alias("at"),
        F.try_divide(
            F.col("value") - F.col("value_sum") / F.col("total"), "size_sum"
        ).alias("deviation"),
        (F.col("below") + (F.col("n") - F.col("total")) / 2).alias("rank"),
    )
    for axis in "xy":
        join_key = F.struct(
            "group", F.lit(axis).alias("axis"), F.col(axis).alias("value")
        )
        points = points.withColumn("at", join_key).join(
            centred.toDF("at", f"{axis}_deviation", f"{axis}_rank"), "at"
        )
    return points.groupBy("group.chart", "group.league").agg(
        F.sum("n").alias("points"),
        _weighted_correlation("x_deviation", "y_deviation").alias("pearson"),
        _weighted_correlation("x_rank", "y_rank").alias("spearman"),
    )
