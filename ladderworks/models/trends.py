"""Outlier-robust trend lines for the scatter charts, fitted with Huber loss.

The loss is convex but has no closed-form minimum. Data scans dominate the cost, so each pass evaluates several
candidate lines for all charts at once. Candidates use multiple step sizes in two directions: Newton's, which converges
quickly near the minimum, and that of iteratively reweighted least squares (IRLS), which guarantees descent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ladderworks.analytics.dashboard import get_finite_points
from ladderworks.operators.skew import collection_literal
from ladderworks.session import cached
from ladderworks.sources.tables import create_small_dataframe

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
HUBER_DELTA = 0.25

_NEWTON_STEPS = (1.0, 0.5, 0.125, 1 / 64)
_REWEIGHTED_STEPS = (1.0, 2.0, 4.0, 16.0, 128.0)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Line:
    """A line in point-slope form through ``(pivot, height)``. A pivot within the data keeps sums numerically stable."""

    pivot: float
    height: float
    slope: float


def _select_best_candidates(
    points: DataFrame, candidates: dict[str, list[_Line]], delta: float
) -> dict[str, Row]:
    """Return each chart's lowest-loss candidate line, with the aggregates needed to compute the next steps."""
    lines = collection_literal(
        {
            chart: [vars(line) for line in set(chart_lines)]
            for chart, chart_lines in candidates.items()
        },
        "map<string, array<struct<pivot: double, height: double, slope: double>>>",
    )
    x = F.col("x")
    residual = F.col("residual")
    abs_residual = F.abs("residual")
    residuals = (
        points.select("*", F.inline(lines[F.col("chart")]))
        .withColumn("x", x - F.col("pivot"))
        .withColumn("residual", F.col("y") - F.col("height") - F.col("slope") * x)
        .withColumns(
            {
                "weight": delta / F.greatest(abs_residual, F.lit(delta)),
                "inside": (abs_residual <= delta).cast("double"),
            }
        )
    )
    clipped_residual = F.col("weight") * residual
    evaluated = residuals.groupBy("chart", "pivot", "height", "slope").agg(
        F.avg(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        F.array(F.avg(clipped_residual), F.avg(clipped_residual * x)).alias("descent"),
        *(
            F.array(
                F.avg(name), F.avg(F.col(name) * x), F.avg(F.col(name) * x * x)
            ).alias(name)
            for name in ("inside", "weight")
        ),
    )
    return {
        row.chart: row
        for row in sorted(
            evaluated.collect(), key=lambda row: -np.nan_to_num(row.loss, nan=np.inf)
        )
    }


def _next_candidates(best: Row) -> list[_Line]:
    shift = best.weight[1] / best.weight[0]
    candidates = []
    for (moment0, moment1, moment2), step_sizes in (
        (best.inside, _NEWTON_STEPS),
        (best.weight, _REWEIGHTED_STEPS),
    ):
        determinant = moment0 * moment2 - moment1 * moment1
        if determinant > 0:
            height_step = (
                moment2 * best.descent[0] - moment1 * best.descent[1]
            ) / determinant
            slope_step = (
                moment0 * best.descent[1] - moment1 * best.descent[0]
            ) / determinant
            for step_size in step_sizes:
                slope = best.slope + step_size * slope_step
                candidates.append(
                    _Line(
                        best.pivot + shift,
                        best.height + step_size * height_step + slope * shift,
                        slope,
                    )
                )
    return candidates


def fit_huber_lines(points: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` per ``chart`` with at least two distinct ``x``. Assumes few charts."""
    charts = (
        points.groupBy("chart")
        .agg(F.count("*"), F.avg("x"), F.avg("y"), F.min("x") < F.max("x"))
        .collect()
    )
    point_counts = {chart: count for chart, count, *_ in charts}
    candidates = {
        chart: [_Line(x, y, 0.0)]
        for chart, _, x, y, has_x_variance in charts
        if has_x_variance
    }
    fitted: dict[str, Row] = {}
    while candidates:
        improved = {
            chart: line
            for chart, line in _select_best_candidates(
                points, candidates, delta
            ).items()
            if chart not in fitted or line.loss < fitted[chart].loss * (1 - _TOLERANCE)
        }
        fitted |= improved
        candidates = {
            chart: lines
            for chart, line in improved.items()
            if (lines := _next_candidates(line))
        }
    lines = [
        (
            chart,
            point_counts[chart],
            line.height - line.slope * line.pivot,
            line.slope,
            line.loss,
        )
        for chart, line in fitted.items()
    ]
    schema = (
        "chart string, points bigint, intercept double, slope double, mean_loss double"
    )
    return create_small_dataframe(points.sparkSession, schema, lines)


def chart_trends(player_stats: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Fit a robust K/D trend line for each scatter chart."""
    points = get_finite_points(player_stats).select(
        "chart", "x", F.col("kd_ratio").alias("y")
    )
    with cached(points):
        return fit_huber_lines(points, delta)
