"""Performance metrics, as expressions over the counter columns of a record.

Every metric has one formula and up to three policies for handling edge cases:

guarded
    Null if an input is null or zero. Clamps divisors to a minimum of 1 and uses exact rounding. NaN propagates.
reportable
    Same as guarded, but also null if an input is NaN or infinite. Used by reports.
zero-safe
    Always computed. Replaces only a divisor of exactly 0 with 1 and uses half-up rounding.

For example, 12 kills and 0 deaths give a null guarded K/D and a zero-safe K/D of 12.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.numbers import (
    divide_floor_one,
    divide_zero_safe,
    is_finite,
    is_nonzero,
)
from ladderworks.functions.rounding import round_exact, round_half_up

# Match length assumed by the survival rate.
ROUNDS_PER_MATCH = 10

# Impact points per kill, per assist and per DAMAGE_UNIT of damage.
KILL_WEIGHT = 0.4
ASSIST_WEIGHT = 0.3
DAMAGE_WEIGHT = 0.3
DAMAGE_UNIT = 1000

# Minimum sample size; with fewer matches, a player's ratios are mostly noise.
MIN_MATCHES = 10

METRIC_INPUTS = {
    "kd_ratio": ("kills", "deaths"),
    "headshot_percentage": ("headshots", "kills"),
    "damage_per_kill": ("damage", "kills"),
    "survival_rate": ("deaths", "matches"),
    "impact_score": ("kills", "assists", "damage"),
}
ZERO_SAFE_METRICS = ("kd_ratio", "damage_per_kill", "headshot_percentage")


def _input_columns(metric: str) -> list[Column]:
    return [F.col(name) for name in METRIC_INPUTS[metric]]


def _formula(metric: str, divide: Callable[[Column, Column], Column]) -> Column:
    """Build the unrounded metric. Reordering these operations can change the last bit and thus the rounded result."""
    match metric, _input_columns(metric):
        case "impact_score", [kills, assists, damage]:
            return (
                kills * KILL_WEIGHT
                + assists * ASSIST_WEIGHT
                + damage / DAMAGE_UNIT * DAMAGE_WEIGHT
            )
        case "survival_rate", [deaths, matches]:
            return (1 - divide(deaths, matches * ROUNDS_PER_MATCH)) * 100
        case "headshot_percentage", [headshots, kills]:
            return divide(headshots, kills) * 100
        case _, ratio:
            return divide(*ratio)


@cache
def _compute_with_floored_divisor(metric: str) -> Column:
    return _formula(metric, divide_floor_one)


@cache
def _compute_if_nonzero(metric: str) -> Column:
    return F.when(
        is_nonzero(*_input_columns(metric)), _compute_with_floored_divisor(metric)
    )


@cache
def _compute_if_finite_and_nonzero(metric: str) -> Column:
    return F.when(is_finite(*METRIC_INPUTS[metric]), _compute_if_nonzero(metric))


@cache
def _compute_zero_safe(metric: str) -> Column:
    return _formula(metric, divide_zero_safe)


class MetricPolicy(NamedTuple):
    """Defines when and how a metric is computed, and how it is rounded."""

    unrounded: Callable[[str], Column]
    rounding: Callable[[Column], Column]

    def __call__(self, metric: str) -> Column:
        """Build the metric as one expression. For several metrics, ``with_metrics`` produces a smaller query plan."""
        return self.rounding(self.unrounded(metric))


guarded = MetricPolicy(_compute_if_nonzero, round_exact)
reportable = MetricPolicy(_compute_if_finite_and_nonzero, round_exact)
zero_safe = MetricPolicy(_compute_zero_safe, round_half_up)


@cache
def _apply_rounding(policy: MetricPolicy, column: str) -> Column:
    return policy.rounding(F.col(column))


def with_metrics(records: DataFrame, policy: MetricPolicy, *metrics: str) -> DataFrame:
    """Add a column for each named metric.

    Rounding references its input many times. Applying it in a separate projection avoids duplicating the formula,
    which keeps the generated code small enough for the JVM to compile.
    """
    unrounded = records.withColumns(
        {metric: policy.unrounded(metric) for metric in metrics}
    )
    return unrounded.withColumns(
        {metric: _apply_rounding(policy, metric) for metric in metrics}
    )


def has_min_matches() -> Column:
    """Check whether a player has enough matches for their ratios to be meaningful."""
    return is_finite("matches") & (F.col("matches") >= MIN_MATCHES)


def get_required_counters(*metrics: str) -> list[str]:
    """Return the sorted names of the counters required by the given metrics."""
    return sorted({name for metric in metrics for name in METRIC_INPUTS[metric]})


def filter_reportable(records: DataFrame, *metrics: str) -> DataFrame:
    """Filter to records where all the given metrics are reportable, and add those metrics as columns.

    Filtering on the counter columns allows predicate pushdown to the scan.
    """
    counters = [F.col(name) for name in get_required_counters(*metrics)]
    valid_records = records.filter(is_nonzero(*counters) & is_finite(*counters))
    return with_metrics(
        valid_records,
        MetricPolicy(_compute_with_floored_divisor, round_exact),
        *metrics,
    )
