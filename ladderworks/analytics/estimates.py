"""Approximate aggregates using mergeable sketches: one scan, with a shuffle size independent of the player count.

Distinct players are counted with theta sketches, which support both union and intersection. Their content depends
only on the set of players, not on input order or duplicates. They are exact up to 16,384 players; beyond that
their standard error is 0.8%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.metrics import filter_reportable
from ladderworks.functions.times import utc_day, utc_week
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates

_SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.01


def _build_player_sketches(updates: DataFrame, period: Column) -> DataFrame:
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("player"), _SKETCH_BITS)
    # The self-union trims the sketch to its nominal size, which makes it independent of input order.
    return (
        filter_named_updates(updates)
        .groupBy(period)
        .agg(F.theta_union(sketch, sketch, _SKETCH_BITS).alias("sketch"))
    )


def active_players(updates: DataFrame, trailing_days: int = 7) -> DataFrame:
    """For each day with updates, return the exact update count and estimated daily and trailing-window active players."""
    day = utc_day("received_at").alias("received_day")
    counts = (
        deduplicate_updates(filter_named_updates(updates), day)
        .groupBy("received_day")
        .agg(F.count("*").alias("updates"))
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1))).alias("age")
    estimates = (
        _build_player_sketches(updates, day)
        .select("*", day_offset)
        .groupBy(F.date_add("received_day", "age").alias("received_day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.theta_sketch_estimate("sketch"))).alias(
                "day_players"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "week_players"
            ),
        )
    )
    return counts.join(estimates, "received_day")


def returning_players(updates: DataFrame) -> DataFrame:
    """Estimate retention for every pair of active weeks: the number of players in each week and in both.

    The self-join operates on just one sketch per calendar week.
    """
    weekly_sketches = _build_player_sketches(
        updates, utc_week("received_at").alias("week")
    )
    last_week = (
        filter_named_updates(updates)
        .select(F.unix_date(utc_week(F.max("received_at"))))
        .scalar()
    )
    candidate_weeks = F.explode(
        F.sequence(F.unix_date("first_week"), "last_week", F.lit(7))
    )
    week_pairs = (
        weekly_sketches.toDF("first_week", "first")
        .withColumn("last_week", last_week)
        .withColumn("later_week", candidate_weeks)
        .withColumn("later_week", F.date_from_unix_date("later_week"))
        .filter(F.col("first_week") < F.col("later_week"))
        .join(weekly_sketches.toDF("later_week", "later"), "later_week")
    )
    first_count = F.theta_sketch_estimate("first")
    later_count = F.theta_sketch_estimate("later")
    overlap_count = F.least(
        F.theta_sketch_estimate(F.theta_intersection("first", "later")),
        first_count,
        later_count,
    )
    estimates = {
        "first_players": first_count,
        "later_players": later_count,
        "both_players": overlap_count,
    }
    return week_pairs.withColumns(estimates).select(
        "first_week", "later_week", *estimates
    )


def _approx_percentiles(
    value_col: str, percents: Sequence[int], rank_error: float
) -> list[Column]:
    """Return ``p<percent>`` aggregates that share one sketch. Each result is an actual value from the group."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def estimate_tier_kd_percentiles(stored: DataFrame) -> DataFrame:
    """Estimate the K/D quartiles and 95th percentile for each tier."""
    return (
        filter_reportable(stored.filter(F.isnotnull("tier")), "kd_ratio")
        .groupBy("tier")
        .agg(
            F.count("*").alias("players"),
            *_approx_percentiles("kd_ratio", (25, 50, 75, 95), rank_error=0.002),
        )
    )


def estimate_delivery_lag(updates: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum send-to-receive lag in seconds, per arrival day."""
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    day = utc_day("received_at").alias("received_day")
    return (
        deduplicate_updates(
            updates.filter(F.isnotnull("sent_at")), day, lag.alias("lag")
        )
        .groupBy("received_day")
        .agg(
            F.count("*").alias("updates"),
            F.max("lag").alias("max_lag"),
            *_approx_percentiles("lag", (50, 95, 99), rank_error=0.0004),
        )
    )


def find_heavy_hitters(
    updates: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every player with at least ``share`` of a day's deliveries. Players below half that share are never included.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized to keep the error
    within a quarter of ``share``, and the threshold is set at three quarters of ``share``.
    """
    threshold = 0.75 * share
    num_counters = round(16 / share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("player"), F.lit(round(2 / share)), F.lit(num_counters)
    )
    return (
        filter_named_updates(updates)
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_deliveries"))
        .select(
            "received_day",
            F.inline("frequent").alias("player", "deliveries"),
            "day_deliveries",
        )
        .filter(F.col("deliveries") >= F.col("day_deliveries") * threshold)
    )
