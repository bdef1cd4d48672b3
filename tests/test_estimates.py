"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderworks.analytics import estimates
from ladderworks.plans.players import approx_tier_kd_quantiles
from ladderworks.plans.shared_sql import PLAYERS
from ladderworks.sources.tables import read_table
from tests.support import assert_same_rows, at, run_sql, to_tuples


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def updates(request, spark, awkward_dir):
    """Return the edge-case update log or a skewed, high-cardinality one.

    The latter has far more players than a sketch can count exactly, with some near the heavy-hitter thresholds.
    """
    if request.param == "awkward":
        return read_table(spark, awkward_dir, "stat_updates").select(
            "seq", "player", "sent_at", "received_at"
        )
    bucket = F.pmod(F.xxhash64("id"), F.lit(1_000))
    long_tail_player = F.pmod(F.xxhash64("id", F.lit("player")), F.lit(150_000)).cast(
        "string"
    )
    player = (
        F.when(bucket < 300, "hot")
        .when(bucket < 311, "heavy")
        .when(bucket < 315, "light")
        .otherwise(long_tail_player)
    )
    received_seconds = (
        at().timestamp() + F.lit([0, 1, 8, 30])[(F.col("id") % 4).cast("int")] * 86_400
    )
    return spark.range(240_000, numPartitions=6).select(
        F.col("id").alias("seq"),
        player.alias("player"),
        F.timestamp_seconds(received_seconds - F.col("id") % 9_973 / 8).alias(
            "sent_at"
        ),
        F.timestamp_seconds(received_seconds).alias("received_at"),
    )


@pytest.fixture(scope="module")
def by_day(updates) -> dict:
    rows_by_day = defaultdict(list)
    for row in updates.toArrow().to_pylist():
        rows_by_day[row["received_at"].date()].append(row)
    return rows_by_day


def distinct_players(by_day: dict, first_day, num_days: int) -> set:
    rows = (
        row
        for offset in range(num_days)
        for row in by_day.get(first_day + timedelta(offset), [])
    )
    return {row["player"] for row in rows} - {None}


def assert_percentiles(
    values: list[float], estimates_by_quantile: dict[float, float], rank_error: float
) -> None:
    values = np.array(values)
    for quantile, estimate in estimates_by_quantile.items():
        assert estimate in values
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


def test_active_players(updates, by_day):
    rows = to_tuples(estimates.active_players(updates))
    assert {day for day, *_ in rows} == {
        day for day in by_day if distinct_players(by_day, day, 1)
    }
    for day, count, day_players, week_players in rows:
        assert count == len(
            {row["seq"] for row in by_day[day] if row["player"] is not None}
        )
        assert day_players == pytest.approx(
            len(distinct_players(by_day, day, 1)), rel=0.03
        )
        assert week_players == pytest.approx(
            len(distinct_players(by_day, day - timedelta(6), 7)), rel=0.03
        )


def test_returning_players(updates, by_day):
    rows = sorted(to_tuples(estimates.returning_players(updates)))
    week_starts = sorted({day - timedelta(day.weekday()) for day in by_day})
    assert [row[:2] for row in rows] == list(combinations(week_starts, 2))
    for first_week, later_week, first_count, later_count, overlap_count in rows:
        first_players = distinct_players(by_day, first_week, 7)
        later_players = distinct_players(by_day, later_week, 7)
        assert (first_count, later_count) == pytest.approx(
            (len(first_players), len(later_players)), rel=0.03
        )
        assert overlap_count == pytest.approx(
            len(first_players & later_players),
            abs=0.03 * len(first_players | later_players),
        )


@pytest.mark.parametrize(
    "estimate", [estimates.active_players, estimates.returning_players]
)
def test_duplicates_and_partitioning_do_not_change_distinct_counts(updates, estimate):
    assert_same_rows(
        estimate(updates.union(updates).repartition(5)), estimate(updates.coalesce(1))
    )


def test_delivery_lag(updates, by_day):
    rows = to_tuples(estimates.estimate_delivery_lag(updates))
    assert {day for day, *_ in rows} == {
        day for day in by_day if any(row["sent_at"] for row in by_day[day])
    }
    for day, count, max_lag, *percentiles in rows:
        lag_by_seq = {
            row["seq"]: row["received_at"] - row["sent_at"]
            for row in by_day[day]
            if row["sent_at"]
        }
        lag_seconds = [lag.total_seconds() for lag in lag_by_seq.values()]
        assert (count, max_lag) == (len(lag_seconds), max(lag_seconds))
        assert_percentiles(
            lag_seconds, dict(zip((0.5, 0.95, 0.99), percentiles)), rank_error=0.002
        )


def test_heavy_hitters(updates, by_day):
    heavy_hitters = {
        (day, player): counts
        for day, player, *counts in to_tuples(estimates.find_heavy_hitters(updates))
    }
    for day, rows in by_day.items():
        counts = Counter(row["player"] for row in rows if row["player"] is not None)
        total = counts.total()
        for player, count in counts.items():
            if (day, player) in heavy_hitters:
                assert count >= 0.005 * total
                assert heavy_hitters[day, player] == [
                    pytest.approx(count, abs=0.005 * total),
                    total,
                ]
            else:
                assert count < 0.01 * total


def test_tier_kd_percentiles(spark, data_dir):
    sql = f"WITH {PLAYERS} SELECT tier, list(kd_ratio) FROM players WHERE tier NOTNULL AND kd_ratio NOTNULL GROUP BY 1"
    ratios_by_tier = dict(to_tuples(run_sql(sql, data_dir)))
    rows = to_tuples(approx_tier_kd_quantiles(spark, data_dir))
    assert {tier: player_count for tier, player_count, *_ in rows} == {
        tier: len(ratios) for tier, ratios in ratios_by_tier.items()
    }
    for tier, _, *percentiles in rows:
        assert_percentiles(
            ratios_by_tier[tier],
            dict(zip((0.25, 0.5, 0.75, 0.95), percentiles)),
            rank_error=0.01,
        )
