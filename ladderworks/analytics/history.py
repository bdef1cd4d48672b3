"""Change history and trends derived from the update log.

Where possible, updates are pre-aggregated to one row per player and day or week. Map-side aggregation handles even
the most active player, and window functions then process one row per period. Queries that need individual updates
use a ``Timeline``.
"""

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderworks.analytics.dashboard import LEADERBOARD_SIZE, POSITIVE_KD
from ladderworks.functions.metrics import guarded, get_required_counters, with_metrics
from ladderworks.functions.numbers import divide_floor_one, finite_or_null, is_finite
from ladderworks.functions.times import shift_timestamp, utc_day, utc_week
from ladderworks.ingest.ladder import join_ladder, collect_tiers_by_rank
from ladderworks.ingest.updates import (
    arrival_order,
    deduplicate_updates,
    filter_named_updates,
)
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.latest import LAST_ORDER, merge_latest, replace_latest
from ladderworks.operators.ranks import top_rows
from ladderworks.operators.timeline import (
    Timeline,
    following,
    previous,
    sum_from_here,
    sum_so_far,
)
from ladderworks.schema import RECORD
from ladderworks.session import materialize
from ladderworks.sources.tables import create_small_dataframe

FORM_PERIOD = timedelta(days=7)
FORECAST_WEEKS = 12
_PROGRESS_COUNTERS = ("matches", "kills", "deaths")


def versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per change to a player's record, with its validity interval and update count."""
    named_updates = filter_named_updates(updates)
    timeline = Timeline(named_updates, ["player"], ["seq"])
    record = F.struct(*RECORD)
    with_previous = timeline.scan(
        deduplicate_updates(named_updates, "player", *RECORD, "received_at"),
        before=previous(record),
        left=sum_from_here(F.lit(1)),
    )
    changes = materialize(
        with_previous.filter(~record.eqNullSafe(F.col("before"))).drop("before")
    )
    versioned = timeline.scan(
        changes,
        version_no=sum_so_far(F.lit(1)),
        next=following(F.struct("received_at", "left")),
    )
    return versioned.select(
        "player",
        "version_no",
        F.col("seq").alias("first_seq"),
        *RECORD,
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        (F.col("left") - F.coalesce("next.left", F.lit(0))).alias("updates"),
    )


def compute_daily_deltas(updates: DataFrame) -> DataFrame:
    """Compute match, kill and death deltas per player and send date. After a reset, the delta is the full counter value."""
    valid = filter_named_updates(updates).filter(
        F.isnotnull("sent_at") & is_finite(*_PROGRESS_COUNTERS)
    )
    daily_latest = replace_latest(
        valid.withColumn("sent_day", utc_day("sent_at")),
        ["player", "sent_day"],
        F.struct("sent_at", "seq"),
        _PROGRESS_COUNTERS,
    )
    by_day = Window.partitionBy("player").orderBy("sent_day")
    with_previous = daily_latest.withColumn(
        "before", F.lag(F.struct("sent_day", *_PROGRESS_COUNTERS)).over(by_day)
    )
    was_reset = F.col("matches") < F.col("before.matches")
    return with_previous.filter(F.isnotnull("before")).select(
        "player",
        "sent_day",
        F.col("before.sent_day").alias("previous_day"),
        was_reset.alias("was_reset"),
        *(
            F.when(was_reset, F.col(name))
            .otherwise(F.col(name) - F.col(f"before.{name}"))
            .alias(f"{name}_gained")
            for name in _PROGRESS_COUNTERS
        ),
    )


def recent_form(updates: DataFrame, period: timedelta = FORM_PERIOD) -> DataFrame:
    """For each update, compute the player's K/D since their first update in the trailing period.

    Each update is added to the timeline twice: as a candidate baseline at its own timestamp, and as a probe row at
    the start of its period, which is matched to the next baseline. This avoids window frames that hold a full period.
    """
    valid = filter_named_updates(updates).filter(is_finite(*_PROGRESS_COUNTERS))
    event_variants = explode_variants(
        [
            {"at": shift_timestamp("received_at", -period), "is_baseline": F.lit(0)},
            {"at": F.col("received_at"), "is_baseline": F.lit(1)},
        ]
    )
    is_baseline = F.col("is_baseline") == 1
    with_baseline = Timeline(
        valid.select("*", event_variants), ["player"], ["at", "is_baseline", "seq"]
    ).scan(
        deduplicate_updates(valid, "player", "received_at", *_PROGRESS_COUNTERS).select(
            "*", event_variants
        ),
        baseline=following(F.when(is_baseline, F.struct("seq", *_PROGRESS_COUNTERS))),
    )
    matches, kills, deaths = (
        F.col(name) - F.col(f"baseline.{name}") for name in _PROGRESS_COUNTERS
    )
    return with_baseline.filter(~is_baseline).select(
        "seq",
        "player",
        F.col("baseline.seq").alias("baseline_seq"),
        matches.alias("matches_gained"),
        F.when(
            (matches > 0) & (kills >= 0) & (deaths >= 0),
            divide_floor_one(kills, deaths),
        ).alias("form_kd"),
    )


def _build_validity_intervals(updates: DataFrame, metric: str) -> DataFrame:
    """Return the merged end-of-day metric per player and ``day`` with updates, valid through ``until`` inclusive."""
    metric_updates = with_metrics(
        filter_named_updates(updates), guarded, metric
    ).withColumn("day", utc_day("received_at"))
    # A metric derived from non-finite counters is invalid. Set it to NaN so that it still overwrites the previous value.
    is_invalid = F.isnotnull(metric) & ~is_finite(*get_required_counters(metric))
    metric_updates = metric_updates.withColumn(
        metric, F.when(is_invalid, math.nan).otherwise(F.col(metric))
    )
    daily_latest = merge_latest(
        metric_updates, ["player", "day"], arrival_order(), [metric]
    )
    by_day = Window.partitionBy("player").orderBy("day")
    intervals = daily_latest.select(
        "player",
        "day",
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        (F.row_number().over(by_day) == 1).alias("is_new"),
        F.last(metric, ignorenulls=True).over(by_day).alias("value"),
    )
    last_day = (
        filter_named_updates(updates).select(utc_day(F.max("received_at"))).scalar()
    )
    return intervals.withColumns(
        {
            "until": F.coalesce("until", last_day),
            "value": finite_or_null(F.col("value")),
        }
    )


def _explode_days(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "received_day", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
    ).withColumn("received_day", F.date_from_unix_date("received_day"))


def compute_daily_kpis(updates: DataFrame) -> DataFrame:
    """Compute the dashboard's K/D KPIs as of the end of each day with updates.

    Players are pre-aggregated by validity interval. Only the intervals are exploded into days, so the cost does not
    scale with players times days.
    """
    value = F.col("value")
    interval_stats = (
        _build_validity_intervals(updates, "kd_ratio")
        .groupBy("day", "until")
        .agg(
            F.count("*").alias("players"),
            F.count_if("is_new").alias("new"),
            F.count(value).alias("rated"),
            F.sum(value).alias("total"),
            F.max(value).alias("top"),
            F.count_if(value > POSITIVE_KD).alias("positive"),
        )
    )
    daily_kpis = (
        _explode_days(interval_stats)
        .groupBy("received_day")
        .agg(
            F.sum("players").alias("total_players"),
            F.sum(F.when(F.col("day") == F.col("received_day"), F.col("new"))).alias(
                "new_players"
            ),
            F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_kd"),
            F.max("top").alias("top_kd"),
            F.sum("positive").alias("positive_kd"),
        )
    )
    # No interval starts on a day without updates, so ``new_players`` is null on those days.
    return daily_kpis.filter(F.isnotnull("new_players"))


def build_daily_leaderboard(
    updates: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the end-of-day impact leaderboard for each day with updates, with each player's rank on the previous one.

    Only the top players of each validity interval can reach a leaderboard, so only their rows are exploded into days.
    """
    order = [F.desc("value"), "player"]
    scored = _build_validity_intervals(updates, "impact_score").filter(
        F.isnotnull("value")
    )
    candidates = top_rows(scored, order, limit, ["day", "until"]).drop("place")
    boards = top_rows(_explode_days(candidates), order, limit, ["received_day"])
    # Leaderboards carry forward over days without updates, so the previous one is always that of the previous date.
    by_day = Window.partitionBy("player").orderBy("received_day")
    was_ranked = F.lag("received_day").over(by_day) == F.date_sub("received_day", 1)
    days_with_updates = (
        filter_named_updates(updates)
        .select(utc_day("received_at").alias("received_day"))
        .distinct()
    )
    return boards.select(
        "received_day",
        "place",
        "player",
        F.col("value").alias("impact_score"),
        F.when(was_ranked, F.lag("place").over(by_day)).alias("previous_place"),
    ).join(days_with_updates, "received_day")


def count_tier_transitions(updates: DataFrame, ladder: DataFrame) -> DataFrame:
    """Count transitions and distinct players for each pair of source and destination ladder tiers."""
    named_updates = filter_named_updates(updates)
    with_previous = Timeline(named_updates, ["player"], ["seq"]).scan(
        deduplicate_updates(
            join_ladder(named_updates, ladder), "player", "tier", "tier_rank"
        ),
        from_tier=previous(F.col("tier")),
        from_rank=previous(F.col("tier_rank")),
    )
    rank_change = (F.col("tier_rank") - F.col("from_rank")).alias("rank_change")
    return (
        with_previous.filter(F.col("from_tier") != F.col("tier"))
        .groupBy("from_tier", F.col("tier").alias("to_tier"), rank_change)
        .agg(F.count("*").alias("moves"), F.count_distinct("player").alias("players"))
    )


def forecast_tiers(
    updates: DataFrame, ladder: DataFrame, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast the expected players per tier with a Markov chain fitted to week-over-week tier transitions.

    Spark counts the transitions. The chain runs on the driver, using a matrix with one row and column per ladder tier.
    """
    tiers = {row.tier_rank: row.tier for row in collect_tiers_by_rank(ladder)}
    ranked = join_ladder(filter_named_updates(updates), ladder).withColumn(
        "week", utc_week("received_at")
    )
    weekly_latest = replace_latest(
        ranked, ["player", "week"], F.col("seq"), ["tier_rank"]
    )
    by_player = Window.partitionBy("player")
    by_week = by_player.orderBy("week")
    is_active_next_week = F.lead("week").over(by_week) == F.date_add("week", 7)
    transitions = weekly_latest.select(
        "tier_rank",
        F.when(is_active_next_week, F.lead("tier_rank").over(by_week)).alias(
            "next_rank"
        ),
        (F.col(LAST_ORDER) == F.max(LAST_ORDER).over(by_player)).alias("is_current"),
    )
    transition_rows = (
        transitions.groupBy("tier_rank", "next_rank")
        .agg(F.count("*"), F.count_if("is_current"))
        .collect()
    )

    rank_to_index = {rank: index for index, rank in enumerate(tiers)}
    transition_counts, population = np.zeros((len(tiers), len(tiers))), np.zeros(
        len(tiers)
    )
    for rank, next_rank, count, current_players in transition_rows:
        population[rank_to_index[rank]] += current_players
        if next_rank is not None:
            transition_counts[rank_to_index[rank], rank_to_index[next_rank]] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = []
    for weeks_ahead in range(weeks + 1):
        forecast += [
            (tier, weeks_ahead, expected)
            for tier, expected in zip(tiers.values(), population.tolist())
        ]
        population = population @ transition_matrix
    return create_small_dataframe(
        updates.sparkSession,
        "tier string, weeks_ahead int, expected_players double",
        forecast,
    )
