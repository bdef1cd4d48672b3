"""Audits of the update log: counter data quality, and differences in metric definitions and upsert semantics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.metrics import (
    METRIC_INPUTS,
    ROUNDS_PER_MATCH,
    ZERO_SAFE_METRICS,
    guarded,
    with_metrics,
    zero_safe,
)
from ladderworks.functions.numbers import (
    any_of,
    divide_floor_one,
    is_finite,
    is_nonzero,
)
from ladderworks.functions.rounding import round_exact, round_half_up, round_scaled
from ladderworks.functions.times import utc_day
from ladderworks.ingest.ladder import join_ladder
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.latest import FIELD_ORDERS, LAST_ORDER, merge_latest
from ladderworks.operators.skew import salted_join
from ladderworks.schema import COUNTERS, METRICS


def audit_counter_quality(updates: DataFrame, ladder: DataFrame) -> DataFrame:
    """Count, per arrival day, the updates that violate each data quality rule the metrics rely on."""
    counters = [F.col(name) for name in COUNTERS]
    finite_checks = [is_finite(value) for value in counters]
    headshots, kills, deaths, matches = map(
        F.col, ("headshots", "kills", "deaths", "matches")
    )
    rules = {
        "no_player": F.isnull("player"),
        "absent_counter": any_of(map(F.isnull, counters)),
        "not_finite": any_of(~finite for finite in finite_checks),
        "negative": any_of(
            finite & (value < 0) for finite, value in zip(finite_checks, counters)
        ),
        "fractional": any_of(value != F.rint(value) for value in counters),
        "headshots_above_kills": is_finite(headshots, kills) & (headshots > kills),
        "deaths_above_rounds": is_finite(deaths, matches)
        & (deaths > matches * ROUNDS_PER_MATCH),
        "unknown_tier": F.isnotnull("tier") & F.isnull("tier_rank"),
    }
    flagged = deduplicate_updates(
        join_ladder(updates, ladder, "left"),
        utc_day("received_at").alias("received_day"),
        *(is_violated.alias(rule) for rule, is_violated in rules.items()),
    )
    return flagged.groupBy("received_day").agg(
        F.count("*").alias("updates"), *(F.count_if(rule).alias(rule) for rule in rules)
    )


def find_rounding_differences(updates: DataFrame) -> DataFrame:
    """Find updates whose K/D differs across the three rounding modes."""
    ratio = F.col("ratio")
    rounded = (
        updates.filter(is_finite("kills", "deaths"))
        .select("seq", divide_floor_one(F.col("kills"), F.col("deaths")).alias("ratio"))
        .withColumns(
            {
                "by_exact": round_exact(ratio),
                "by_half_up": round_half_up(ratio),
                "by_scaled": round_scaled(ratio),
            }
        )
    )
    exact = F.col("by_exact")
    return rounded.filter(
        (exact != F.col("by_half_up")) | (exact != F.col("by_scaled"))
    ).distinct()


def _classify_metric_agreement(metric: str) -> Column:
    dividend, divisor = map(F.col, METRIC_INPUTS[metric])
    outcome = (
        F.when(~is_nonzero(dividend, divisor), "zero_skipped")
        .when(F.col(metric) == zero_safe(metric), "same")
        .when(divisor < 1, "divisor")
        .otherwise("rounding")
    )
    return F.when(is_finite(dividend, divisor), outcome).otherwise("no_input")


def compare_metric_definitions(updates: DataFrame) -> DataFrame:
    """Compare guarded and zero-safe metrics, counting updates and players by outcome (match or mismatch reason)."""
    outcomes = deduplicate_updates(
        with_metrics(updates, guarded, *ZERO_SAFE_METRICS),
        "player",
        *(
            _classify_metric_agreement(metric).alias(metric)
            for metric in ZERO_SAFE_METRICS
        ),
    )
    per_metric = explode_variants(
        {"metric": F.lit(metric), "outcome": F.col(metric)}
        for metric in ZERO_SAFE_METRICS
    )
    return (
        outcomes.groupBy("player", *ZERO_SAFE_METRICS)
        .count()
        .select("player", "count", per_metric)
        .groupBy("metric", "outcome")
        .agg(
            F.sum("count").alias("updates"), F.count_distinct("player").alias("players")
        )
    )


def find_counters_lost_by_replace(updates: DataFrame) -> DataFrame:
    """Find counters that are missing from a player's latest update but retained by a merge upsert.

    Each row includes the number of updates since the counter was last set.
    """
    named_updates = filter_named_updates(updates)
    merged = merge_latest(named_updates, ["player"], F.col("seq"), COUNTERS)
    counter_seqs = {name: F.col(f"{FIELD_ORDERS}.{name}") for name in COUNTERS}
    min_counter_seq = F.least(*counter_seqs.values())
    affected = merged.filter(min_counter_seq < F.col(LAST_ORDER))
    # Every update after a retained value is missing that counter, so only partial updates need to be counted.
    partial_updates = named_updates.filter(any_of(map(F.isnull, COUNTERS)))
    affected_updates = salted_join(
        deduplicate_updates(partial_updates, "player"),
        affected.select("player", FIELD_ORDERS),
        ["player"],
        spread_by=["seq"],
        sample_from=partial_updates,
    )
    update_counts = affected_updates.groupBy("player").agg(
        F.struct(
            *(
                F.count_if(F.col("seq") > seq).alias(name)
                for name, seq in counter_seqs.items()
            )
        ).alias("since")
    )
    per_counter = explode_variants(
        {
            "counter_name": F.lit(name),
            "kept_value": F.col(name),
            "kept_seq": seq,
            "last_seq": F.col(LAST_ORDER),
            "updates_since": F.col(f"since.{name}"),
        }
        for name, seq in counter_seqs.items()
    )
    return (
        affected.join(update_counts, "player")
        .select("player", per_counter)
        .filter(F.col("updates_since") > 0)
    )


def find_stale_metrics(updates: DataFrame) -> DataFrame:
    """Find metrics in merged records that differ from the values recomputed from the merged counters."""
    derived = with_metrics(filter_named_updates(updates), guarded, *METRICS)
    merged = merge_latest(derived, ["player"], F.col("seq"), [*COUNTERS, *METRICS])
    recomputed = with_metrics(
        merged.withColumn("stored", F.struct(*METRICS)), guarded, *METRICS
    )
    per_metric = explode_variants(
        {
            "metric": F.lit(metric),
            "stored_value": F.col(f"stored.{metric}"),
            "stored_seq": F.col(f"{FIELD_ORDERS}.{metric}"),
            "fresh_value": F.col(metric),
        }
        for metric in METRICS
    )
    return recomputed.select("player", per_metric).filter(
        ~F.equal_null("stored_value", "fresh_value")
    )
