"""DuckDB reference SQL for the queries in ``updates``."""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    DELIVERED,
    GUARDED_COLUMNS,
    METRICS,
    RECORD,
    UPDATES,
    day,
    expand_template,
    all_finite,
    guarded,
    round_exact,
    round_half_up,
    zero_safe,
)

_STORED_FIELDS = (*RECORD, "sent_at")
_RATIOS = {
    "kd_ratio": ("kills", "deaths"),
    "damage_per_kill": ("damage", "kills"),
    "headshot_percentage": ("headshots", "kills"),
}
_COMPARISON_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill")
_MEAN_HUNDREDTHS = "sum(round(@ * 100)) FILTER (isfinite(@)) / count_if(isfinite(@))"
_ZERO_SAFE_COLUMNS = ", ".join(f"{zero_safe(name)} AS {name}" for name in _RATIOS)

GUARDED_METRICS = (
    f"WITH {DELIVERED} SELECT seq, player, {GUARDED_COLUMNS} FROM delivered"
)

ZERO_SAFE_METRICS = (
    f"WITH {DELIVERED} SELECT seq, player, {_ZERO_SAFE_COLUMNS} FROM delivered"
)

SUMMARY_LINES = f"""
    WITH {UPDATES},
    spelt AS (
        SELECT seq, player, {expand_template("if(isnan(@), 'nan', regexp_replace(printf('%.2f', @), '0$', '')) AS @", METRICS)}
        FROM (SELECT seq, player, {GUARDED_COLUMNS} FROM updates))
    SELECT seq, concat('Processed: ', player, ' - K/D: ', coalesce(kd_ratio, 'N/A'),
                       ' | HS%: ' || headshot_percentage, ' | Impact: ' || impact_score) AS summary
    FROM spelt"""

TIER_COMPARISON = f"""
    WITH {UPDATES},
    kept AS (
        SELECT {expand_template("arg_max(@, seq) AS @", ("tier", *_COMPARISON_METRICS))}
        FROM (SELECT *, {GUARDED_COLUMNS} FROM updates) GROUP BY player)
    SELECT tier, count(*) AS players, {expand_template(f"round_even({_MEAN_HUNDREDTHS}, 0) / 100 AS @", _COMPARISON_METRICS)}
    FROM kept WHERE tier IS NOT NULL GROUP BY tier"""

MERGE_LATEST = f"""
    WITH {UPDATES}
    SELECT player, {expand_template("arg_max(@, seq) AS @", (*RECORD, *METRICS))}
    FROM (SELECT *, {GUARDED_COLUMNS} FROM updates) GROUP BY player"""

REPLACE_LATEST = f"""
    WITH {UPDATES}
    SELECT player, {expand_template("@", RECORD)}, {_ZERO_SAFE_COLUMNS} FROM updates
    QUALIFY seq = max(seq) OVER (PARTITION BY player)"""

STORE_MERGE_UPSERT = f"""
    WITH {UPDATES},
    news AS (
        SELECT player, min(seq) AS first_seq, max(seq) AS last_seq, {expand_template("arg_max(@, seq) AS @", _STORED_FIELDS)}
        FROM updates GROUP BY player)
    SELECT player, {expand_template("coalesce(news.@, kept.@) AS @", _STORED_FIELDS)},
           CASE WHEN doc_id IS NULL THEN 'inserted'
                WHEN {expand_template("coalesce(news.@, kept.@) IS DISTINCT FROM kept.@", _STORED_FIELDS, " OR ")} THEN 'updated'
                ELSE 'unchanged' END AS action,
           first_seq, last_seq
    FROM news FULL JOIN player_stats AS kept USING (player)"""

STORE_REPLACE_UPSERT = f"""
    WITH {UPDATES}, news AS (SELECT * FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY player))
    SELECT player, {expand_template("if(seq IS NULL, kept.@, news.@) AS @", _STORED_FIELDS)},
           CASE WHEN doc_id IS NULL THEN 'inserted' WHEN seq IS NULL THEN 'kept' ELSE 'replaced' END AS action,
           seq AS last_seq,
           if(seq IS NULL, 0, {expand_template("(kept.@ IS NOT NULL AND news.@ IS NULL)::INT", RECORD, " + ")}) AS cleared
    FROM news FULL JOIN player_stats AS kept USING (player)"""

UPDATE_LOG_COMPACTION = f"""
    WITH {UPDATES}
    SELECT seq, player, {expand_template("@", _STORED_FIELDS)}, received_at,
           {expand_template("if(seq = max(seq) FILTER (@ IS NOT NULL) OVER own, 1, 0)", _STORED_FIELDS, " + ")} AS supplies
    FROM updates WINDOW own AS (PARTITION BY player) QUALIFY supplies > 0 OR seq = max(seq) OVER own"""

ROUNDING_RULE_AUDIT = f"""
    WITH {DELIVERED},
    rounded AS (
        SELECT seq, ratio, {round_exact("ratio")} AS by_exact, {round_half_up("ratio")} AS by_half_up,
               printf('%.0f', ratio * 100)::DOUBLE / 100 AS by_scaled
        FROM (SELECT seq, kills / greatest(deaths, 1) AS ratio FROM delivered WHERE {all_finite("kills", "deaths")}))
    SELECT * FROM rounded WHERE by_exact <> by_half_up OR by_exact <> by_scaled"""

_OUTCOMES = " UNION ALL ".join(f"""SELECT '{metric}' AS metric, player,
               CASE WHEN ({all_finite(dividend, divisor)}) IS NOT TRUE THEN 'no_input'
                    WHEN {dividend} = 0 OR {divisor} = 0 THEN 'zero_skipped'
                    WHEN {guarded(metric)} = {zero_safe(metric)} THEN 'same'
                    WHEN {divisor} < 1 THEN 'divisor' ELSE 'rounding' END AS outcome
        FROM delivered""" for metric, (dividend, divisor) in _RATIOS.items())

METRIC_DEFINITION_GAP = f"""
    WITH {DELIVERED}
    SELECT metric, outcome, count(*) AS updates, count(DISTINCT player) AS players FROM ({_OUTCOMES}) GROUP BY ALL"""

MERGE_REPLACE_DIFF = f"""
    WITH {UPDATES},
    kept AS ({
        expand_template(
            "SELECT player, '@' AS counter_name, arg_max(@, seq) AS kept_value,"
            " max(seq) FILTER (@ IS NOT NULL) AS kept_seq, max(seq) AS last_seq FROM updates GROUP BY player",
            COUNTERS,
            " UNION ALL ",
        )
    })
    SELECT kept.*, count(*) AS updates_since
    FROM kept JOIN updates ON updates.player = kept.player AND seq > kept_seq GROUP BY ALL"""

STALE_METRICS_AUDIT = f"""
    WITH {UPDATES},
    derived AS (SELECT player, seq, {GUARDED_COLUMNS} FROM updates),
    fresh AS (
        SELECT player, {GUARDED_COLUMNS}
        FROM (SELECT player, {expand_template("arg_max(@, seq) AS @", COUNTERS)} FROM updates GROUP BY player)),
    compared AS ({
        expand_template(
            "SELECT player, '@' AS metric, arg_max(derived.@, seq) AS stored_value,"
            " max(seq) FILTER (derived.@ IS NOT NULL) AS stored_seq, any_value(fresh.@) AS fresh_value"
            " FROM derived JOIN fresh USING (player) GROUP BY player",
            METRICS,
            " UNION ALL ",
        )
    })
    SELECT * FROM compared WHERE stored_value IS DISTINCT FROM fresh_value"""

COUNTER_QUALITY_REPORT = f"""
    WITH {DELIVERED}
    SELECT {day("received_at")} AS received_day, count(*) AS updates, count(*) - count(player) AS no_player,
           count(*) FILTER ({expand_template("@ IS NULL", COUNTERS, " OR ")}) AS absent_counter,
           count(*) FILTER ({expand_template("NOT isfinite(@)", COUNTERS, " OR ")}) AS not_finite,
           count(*) FILTER ({expand_template("isfinite(@) AND @ < 0", COUNTERS, " OR ")}) AS negative,
           count(*) FILTER ({expand_template("isfinite(@) AND @ <> floor(@)", COUNTERS, " OR ")}) AS fractional,
           count(*) FILTER ({all_finite("headshots", "kills")} AND headshots > kills) AS headshots_above_kills,
           count(*) FILTER ({all_finite("deaths", "matches")} AND deaths > matches * 10) AS deaths_above_rounds,
           count(tier) FILTER (tier NOT IN (SELECT tier FROM tier_ladder)) AS unknown_tier
    FROM delivered GROUP BY 1"""
