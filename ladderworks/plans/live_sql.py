"""DuckDB reference SQL for the final results of the streaming jobs in ``live``."""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    RECORD,
    UPDATES,
    expand_template,
    all_finite,
    period_start,
    reportable,
    zero_safe,
)

STREAM_LIVE_TIER_KPIS = f"""
    WITH {UPDATES},
    latest AS (
        SELECT tier, if({all_finite("kills", "deaths")}, {zero_safe("kd_ratio")}, NULL) AS kd_ratio
        FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY player))
    SELECT tier, count(*) AS players, avg(kd_ratio) AS avg_kd, max(kd_ratio) AS top_kd,
           count(*) FILTER (kd_ratio > 1) AS positive_kd
    FROM latest WHERE tier IS NOT NULL GROUP BY tier"""

STREAM_LIVE_LEADERBOARD = f"""
    WITH {UPDATES},
    latest AS (
        SELECT player, seq AS score_seq, {reportable("kd_ratio")} AS kd_ratio, min(seq) OVER own AS first_seq
        FROM updates WINDOW own AS (PARTITION BY player)
        QUALIFY seq = max(seq) FILTER (kills <> 0 AND deaths <> 0) OVER own)
    SELECT row_number() OVER (ORDER BY kd_ratio DESC, first_seq)::INT AS place, player, kd_ratio, score_seq
    FROM latest WHERE kd_ratio IS NOT NULL QUALIFY place <= 5"""

STREAM_EVENT_TIME_SNAPSHOT = f"""
    WITH {UPDATES}
    SELECT player, seq, least(sent_at, received_at) AS event_time, {expand_template("@", RECORD)},
           seq < max(seq) OVER own AS differs_from_arrival
    FROM updates WINDOW own AS (PARTITION BY player)
    QUALIFY row_number() OVER (own ORDER BY event_time DESC, seq DESC) = 1"""

STREAM_HOURLY_TIER_TRAFFIC = f"""
    WITH {UPDATES}
    SELECT {period_start("sent_at", 3600)} AS hour_start, tier, count(*) AS updates, count(DISTINCT player) AS players
    FROM updates WHERE abs(epoch_us(sent_at) - epoch_us(received_at)) <= 600000000 GROUP BY 1, 2"""

STREAM_FLOODING_PLAYERS = f"""
    WITH {UPDATES},
    panes AS (SELECT *, {period_start("received_at", 300)} AS pane_start FROM updates),
    windows AS (SELECT *, unnest([pane_start, pane_start - INTERVAL 5 MINUTE]) AS window_start FROM panes)
    SELECT player, window_start, count(*) AS updates, count(DISTINCT [{expand_template("@", COUNTERS)}]) AS distinct_totals
    FROM windows GROUP BY player, window_start HAVING count(*) >= 6"""

STREAM_PLAYER_SESSIONS = f"""
    WITH {UPDATES},
    marked AS (
        SELECT *,
               sent_at > lag(sent_at) OVER (PARTITION BY player ORDER BY sent_at, seq) + INTERVAL 30 MINUTE AS is_break
        FROM updates WHERE sent_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY player ORDER BY sent_at, seq) AS session_no FROM marked)
    SELECT player, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS updates,
           last(matches ORDER BY sent_at, seq) FILTER (isfinite(matches))
               - first(matches ORDER BY sent_at, seq) FILTER (isfinite(matches)) AS matches_played
    FROM numbered GROUP BY player, session_no"""

STREAM_SILENT_PLAYERS = f"""
    WITH {UPDATES}
    SELECT seq AS last_seq, player, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY player ORDER BY received_at, seq) AS returned_at
    FROM updates QUALIFY coalesce(returned_at, max(received_at) OVER ()) > received_at + INTERVAL 72 HOUR"""

STREAM_PERSONAL_BESTS = f"""
    WITH {UPDATES}
    SELECT seq, player, kd_ratio,
           max(kd_ratio) OVER (PARTITION BY player ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS previous_best
    FROM (SELECT *, {reportable("kd_ratio")} AS kd_ratio FROM updates) QUALIFY kd_ratio > previous_best"""

STREAM_COUNTER_ROLLBACKS = f"""
    WITH {UPDATES},
    readings AS (
        SELECT seq, player, matches, sent_at FROM updates
        UNION ALL
        SELECT NULL, player, matches, sent_at FROM player_stats)
    SELECT seq, player, matches, lag(matches) OVER own AS previous_matches, lag(seq) OVER own AS previous_seq,
           if(sent_at < lag(sent_at) OVER own, 'late', 'reset') AS cause
    FROM readings WHERE isfinite(matches) WINDOW own AS (PARTITION BY player ORDER BY seq NULLS FIRST)
    QUALIFY matches < previous_matches"""

STREAM_STALE_READS = f"""
    WITH {UPDATES}
    SELECT lookup_id, count(seq) AS updates_after, count(*) FILTER (sent_at <= asked_at) AS in_flight,
           min(received_at) AS outdated_at
    FROM player_lookups AS asked
    LEFT JOIN updates
        ON updates.player = asked.player AND received_at > asked_at AND received_at <= asked_at + INTERVAL 10 MINUTE
    GROUP BY lookup_id"""
