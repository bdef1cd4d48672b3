"""DuckDB reference SQL for the exact (non-approximate) queries in ``history``."""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    RECORD,
    UPDATES,
    day,
    expand_template,
    all_finite,
    guarded,
    reportable,
)

_PROGRESS_COUNTERS = ("matches", "kills", "deaths")
_AS_OF_FIELDS = ("tier", "kills", "deaths", "matches")


def _daily_snapshot_ctes(metric: str) -> str:
    return f"""{UPDATES},
    dated AS (
        SELECT *, {day("received_at")} AS own_day,
               {guarded(metric)} IS NOT NULL AS counts, {reportable(metric)} AS value
        FROM updates),
    standing AS (
        SELECT received_day, player, min(own_day) AS first_day,
               last(value ORDER BY received_at, seq) FILTER (counts) AS value
        FROM (SELECT DISTINCT own_day AS received_day FROM dated) JOIN dated ON own_day <= received_day GROUP BY ALL)"""


RECENTLY_UPDATED = f"""
    WITH {UPDATES},
    news AS (SELECT player, arg_max(tier, seq) AS tier, arg_max(sent_at, seq) AS sent_at FROM updates GROUP BY player),
    merged AS (
        SELECT player, coalesce(news.tier, kept.tier) AS tier, coalesce(news.sent_at, kept.sent_at) AS sent_at
        FROM news FULL JOIN player_stats AS kept USING (player))
    SELECT row_number() OVER (ORDER BY sent_at DESC NULLS LAST, player)::INT AS place, * FROM merged
    QUALIFY place <= 100"""

PLAYER_LOOKUP_AS_OF = f"""
    WITH {UPDATES},
    seen AS (
        SELECT lookup_id, asked.player, last(seq ORDER BY received_at, seq) AS last_seq,
               {expand_template("last(@ ORDER BY received_at, seq) FILTER (@ IS NOT NULL) AS @", _AS_OF_FIELDS)}
        FROM player_lookups AS asked LEFT JOIN updates ON updates.player = asked.player AND received_at <= asked_at
        GROUP BY lookup_id, asked.player)
    SELECT lookup_id, last_seq IS NOT NULL OR doc_id IS NOT NULL AS found, last_seq,
           {expand_template("coalesce(seen.@, kept.@) AS @", _AS_OF_FIELDS)}
    FROM seen LEFT JOIN player_stats AS kept USING (player)"""

PLAYER_VERSION_HISTORY = f"""
    WITH {UPDATES},
    marked AS (
        SELECT *, lag(seq) OVER own IS NULL OR {expand_template("@ IS DISTINCT FROM lag(@) OVER own", RECORD, " OR ")} AS is_change
        FROM updates WINDOW own AS (PARTITION BY player ORDER BY seq)),
    numbered AS (
        SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY player ORDER BY seq) AS version_no FROM marked),
    counted AS (SELECT *, count(*) OVER (PARTITION BY player, version_no) AS restated FROM numbered)
    SELECT player, version_no, seq AS first_seq, {expand_template("@", RECORD)}, received_at AS valid_from,
           lead(received_at) OVER (PARTITION BY player ORDER BY seq) AS valid_to, restated AS updates
    FROM counted WHERE is_change"""

DAILY_PLAYER_GAINS = f"""
    WITH {UPDATES},
    closing AS (
        SELECT *, {day("sent_at")} AS sent_day FROM updates WHERE sent_at IS NOT NULL AND {all_finite(*_PROGRESS_COUNTERS)}
        QUALIFY row_number() OVER (PARTITION BY player, sent_day ORDER BY sent_at DESC, seq DESC) = 1)
    SELECT player, sent_day, lag(sent_day) OVER own AS previous_day, matches < lag(matches) OVER own AS was_reset,
           {expand_template("if(was_reset, @, @ - lag(@) OVER own) AS @_gained", _PROGRESS_COUNTERS)}
    FROM closing WINDOW own AS (PARTITION BY player ORDER BY sent_day) QUALIFY previous_day IS NOT NULL"""

RECENT_FORM = f"""
    WITH {UPDATES},
    kept AS (SELECT *, epoch_us(received_at) AS instant FROM updates WHERE {all_finite(*_PROGRESS_COUNTERS)}),
    firsts AS (SELECT * FROM kept QUALIFY seq = min(seq) OVER (PARTITION BY player, instant)),
    gains AS (
        SELECT kept.seq, kept.player, firsts.seq AS baseline_seq, {expand_template("kept.@ - firsts.@ AS @", _PROGRESS_COUNTERS)}
        FROM kept ASOF JOIN firsts ON kept.player = firsts.player AND kept.instant - 604800000000 <= firsts.instant)
    SELECT seq, player, baseline_seq, matches AS matches_gained,
           if(matches > 0 AND kills >= 0 AND deaths >= 0, kills / greatest(deaths, 1), NULL) AS form_kd
    FROM gains"""

DAILY_KPI_HISTORY = f"""
    WITH {_daily_snapshot_ctes("kd_ratio")}
    SELECT received_day, count(*) AS total_players, count(*) FILTER (first_day = received_day) AS new_players,
           avg(value) AS avg_kd, max(value) AS top_kd, count(*) FILTER (value > 1) AS positive_kd
    FROM standing GROUP BY received_day"""

DAILY_LEADERBOARD_HISTORY = f"""
    WITH {_daily_snapshot_ctes("impact_score")},
    boards AS (
        SELECT received_day, player, value, dense_rank() OVER (ORDER BY received_day) AS board_no,
               row_number() OVER (PARTITION BY received_day ORDER BY value DESC NULLS LAST, player)::INT AS place
        FROM standing QUALIFY place <= 5 AND value IS NOT NULL)
    SELECT board.received_day, board.place, board.player, board.value AS impact_score, earlier.place AS previous_place
    FROM boards AS board
    LEFT JOIN boards AS earlier ON earlier.player = board.player AND earlier.board_no = board.board_no - 1"""

TIER_TRANSITIONS = f"""
    WITH {UPDATES},
    steps AS (
        SELECT player, lag(tier) OVER own AS from_tier, tier AS to_tier,
               tier_rank - lag(tier_rank) OVER own AS rank_change
        FROM updates JOIN tier_ladder USING (tier) WINDOW own AS (PARTITION BY player ORDER BY seq))
    SELECT from_tier, to_tier, rank_change, count(*) AS moves, count(DISTINCT player) AS players
    FROM steps WHERE from_tier <> to_tier GROUP BY ALL"""

TIER_POPULATION_FORECAST = f"""
    WITH RECURSIVE {UPDATES},
    kept AS (
        SELECT *, date_trunc('week', {day("received_at")})::DATE AS week FROM updates JOIN tier_ladder USING (tier)),
    closing AS (SELECT player, week, arg_max(tier, seq) AS tier FROM kept GROUP BY player, week),
    moves AS (
        SELECT earlier.tier AS origin, later.tier AS target, count(*) AS made
        FROM closing AS earlier JOIN closing AS later ON later.player = earlier.player AND later.week = earlier.week + 7
        GROUP BY ALL),
    chances AS (
        SELECT origin, target,
               coalesce(coalesce(made, 0) / sum(made) OVER (PARTITION BY origin), (origin = target)::INT) AS chance
        FROM (SELECT tier AS origin, unnest((SELECT list(tier) FROM tier_ladder)) AS target FROM tier_ladder)
        LEFT JOIN moves USING (origin, target)),
    forecast AS (
        SELECT tier, 0 AS weeks_ahead, count(player)::DOUBLE AS expected_players
        FROM tier_ladder LEFT JOIN (SELECT player, arg_max(tier, seq) AS tier FROM kept GROUP BY player) USING (tier)
        GROUP BY tier
        UNION ALL
        SELECT target, weeks_ahead + 1, sum(expected_players * chance)
        FROM forecast JOIN chances ON origin = tier WHERE weeks_ahead < 12 GROUP BY ALL)
    SELECT * FROM forecast"""

RENAMED_PLAYER_GROUPS = f"""
    WITH RECURSIVE {UPDATES},
    sent AS (
        SELECT player, {expand_template("@", COUNTERS)}, max(seq) AS seq FROM updates
        WHERE {all_finite(*COUNTERS)} AND matches >= 10 GROUP BY ALL),
    links AS (
        SELECT DISTINCT one.player, other.player AS member
        FROM sent AS one JOIN sent AS other USING ({expand_template("@", COUNTERS)}) WHERE one.player <> other.player),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT reached.player, links.member FROM reached JOIN links ON links.player = reached.member)
    SELECT reached.player, arg_max(member, seq) AS current_name, count(DISTINCT member) AS group_size
    FROM reached JOIN sent ON sent.player = member GROUP BY reached.player"""
