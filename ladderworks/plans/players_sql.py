"""DuckDB reference SQL for the exact (non-approximate) queries in ``players``."""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    DISPLAY_COLUMNS,
    PLAYERS,
    RECORD,
    expand_template,
    rounded_mean,
)

_LEADERBOARD_METRICS = ("kd_ratio", "headshot_percentage", "impact_score")
_COMPARISON_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill")

POINTS = f"""{PLAYERS},
    points AS (
        SELECT * FROM (
            SELECT 'accuracy' AS chart, player, headshot_percentage AS x, kd_ratio, tier, kills FROM players
            UNION ALL
            SELECT 'damage', player, damage_per_kill, kd_ratio, tier, kills FROM players)
        WHERE x IS NOT NULL AND kd_ratio IS NOT NULL)"""


def _leaderboard_sql(metric: str, display_format: str, extra_columns: str) -> str:
    return f"""
    WITH {PLAYERS}
    SELECT row_number() OVER (ORDER BY {metric} DESC NULLS LAST, doc_id)::INT AS place, player, {metric},
           printf('{display_format}', {metric}) AS shown, {extra_columns}
    FROM players QUALIFY place <= 5"""


TOP_KD = _leaderboard_sql("kd_ratio", "%.2f", "kills, deaths")
TOP_HEADSHOT = _leaderboard_sql("headshot_percentage", "%.1f%%", "kills, headshots")
TOP_IMPACT = _leaderboard_sql("impact_score", "%.1f", "kills, assists")

DASHBOARD_STORE_JOB = f"""
    WITH {PLAYERS}
    SELECT count(*) AS total_players, avg(kd_ratio) AS avg_kd, avg(headshot_percentage) AS avg_headshot,
           max(kd_ratio) AS top_kd, count(*) FILTER (kd_ratio > 1) AS positive_kd
    FROM players"""

POSITIVE_KD_PLAYERS = f"WITH {PLAYERS} SELECT player, tier, kills, deaths, kd_ratio FROM players WHERE kd_ratio > 1"

PLAYER_TABLE = f"""
    WITH {PLAYERS}
    SELECT row_number() OVER (ORDER BY doc_id)::INT AS row_no, {DISPLAY_COLUMNS} FROM players QUALIFY row_no <= 20"""

FORMAT_METRICS = f"WITH {PLAYERS} SELECT doc_id, {DISPLAY_COLUMNS} FROM players"

STORE_TIER_COMPARISON = f"""
    WITH {PLAYERS}
    SELECT tier, count(*) AS players, {expand_template(f"{rounded_mean('@')} AS @", _COMPARISON_METRICS)}
    FROM players WHERE tier IS NOT NULL GROUP BY tier"""

KD_HISTOGRAM = f"""
    WITH {PLAYERS},
    scaled AS (SELECT round(kd_ratio * 100)::HUGEINT AS value FROM players WHERE kd_ratio IS NOT NULL),
    bins AS (
        SELECT low, span, unnest(range(1, 31))::INT AS bin_no
        FROM (SELECT min(value) AS low, max(value) - min(value) AS span FROM scaled) WHERE low IS NOT NULL)
    SELECT bin_no, round((low * 30 + span * (bin_no - 1)) / 3000, 6) AS lower_edge,
           round((low * 30 + span * bin_no) / 3000, 6) AS upper_edge,
           (SELECT count(*) FROM scaled WHERE if(span = 0, 1, least((value - low) * 30 // span + 1, 30)) = bin_no)
               AS players
    FROM bins"""

SCATTER_POINTS = f"WITH {POINTS} SELECT * FROM points"

SCATTER_DENSITY_GRID = f"""
    WITH {POINTS},
    cells AS (
        SELECT floor(round(x * 100) / 200)::BIGINT AS headshot_cell,
               floor(round(kd_ratio * 100) / 10)::BIGINT AS kd_cell,
               tier, count(*) AS players, sum(kills) AS kills
        FROM points WHERE chart = 'accuracy' GROUP BY 1, 2, 3)
    SELECT headshot_cell, kd_cell, sum(players)::BIGINT AS players, sum(kills) AS kills,
           first(tier ORDER BY cells.players DESC, tier) FILTER (tier IS NOT NULL) AS main_tier
    FROM cells GROUP BY 1, 2"""

SCATTER_SAMPLE = f"""
    WITH {POINTS}
    SELECT player, tier, kd_ratio, x AS headshot_percentage,
           count(*) OVER peers / least(count(*) OVER peers, 50) AS weight
    FROM points WHERE chart = 'accuracy' WINDOW peers AS (PARTITION BY tier)
    QUALIFY row_number() OVER (peers ORDER BY sha256(player)) <= 50"""

METRIC_CORRELATIONS = f"""
    WITH {POINTS},
    grouped AS (
        SELECT chart, league, x, kd_ratio AS y FROM points JOIN tier_ladder USING (tier)
        UNION ALL
        SELECT chart, NULL, x, kd_ratio FROM points),
    ranked AS (
        SELECT *, {
            expand_template(
                "rank() OVER (PARTITION BY chart, league ORDER BY @)"
                " + (count(*) OVER (PARTITION BY chart, league, @) - 1) / 2 AS @_rank",
                "xy",
            )
        } FROM grouped)
    SELECT chart, league, points, if(is_defined, pearson, NULL) AS pearson, if(is_defined, spearman, NULL) AS spearman
    FROM (SELECT chart, league, count(*) AS points, count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined,
                 round(corr(x, y), 8) AS pearson, round(corr(x_rank, y_rank), 8) AS spearman
          FROM ranked GROUP BY chart, league)"""

PLAYER_LOOKUP = f"""
    SELECT lookup_id, player, doc_id IS NOT NULL AS found, {expand_template("@", RECORD)}, sent_at
    FROM player_lookups LEFT JOIN player_stats USING (player)"""

PLAYERS_IN_TIER = f"SELECT player, {expand_template('@', COUNTERS)}, sent_at FROM player_stats WHERE tier = 'Jasper 2'"

TOP_KILLS = """
    SELECT row_number() OVER (ORDER BY kills DESC NULLS LAST, doc_id)::INT AS place, player, tier, kills, matches
    FROM (SELECT * REPLACE (if(isfinite(kills), kills, NULL) AS kills) FROM player_stats) QUALIFY place <= 100"""

PLAYER_NAME_VARIANTS = """
    SELECT player, lower(nfc_normalize(trim(player, ' '))) AS plain_name, count(*) OVER alike AS variants,
           first(player) OVER (alike ORDER BY sent_at DESC NULLS LAST, doc_id) AS keeper
    FROM player_stats WINDOW alike AS (PARTITION BY plain_name) QUALIFY variants > 1"""

TIER_LEADERBOARDS = f"""
    WITH {PLAYERS},
    entries AS ({expand_template("SELECT tier, '@' AS board, player, doc_id, @ AS score FROM players", _LEADERBOARD_METRICS, " UNION ALL ")})
    SELECT tier, board, row_number() OVER (PARTITION BY tier, board ORDER BY score DESC, doc_id)::INT AS place,
           player, score
    FROM entries WHERE tier IS NOT NULL AND score IS NOT NULL QUALIFY place <= 5"""

LEAGUE_ROLLUP = f"""
    WITH {PLAYERS}
    SELECT CASE WHEN tier IS NOT NULL THEN 'tier' WHEN league IS NOT NULL THEN 'league' ELSE 'ladder' END AS grain,
           coalesce(tier, league, 'all') AS group_name, count(*) AS players, avg(kd_ratio) AS mean_kd,
           median(kd_ratio) AS median_kd, sum(kills) / greatest(sum(deaths), 1) AS pooled_kd
    FROM players JOIN tier_ladder USING (tier) WHERE kd_ratio IS NOT NULL
    GROUP BY GROUPING SETS ((tier), (league), ()) HAVING count(*) > 0"""

PLAYER_STANDINGS = f"""
    WITH {PLAYERS}
    SELECT player, tier, impact_score, rank() OVER (ORDER BY impact_score DESC) AS overall_place,
           if(tier IS NULL, NULL, rank() OVER (PARTITION BY tier ORDER BY impact_score DESC)) AS tier_place,
           cume_dist() OVER (ORDER BY impact_score) AS share_at_or_below
    FROM players WHERE impact_score IS NOT NULL"""

HEADSHOT_OUTLIERS = f"""
    WITH {PLAYERS},
    centred AS (
        SELECT player, tier, headshot_percentage, median(headshot_percentage) OVER (PARTITION BY tier) AS tier_median
        FROM players
        WHERE tier IS NOT NULL AND headshot_percentage IS NOT NULL AND isfinite(matches) AND matches >= 10),
    spread AS (
        SELECT *, median(abs(headshot_percentage - tier_median)) OVER (PARTITION BY tier) AS tier_spread FROM centred)
    SELECT *, 0.6745 * (headshot_percentage - tier_median) / nullif(tier_spread, 0) AS score
    FROM spread WHERE score > 3.5"""

LEADERBOARD_PARETO_FRONTS = f"""
    WITH RECURSIVE {PLAYERS},
    remaining AS (
        SELECT player, 1 AS front_no, {expand_template("@", _LEADERBOARD_METRICS)} FROM players WHERE {expand_template("@ IS NOT NULL", _LEADERBOARD_METRICS, " AND ")}
        UNION ALL
        SELECT * REPLACE (front_no + 1 AS front_no) FROM remaining AS own
        WHERE front_no <= 5 AND EXISTS (
            SELECT 1 FROM remaining AS rival
            WHERE {expand_template("rival.@ >= own.@", _LEADERBOARD_METRICS, " AND ")} AND ({expand_template("rival.@ > own.@", _LEADERBOARD_METRICS, " OR ")})))
    SELECT player, max(front_no) AS front_no, {expand_template("@", _LEADERBOARD_METRICS)} FROM remaining
    GROUP BY ALL HAVING max(front_no) <= 5"""

CLIPPED_TIER_BASELINES = f"""
    WITH RECURSIVE {PLAYERS},
    remaining AS (
        SELECT tier, damage_per_kill AS value, round(damage_per_kill * 100)::HUGEINT AS whole, 0 AS rounds,
               count(*) OVER (PARTITION BY tier) AS at_first
        FROM players WHERE tier IS NOT NULL AND damage_per_kill IS NOT NULL
        UNION ALL
        SELECT tier, value, whole, rounds + 1, at_first
        FROM (SELECT *, (size * whole - total) * (size * whole - total) > 9 * (size * squares - total * total) AS is_out
              FROM (SELECT *, count(*) OVER peers AS size, sum(whole) OVER peers AS total,
                           sum(whole * whole) OVER peers AS squares
                    FROM remaining WINDOW peers AS (PARTITION BY tier)))
        QUALIFY bool_or(is_out) OVER (PARTITION BY tier) AND NOT is_out)
    SELECT tier, count(*) AS kept, max(at_first) - count(*) AS removed, rounds, avg(value) AS mean_value,
           min(value) AS low_value, max(value) AS high_value
    FROM remaining GROUP BY tier, rounds QUALIFY rounds = max(rounds) OVER (PARTITION BY tier)"""

STORE_TO_REPORT_JOB = f"""
    WITH {PLAYERS}
    SELECT row_number() OVER (ORDER BY doc_id) AS row_no, nullif(player, '') AS player,
           {expand_template("if(isfinite(@), @, NULL) AS @", (*_COMPARISON_METRICS, "impact_score"))}, nullif(tier, '') AS tier,
           {expand_template("if(isfinite(@), @, NULL) AS @", ("kills", "deaths", "headshots", "assists"))}
    FROM players"""
