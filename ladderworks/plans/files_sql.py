"""DuckDB reference SQL for the queries in ``files``."""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    DISPLAY_COLUMNS,
    GUARDED_COLUMNS,
    RECORD,
    expand_template,
    parse_number,
    rounded_mean,
)

_FIELDS = "player assists damage_received headshots tier traded kills matches deaths damage".split()
_RATIOS = ("kd_ratio", "headshot_percentage", "damage_per_kill")
_LEADERBOARD_METRICS = ("kd_ratio", "headshot_percentage", "impact_score")
_DISPLAY_FIELDS = ("player", *_RATIOS, "impact_score", "tier", "kills", "deaths")
_KNOWN_FIELDS = (*_DISPLAY_FIELDS, "headshots", "assists")
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _split_lines(table: str) -> str:
    return rf"""
    texts AS (
        SELECT *, if(line_no = 0, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS body FROM {table}),
    raw AS (SELECT *, regexp_extract_all(',' || body, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw_cells FROM texts),
    lines AS (
        SELECT *, regexp_full_match(raw_cells[-1], '"([^"]|"")*') AS is_broken,
               list_transform(raw_cells, lambda cell: if(
                   cell LIKE '"%',
                   replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                       || regexp_replace(cell, '^"([^"]|"")*"?', ''),
                   cell)) AS cells
        FROM raw)"""


FEED_ROWS = f"""{_split_lines("feed_lines")},
    feed_rows AS (
        SELECT file_id, line_no,
               {", ".join(f"nullif(cells[{index}], '') AS {name}" for index, name in enumerate(_FIELDS, 1))}
        FROM lines
        WHERE line_no > 0 AND line_text <> '' AND len(cells) <= 10 AND NOT is_broken
          AND file_id IN (SELECT file_id FROM lines WHERE line_no = 0 AND len(cells) = 10))"""

FEED_RECORDS = f"""{FEED_ROWS},
    records AS (
        SELECT file_id, line_no, dropped_at, player, tier,
               row_number() OVER (ORDER BY dropped_at, file_id, line_no) AS position,
               {expand_template(f"if(@ IS NULL, 'nan'::DOUBLE, coalesce({parse_number('@')}, 0)) AS @", COUNTERS)}
        FROM feed_rows JOIN feed_files USING (file_id))"""

REPORT_ROWS = f"""{_split_lines("report_lines")},
    headers AS (SELECT report_id, body, cells AS names FROM lines WHERE line_no = 0),
    cells AS (
        SELECT report_id, line_no, cells, {expand_template("nullif(cells[list_position(names, '@')], '') AS @", _KNOWN_FIELDS)}
        FROM lines JOIN headers USING (report_id) WHERE line_no > 0 AND line_text <> ''),
    report_rows AS (
        SELECT * REPLACE ({
            expand_template(
                f"CASE WHEN regexp_full_match(trim(@, ' '), '{_DECIMAL_PATTERN}') AND isfinite(try_cast(@ AS DOUBLE))"
                " THEN try_cast(@ AS DOUBLE) END AS @",
                (*_RATIOS, "impact_score"),
            )
        }) FROM cells)"""

FEED_CSV_SCAN = f"WITH {FEED_ROWS} SELECT * FROM feed_rows"

FEED_COUNTERS_CLEAN = f"WITH {FEED_RECORDS} SELECT file_id, line_no, player, {expand_template('@', RECORD)} FROM records"

FEED_REJECTED_ROWS = f"""
    WITH {_split_lines("feed_lines")}
    SELECT file_id, line_no, if(is_broken, 'unclosed_quote', 'too_many_cells') AS fault, line_text
    FROM lines
    WHERE line_no > 0 AND (is_broken OR len(cells) > 10)
      AND file_id IN (SELECT file_id FROM lines WHERE line_no = 0 AND len(cells) = 10)"""

FEED_FILE_VALIDATION = f"""
    WITH {_split_lines("feed_lines")},
    contents AS (
        SELECT file_id, max(len(cells)) FILTER (line_no = 0)::INT AS header_cells,
               count(*) FILTER (is_data) AS data_rows,
               count(*) FILTER (is_data AND NOT is_broken AND len(cells) < 10) AS short_rows,
               count(*) FILTER (is_data AND NOT is_broken AND len(cells) > 10) AS long_rows,
               count(*) FILTER (is_data AND is_broken) AS broken_rows,
               list(line_no || ':' || line_text ORDER BY line_no) AS content
        FROM (SELECT *, line_no > 0 AND line_text <> '' AS is_data FROM lines) GROUP BY file_id)
    SELECT file_id,
           CASE WHEN header_cells IS NULL THEN 'missing' WHEN header_cells <> 10 THEN 'wrong_width'
                WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
           header_cells, {expand_template("coalesce(@, 0) AS @", ("data_rows", "short_rows", "long_rows", "broken_rows"))},
           CASE WHEN header_cells IS NOT NULL
                THEN nullif(first(file_id) OVER (PARTITION BY content ORDER BY dropped_at, file_id), file_id)
           END AS resend_of
    FROM feed_files LEFT JOIN contents USING (file_id)"""

DUPLICATE_PLAYERS = f"""
    WITH {FEED_ROWS}
    SELECT file_id, player, count(*) AS copies, count(DISTINCT [{expand_template("@", _FIELDS)}]) AS versions,
           min(line_no) AS first_line, max(line_no) AS last_line
    FROM feed_rows WHERE player IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

STORE_RECONCILIATION = f"""
    WITH {FEED_RECORDS},
    feed AS (
        SELECT * FROM records WHERE player IS NOT NULL
        QUALIFY position = max(position) OVER (PARTITION BY player)),
    compared AS (
        SELECT player, position, doc_id,
               concat_ws(',', {expand_template("if(feed.@ IS DISTINCT FROM player_stats.@, '@', NULL)", sorted(RECORD))}) AS names
        FROM feed FULL JOIN player_stats USING (player))
    SELECT player,
           CASE WHEN doc_id IS NULL THEN 'only_feed' WHEN position IS NULL THEN 'only_store'
                WHEN names = '' THEN 'same' ELSE 'changed' END AS status,
           if(status = 'changed', names, NULL) AS changed_fields
    FROM compared"""

CSV_PUBLISH_JOB = f"""
    WITH {FEED_RECORDS}
    SELECT player, {expand_template("@", RECORD)},
           epoch_us(dropped_at) / 1e6 + 0.5 * (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)
               AS sent_epoch
    FROM records"""

CSV_FOLDER_STREAM = f"""
    WITH {FEED_RECORDS}
    SELECT player, file_id, line_no, {expand_template("@", RECORD)}, count(*) OVER (PARTITION BY player) AS times_seen
    FROM records WHERE player IS NOT NULL QUALIFY position = max(position) OVER (PARTITION BY player)"""

CSV_TO_DASHBOARD_JOB = f"""
    WITH {FEED_RECORDS},
    kept AS (
        SELECT arg_max_null(tier, position) AS tier, {expand_template("arg_max(@, position) AS @", _RATIOS)}
        FROM (SELECT *, {GUARDED_COLUMNS} FROM records) WHERE player IS NOT NULL GROUP BY player)
    SELECT tier, count(*) AS players, {expand_template("avg(@) FILTER (isfinite(@)) AS @", _RATIOS)}
    FROM kept WHERE tier IS NOT NULL GROUP BY tier"""

DASHBOARD_CSV_JOB = f"""
    WITH {REPORT_ROWS}
    SELECT report_id, count(line_no) AS total_players,
           if('kd_ratio' IN names, avg(kd_ratio), 0) AS avg_kd,
           if('headshot_percentage' IN names, avg(headshot_percentage), 0) AS avg_headshot,
           if('kd_ratio' IN names, max(kd_ratio), 0) AS top_kd,
           count(*) FILTER (kd_ratio > 1) AS positive_kd,
           concat_ws(',', {expand_template("if('@' IN names, '@', NULL)", _DISPLAY_FIELDS)}) AS display_columns
    FROM headers LEFT JOIN report_rows USING (report_id) GROUP BY report_id, names"""

CSV_REPORT_SCAN = f"""
    WITH {REPORT_ROWS},
    numbered AS (SELECT *, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS text FROM report_rows),
    others AS (
        SELECT report_id, line_no,
               list(struct_pack(column_no, column_name := names[column_no], text) ORDER BY column_no) AS other_cells
        FROM numbered JOIN headers USING (report_id)
        WHERE text <> ''
          AND {expand_template("(@ IS NULL OR column_no IS DISTINCT FROM list_position(names, '@'))", _KNOWN_FIELDS, " AND ")}
        GROUP BY report_id, line_no)
    SELECT * EXCLUDE (cells) REPLACE (coalesce(other_cells, []) AS other_cells)
    FROM report_rows LEFT JOIN others USING (report_id, line_no)"""

REPORT_TYPED_LOAD = rf"""
    WITH {REPORT_ROWS},
    named AS (
        SELECT report_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
        FROM headers WHERE body <> ''),
    filled AS (
        SELECT named.*, line_no, cells[column_no] AS text, nullif(nullif(trim(text, ' '), ''), 'NaN') AS cell
        FROM named JOIN report_rows USING (report_id)),
    typed AS (
        SELECT *, CASE WHEN count(cell) OVER own = 0 THEN 'empty'
                       WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) OVER own
                            AND count(try_cast(cell AS BIGINT)) OVER own = count(cell) OVER own THEN 'integer'
                       WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) OVER own THEN 'double'
                       ELSE 'string' END AS column_type
        FROM filled WINDOW own AS (PARTITION BY report_id, column_no))
    SELECT report_id, line_no, column_no, column_name, column_type,
           if(column_type = 'integer', try_cast(cell AS BIGINT), NULL) AS integer_value,
           if(column_type = 'double', try_cast(cell AS DOUBLE), NULL) AS double_value,
           if(column_type = 'string' AND cell IS NOT NULL, text, NULL) AS text_value
    FROM typed"""

REPORT_KPI_CARDS = f"""
    WITH figures AS ({DASHBOARD_CSV_JOB}),
    cards AS (
        SELECT report_id, unnest([1, 2, 3, 4, 5]) AS card_no,
               unnest(['TOTAL PLAYERS', 'AVG K/D RATIO', 'AVG HEADSHOT %', 'TOP K/D RATIO', 'POSITIVE K/D']) AS label,
               unnest([total_players, round(avg_kd, 8), round(avg_headshot, 8), top_kd, positive_kd]) AS figure
        FROM figures)
    SELECT *, coalesce(printf(['%.0f', '%.2f', '%.1f', '%.2f', '%.0f'][card_no], figure), 'nan')
              || if(card_no = 3, '%', '') AS shown
    FROM cards"""

REPORT_KD_HISTOGRAM = f"""
    WITH {REPORT_ROWS},
    scaled AS (SELECT report_id, round(kd_ratio * 1e6)::HUGEINT AS value FROM report_rows WHERE kd_ratio IS NOT NULL),
    bins AS (
        SELECT *, unnest(range(1, 31))::INT AS bin_no
        FROM (SELECT report_id, min(value) AS low, max(value) - min(value) AS span FROM scaled GROUP BY report_id))
    SELECT report_id, bin_no, round((low * 30 + span * (bin_no - 1)) / 3e7, 6) AS lower_edge,
           round((low * 30 + span * bin_no) / 3e7, 6) AS upper_edge,
           count(*) FILTER (if(span = 0, 1, least((value - low) * 30 // span + 1, 30)) = bin_no) AS players
    FROM bins JOIN scaled USING (report_id) GROUP BY 1, 2, 3, 4"""

REPORT_SCATTER_POINTS = f"""
    WITH {REPORT_ROWS}
    SELECT report_id, line_no, chart, player, x, kd_ratio, tier,
           if(isfinite({parse_number("kills")}), {parse_number("kills")}, NULL) AS kills
    FROM (SELECT *, 'accuracy' AS chart, headshot_percentage AS x FROM report_rows
          UNION ALL
          SELECT *, 'damage', damage_per_kill FROM report_rows)
    WHERE x IS NOT NULL AND kd_ratio IS NOT NULL"""

REPORT_LEADERBOARDS = f"""
    WITH {REPORT_ROWS},
    entries AS ({expand_template("SELECT *, '@' AS board, @ AS score FROM report_rows", _LEADERBOARD_METRICS, " UNION ALL ")})
    SELECT report_id, board,
           row_number() OVER (PARTITION BY report_id, board ORDER BY score DESC NULLS LAST, line_no)::INT AS place,
           player, score
    FROM entries JOIN headers USING (report_id) WHERE list_contains(names, board) QUALIFY place <= 5"""

REPORT_TIER_COMPARISON = f"""
    WITH {REPORT_ROWS}
    SELECT report_id, tier, count(*) AS players, {expand_template(f"{rounded_mean('@')} AS @", _RATIOS)}
    FROM report_rows JOIN headers USING (report_id)
    WHERE tier IS NOT NULL AND 'kd_ratio' IN names GROUP BY report_id, tier"""

REPORT_PLAYER_TABLE = f"""
    WITH {REPORT_ROWS}
    SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY line_no)::INT AS row_no, {DISPLAY_COLUMNS}
    FROM report_rows QUALIFY row_no <= 20"""

REPORT_SCHEMA_INFERENCE = rf"""
    WITH {REPORT_ROWS},
    named AS (
        SELECT report_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
        FROM headers WHERE body <> ''),
    filled AS (
        SELECT named.*, line_no, nullif(nullif(trim(cells[column_no], ' '), ''), 'NaN') AS cell
        FROM named LEFT JOIN report_rows USING (report_id))
    SELECT report_id, column_no, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS filled_cells, count(line_no) - count(cell) AS missing_cells
    FROM filled GROUP BY report_id, column_no, column_name"""
