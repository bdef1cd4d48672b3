"""DuckDB reference SQL for the queries in ``topic``.

DuckDB's JSON parser is more lenient than the library's: it accepts trailing commas and matches NaN case-insensitively.
"""

from ladderworks.plans.shared_sql import (
    COUNTERS,
    METRICS,
    day,
    expand_template,
    guarded,
    period_start,
    parse_number,
    zero_safe,
)

_SCHEMA_FIELDS_SQL = expand_template("'@'", ("player", "tier", *COUNTERS, "timestamp"))
_ZERO_SAFE_METRICS = ("kd_ratio", "damage_per_kill", "headshot_percentage")

# CTEs: deduplicated messages, their top-level JSON entries, and messages with their player and pivoted field values.
MESSAGES = f"""
    decoded AS (
        SELECT *, row_number() OVER (ORDER BY broker_time, partition_no, log_offset) AS position,
               CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
        FROM (SELECT DISTINCT partition_no, log_offset, broker_time, payload, try(decode(payload)) AS body
              FROM stat_messages)),
    last_entries AS (
        SELECT position, entry.key AS field_name, entry.value AS value,
               CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
        FROM decoded, json_each(object) AS entry
        QUALIFY entry.id = max(entry.id) OVER (PARTITION BY position, entry.key)),
    plain_entries AS (
        SELECT *, CASE WHEN kind = 'string' THEN value ->> '$' END AS text_value,
               CASE WHEN kind = 'number' THEN value::VARCHAR::DOUBLE END AS number_value
        FROM last_entries),
    entries AS (
        SELECT *,
               CASE WHEN text_value IN ('NaN', 'Infinity', '-Infinity') THEN text_value::DOUBLE ELSE number_value END
                   AS typed,
               CASE kind WHEN 'boolean' THEN if(value::VARCHAR = 'true', 1, 0)
                         WHEN 'string' THEN {parse_number("text_value")} ELSE number_value END AS readable
        FROM plain_entries),
    messages AS (
        SELECT decoded.*, text_value AS player
        FROM decoded LEFT JOIN (SELECT * FROM entries WHERE field_name = 'player') USING (position)),
    accepted AS (SELECT * FROM messages WHERE player IS NOT NULL),
    typed AS (
        SELECT position, partition_no, log_offset, broker_time, player,
               max(text_value) FILTER (field_name = 'tier') AS tier,
               {expand_template("max(typed) FILTER (field_name = '@') AS @", COUNTERS)},
               max(typed) FILTER (field_name = 'timestamp') AS sent_epoch
        FROM messages LEFT JOIN entries USING (position) GROUP BY ALL),
    cleaned AS (
        SELECT position, partition_no, log_offset, player,
               bool_or(field_name = 'tier') AS has_tier, max(text_value) FILTER (field_name = 'tier') AS tier,
               {expand_template("max(coalesce(readable, 0)) FILTER (field_name = '@') AS @", COUNTERS)},
               {expand_template("max(number_value) FILTER (field_name = '@') AS sent_@", METRICS)},
               count(*) FILTER (field_name IN ({expand_template("'@'", COUNTERS)}) AND readable IS NULL)::INT AS unreadable
        FROM accepted JOIN entries USING (position) GROUP BY ALL)"""

MESSAGES_PARSE_TYPED = (
    f"WITH {MESSAGES} SELECT * EXCLUDE (position, broker_time) FROM typed"
)

PARSE_JSON_DYNAMIC = f"""
    WITH {MESSAGES}
    SELECT partition_no, log_offset, field_name, kind, text_value, number_value,
           coalesce(value::VARCHAR, 'null') AS value_json
    FROM decoded JOIN entries USING (position)"""

MESSAGE_COUNTERS_CLEAN = f"""
    WITH {MESSAGES} SELECT partition_no, log_offset, player, {expand_template("@", COUNTERS)}, unreadable FROM cleaned"""

EXTRA_FIELDS_MERGE = f"""
    WITH {MESSAGES}
    SELECT player, field_name, kind, text_value, number_value, coalesce(value::VARCHAR, 'null') AS value_json,
           count(*) OVER sent AS times_sent
    FROM accepted JOIN entries USING (position)
    WHERE field_name NOT IN ({_SCHEMA_FIELDS_SQL}, {expand_template("'@'", METRICS)})
    WINDOW sent AS (PARTITION BY player, field_name) QUALIFY position = max(position) OVER sent"""

PARSER_LOSS_AUDIT = f"""
    WITH {MESSAGES},
    expected AS (SELECT *, unnest([{expand_template("'@'", COUNTERS)}]) AS field_name FROM accepted)
    SELECT {day("broker_time")} AS broker_day, field_name AS counter_name,
           count(*) - count(kind) AS absent, count(entries.typed) AS typed,
           count(readable) - count(entries.typed) AS recovered, count(kind) - count(readable) AS zeroed
    FROM expected LEFT JOIN entries USING (position, field_name) GROUP BY 1, 2"""

MESSAGE_SCHEMA_DRIFT = f"""
    WITH {MESSAGES}
    SELECT field_name, kind, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
           field_name IN ({_SCHEMA_FIELDS_SQL}) AS declared
    FROM decoded JOIN entries USING (position) GROUP BY field_name, kind"""

TOPIC_PARTITION_AUDIT = """
    WITH offsets AS (
        SELECT partition_no, log_offset, count(*) AS copies,
               coalesce(log_offset - lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset) - 1, 0) AS gap
        FROM stat_messages GROUP BY partition_no, log_offset)
    SELECT partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
           count(*) FILTER (copies > 1) AS redelivered, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
    FROM offsets GROUP BY partition_no"""

GUARDED_CONSUMER_JOB = f"""
    WITH {MESSAGES},
    derived AS (
        SELECT *, {", ".join(f"coalesce({guarded(name)}, sent_{name}) AS {name}" for name in METRICS)} FROM cleaned)
    SELECT player, arg_max_null(tier, position) FILTER (has_tier) AS tier,
           {expand_template("arg_max(@, position) AS @", (*COUNTERS, *METRICS))}
    FROM derived GROUP BY player"""

TOPIC_TO_DASHBOARD_JOB = f"""
    SELECT count(*) AS total_players, avg(kd_ratio) FILTER (isfinite(kd_ratio)) AS avg_kd,
           avg(headshot_percentage) FILTER (isfinite(headshot_percentage)) AS avg_headshot,
           max(kd_ratio) FILTER (isfinite(kd_ratio)) AS top_kd,
           count(*) FILTER (isfinite(kd_ratio) AND kd_ratio > 1) AS positive_kd
    FROM ({GUARDED_CONSUMER_JOB})"""

ZERO_SAFE_STREAM_JOB = f"""
    WITH {MESSAGES}
    SELECT player, kills, deaths, assists, headshots, damage, damage_received, tier, matches, traded,
           {", ".join(f"{zero_safe(name)} AS {name}" for name in _ZERO_SAFE_METRICS)}, broker_time AS processing_time,
           strftime(make_timestamp(epoch_us(broker_time)), '%Y-%m-%dT%H:%M:%S.%fZ') AS processed_at
    FROM typed WHERE player IS NOT NULL AND {day("broker_time")} >= DATE '2025-03-05'
    QUALIFY position = max(position) OVER (PARTITION BY player)"""

TOPIC_BACKFILL_RESUME = f"""
    SELECT {day("broker_time")} AS broker_day, partition_no, count(*) AS messages, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT * FROM stat_messages) GROUP BY 1, 2"""

MESSAGE_QUARANTINE = f"""
    WITH {MESSAGES}
    SELECT partition_no, log_offset, broker_time, if(object IS NULL, 'malformed_json', 'missing_player') AS reason,
           hex(payload) AS payload_hex
    FROM messages WHERE player IS NULL"""

MICRO_BATCH_COUNTS = f"""
    WITH {MESSAGES}
    SELECT {period_start("messages.broker_time", 10)} AS batch_start, count(*) AS deliveries,
           count(DISTINCT position) AS messages, count(DISTINCT position) FILTER (player IS NOT NULL) AS accepted,
           count(DISTINCT player) AS players
    FROM stat_messages JOIN messages USING (partition_no, log_offset) GROUP BY 1"""

CONSUMER_STORE_NEWEST_FIRST = f"""
    WITH {MESSAGES},
    records AS (
        SELECT player, arg_max_null(text_value, position) FILTER (field_name = 'tier') AS tier,
               arg_max_null(if(isfinite(number_value), number_value, NULL), position)
                   FILTER (field_name = 'timestamp') AS sent_epoch
        FROM accepted JOIN entries USING (position) GROUP BY player)
    SELECT row_number() OVER (ORDER BY sent_epoch DESC NULLS LAST, player) AS place, * FROM records"""
