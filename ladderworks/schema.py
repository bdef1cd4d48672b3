"""Field names of a player record and the schemas of the standard tables."""

from collections.abc import Iterable

# The columns of a stats file, in file order.
FIELDS = (
    "player",
    "assists",
    "damage_received",
    "headshots",
    "tier",
    "traded",
    "kills",
    "matches",
    "deaths",
    "damage",
)

# Counters are cumulative per-player totals, so they are never summed across updates.
COUNTERS = tuple(name for name in FIELDS if name not in ("player", "tier"))

# The non-key fields of a player record.
RECORD = ("tier", *COUNTERS)

# A message contains the stats fields and its send time in epoch seconds.
MESSAGE_FIELDS = (*FIELDS, "timestamp")

METRICS = (
    "kd_ratio",
    "headshot_percentage",
    "damage_per_kill",
    "survival_rate",
    "impact_score",
)


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


RECORD_DDL = f"tier string, {double_columns_ddl(COUNTERS)}"
_UPDATE_DDL = (
    f"seq bigint, player string, {RECORD_DDL}, sent_at timestamp, received_at timestamp"
)

TABLE_SCHEMAS = {
    "stat_updates": _UPDATE_DDL,
    "finals_updates": _UPDATE_DDL,
    "stat_messages": (
        "topic string, partition_no bigint, log_offset bigint, broker_time timestamp, "
        "message_key binary, payload binary"
    ),
    "player_stats": f"player string, {RECORD_DDL}, sent_at timestamp, doc_id bigint",
    "player_lookups": "lookup_id bigint, player string, asked_at timestamp",
    "feed_files": "file_id bigint, file_path string, dropped_at timestamp",
    "feed_lines": "file_id bigint, line_no bigint, line_text string",
    "report_lines": "report_id bigint, line_no bigint, line_text string",
    "tier_ladder": "tier string, league string, tier_rank bigint",
}
