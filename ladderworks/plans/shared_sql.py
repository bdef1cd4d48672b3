"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is an independent reference implementation of each query: it shares no formulas with the Spark code and
favors simplicity over performance.
"""

from collections.abc import Iterable

COUNTERS = (
    "assists",
    "damage_received",
    "headshots",
    "traded",
    "kills",
    "matches",
    "deaths",
    "damage",
)
RECORD = ("tier", *COUNTERS)

# Each metric's input columns and unrounded formula.
_FORMULAS = {
    "kd_ratio": (("kills", "deaths"), "kills / greatest(deaths, 1)"),
    "headshot_percentage": (
        ("headshots", "kills"),
        "headshots / greatest(kills, 1) * 100",
    ),
    "damage_per_kill": (("damage", "kills"), "damage / greatest(kills, 1)"),
    "survival_rate": (
        ("deaths", "matches"),
        "(1 - deaths / greatest(matches * 10, 1)) * 100",
    ),
    "impact_score": (
        ("kills", "assists", "damage"),
        "kills * 0.4 + assists * 0.3 + damage / 1000 * 0.3",
    ),
}
METRICS = tuple(_FORMULAS)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def all_finite(*columns: str) -> str:
    """Return a SQL predicate that is true when all the columns are finite."""
    return expand_template("isfinite(@)", columns, " AND ")


def round_exact(expr: str) -> str:
    """Return SQL that rounds the exact binary value to two decimal places, with ties to even."""
    return f"printf('%.2f', {expr})::DOUBLE"


def round_half_up(expr: str) -> str:
    """Return SQL that rounds the shortest decimal representation to two decimal places, with ties away from zero."""
    return f"if(abs({expr}) < 1e15, round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE, {expr})"


def rounded_mean(expr: str) -> str:
    """Return a SQL aggregate for the mean rounded to two decimal places, with ties to even.

    If every value is a multiple of 0.01, the mean is computed over integer hundredths.
    """
    hundredths = f"round({expr} * 100)"
    mean = f"if(bool_and({hundredths} / 100 = {expr}), sum({hundredths}) / count({expr}), avg({expr}) * 100)"
    return f"round_even({mean}, 0) / 100"


def guarded(metric: str) -> str:
    """Return SQL for a metric that is null if any input is null or zero."""
    inputs, formula = _FORMULAS[metric]
    return f"CASE WHEN {expand_template('@ <> 0', inputs, ' AND ')} THEN {round_exact(formula)} END"


def reportable(metric: str) -> str:
    """Return SQL for a metric that is null unless all inputs are finite and non-zero."""
    return f"CASE WHEN {all_finite(*_FORMULAS[metric][0])} THEN {guarded(metric)} END"


def zero_safe(metric: str) -> str:
    """Return SQL for a ratio metric that treats a zero divisor as one."""
    dividend, divisor = _FORMULAS[metric][0]
    scale = " * 100" if metric == "headshot_percentage" else ""
    return round_half_up(f"{dividend} / if({divisor} = 0, 1, {divisor}){scale}")


def parse_number(expr: str) -> str:
    """Return SQL that parses a numeric string, ignoring commas and surrounding whitespace. Invalid input gives null."""
    cleaned = (
        rf"regexp_replace(replace({expr}, ',', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    )
    digits = r"\d+(_\d+)*"
    pattern = rf"(?i)[+-]?(({digits}\.?({digits})?|\.{digits})(e[+-]?{digits})?|nan|inf|infinity)"
    parsed = f"coalesce(try_cast(replace({cleaned}, '_', '') AS DOUBLE), 'nan'::DOUBLE)"
    return f"CASE WHEN regexp_full_match({cleaned}, '{pattern}') THEN {parsed} END"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def period_start(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window that contains a timestamp."""
    step = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {step} + {step}) % {step})"


GUARDED_COLUMNS = ", ".join(f"{guarded(name)} AS {name}" for name in METRICS)
DISPLAY_COLUMNS = """
    player, coalesce(printf('%.2f', kd_ratio), 'nan') AS kd_ratio,
    coalesce(printf('%.1f', headshot_percentage), 'nan') || '%' AS headshot_percentage,
    coalesce(printf('%.0f', damage_per_kill), 'nan') AS damage_per_kill, impact_score, tier, kills, deaths"""

# CTEs: deduplicated updates, deduplicated updates with a non-null player, and stored players with their metrics.
DELIVERED = "delivered AS (SELECT DISTINCT * FROM stat_updates)"
UPDATES = "updates AS (SELECT DISTINCT * FROM stat_updates WHERE player IS NOT NULL)"
PLAYERS = f"players AS (SELECT *, {', '.join(f'{reportable(name)} AS {name}' for name in METRICS)} FROM player_stats)"
