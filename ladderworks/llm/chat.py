"""Rebuild conversations from event logs and render them for training, using only DataFrame operations.

A log has one row per event. ``conv_id, turn, message_id`` is the message key and ``seq`` orders events. ``kind`` is:

- ``message``, ``edit`` or ``regenerate``: overwrites the message's text with ``text``;
- ``delta``: appends ``text`` to the message;
- ``delete``: removes the message until a later overwrite restores it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.llm._batches import normalise_text
from ladderworks.llm._spans import SliceFn, prefix_scan, with_slices
from ladderworks.operators.skew import estimate_hot_key_buckets, sample_for_buckets

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024
_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_FIRST, _LAST = -(2**63), 2**63 - 1


def _last_turn_if_null() -> Column:
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST))


def _with_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    return df.withColumn(
        "part",
        F.call_function(
            "div", _last_turn_if_null(), F.lit(turns_per_part).cast("bigint")
        ),
    )


def _last_role() -> Column:
    return F.max(F.when(F.isnotnull("role"), F.struct("seq", "role")))["role"]


def _compact_skewed_messages(log: DataFrame) -> DataFrame:
    """Drop superseded and duplicate events for hot message keys."""
    message_key = F.struct(*_MESSAGE_KEY)
    hot_keys = estimate_hot_key_buckets(
        sample_for_buckets(log.select(F.xxhash64(message_key)))
    )
    if not hot_keys:
        return log
    is_hot = F.xxhash64(message_key).isin(list(hot_keys))
    hot_events = log.filter(is_hot).withColumn("message", message_key)
    reset_seq = F.coalesce(
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))), F.lit(_FIRST)
    )
    # Safe to broadcast: one row per hot message, and the sample bounds the number of hot keys.
    hot_state = F.broadcast(
        hot_events.groupBy("message").agg(
            reset_seq.alias("restart"), _last_role().alias("role")
        )
    )
    current_events = (
        hot_events.drop("role").join(hot_state, "message").filter("seq >= restart")
    )
    return log.filter(~is_hot).union(current_events.select(log.columns).distinct())


def _fold(events: DataFrame, turns_per_part: int) -> DataFrame:
    seq = F.coalesce(F.col("seq").cast("bigint"), F.lit(_FIRST)).alias("seq")
    valid_df = events.filter(F.col("kind").isin(*EVENT_KINDS))
    log = _compact_skewed_messages(
        valid_df.select(
            *_MESSAGE_KEY, seq, "kind", "role", normalise_text("text").alias("text")
        )
    )
    event = F.struct(
        "seq", (F.col("kind") == "delta").alias("is_delta"), "kind", "text"
    )
    histories = (
        _with_part(log, turns_per_part)
        .repartition("conv_id", "part")
        .groupBy(*_MESSAGE_KEY, "part")
        .agg(
            F.sort_array(F.collect_set(event)).alias("history"),
            normalise_text(_last_role()).alias("role"),
        )
    )
    reset_positions = F.transform(
        "history", lambda entry, i: F.when(entry["is_delta"], 1).otherwise(i + 1)
    )
    current = histories.withColumn(
        "history", F.slice("history", F.array_max(reset_positions), F.size("history"))
    )
    text = F.array_join("history.text", "").alias("text")
    return current.filter(F.col("history")[0]["kind"] != "delete").select(
        *_MESSAGE_KEY, "role", text, "part"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Reduce an event log to its final messages: ``conv_id, turn, message_id, role, text``.

    The log is partitioned by conversation, with very long ones split into turn ranges, and each message's events are
    sorted and folded. For hot message keys, superseded and duplicate events are dropped before repartitioning.

    Events may arrive in any order and are deduplicated. A null ``seq`` sorts first. Ties on ``seq`` put deltas last
    and are then broken by ``kind`` and ``text``. The latest non-null role is used. A null text or role becomes an
    empty string, and nulls in the three key columns are treated as ordinary values. Events with a null or unknown
    kind are ignored, as are extra columns. Empty input produces empty output.
    """
    return _fold(events, TURNS_PER_PART).drop("part")


def escape(text: Column) -> Column:
    """Escape control tokens by adding one more backslash between each ``<`` and ``|``. Other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(messages: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    message = F.struct(
        _last_turn_if_null().alias("turn"),
        F.concat(
            F.lit(TURN_START), F.url_encode(normalise_text("role")), F.lit("\n")
        ).alias("header"),
        escape(normalise_text("text")).alias("body"),
        normalise_text("role").isin(*trained_roles).alias("trained"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(message)).alias("turns")
    )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            turn["trained"],
            F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
        )

    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit(TURN_END))
    )
    spans = F.array_compact(
        F.zip_with(
            "turns", prefix_scan(F.transform(rendered, F.length)), build_loss_span
        )
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def render(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the messages from ``fold_events`` as ``conv_id, part, formatted, loss_spans``.

    A turn is ``TURN_START``, its percent-encoded role, a line feed, its escaped text and ``TURN_END``. ``loss_spans``
    holds the ``start`` and exclusive ``end``, in code points, of each message body whose role is in ``trained_roles``.

    A conversation produces one row per range of ``turns_per_part`` turn numbers, so only the longest have several.
    Concatenating the parts in ascending order gives the full conversation, which no single task has to hold.

    Messages are ordered by turn (nulls last), then by role and text. Each row becomes a turn, including duplicates.
    A null text or role becomes an empty string, and rows with a null ``conv_id`` form one conversation. Extra columns
    are ignored. Empty input produces empty output.
    """
    return _render(_with_part(messages, turns_per_part), trained_roles)


def format_conversations(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compute ``render(fold_events(events))`` with a single shuffle."""
    return _render(_fold(events, turns_per_part), trained_roles)


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into one ``role, text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = F.split(turn, "\n", 2)
        role = F.url_decode(F.substr(header_and_body[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(header_and_body[1]).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(slice_text: SliceFn) -> Column:
        return F.transform(
            loss_spans, lambda span: unescape(slice_text(span["start"], span["end"]))
        )

    return F.array_join(with_slices(formatted, extract_spans), "")
