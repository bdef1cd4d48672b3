"""Decode and validate topic messages, and parse their counters in one of two modes.

The *typed* parser is strict and accepts only JSON numbers. The *cleaning* parser also coerces strings and booleans
to numbers, defaults unparseable values to 0, and returns null for missing keys.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions import json_text
from ladderworks.functions.numbers import read_number
from ladderworks.operators.columns import with_column_evaluated_once
from ladderworks.operators.latest import replace_latest
from ladderworks.schema import COUNTERS, MESSAGE_FIELDS, METRICS, RECORD

# Partition and offset uniquely identify a message; rows that share both are duplicates.
POSITION_COLUMNS = ("partition_no", "log_offset")
ARRIVAL_COLUMNS = ("broker_time", *POSITION_COLUMNS)
ARRIVAL_TYPE = (
    "struct<broker_time: timestamp, partition_no: bigint, log_offset: bigint>"
)

TYPED_FIELDS = (*RECORD, "sent_epoch")
VALUE_COLUMNS = ("kind", "text_value", "number_value", "value_json")
VALUE_COLUMNS_DDL = (
    "kind string, text_value string, number_value double, value_json string"
)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Return one row per message with its broker time, partition, offset and payload."""
    return messages_df.select(*ARRIVAL_COLUMNS, "payload").distinct()


@cache
def token(key: str) -> Column:
    """Return the JSON token for a top-level key of a decoded message, or null if the key is missing."""
    return json_text.member(F.col("members"), key)


@cache
def _parse_payload() -> Column:
    return json_text.parse_object(F.col("payload"))


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each payload, adding ``members``, ``player`` and a rejection ``reason`` for invalid messages."""
    player = json_text.as_string(token("player"))
    reason = F.when(F.isnull("members"), "malformed_json").when(
        player.isNull(), "missing_player"
    )
    return with_column_evaluated_once(
        messages_df, "members", _parse_payload()
    ).withColumns({"player": player, "reason": reason})


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the messages whose payload is a JSON object with a string ``player``."""
    return decoded_df.filter(F.isnull("reason"))


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return decoded_df.filter(F.isnotnull("reason"))


def recovered_number(value: Column) -> Column:
    """Coerce a boolean, number or string token to a number, or return null if it cannot be parsed."""
    return F.coalesce(
        json_text.as_boolean(value).cast("double"),
        json_text.as_number(value),
        read_number(json_text.as_string(value)),
    )


def with_counter_tokens(decoded_df: DataFrame) -> DataFrame:
    """Add a ``tokens`` array with one token per counter, so a single lambda can parse all eight."""
    return with_column_evaluated_once(
        decoded_df, "tokens", F.array(*map(token, COUNTERS))
    )


def _with_numbers(
    decoded_df: DataFrame, parse_token: Callable[[Column], Column]
) -> DataFrame:
    return with_counter_tokens(decoded_df).withColumn(
        "numbers", F.transform("tokens", parse_token)
    )


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        "tier": json_text.as_string(token("tier")),
        **{name: F.get("numbers", index) for index, name in enumerate(COUNTERS)},
        "sent_epoch": json_text.as_double(token("timestamp")),
    }


def with_typed_fields(decoded_df: DataFrame) -> DataFrame:
    """Add ``TYPED_FIELDS`` using the fixed schema. An invalid field becomes null without affecting the others."""
    return (
        _with_numbers(decoded_df, json_text.as_double)
        .withColumns(_typed_fields())
        .drop("tokens", "numbers")
    )


@cache
def _cleaned_fields() -> dict[str, Column]:
    counters = {
        name: F.coalesce(
            F.get("numbers", index), F.when(F.get("tokens", index).isNotNull(), 0.0)
        )
        for index, name in enumerate(COUNTERS)
    }
    return counters | {
        "unreadable": F.size(F.array_compact("tokens"))
        - F.size(F.array_compact("numbers"))
    }


def with_clean_counters(decoded_df: DataFrame) -> DataFrame:
    """Add the eight cleaned counters and ``unreadable``, the number that failed to parse and defaulted to 0."""
    return (
        _with_numbers(decoded_df, recovered_number)
        .withColumns(_cleaned_fields())
        .drop("tokens", "numbers")
    )


def explode_entries(decoded_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode messages to one row per top-level key, with ``passthrough_columns``, ``field_name`` and ``token``."""
    return decoded_df.select(*passthrough_columns, F.explode("members")).select(
        *passthrough_columns,
        json_text.as_string(F.col("key")).alias("field_name"),
        json_text.entry_token(F.col("value")).alias("token"),
    )


def with_values(entries_df: DataFrame) -> DataFrame:
    """Replace the ``token`` from ``explode_entries`` with its JSON type, any string or numeric value, and JSON text."""
    value = F.col("token")
    value_columns = {
        "text_value": json_text.as_string(value),
        "number_value": F.when(F.col("kind") == "number", json_text.as_number(value)),
        "value_json": json_text.as_json(value),
    }
    return (
        entries_df.withColumn("kind", json_text.kind_of(value))
        .withColumns(value_columns)
        .drop("token")
    )


@cache
def extra_members() -> Column:
    """Return the members of a decoded message that are neither known fields nor metrics."""
    return json_text.drop_keys(F.col("members"), (*MESSAGE_FIELDS, *METRICS))


def extract_extra_fields(decoded_df: DataFrame) -> DataFrame:
    """Return one row per extra field in each accepted message, with its value."""
    return with_values(
        explode_entries(
            accepted(decoded_df).withColumn("members", extra_members()),
            "player",
            *ARRIVAL_COLUMNS,
        )
    )


def merge_extra_fields(messages_df: DataFrame) -> DataFrame:
    """Return the latest value and message count for each player and extra field."""
    extra_fields_df = (
        extract_extra_fields(decode(messages_df))
        .distinct()
        .withColumn("times_sent", F.lit(1))
    )
    keys = ["player", "field_name"]
    merged_df = replace_latest(
        extra_fields_df,
        keys,
        F.struct(*ARRIVAL_COLUMNS),
        VALUE_COLUMNS,
        summed=["times_sent"],
    )
    return merged_df.select(*keys, *VALUE_COLUMNS, "times_sent")
