"""Audits of the message topic: missing and duplicate offsets, schema drift and parse failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions import json_text
from ladderworks.functions.times import utc_day
from ladderworks.ingest.messages import (
    POSITION_COLUMNS,
    accepted,
    decode,
    deduplicate_messages,
    explode_entries,
    recovered_number,
    with_counter_tokens,
)
from ladderworks.operators.timeline import Timeline, previous
from ladderworks.schema import COUNTERS, MESSAGE_FIELDS

_PARSE_OUTCOMES = ("absent", "typed", "recovered", "zeroed")


def audit_partition_health(messages: DataFrame) -> DataFrame:
    """Summarize deliveries, redelivered offsets and offset gaps for each partition."""
    offset = F.col("log_offset")
    offset_counts = messages.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    lagged_offsets = Timeline(messages, ["partition_no"], ["log_offset"]).scan(
        offset_counts, before=previous(offset)
    )
    gap_size = F.coalesce(offset - F.col("before") - 1, F.lit(0))
    return lagged_offsets.groupBy("partition_no").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )


def audit_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level key and JSON type."""
    return (
        explode_entries(decode(deduplicate_messages(messages)), "broker_time")
        .groupBy("field_name", json_text.kind_of(F.col("token")).alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*MESSAGE_FIELDS))
    )


def _classify_parse_outcome(value: Column) -> Column:
    return (
        F.when(value.isNull(), _PARSE_OUTCOMES.index("absent"))
        .when(json_text.as_double(value).isNotNull(), _PARSE_OUTCOMES.index("typed"))
        .when(recovered_number(value).isNotNull(), _PARSE_OUTCOMES.index("recovered"))
        .otherwise(_PARSE_OUTCOMES.index("zeroed"))
        .cast("tinyint")
    )


def audit_parse_outcomes(messages: DataFrame) -> DataFrame:
    """Count values per day and counter that are missing, read by both parsers, recovered by cleaning, or zeroed.

    Each message is reduced to eight outcome codes before deduplication to avoid shuffling payloads.
    """
    day = utc_day("broker_time").alias("broker_day")
    return (
        with_counter_tokens(accepted(decode(messages)))
        .select(
            *POSITION_COLUMNS,
            day,
            F.transform("tokens", _classify_parse_outcome).alias("fates")
        )
        .distinct()
        .select("broker_day", F.posexplode("fates").alias("index", "fate"))
        .groupBy("broker_day", "index")
        .agg(
            *(
                F.count_if(F.col("fate") == code).alias(outcome)
                for code, outcome in enumerate(_PARSE_OUTCOMES)
            )
        )
        .select(
            "broker_day",
            F.lit(list(COUNTERS))[F.col("index")].alias("counter_name"),
            *_PARSE_OUTCOMES
        )
    )
