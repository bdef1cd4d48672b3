"""Player lookups by name, tier, kills and recency, plus point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.numbers import finite_or_null
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates
from ladderworks.operators.latest import merge_latest
from ladderworks.operators.ranks import top_rows
from ladderworks.operators.skew import salted_join
from ladderworks.operators.timeline import Timeline, previous
from ladderworks.schema import COUNTERS, RECORD

DEFAULT_LIMIT = 100
AS_OF_FIELDS = ("tier", "kills", "deaths", "matches")


def find_player(stored: DataFrame, player: str) -> DataFrame:
    """Return the record whose player name matches exactly, if any."""
    return stored.filter(F.col("player") == player)


def resolve_lookups(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join lookup requests to stored records on the exact player name, adding a ``found`` flag."""
    records = stored.select("player", F.lit(True).alias("found"), *RECORD, "sent_at")
    joined = salted_join(lookups, records, ["player"], "left", spread_by=["lookup_id"])
    return joined.select(
        "lookup_id", "player", F.isnotnull("found").alias("found"), *RECORD, "sent_at"
    )


def filter_by_tier(stored: DataFrame, tier: str) -> DataFrame:
    """Return the records whose tier matches exactly."""
    return stored.filter(F.col("tier") == tier).select("player", *COUNTERS, "sent_at")


def get_top_players_by_kills(
    stored: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the players with the most kills. Ties go to the older record; non-finite counts rank last."""
    cleaned = stored.withColumn("kills", finite_or_null(F.col("kills")))
    top_players = top_rows(cleaned, [F.desc_nulls_last("kills"), "doc_id"], limit)
    return top_players.select("place", "player", "tier", "kills", "matches")


def get_latest_records(
    stored: DataFrame, updates: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Merge the updates into the stored records and return the players with the latest ``sent_at``."""
    fields = ["tier", "sent_at"]
    merged = merge_latest(
        filter_named_updates(updates), ["player"], F.col("seq"), fields
    )
    current = (
        merged.alias("new")
        .join(stored.alias("old"), "player", "full")
        .select(
            "player",
            *(F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in fields),
        )
    )
    return top_rows(current, [F.desc_nulls_last("sent_at"), "player"], limit).select(
        "place", "player", *fields
    )


def resolve_lookups_as_of(
    lookups: DataFrame,
    stored: DataFrame,
    updates: DataFrame,
    fields: Sequence[str] = AS_OF_FIELDS,
) -> DataFrame:
    """For each lookup, return the player's record merged with the updates received up to the request time.

    To avoid joining lookups to updates, both are unioned into one timeline per player, after the stored record.
    Each lookup then reads the last non-null values that precede it.
    """
    min_timestamp = -(2**63)

    def build_events(update_rows: DataFrame) -> DataFrame:
        def to_events(
            df: DataFrame, timestamp, source_order: int, tiebreaker: str, *columns
        ) -> DataFrame:
            return df.select(
                "player",
                timestamp.alias("at"),
                F.lit(source_order).alias("step"),
                F.col(tiebreaker).alias("tie"),
                *columns,
            )

        known = F.lit(True).alias("known")
        return (
            to_events(
                update_rows,
                F.unix_micros("received_at"),
                1,
                "seq",
                "seq",
                known,
                *fields,
            )
            .unionByName(
                to_events(stored, F.lit(min_timestamp), 0, "doc_id", known, *fields),
                allowMissingColumns=True,
            )
            .unionByName(
                to_events(lookups, F.unix_micros("asked_at"), 2, "lookup_id"),
                allowMissingColumns=True,
            )
        )

    timeline = Timeline(
        build_events(filter_named_updates(updates)), ["player"], ["at", "step", "tie"]
    )
    with_previous = timeline.scan(
        build_events(
            deduplicate_updates(
                filter_named_updates(updates), "player", "received_at", *fields
            )
        ),
        **{f"last_{name}": previous(F.col(name)) for name in ("known", "seq", *fields)},
    )
    return with_previous.filter(F.isnull("known")).select(
        F.col("tie").alias("lookup_id"),
        F.isnotnull("last_known").alias("found"),
        "last_seq",
        *(F.col(f"last_{name}").alias(name) for name in fields),
    )
