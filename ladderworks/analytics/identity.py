"""Player identity resolution: spelling variants in the store and renames in the update log."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.metrics import has_min_matches
from ladderworks.functions.numbers import is_finite
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.components import connected_components
from ladderworks.operators.skew import salted_join
from ladderworks.schema import COUNTERS
from ladderworks.session import materialize


def with_normalised_name(records: DataFrame) -> DataFrame:
    """Add ``plain_name``: the player name trimmed, NFC-normalised and lowercased.

    Spark has no Unicode normalisation. ASCII names do not need it, so only non-ASCII names go through the pandas UDF.
    """

    @F.pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    trimmed_name = F.trim("player")
    is_ascii = F.octet_length("player") == F.length("player")
    return (
        records.where(is_ascii)
        .withColumn("plain_name", F.lower(trimmed_name))
        .union(
            records.where(~is_ascii).withColumn(
                "plain_name", normalise_names(trimmed_name)
            )
        )
    )


def find_name_variants(stored: DataFrame) -> DataFrame:
    """Find records that share a normalised name. The most recently sent variant is the canonical name (``keeper``)."""
    records = materialize(
        with_normalised_name(stored.select("player", "sent_at", "doc_id"))
    )
    canonical_name = F.max_by("player", F.struct("sent_at", F.bitwise_not("doc_id")))
    groups = records.groupBy("plain_name").agg(
        F.count("*").alias("variants"), canonical_name.alias("keeper")
    )
    variants = salted_join(
        records,
        groups.where(F.col("variants") > 1),
        ["plain_name"],
        spread_by=["doc_id"],
    )
    return variants.select("player", "plain_name", "variants", "keeper")


def find_renamed_players(updates: DataFrame) -> DataFrame:
    """Find player names that are linked, directly or transitively, by having reported identical counter totals.

    Each name gets an edge only to the minimum name with those totals, which connects the group without generating all pairs.
    """
    eligible_updates = filter_named_updates(updates).where(
        is_finite(*COUNTERS) & has_min_matches()
    )
    player_totals = materialize(
        eligible_updates.groupBy("player", *COUNTERS).agg(F.max("seq").alias("seq"))
    )
    names_by_totals = player_totals.groupBy(*COUNTERS).agg(
        F.min("player").alias("first_name"), F.count("*").alias("names")
    )
    edges = salted_join(
        player_totals,
        names_by_totals.where(F.col("names") > 1),
        COUNTERS,
        spread_by=["player"],
    )
    members = connected_components(edges.select("player", "first_name")).toDF(
        "player", "group"
    )
    groups = (
        members.join(
            player_totals.groupBy("player").agg(F.max("seq").alias("seq")), "player"
        )
        .groupBy("group")
        .agg(
            F.max_by("player", "seq").alias("current_name"),
            F.count("*").alias("group_size"),
        )
    )
    return salted_join(members, groups, ["group"], spread_by=["player"]).drop("group")
