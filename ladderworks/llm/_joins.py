"""Id-based join, sampling and blocking helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.operators.components import connected_components
from ladderworks.operators.skew import MAX_BROADCAST_IDS, with_group_totals
from ladderworks.session import materialize


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of a few fixed-width columns and add a broadcast hint if it is small enough."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows matching the materialized, distinct ``ids``. Small id sets are broadcast to avoid shuffling text."""
    return df.join(broadcast_if_small(ids), ids.columns, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows with no match in ``ids``, the complement of ``semi_join_ids``."""
    return df.join(broadcast_if_small(ids), ids.columns, "left_anti")


def sample_by_id(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows with distinct ids. Only about twice that many are shuffled."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    return (
        df.filter(key_hash / 2.0**63 <= 2 * size / max(df.count(), 1))
        .orderBy(key_hash, key)
        .limit(size)
    )


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Replicate a row for each block id from 0 to ``num_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("int") - 1))


def assign_block(key: str, num_blocks: Column | int) -> Column:
    """Assign each row to one of ``num_blocks`` blocks by hashing ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_block_pairs(df: DataFrame) -> DataFrame:
    """Replicate a row for each pair (``first, second``) of its ``block`` and one of its group's ``blocks``."""
    paired = df.withColumn("other", explode_block_ids(F.col("blocks")))
    return paired.withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )


def find_connected_components(
    edges: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Label each node in a two-column edge list with the smallest id in its connected component."""
    components = with_group_totals(
        connected_components(edges), ["leader"], ["node"], smallest=F.min("node")
    )
    return materialize(
        components.select(
            F.col("node").alias(node_col), F.col("smallest").alias(component_col)
        )
    )
