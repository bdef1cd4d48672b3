"""The tier ladder: a lookup table of official tiers with their ``league`` and ``tier_rank``."""

from pyspark.sql import DataFrame, Row

# The ladder is defined by the game's rules and has a few dozen rows regardless of player count.
MAX_TIERS = 1_000


def join_ladder(df: DataFrame, ladder_df: DataFrame, how: str = "inner") -> DataFrame:
    """Add league and rank by exact match on ``tier``. Use a left join to keep rows with an unmatched tier.

    No broadcast hint is used, so Spark broadcasts the ladder based on its size and shuffles it if it is too large.
    """
    return df.join(ladder_df, "tier", how)


def collect_tiers_by_rank(ladder_df: DataFrame) -> list[Row]:
    """Collect the ladder rows, lowest tier first. Raise ``ValueError`` if there are more than ``MAX_TIERS``."""
    tiers = ladder_df.orderBy("tier_rank").limit(MAX_TIERS + 1).collect()
    if len(tiers) > MAX_TIERS:
        raise ValueError(f"a ladder may have at most {MAX_TIERS} tiers")
    return tiers
