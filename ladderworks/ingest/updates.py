"""Helpers for the log of decoded updates, which has one row per delivery. Rows sharing a ``seq`` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_named_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates with a non-null player."""
    return updates_df.filter(F.isnotnull("player"))


def deduplicate_updates(updates_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per update with ``seq`` and the given columns.

    Duplicates are identical in every column, so ``distinct`` is sufficient: it runs as a hash aggregate,
    deduplicates map-side and shuffles only the selected columns. Aggregations that only take a first, last or
    maximum value do not need deduplication.
    """
    return updates_df.select("seq", *columns).distinct()


def arrival_order() -> Column:
    """Return a sort key that orders updates by arrival time, then ``seq``."""
    return F.struct("received_at", "seq")
