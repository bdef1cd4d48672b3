"""Compute top-k rows, exact ranks and exact medians without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderworks.operators.skew import collection_literal
from ladderworks.session import materialize


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int,
    keys: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, numbered from 1.

    Spark limits each partition to ``k`` rows per group before the shuffle, so this is safe for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if keys:
        return df.withColumn(place, row_number).filter(F.col(place) <= k)
    return df.orderBy(*order).limit(k).withColumn(place, row_number)


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], place: str = "place"
) -> DataFrame:
    """Add consecutive global row numbers from 1. Each range partition is numbered independently, then offset."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), place: row_index_in_partition() + 1}
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    return partitioned.withColumn(
        place,
        F.col(place) + F.get(collection_literal(offsets, "array<bigint>"), "_range"),
    ).drop("_range")


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``n``) of each value in each group."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, **sums: Column
) -> DataFrame:
    """Add the row count ``below`` each value and the group ``total`` to the ``value_counts`` of a finite metric.

    Values are bucketed by their square root. A range of r two-decimal values then has about sqrt(r) buckets of at
    most 2 * sqrt(r) values each, regardless of row count or skew. Counts are accumulated within each bucket and
    across bucket totals. Null keys form a group. Each named expression in ``sums`` is also summed over the whole
    group.
    """
    bucket = F.signum(value_col) * F.rint(F.sqrt(F.abs(value_col)) * 10) + 0.0
    bucketed = counts.withColumn("_band", F.struct(*keys, bucket.alias("no")))
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    bucket_window = Window.partitionBy("_band").orderBy(value_col)
    bucket_totals = (
        bucketed.groupBy("_band")
        .agg(
            F.sum("n").alias("n"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
        .select(
            "_band",
            (F.sum("n").over(group_window.orderBy("_band.no")) - F.col("n")).alias(
                "_in_lower_bands"
            ),
            F.sum("n").over(group_window).alias("total"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
    count_below = F.col("_in_lower_bands") + F.sum("n").over(bucket_window) - F.col("n")
    return bucketed.join(bucket_totals, "_band").select(
        *counts.columns, count_below.alias("below"), "total", *sums
    )


def median(value_col: str) -> Column:
    """Return an exact median aggregate over the output of ``with_cumulative_counts``.

    For an even count, the two middle values are averaged.
    """
    contains_midpoint = (F.col("below") * 2 <= F.col("total")) & (
        (F.col("below") + F.col("n")) * 2 >= F.col("total")
    )
    return F.avg(F.when(contains_midpoint, F.col(value_col)))
