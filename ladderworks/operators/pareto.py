"""Compute the top Pareto fronts of three-dimensional points, where higher is better.

A point outside the top fronts of its own partition cannot be in the global top fronts, so each partition is first
pruned without a shuffle. Fronts are then extracted one at a time using a grid over the remaining points. This keeps
the work distributed even when the three metrics are anti-correlated and almost nothing is pruned.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderworks.operators import _staircase
from ladderworks.operators._staircase import FrontSweep
from ladderworks.operators.columns import explode_variants
from ladderworks.session import materialize, register_module_by_value

register_module_by_value(_staircase.__name__)

POINTS_PER_TASK = 500_000
_AXES = ["x", "y", "z"]
_POINT_SCHEMA = "x double, y double, z double"


def _compute_local_fronts(points: DataFrame, num_fronts: int) -> DataFrame:
    def rank_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sweep = FrontSweep(num_fronts)
        for batch in batches:
            ranked = batch.assign(front_no=sweep.rank(batch.to_numpy()))
            yield ranked[ranked["front_no"] > 0]

    sorted_points = points.select(*_AXES).sortWithinPartitions(*_AXES, ascending=False)
    return sorted_points.mapInPandas(rank_partition, f"{_POINT_SCHEMA}, front_no int")


def _assign_grid_cells(points: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate points and assign each to a grid ``column`` and ``row`` of roughly equal size.

    Neither index exceeds the corresponding index of any dominating point.
    """
    by_x = (
        points.select(*_AXES)
        .distinct()
        .repartitionByRange(num_partitions, "x", "y", "z")
    )
    with_grid_column = materialize(by_x.withColumn("column", F.spark_partition_id()))
    return materialize(
        with_grid_column.repartitionByRange(num_partitions, "y", "x", "z").withColumn(
            "row", F.spark_partition_id()
        )
    )


def _find_non_dominated_points(points: DataFrame) -> DataFrame:
    """Return the points that no other point dominates.

    A dominating point is in the same grid column, in the same grid row, or in a cell with both indices higher. The
    first two cases are checked by sweeping each column and row. The last needs only the maximum ``z`` of those cells.
    """

    def filter_non_dominated(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values(_AXES, ascending=False)
        return sorted_pdf.loc[
            FrontSweep(1).rank(sorted_pdf[_AXES].to_numpy()) == 1,
            [*_AXES, "column", "row"],
        ]

    group_keys = explode_variants(
        {"direction": F.lit(name), "slab": F.col(name)} for name in ("column", "row")
    )
    candidates = (
        points.select("*", group_keys)
        .groupBy("direction", "slab")
        .applyInPandas(filter_non_dominated, f"{_POINT_SCHEMA}, column int, row int")
        .groupBy(*_AXES, "column", "row")
        .count()
        .where(F.col("count") == 2)
    )
    # Propagate the maximum z to lower rows within each column, then to lower columns within each row.
    cell_maxima = points.groupBy("column", "row").agg(F.max("z").alias("peak"))
    dense_grid = cell_maxima.groupBy("column").agg(
        F.explode(F.sequence(F.lit(0), F.max("row"))).alias("row")
    )
    higher_rows_window, higher_columns_window = (
        Window.partitionBy(partition_col)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
        for partition_col, order_col in (("column", "row"), ("row", "column"))
    )
    suffix_maxima = (
        dense_grid.join(cell_maxima, ["column", "row"], "left")
        .withColumn("peak", F.max("peak").over(higher_rows_window))
        .withColumn("peak", F.max("peak").over(higher_columns_window))
    )
    is_non_dominated = F.isnull("peak") | (F.col("peak") < F.col("z"))
    return (
        candidates.join(suffix_maxima, ["column", "row"])
        .where(is_non_dominated)
        .select(*_AXES)
    )


def _extract_fronts(
    points: DataFrame, num_fronts: int, num_partitions: int
) -> DataFrame:
    remaining = _assign_grid_cells(points, num_partitions)
    fronts = []
    for front_no in range(1, num_fronts + 1):
        if fronts:
            remaining = materialize(remaining.join(fronts[-1], _AXES, "left_anti"))
        fronts.append(
            materialize(
                _find_non_dominated_points(remaining).withColumn(
                    "front_no", F.lit(front_no)
                )
            )
        )
    return reduce(DataFrame.union, fronts)


def top_fronts(
    df: DataFrame,
    axes: Sequence[str],
    num_fronts: int,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the distinct points in the first ``num_fronts`` Pareto fronts, with their ``front_no``.

    The ``axes`` columns must not contain null or NaN.
    """
    candidates = materialize(
        _compute_local_fronts(df.select(*axes).toDF(*_AXES), num_fronts)
    )
    num_partitions = max(
        -(-candidates.count() // points_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return _extract_fronts(candidates, num_fronts, num_partitions).toDF(
        *axes, "front_no"
    )
