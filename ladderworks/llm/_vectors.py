"""Helpers for embedding tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.llm._batches import from_list_array


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def deduplicate_vectors(vectors: DataFrame, vector: Column) -> DataFrame:
    """Return one ``vec_id, vector`` row per non-null id, keeping the smallest non-null vector among duplicates."""
    valid_df = vectors.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    ).filter("vec_id IS NOT NULL")
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
