"""Near-duplicate embedding detection with a pivot-permutation index (Chávez, Figueroa and Navarro 2008; Amato et al. 2014).

A vector's signature is its nearest pivots ordered by distance, and the vector is added to the posting lists of the
first few. Vectors that share a posting list and enough pivots are candidate pairs, verified by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.llm._batches import to_list_array
from ladderworks.llm._joins import (
    assign_block,
    sample_by_id,
    explode_block_pairs,
    find_connected_components,
)
from ladderworks.llm._vectors import to_matrix, is_finite, deduplicate_vectors
from ladderworks.operators.skew import salted_join
from ladderworks.session import materialize

_PIVOT_COUNT_FACTOR = 4
_PAIRS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Raising ``posted`` or lowering ``shared`` increases both recall and cost.

    Pivots come from a sample of ``4 * sqrt(n)`` vectors, capped at ``max_pivots``. Only that sample is collected and
    broadcast. Each vector stores its ``described`` nearest pivots and appears in ``posted`` posting lists. Candidate
    pairs need ``shared`` pivots in common. Lists longer than ``block_rows`` are searched in block pairs, not truncated.
    """

    max_pivots: int = 16_384
    described: int = 12
    posted: int = 4
    shared: int = 3
    block_rows: int = 1024


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow when squaring. All-zero rows are unchanged."""
    tiny = np.finfo(float).smallest_subnormal
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1.0)


def _choose_pivots(
    distinct_vectors: DataFrame, threshold: float, max_pivots: int
) -> np.ndarray:
    """Sample pivots that are separated by at least twice the angle of the similarity threshold.

    Multiple pivots in one near-duplicate group would be ranked by noise, scattering the group across posting lists.
    """
    sample_size = min(
        int(_PIVOT_COUNT_FACTOR * sqrt(distinct_vectors.count())), max_pivots
    )
    sample_table = (
        sample_by_id(distinct_vectors, "vec_id", sample_size)
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _normalize_rows(to_matrix(sample_table["vector"]))
    max_similarity = 2 * threshold**2 - 1
    is_pivot = np.ones(len(sample), bool)
    for i, vector in enumerate(sample):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= sample[i + 1 :] @ vector <= max_similarity
    return sample[is_pivot]


def _row_batch_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    batch_size = _PAIRS_PER_BATCH // max(num_columns, 1) + 1
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _with_nearest_pivots(
    distinct_vectors: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    """Add ``pivots``, the indices of each vector's ``k`` nearest pivots, nearest first."""
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    num_pivots, dim = pivots.shape

    @F.arrow_udf("array<int>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        matrix = _normalize_rows(to_matrix(vectors, dim))
        signatures = np.empty((len(matrix), k), np.int32)
        for batch in _row_batch_slices(len(matrix), num_pivots):
            distances = -(matrix[batch] @ broadcast_pivots.value.T)
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            signatures[batch] = np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        return to_list_array(signatures.ravel(), np.arange(len(signatures) + 1) * k)

    return materialize(
        distinct_vectors.withColumn("pivots", find_nearest_pivots("vector"))
    )


def _assign_block_pairs(signatures: DataFrame, index: PivotIndex) -> DataFrame:
    """Emit each vector once per posting list and block pair that includes its block. Most lists fit in one block."""
    postings = signatures.withColumns(
        {
            "width": F.size("vector"),
            "list": F.explode(F.slice("pivots", 1, index.posted)),
        }
    )
    block_counts = postings.groupBy("width", "list").agg(
        F.ceil(F.count("*") / index.block_rows).alias("blocks")
    )
    postings = salted_join(
        postings, block_counts, ["width", "list"], spread_by=["vec_id"]
    )
    return explode_block_pairs(
        postings.withColumn("block", assign_block("vec_id", F.col("blocks")))
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """For each pair of left and right signatures, count the shared pivots with an index less than ``below``."""
    common = np.intersect1d(left, right)
    common = common[common < below]

    def encode_multi_hot(signatures: np.ndarray) -> np.ndarray:
        rows, positions = np.nonzero(np.isin(signatures, common))
        encoded = np.zeros((len(signatures), len(common)), np.float32)
        encoded[rows, np.searchsorted(common, signatures[rows, positions])] = 1
        return encoded

    return encode_multi_hot(left) @ encode_multi_hot(right).T


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given a ``left`` by ``right`` adjacency matrix."""
    roots, previous_roots = np.arange(num_rows), None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        roots[left] = np.minimum(
            roots[left],
            np.where(adjacency, roots[right], num_rows).min(axis=1, initial=num_rows),
        )
        roots[right] = np.minimum(
            roots[right],
            np.where(adjacency.T, roots[left], num_rows).min(axis=1, initial=num_rows),
        )
        roots = roots[roots]
    return roots


def _verify_candidate_pairs(
    block_pairs: DataFrame, threshold: float, num_postings: int, min_shared: int
) -> DataFrame:
    """Return each matched vector's match count (``links``) and local component root (``anchor``) per block pair.

    Candidate pairs are never shuffled. A pair that occurs in several posting lists counts only in the lowest-numbered.
    """

    def verify(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, list_id, left_block, right_block = (part.as_py() for part in key)
        ids, copies, blocks = (
            table[name].to_numpy() for name in ("vec_id", "copies", "block")
        )
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        pivots = to_matrix(table["pivots"])
        candidates = _count_shared_pivots(pivots[left], pivots[right]) >= min_shared
        candidates &= (
            _count_shared_pivots(
                pivots[left, :num_postings], pivots[right, :num_postings], below=list_id
            )
            == 0
        )
        if left_block == right_block:
            candidates = np.triu(candidates, 1)
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        normalized = _normalize_rows(to_matrix(table["vector"]))
        adjacency = candidates[np.ix_(row_mask, column_mask)] & (
            normalized[left] @ normalized[right].T >= threshold
        )
        link_counts = np.zeros(len(ids), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        root_ids = ids[_find_component_roots(adjacency, left, right, len(ids))]
        return pa.table(
            {"vec_id": ids, "links": link_counts, "anchor": root_ids}
        ).filter(link_counts > 0)

    keys = ["width", "list", "first", "second"]
    grouped = block_pairs.select(
        *keys, "vec_id", "copies", "block", "pivots", "vector"
    ).groupBy(*keys)
    return materialize(
        grouped.applyInArrow(verify, "vec_id bigint, links bigint, anchor bigint")
    )


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Find near-duplicates in ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept``.

    Candidate pairs from the index are linked if their double-precision cosine similarity is at least ``threshold``.
    Identical vectors are always linked. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks the vector with that id.

    Identical vectors are indexed once. Counting links in a group of distinct near-duplicates requires all pairwise
    similarities, but the work is distributed across tasks in blocks and only counts are shuffled.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Rows with a null id are dropped, and duplicate ids keep their smallest valid vector.
    Other columns are ignored, and empty input produces empty output.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = is_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    deduplicated = materialize(
        deduplicate_vectors(
            vectors, F.when(is_valid, F.transform(embedding, lambda x: x + 0.0))
        )
    )
    grouped = deduplicated.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = materialize(
        grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    pivots = _choose_pivots(distinct_vectors, threshold, index.max_pivots)
    signatures = _with_nearest_pivots(
        distinct_vectors, pivots, min(index.described, len(pivots))
    )
    matches = _verify_candidate_pairs(
        _assign_block_pairs(signatures, index),
        threshold,
        index.posted,
        min(index.shared, len(pivots)),
    )
    link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        matches.select("vec_id", "anchor"), "vec_id", "component"
    )

    joined = distinct_vectors.join(link_counts, "vec_id", "left").join(
        components, "vec_id", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    by_vector = joined.select(
        "vector",
        n_links.alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return salted_join(
        deduplicated, by_vector, ["vector"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
