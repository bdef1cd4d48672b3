"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are partitioned into blocks, and each block pair is scored as one matrix product. The score
matrices are never shuffled. Each pass emits only score histograms, which are summed to narrow the range of each query's
kth score by a factor of 256. Once that score is known, a final pass selects the rows at or above it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderworks.llm._joins import assign_block, explode_block_ids
from ladderworks.llm._vectors import to_matrix, is_finite, deduplicate_vectors
from ladderworks.operators.ranks import top_rows
from ladderworks.session import materialize

BLOCK_ROWS = 16_384
_BITS_PER_PASS = 8
_SCORES_PER_BATCH = 1_000_000
# Below this squared norm, every score and every difference of two scores fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**60
_DOUBLE_PRECISION_BITS = 53

# A reducer takes scores relative to the lower bound of each query's range, the number of rows needed from that range,
# and the candidate ids. It returns three columns: the query's row index in the score matrix and two values.
ScoreReducer = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def quantise(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``vec_id, vector`` for ``top_k``, with integer components ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the scaled norm is at least
    2^30, where scores could overflow 64 bits. Rows are deduplicated by id, keeping the smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = is_finite(F.col("embedding")) & (
        _squared_norm(scaled) < _MAX_SQUARED_NORM
    )
    return deduplicate_vectors(
        vectors.filter(is_valid), F.transform(scaled, lambda x: F.floor(x))
    )


def _make_histogram_reducer(range_bits: int, bin_bits: int) -> ScoreReducer:
    """Build a reducer that bins in-range scores and emits only the top bins needed to cover ``wanted`` rows."""
    n_bins = 1 << (range_bits - bin_bits)

    def build_histogram(
        scores: np.ndarray, wanted: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Extra underflow and overflow bins catch out-of-range scores.
        bin_indices = (
            np.clip(scores >> bin_bits, -1, n_bins)
            + (np.arange(len(scores)) * (n_bins + 2) + 1)[:, None]
        )
        counts = np.bincount(
            bin_indices.ravel(), minlength=len(scores) * (n_bins + 2)
        ).reshape(-1, n_bins + 2)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_rows, bins = np.nonzero((counts > 0) & (counts_above < wanted[:, None]))
        return query_rows, bins, counts[query_rows, bins]

    return build_histogram


def _select_top_scores(
    scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select all scores above each query's kth score, plus the first ``wanted`` that tie with it."""
    query_rows, candidate_rows = np.nonzero(scores >= 0)
    excess = scores[query_rows, candidate_rows]
    tie_counts = np.cumulative_sum(excess == 0, include_initial=True)
    mask = (excess > 0) | (
        tie_counts[:-1] - tie_counts[np.searchsorted(query_rows, query_rows)]
        < wanted[query_rows]
    )
    return query_rows[mask], ids[candidate_rows[mask]], excess[mask]


@dataclass(frozen=True)
class _BlockPairs:
    """The Cartesian product of query blocks and candidate blocks."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    number_type: type
    skip_own_id: bool

    def scan(
        self, ranges: DataFrame, step: ScoreReducer, *value_cols: str
    ) -> DataFrame:
        """Score each query (``query_id, vector, low, wanted``) against all candidates and reduce with ``step``."""
        dtype = self.number_type
        skip_own_id = self.skip_own_id
        columns = ["query_id", *value_cols]

        def score_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("vec_id")
            ids = candidates["vec_id"].to_numpy()
            matrix = to_matrix(candidates["vector"]).astype(dtype)
            results = [(np.empty(0, np.int64),) * 3]
            for batch in queries.to_batches(_SCORES_PER_BATCH // max(len(ids), 1) + 1):
                query_ids, low, wanted = (
                    batch[name].to_numpy() for name in ("query_id", "low", "wanted")
                )
                scores = (
                    to_matrix(batch["vector"], matrix.shape[1]).astype(dtype) @ matrix.T
                ).astype(np.int64)
                scores -= low[:, None]
                if skip_own_id:
                    _, self_rows, self_cols = np.intersect1d(
                        query_ids, ids, assume_unique=True, return_indices=True
                    )
                    scores[self_rows, self_cols] = -1
                query_rows, *values = step(scores, wanted, ids)
                results.append((query_ids[query_rows], *values))
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], columns
            )

        block_keys = ["query_block", "candidate_block"]
        queries = ranges.withColumns(
            {
                "query_block": assign_block("query_id", self.query_blocks),
                "candidate_block": explode_block_ids(self.candidate_blocks),
            }
        )
        candidates = self.candidates.withColumns(
            {
                "query_block": explode_block_ids(self.query_blocks),
                "candidate_block": assign_block("vec_id", self.candidate_blocks),
            }
        )
        cogrouped = queries.groupBy(block_keys).cogroup(candidates.groupBy(block_keys))
        return cogrouped.applyInArrow(
            score_block_pair, ", ".join(f"{name} bigint" for name in columns)
        )


def _narrow_score_ranges(
    ranges: DataFrame, block_pairs: _BlockPairs, range_bits: int, bin_bits: int
) -> DataFrame:
    """Narrow each query's range to the bin containing its kth score, or its lowest score if it has fewer than k."""
    counts = block_pairs.scan(
        ranges, _make_histogram_reducer(range_bits, bin_bits), "bin", "n"
    ).groupBy("query_id", "bin")
    count_above = F.sum("n").over(
        Window.partitionBy("query_id").orderBy(F.desc("bin"))
    ) - F.col("n")
    bins = counts.agg(F.sum("n").alias("n")).withColumn("above", count_above)
    bins = bins.join(ranges.select("query_id", "wanted"), "query_id").filter(
        "above < wanted"
    )
    cutoff_bins = bins.groupBy("query_id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    low = F.col("low") + F.shiftleft("bin", bin_bits)
    wanted = F.col("wanted") - F.col("above")
    return materialize(
        ranges.join(cutoff_bins, "query_id")
        .withColumns({"low": low, "wanted": wanted})
        .select(ranges.columns)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` largest inner products, or all if fewer exist.

    Both inputs must be in the format returned by ``quantise``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and each block pair emits at most ``2k`` rows per query regardless of ties. Shorter vectors are
    zero-padded. Self-matches are excluded unless ``skip_own_id`` is false. If either input is empty, so is the result.
    Neither input is collected or broadcast, and each task holds about ``block_rows`` rows of each.
    """
    queries, candidates = (
        materialize(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    aggregates = F.count("*"), F.coalesce(F.max(_squared_norm("vector")), F.lit(0.0))
    query_count, max_query_sq_norm = queries.agg(*aggregates).first()
    candidate_count, max_candidate_sq_norm = candidates.agg(*aggregates).first()
    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The factor allows for rounding error.
    range_bits = (
        ceil(sqrt(max_query_sq_norm * max_candidate_sq_norm) * 1.001).bit_length() + 1
    )
    query_blocks = query_count // block_rows + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        candidate_count // block_rows + 1, parallelism // query_blocks
    )
    dtype = np.float64 if range_bits <= _DOUBLE_PRECISION_BITS else np.int64
    block_pairs = _BlockPairs(
        candidates, query_blocks, candidate_blocks, dtype, skip_own_id
    )

    initial_range = {
        "low": F.lit(-(1 << range_bits - 1)).cast("bigint"),
        "wanted": F.lit(k).cast("bigint"),
    }
    ranges = queries.withColumnRenamed("vec_id", "query_id").withColumns(initial_range)
    while range_bits:
        bin_bits = max(range_bits - _BITS_PER_PASS, 0)
        ranges = _narrow_score_ranges(ranges, block_pairs, range_bits, bin_bits)
        range_bits = bin_bits
    top_candidates = block_pairs.scan(ranges, _select_top_scores, "vec_id", "excess")
    ranked = top_rows(
        top_candidates, [F.desc("excess"), "vec_id"], k, ["query_id"], "rank"
    )
    score = F.col("low") + F.col("excess")
    return ranked.join(ranges, "query_id").select(
        "query_id", "rank", "vec_id", score.alias("score")
    )
