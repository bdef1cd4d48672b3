"""Task-local helpers for ``neighbours``: a k-d tree that partitions space both across and within tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_POINTS_PER_LEAF = 256
_QUERIES_PER_BLOCK = 4_096


@dataclass(frozen=True)
class Regions:
    """A k-d tree node: either a leaf with region id ``number`` or a split at ``cut`` along ``axis``."""

    number: int = 0
    axis: int = 0
    cut: float = 0.0
    halves: "tuple[Regions, Regions] | None" = None

    @classmethod
    def dividing(
        cls, points: np.ndarray, max_regions: int, first_id: int = 0
    ) -> "Regions":
        """Build a tree of up to ``max_regions`` regions with roughly equal point counts."""
        if max_regions < 2 or len(points) < 2:
            return cls(first_id)
        axis = int(points.std(axis=0).argmax())
        values = points[:, axis]
        split_index = len(points) * (max_regions // 2) // max_regions
        if not len(above_min := values[values > values.min()]):
            return cls(first_id)
        # Points equal to the split value go to the upper child, so allocate regions by each side's actual point count.
        split_value = max(
            np.partition(values, split_index)[split_index], above_min.min()
        )
        is_lower = values < split_value
        lower_count = min(max(round(max_regions * is_lower.mean()), 1), max_regions - 1)
        children = (
            cls.dividing(points[is_lower], lower_count, first_id),
            cls.dividing(
                points[~is_lower], max_regions - lower_count, first_id + lower_count
            ),
        )
        return cls(first_id, axis, float(split_value), children)

    def homes(
        self, points: np.ndarray, rows: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty region's id and the row indices of the points it contains."""
        rows = np.arange(len(points)) if rows is None else rows
        if not len(rows):
            return
        if self.halves is None:
            yield self.number, rows
            return
        is_lower = points[rows, self.axis] < self.cut
        yield from self.halves[0].homes(points, rows[is_lower])
        yield from self.halves[1].homes(points, rows[~is_lower])

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region's id and the row indices of the points whose search radius intersects it."""
        # Add a tolerance so that rounding error cannot exclude a region exactly at the search radius.
        limits = radii**2 * (1 + 1e-9)
        stack = [(self, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, offsets = stack.pop()
            if node.halves is None:
                yield node.number, rows
                continue
            split_offset = points[rows, node.axis] - node.cut
            for child, signed_distance in zip(
                node.halves, (split_offset, -split_offset)
            ):
                child_offsets = offsets.copy()
                np.maximum(
                    offsets[:, node.axis],
                    signed_distance,
                    out=child_offsets[:, node.axis],
                )
                in_range = (
                    np.einsum("ij,ij->i", child_offsets, child_offsets) <= limits[rows]
                )
                if in_range.any():
                    stack.append((child, rows[in_range], child_offsets[in_range]))


def _find_candidate_pairs(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and point indices for points that may be within a query's radius and among its local ``k`` nearest.

    Computing distances by matrix multiplication is fast but inexact, so the limits include a rounding tolerance.
    """
    centre = points.mean(axis=0)
    points, queries = points - centre, queries - centre
    point_norms, query_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (points, queries)
    )
    partial_sq_distances = queries @ (-2 * points.T) + point_norms
    limits = radii**2 - query_norms
    if len(points) > k and (is_unbounded := np.isinf(limits)).any():
        limits[is_unbounded] = np.partition(partial_sq_distances[is_unbounded], k - 1)[
            :, k - 1
        ]
    return np.nonzero(
        partial_sq_distances
        <= (limits + 1e-12 * (query_norms + point_norms.max()))[:, None]
    )


def nearest(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and row indices of each query's ``k`` nearest points within its radius.

    Ties go to the lower row index. Missing neighbours have an infinite distance.
    """
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), dtype=np.int64)
    tree = Regions.dividing(points, len(points) // _POINTS_PER_LEAF)
    leaves = dict(tree.homes(points))

    def update_top_k(query_rows: np.ndarray, candidates: np.ndarray) -> None:
        updated_rows = np.unique(query_rows)
        merged_queries = np.concatenate([query_rows, np.repeat(updated_rows, k)])
        merged_distances = np.append(
            np.linalg.norm(queries[query_rows] - points[candidates], axis=1),
            distances[updated_rows],
        )
        merged_indices = np.append(candidates, indices[updated_rows])
        sort_order = np.lexsort((merged_indices, merged_distances, merged_queries))
        top_k = sort_order[
            np.searchsorted(merged_queries[sort_order], updated_rows)[:, None]
            + np.arange(k)
        ]
        distances[updated_rows], indices[updated_rows] = (
            merged_distances[top_k],
            merged_indices[top_k],
        )

    def search_leaf(leaf: int, query_rows: np.ndarray) -> None:
        if leaf not in leaves:
            return
        for start in range(0, len(query_rows), _QUERIES_PER_BLOCK):
            rows = query_rows[start : start + _QUERIES_PER_BLOCK]
            leaf_rows = leaves[leaf]
            query_hits, point_hits = _find_candidate_pairs(
                points[leaf_rows],
                queries[rows],
                np.minimum(distances[rows, -1], radii[rows]),
                k,
            )
            update_top_k(rows[query_hits], leaf_rows[point_hits])

    query_leaves = np.zeros(len(queries), dtype=np.int64)
    for leaf, rows in tree.homes(queries):
        query_leaves[rows] = leaf
        search_leaf(leaf, rows)
    for leaf, rows in tree.reached(queries, np.minimum(distances[:, -1], radii)):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    distances[distances > radii[:, None]] = np.inf
    return distances, indices
