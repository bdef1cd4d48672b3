"""T-occurrence search using DivideSkip (Li, Lu and Lu, ICDE 2008) within one block of shingle sets.

Near-duplicates share most of their shingles, so most inverted lists in a block are identical. Identical lists are
stored once, weighted by their count.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import log2

import numpy as np

from ladderworks.llm._batches import offsets_to_row_indices, run_offsets

# Cost of a binary search probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085

# The sorted row indices of an inverted list, and the number of shingles that share the list.
WeightedList = tuple[list[int], int]


def build_inverted_lists(
    shingles: np.ndarray, offsets: np.ndarray
) -> list[list[WeightedList]]:
    """For each row of a ragged array of sets, return the inverted lists shared with other rows, shortest first."""
    order = np.argsort(shingles, kind="stable")
    postings = offsets_to_row_indices(offsets)[order].astype(np.int32)
    runs = run_offsets(shingles[order]) * postings.itemsize
    shared = np.flatnonzero(np.diff(runs) > postings.itemsize)
    data = postings.tobytes()
    weights = Counter(
        data[start:stop]
        for start, stop in zip(runs[shared].tolist(), runs[shared + 1].tolist())
    )
    lists = [[] for _ in offsets[1:]]
    for packed in sorted(weights, key=len):
        entry = np.frombuffer(packed, np.int32).tolist(), weights[packed]
        for row in entry[0]:
            lists[row].append(entry)
    return lists


def merge_skip(
    lists: list[WeightedList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(row, weight)`` for each of the sorted ``candidates`` whose total list weight reaches ``threshold``.

    A min-heap holds the next row of each list. While the popped lists' total weight is below the threshold, no row
    before the top of the heap can qualify, so those lists all skip ahead to it.
    """
    heap = []
    to_advance = range(len(lists))
    target = 0
    while (candidate_idx := bisect_left(candidates, target)) < len(candidates):
        target = candidates[candidate_idx]
        to_advance = list(to_advance)
        while heap and heap[0][0] < target:
            to_advance.append(heappop(heap)[1])
        matching = []
        for list_idx in to_advance:
            rows = lists[list_idx][0]
            if (pos := bisect_left(rows, target)) == len(rows):
                continue
            if rows[pos] == target:
                matching.append(list_idx)
            else:
                heappush(heap, (rows[pos], list_idx))
        while heap and heap[0][0] == target:
            matching.append(heappop(heap)[1])
        to_advance = matching
        weight = sum(lists[list_idx][1] for list_idx in matching)
        if weight >= threshold:
            yield target, weight
            target += 1
            continue
        while heap and (weight := weight + lists[heap[0][1]][1]) < threshold:
            to_advance.append(heappop(heap)[1])
        if not heap:
            return
        target = heap[0][0]


def divide_skip(lists: list[WeightedList], thresholds: dict[int, int]) -> Iterator[int]:
    """Yield the rows whose weighted occurrence count in a query's inverted lists reaches their threshold.

    ``lists`` must be ordered shortest first, and the keys of ``thresholds`` must be in ascending order.

    The longest lists are split off, keeping their total weight below the minimum threshold. The short lists are
    merged, and each resulting row is probed in the long lists, stopping early if it cannot reach its threshold.
    """
    min_threshold = min(thresholds.values())
    max_long_weight = min(
        min_threshold - 1, min_threshold / (_PROBE_COST * log2(len(lists[-1][0])) + 1)
    )
    split_idx, long_weight = len(lists), 0
    while split_idx and long_weight + lists[split_idx - 1][1] <= max_long_weight:
        split_idx -= 1
        long_weight += lists[split_idx][1]
    long_lists = lists[split_idx:]
    for row, short_weight in merge_skip(
        lists[:split_idx], min_threshold - long_weight, list(thresholds)
    ):
        slack = short_weight + long_weight - thresholds[row]
        for rows, weight in long_lists:
            if slack < 0:
                break
            pos = bisect_left(rows, row)
            if pos == len(rows) or rows[pos] != row:
                slack -= weight
        if slack >= 0:
            yield row


def _required_overlaps(sizes: np.ndarray, query: int, threshold_pct: int) -> np.ndarray:
    """Return the minimum overlap each row needs with the query to meet the Jaccard similarity threshold."""
    return -(-threshold_pct * (sizes + sizes[query]) // (100 + threshold_pct))


def find_spanning_edges(
    shingles: np.ndarray,
    offsets: np.ndarray,
    components: np.ndarray,
    is_query: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of components to merge so that each query row is connected to all rows similar to it.

    Rows already connected to a query are skipped, so a group of near-duplicates costs one search, not one per pair.
    """
    lists = build_inverted_lists(shingles, offsets)
    sizes = np.diff(offsets)
    components = components.copy()
    shared_counts = np.array(
        [sum(weight for _, weight in row_lists) for row_lists in lists]
    )
    unvisited = np.ones(len(sizes), bool)
    # Process rows with the fewest unshared shingles first, as they connect the most rows.
    for query in sorted(
        np.flatnonzero(is_query), key=lambda row: sizes[row] - shared_counts[row]
    ):
        unvisited[query] = False
        required = _required_overlaps(sizes, query, threshold_pct)
        can_match = required <= np.minimum(shared_counts, shared_counts[query])
        rows = np.flatnonzero(unvisited & (components != components[query]) & can_match)
        if not len(rows):
            continue
        for row in divide_skip(
            lists[query], dict(zip(rows.tolist(), required[rows].tolist()))
        ):
            if components[row] != components[query]:
                yield components[query], components[row]
                components[components == components[row]] = components[query]


def verify_candidate_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    candidates: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return a mask of the row pairs in the square ``candidates`` matrix that meet the similarity threshold.

    The *core* is the set of shingles found in most rows. The core size minus the core shingles missing from each of
    two rows is a lower bound on their overlap, which confirms most near-duplicate pairs without a search.
    """
    lists = build_inverted_lists(shingles, offsets)
    sizes = np.diff(offsets)
    half = max(len(sizes) // 2, 1)
    core_size = np.count_nonzero(np.unique(shingles, return_counts=True)[1] > half)
    core_counts = np.array(
        [
            sum(weight for rows, weight in row_lists if len(rows) > half)
            for row_lists in lists
        ]
    )
    non_core_counts = (
        np.array([sum(weight for _, weight in row_lists) for row_lists in lists])
        - core_counts
    )
    is_similar = np.zeros_like(candidates)
    for query in np.flatnonzero(candidates.any(axis=1)):
        required = _required_overlaps(sizes, query, threshold_pct)
        lower_bound = core_counts + core_counts[query] - core_size
        upper_bound = np.minimum(core_counts, core_counts[query]) + np.minimum(
            non_core_counts, non_core_counts[query]
        )
        is_similar[query] = candidates[query] & (required <= lower_bound)
        rows = np.flatnonzero(
            candidates[query] & (lower_bound < required) & (required <= upper_bound)
        )
        if len(rows):
            is_similar[
                query,
                [
                    *divide_skip(
                        lists[query], dict(zip(rows.tolist(), required[rows].tolist()))
                    )
                ],
            ] = True
    return is_similar
