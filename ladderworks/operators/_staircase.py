"""Task-local helpers for ``pareto``: non-dominated sorting of 3D points that arrive in descending order."""

from bisect import bisect_left

import numpy as np


class ParetoFront2D:
    """Non-dominated 2D points, sorted with the first coordinate ascending and the second descending."""

    def __init__(self):
        self._firsts: list[float] = []
        self._seconds: list[float] = []

    def covers(self, x: float, y: float) -> bool:
        """Return whether a point on the front weakly dominates ``(x, y)`` (is at least as high in both coordinates)."""
        index = bisect_left(self._firsts, x)
        return index < len(self._firsts) and self._seconds[index] >= y

    def covers_each(self, points: np.ndarray) -> np.ndarray:
        """Vectorized version of ``covers``."""
        return (
            np.append(self._seconds, np.nan)[
                np.searchsorted(self._firsts, points[:, 0])
            ]
            >= points[:, 1]
        )

    def add(self, x: float, y: float) -> None:
        """Insert a non-dominated point and remove the points it dominates."""
        start = end = bisect_left(self._firsts, x)
        if end < len(self._firsts) and self._firsts[end] == x:
            end += 1
        while start and self._seconds[start - 1] <= y:
            start -= 1
        self._firsts[start:end], self._seconds[start:end] = [x], [y]


class FrontSweep:
    """Assigns Pareto fronts to points sorted in descending lexicographic order.

    In that order a point can only be dominated by an earlier one, so only the last two coordinates need comparing.
    The sweep stores one ``ParetoFront2D`` per front, regardless of how many points it processes.
    """

    _BLOCK = 2_048

    def __init__(self, num_fronts: int):
        self._stairs = [ParetoFront2D() for _ in range(num_fronts)]
        self._last = np.full((1, 3), np.nan)

    def rank(self, points: np.ndarray) -> np.ndarray:
        """Return the 1-based front of each point in the next batch; 0 for duplicates and points past the last front."""
        extended = np.vstack([self._last, points])
        is_new, self._last = (extended[1:] != extended[:-1]).any(axis=1), extended[-1:]
        result = np.zeros(len(points), dtype=np.int32)
        for start in range(0, len(points), self._BLOCK):
            block = slice(start, start + self._BLOCK)
            is_candidate = is_new[block] & ~self._stairs[-1].covers_each(
                points[block, 1:]
            )
            for row in start + np.flatnonzero(is_candidate):
                result[row] = self._place(*points[row, 1:].tolist())
        return result

    def _place(self, x: float, y: float) -> int:
        for front_no, front in enumerate(self._stairs, start=1):
            if not front.covers(x, y):
                front.add(x, y)
                return front_no
        return 0
