"""Exact, vectorized edit distance threshold checks using the diagonal transition algorithm (Ukkonen, 1985).

For each diagonal of a pair's distance matrix, the frontier is the furthest position in the first line reachable with
the edits so far. The cost per pair is about half the square of its edit limit, plus one pass over its characters.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matinee.llm.kernels.ranges import (
    sizes_to_bounds,
    expand_ranges,
    range_ids,
    slices_by_weight,
)

DIAGONAL_BATCH_SIZE = 150_000

# Successive window sizes for skipping matching characters; the last size is reused for all further steps.
STRIDES = (4, 32, 96)


class LineSet:
    """Lines stored in one contiguous array of code points."""

    def __init__(self, lines: list[str], sizes: np.ndarray):
        self.sizes = sizes
        self.bounds = sizes_to_bounds(sizes)
        self.points = np.frombuffer(
            "".join([*lines, "\n" * STRIDES[-1]]).encode("utf-32-le"), "<u4"
        )
        self.points = self.points.astype(
            np.min_scalar_type(self.points.max()), copy=False
        )
        self.windows = [sliding_window_view(self.points, stride) for stride in STRIDES]

    def within_edits(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """For each pair of line indices, return whether the edit distance is at most the pair's limit."""
        limits = np.minimum(limits, np.maximum(self.sizes[first], self.sizes[second]))
        is_match = abs(self.sizes[first] - self.sizes[second]) <= limits
        order = np.flatnonzero(is_match)[np.argsort(limits[is_match], kind="stable")]
        for chunk in slices_by_weight(2 * limits[order] + 3, DIAGONAL_BATCH_SIZE):
            pairs = order[chunk]
            is_match[pairs] = self._reach_the_end(
                first[pairs], second[pairs], limits[pairs]
            )
        return is_match

    def _reach_the_end(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        starts = self.bounds[first]
        ends = self.bounds[first + 1]
        size_diffs = self.sizes[second] - self.sizes[first]
        pair_ids = range_ids(2 * limits + 3)
        centres = sizes_to_bounds(2 * limits + 3)[:-1] + limits + 1
        # On each diagonal, the position in the second line is the position in the first plus the diagonal's shift.
        shifts = (self.bounds[second] - starts - centres)[pair_ids] + np.arange(
            len(pair_ids)
        )
        max_positions = np.minimum(
            ends[pair_ids], self.bounds[second + 1][pair_ids] - shifts
        )
        frontiers = np.full(len(pair_ids), -2)
        frontiers[centres] = starts - 1

        is_match = np.zeros(len(first), bool)
        active = np.arange(len(first))
        edits = 0
        while len(active):
            size_diff = size_diffs[active]
            edits_left = limits[active] - edits
            centre = centres[active]
            low = np.maximum(size_diff - edits_left, -edits)
            high = np.minimum(size_diff + edits_left, edits)
            cells = expand_ranges(centre + low, high - low + 1)
            reached = np.maximum(
                np.maximum(frontiers[cells], frontiers[1:][cells]) + 1,
                frontiers[cells - 1],
            )
            frontiers[cells] = self._slide(reached, shifts[cells], max_positions[cells])
            is_match[active] = at_end = frontiers[centre + size_diff] == ends[active]
            active = active[~at_end & (edits_left > 0)]
            edits = edits + 1
        return is_match

    def _slide(
        self, positions: np.ndarray, shifts: np.ndarray, max_positions: np.ndarray
    ) -> np.ndarray:
        """Advance each position along its diagonal while the characters match, up to ``max_positions``."""
        positions = np.minimum(positions, max_positions)
        active = np.flatnonzero(
            self.points[positions] == self.points[positions + shifts]
        )
        step = 0
        while len(active):
            windows = self.windows[min(step, len(STRIDES) - 1)]
            start = positions[active]
            end = max_positions[active]
            mismatches = windows[start] != windows[start + shifts[active]]
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            positions[active] = reached = np.minimum(start + match_lengths, end)
            active = active[(match_lengths == windows.shape[1] - 1) & (reached < end)]
            step = step + 1
        return positions
