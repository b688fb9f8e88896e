"""Batched threshold retrieval using block-max WAND (Ding and Suel, 2011).

All posting lists are split at the same entry IDs, so a block is a range of entries. Because the threshold is fixed,
both pruning checks, on list maxima and on block maxima, are vectorized across queries. Cursors then traverse only the
blocks that pass both.
"""

from collections.abc import Iterator

import numpy as np

from matinee.llm.kernels.ranges import expand_ranges, slices_by_weight, run_bounds, sums

BLOCK_ENTRIES = 16

# Number of block maxima summed per batch.
BOUNDS_AT_ONCE = 1_000_000

# Floating-point tolerance for upper bounds, which are summed in a different order than scores.
SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index of (term ID, entry ID) postings, each with its impact on the entry's score."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.n_blocks = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        # The stretch_* arrays describe segments. A segment is the part of one posting list within one block.
        self.stretch_bounds = run_bounds(
            terms * self.n_blocks + self.entries // BLOCK_ENTRIES
        )
        starts = self.stretch_bounds[:-1]
        self.stretch_blocks = self.entries[starts] // BLOCK_ENTRIES
        self.stretch_maxima = np.maximum.reduceat(self.impacts, starts)
        self.list_bounds = run_bounds(terms[starts])
        self.list_maxima = np.maximum.reduceat(
            self.stretch_maxima, self.list_bounds[:-1]
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) with a score at or above the threshold.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        is_candidate = (
            np.bincount(queries, self.list_maxima[terms]) >= threshold - SCORE_TOLERANCE
        )[queries]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        bounds = run_bounds(queries)
        lengths = np.diff(self.list_bounds)[terms]
        for query_slice in slices_by_weight(sums(lengths, bounds), BOUNDS_AT_ONCE):
            batch = slice(bounds[query_slice.start], bounds[query_slice.stop])
            segments = expand_ranges(self.list_bounds[terms[batch]], lengths[batch])
            query_block_keys = (
                np.repeat(queries[batch], lengths[batch]) * self.n_blocks
                + self.stretch_blocks[segments]
            )
            order = np.argsort(query_block_keys, kind="stable")
            query_block_keys = query_block_keys[order]
            segments = segments[order]
            key_bounds = run_bounds(query_block_keys)
            for group in np.flatnonzero(
                sums(self.stretch_maxima[segments], key_bounds)
                >= threshold - SCORE_TOLERANCE
            ):
                query = int(query_block_keys[key_bounds[group]]) // self.n_blocks
                for entry, score in self._walk(
                    segments[key_bounds[group] : key_bounds[group + 1]], threshold
                ):
                    yield query, entry, score

    def _walk(
        self, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND in one block. The pivot is the first entry whose cumulative upper bound reaches the threshold."""
        starts = self.stretch_bounds[segments]
        ends = self.stretch_bounds[segments + 1]
        columns = (self.entries[starts], starts, ends, self.stretch_maxima[segments])
        cursors = list(zip(*(column.tolist() for column in columns)))
        while cursors:
            cursors.sort()
            upper_bound = SCORE_TOLERANCE
            for pivot, _, _, max_impact in cursors:
                if (upper_bound := upper_bound + max_impact) >= threshold:
                    break
            else:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    self.impacts[position]
                    for entry, position, _, _ in cursors
                    if entry == pivot
                )
                if score >= threshold:
                    yield pivot, float(score)
                pivot += 1
            cursors = list(
                filter(None, (self._advanced(cursor, pivot) for cursor in cursors))
            )

    def _advanced(self, cursor: tuple, target: int) -> tuple | None:
        entry, position, end, max_impact = cursor
        if entry >= target:
            return cursor
        while position < end and self.entries[position] < target:
            position += 1
        return (
            (int(self.entries[position]), position, end, max_impact)
            if position < end
            else None
        )
