"""Blocking keys for edit distance similarity joins, and near-duplicate line detection within a tile."""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.kernels.diagonals import LineSet
from matinee.llm.kernels.ranges import (
    sizes_to_bounds,
    expand_ranges,
    range_ids,
    slices_by_weight,
    run_bounds,
    rebatch_by_group,
)
from matinee.llm.kernels.texts import as_list, mix_hashes

# Segment widths keep this many significant bits, so that lines of similar length usually share an index.
WIDTH_BITS = 4

# The secondary index for oversized groups uses this many times as many segments as the primary index.
FINE_SEGMENT_FACTOR = 4
LAYOUT_CACHE_SIZE = 4_096

# The polynomial hash base (must be odd) and the number of characters hashed per batch.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BATCH_SIZE = 250_000

# Probe substrings for a given line length: (segment number, start, width, whether the line is indexed under it).
Layout = list[tuple[int, int, int, bool]]

# A q-gram's rank is one byte of a hash of its prefix. Each line selects its q-grams up to one of these thresholds.
RANK_THRESHOLDS = np.array(
    [10, 14, 17, 19, 21, 23, 25, 28, 31, 35, 40, 47, 58, 76, 110, 254], np.uint8
)

# A q-gram's relative position within its line is quantized to this many bits.
POSITION_BITS = 8

# A profile is a histogram of character bigrams with this many bins. One edit changes it by an L1 distance of at most 4.
PROFILE_BINS = 128
PROFILE_CHANGE_PER_EDIT = 4
PROFILE_BATCH_SIZE = 250_000

# Candidate pairs generated per batch, and the minimum pair count at which vectorized comparison beats a loop.
PAIR_BATCH_SIZE = 250_000
MIN_JOINT_PAIRS = 4


def edit_limits(sizes: np.ndarray, least: int, percent: int) -> np.ndarray:
    """Return the maximum edit distance for each line length. A pair uses the limit of its shorter line."""
    return np.maximum(sizes * percent // 100, least)


def segment_layout(size: int, limit: int, shortest: int) -> Layout:
    """Build a layout of ``limit + 1`` segments, the first half aligned to the line's start and the rest to its end.

    In any match, some segment i is unedited, with at most i edits before it and ``limit - i`` after it, which bounds
    its shift. Only the longer line of a pair needs to probe the index of the shorter one.
    """
    layout = []
    for width_idx, width in enumerate(
        _segment_widths(size, range(size - limit, size), shortest, limit + 1)
    ):
        for n_before in range(limit + 1):
            n_after = limit - n_before
            start = (
                n_before * width
                if n_before <= n_after
                else size - (n_after + 1) * width
            )
            for shift in range(-min(n_before, n_after), min(n_before, n_after) + 1):
                layout.append((n_before, start + shift, width, width_idx == shift == 0))
    return layout


def fine_layout(size: int, limit: int, shortest: int) -> Layout:
    """Build a finer layout from which any ``limit + 1`` segments can be chosen, each with any shift up to ``limit``."""
    widths = _segment_widths(
        size,
        range(size - limit, size + limit + 1),
        shortest,
        FINE_SEGMENT_FACTOR * (limit + 1),
    )
    return [
        (segment_idx, segment_idx * width + shift, width, width_idx == shift == 0)
        for width_idx, width in enumerate(widths)
        for segment_idx in range((size + limit) // width)
        for shift in range(-limit, limit + 1)
        if 0 <= segment_idx * width + shift <= size - width
    ]


class SubstringHasher:
    """Computes polynomial substring hashes modulo 2^64 from one prefix sum. Collisions only add extra candidates."""

    def __init__(self):
        self.powers = self.inverses = np.empty(0, np.uint64)

    def __call__(
        self, text: str, starts: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        code_points = np.frombuffer(f"\0{text}".encode("utf-32-le"), "<u4")
        if len(code_points) > len(self.powers):
            bases = (
                np.full(2 * len(code_points), pow(HASH_BASE, sign, 2**64), np.uint64)
                for sign in (1, -1)
            )
            self.powers, self.inverses = map(np.cumprod, bases)
        prefix_sums = np.cumsum(code_points * self.powers[: len(code_points)])
        return (prefix_sums[starts + widths] - prefix_sums[starts]) * self.inverses[
            starts
        ]


def segment_keys(
    batches: Iterator[pa.RecordBatch], layout: Callable[[int], Layout]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per substring in each line's layout. ``group`` is its hash, scoped to the line's ``parent``."""
    get_layout = lru_cache(LAYOUT_CACHE_SIZE)(
        lambda size: np.array(layout(size), np.int64).reshape(-1, 4)
    )
    hasher = SubstringHasher()
    for batch in batches:
        lines = as_list(batch["line"])
        sizes = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        rows = batch.select(["item", "parent"]).append_column("size", pa.array(sizes))
        for chunk in slices_by_weight(sizes, HASH_BATCH_SIZE):
            layouts = list(map(get_layout, sizes[chunk].tolist()))
            segment_ids, starts, widths, is_indexed = np.concatenate(layouts).T
            line_ids = range_ids(list(map(len, layouts)))
            keys = rows[chunk].take(line_ids)
            hashes = hasher(
                "".join(lines[chunk]),
                sizes_to_bounds(sizes[chunk])[line_ids] + starts,
                widths,
            )
            groups = mix_hashes(
                hashes
                + mix_hashes((keys["parent"].to_numpy() ^ segment_ids).view(np.uint64))
            ).view(np.int64)
            yield keys.append_column("group", pa.array(groups)).append_column(
                "is_indexed", pa.array(is_indexed > 0)
            )


def prefix_keys(
    batches: Iterator[pa.RecordBatch], percent: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield prefix-filter keys for a length-proportional edit limit: q-grams of ``width``, at any ``place``.

    Each line selects its lowest-ranked q-grams until ``limit + 1`` are disjoint. A near duplicate has one of these
    unedited, so the line with the higher rank threshold selects it too. The longer line probes the shorter's size class.
    """
    for rows, sizes, packed_grams in _iter_line_batches(batches, width):
        bounds = sizes_to_bounds(sizes)
        limits = edit_limits(sizes, 0, percent)
        ranks = np.minimum(
            (packed_grams * np.uint64(HASH_BASE) >> 56).astype(np.uint8),
            RANK_THRESHOLDS[-1],
        )
        ranks[bounds[1:, None] - np.arange(1, width)] = RANK_THRESHOLDS[-1] + 1
        starts = _select_prefix_grams(ranks, bounds, limits, width)
        line_ids = range_ids(np.diff(np.searchsorted(starts, bounds)))
        positions = (starts - bounds[line_ids] << POSITION_BITS) // sizes[line_ids]
        gram_ids, groups, is_own_class = _expand_by_size_class(
            _gram_hashes(packed_grams, starts, width),
            line_ids,
            sizes - limits,
            sizes,
            sizes,
        )
        items = rows["item"].to_numpy()[line_ids[gram_ids]]
        yield pa.record_batch(
            {
                "item": items,
                "group": groups,
                "is_indexed": is_own_class,
                "place": positions[gram_ids],
            }
        )


def gram_keys(
    batches: Iterator[pa.RecordBatch], percent: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield finer keys for a length-proportional limit: index each line's disjoint q-grams, probe with every q-gram."""
    for rows, sizes, packed_grams in _iter_line_batches(batches, width):
        bounds = sizes_to_bounds(sizes)
        counts = sizes - width + 1
        limits = edit_limits(sizes, 0, percent)
        line_ids = range_ids(counts)
        starts = expand_ranges(bounds[:-1], counts)
        hashes = _gram_hashes(packed_grams, starts, width)
        indexed = np.flatnonzero((starts - bounds[line_ids]) % width == 0)
        order = np.append(indexed, np.arange(len(starts)))
        unique_idx = np.sort(
            np.unique(
                mix_hashes(hashes[order]) + line_ids[order].view(np.uint64),
                return_index=True,
            )[1]
        )
        line_ids = line_ids[order[unique_idx]]
        hashes = hashes[order[unique_idx]]
        is_indexed = unique_idx < len(indexed)

        gram_ids, groups, is_own_class = _expand_by_size_class(
            hashes, line_ids, sizes - limits, sizes, sizes + limits
        )
        keys = rows.take(line_ids[gram_ids]).append_column("group", pa.array(groups))
        yield keys.append_column(
            "is_indexed", pa.array(is_indexed[gram_ids] & is_own_class)
        )


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``limit``.

    Uses the banded variant of Myers' bit-vector algorithm (Hyyrö, 2003). Bit i of a vector represents the cell where
    ``row - column == i - limit``, so the band moves down one row per column. The score is tracked along the diagonal
    that ends in the last cell. It never decreases along that diagonal, which allows an early exit.
    """
    if abs(len(first) - len(second)) > limit:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = _strip_common_prefix(first[::-1], second[::-1])
    if len(first) < len(second):
        first, second = second, first

    band_mask = (1 << 2 * limit + 1) - 1
    last_bit = 1 << 2 * limit
    score = len(first) - len(second)
    score_bit = 1 << limit + score
    # Virtual rows above the first each cost one more, so the top row increases by one per column.
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Per character: a bitmask of its positions in the band, and the column at which the mask was last updated.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(second)):
        if column + limit < len(first):
            bits, last_column = char_masks.get(
                next_char := first[column + limit], (0, column)
            )
            char_masks[next_char] = (bits >> column - last_column | last_bit, column)
        if column < 0:
            continue
        bits, last_column = char_masks.get(second[column], (0, column))
        match_mask = bits >> column - last_column
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & score_bit:
            score += 1
            if score > limit:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def line_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``item``, ``size`` and bigram ``profile`` of each line."""
    for batch in batches:
        lines, sizes = as_list(batch["line"]), pc.utf8_length(
            batch["line"]
        ).to_numpy().astype(np.int64)
        for chunk in slices_by_weight(sizes, PROFILE_BATCH_SIZE):
            profiles = [
                profile.tobytes()
                for profile in _bigram_profiles(lines[chunk], sizes[chunk])
            ]
            yield pa.record_batch(
                {
                    "item": batch["item"][chunk],
                    "size": sizes[chunk],
                    "profile": profiles,
                }
            )


def plausible_members(
    batches: Iterator[pa.RecordBatch], least: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows that have a candidate match in their ``tile`` by ``size`` and ``profile``, plus single-row tiles."""
    for rows, tiles in rebatch_by_group(batches, "tile"):
        sizes = rows["size"].to_numpy()
        counts = np.array([tile.stop - tile.start for tile in tiles])
        profiles = np.frombuffer(b"".join(as_list(rows["profile"])), np.int8).reshape(
            -1, PROFILE_BINS
        )
        starts = np.repeat(sizes_to_bounds(counts)[:-1], counts)
        counts = np.repeat(counts, counts)
        limits = edit_limits(sizes, least, percent)
        matches = _find_first_match(
            starts, counts, partial(_prefilter_pairs, profiles, sizes, limits)
        )
        yield rows.drop_columns(["tile", "profile"]).filter(
            (matches >= 0) | (counts == 1)
        )


def near_repeats(
    batches: Iterator[pa.RecordBatch], least: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Match each ``is_open`` line (``item``) to the first earlier near duplicate in its tile (``source``), if any."""
    for rows, tiles in rebatch_by_group(batches, "tile"):
        n_preceding = expand_ranges(0, [tile.stop - tile.start for tile in tiles])
        counts = n_preceding * rows["is_open"].to_numpy(zero_copy_only=False)
        sources = _find_first_match(
            np.arange(len(rows)) - n_preceding,
            counts,
            _make_edit_distance_filter(rows["line"], least, percent),
        )
        if len(duplicates := np.flatnonzero(sources >= 0)):
            yield pa.record_batch(
                {
                    "item": rows["item"].take(duplicates),
                    "source": rows["first"].take(sources[duplicates]),
                }
            )


def _find_first_match(
    starts: np.ndarray, counts: np.ndarray, pair_filter: Callable
) -> np.ndarray:
    """For each row, return the first candidate in its range that passes ``pair_filter``, or -1 if none does.

    Ranges are scanned in exponentially growing windows, so a row with many matches needs few comparisons.
    """
    matches = np.full(len(counts), -1)
    rows = np.flatnonzero(counts)
    offset = 0
    while len(rows):
        window_end = 4 * offset + 2
        sizes = np.minimum(counts[rows], window_end) - offset
        for chunk in slices_by_weight(sizes, PAIR_BATCH_SIZE):
            left = np.repeat(rows[chunk], sizes[chunk])
            right = expand_ranges(starts[rows[chunk]] + offset, sizes[chunk])
            passed = pair_filter(left, right)
            first_passed = passed[run_bounds(left[passed])[:-1]]
            matches[left[first_passed]] = right[first_passed]
        rows = rows[(matches[rows] < 0) & (counts[rows] > window_end)]
        offset = window_end
    return matches


def _prefilter_pairs(
    profiles: np.ndarray,
    sizes: np.ndarray,
    limits: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    """Return the indices of the pairs that pass the length and bigram profile filters, excluding self-pairs."""
    size_diffs = abs(sizes[first] - sizes[second])
    max_edits = np.minimum(limits[first], limits[second])
    is_candidate = (size_diffs <= max_edits) & (first != second)
    for pairs in np.array_split(
        np.flatnonzero(is_candidate),
        1 + is_candidate.sum() * PROFILE_BINS // PROFILE_BATCH_SIZE,
    ):
        deltas = np.abs(
            profiles.take(first[pairs], axis=0) - profiles.take(second[pairs], axis=0)
        )
        is_candidate[pairs] = (
            deltas.view(np.uint8).sum(axis=1, dtype=np.uint16)
            <= PROFILE_CHANGE_PER_EDIT * max_edits[pairs]
        )
    return np.flatnonzero(is_candidate)


def _make_edit_distance_filter(texts: pa.Array, least: int, percent: int) -> Callable:
    """Build a function that returns the indices of the line pairs within their edit limit."""
    lines = as_list(texts)
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    profiles = np.vstack(
        [
            _bigram_profiles(lines[chunk], sizes[chunk])
            for chunk in slices_by_weight(sizes, PROFILE_BATCH_SIZE)
        ]
    )
    limits = edit_limits(sizes, least, percent)
    line_set = LineSet(lines, sizes)

    def filter_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = _prefilter_pairs(profiles, sizes, limits, first, second)
        candidates = (
            first[pairs],
            second[pairs],
            np.minimum(limits[first[pairs]], limits[second[pairs]]),
        )
        if len(pairs) >= MIN_JOINT_PAIRS:
            return pairs[line_set.within_edits(*candidates)]
        return pairs[
            [
                within_edits(lines[i], lines[j], int(limit))
                for i, j, limit in zip(*candidates)
            ]
        ]

    return filter_pairs


def _iter_line_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of rows, line lengths, and the packed low bytes of up to 8 leading characters of each q-gram."""
    for batch in batches:
        lines = as_list(batch["line"])
        sizes = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        rows = batch.select(["item", "parent"]).append_column("size", pa.array(sizes))
        for chunk in slices_by_weight(sizes, HASH_BATCH_SIZE):
            low_bytes = np.frombuffer(
                "".join([*lines[chunk], "\n" * 7]).encode("utf-32-le"), "<u4"
            ).astype(np.uint8)
            packed_grams = np.ndarray(
                len(low_bytes) - 7, "<u8", low_bytes, strides=(1,)
            )
            yield rows[chunk], sizes[chunk], packed_grams & np.uint64(
                256 ** min(width, 8) - 1
            )


def _gram_hashes(
    packed_grams: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    hashes = mix_hashes(packed_grams[starts])
    for offset in range(width - 8, 0, -8):
        hashes = mix_hashes(hashes + packed_grams[offset:][starts])
    return hashes


def _expand_by_size_class(
    hashes: np.ndarray, line_ids: np.ndarray, *sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replicate each q-gram across the size classes spanned by its line's (minimum, actual, maximum) ``sizes``.

    Return the q-gram index and group key of each copy, and whether it is in the line's own size class.
    """
    min_class, own_class, max_class = (_size_class(size)[line_ids] for size in sizes)
    gram_ids = range_ids(max_class - min_class + 1)
    classes = expand_ranges(min_class, max_class - min_class + 1)
    return (
        gram_ids,
        mix_hashes(hashes[gram_ids] + classes.view(np.uint64)).view(np.int64),
        classes == own_class[gram_ids],
    )


def _select_prefix_grams(
    ranks: np.ndarray, bounds: np.ndarray, limits: np.ndarray, width: int
) -> np.ndarray:
    """Select each line's q-grams up to the lowest of ``RANK_THRESHOLDS`` that gives ``limit + 1`` disjoint ones."""
    counts = np.diff(bounds)
    low = np.zeros_like(limits)
    high = np.full_like(limits, len(RANK_THRESHOLDS) - 1)
    while (low < high).any():
        middle = (low + high) // 2
        positions = np.append(
            np.flatnonzero(ranks <= np.repeat(RANK_THRESHOLDS[middle], counts)),
            bounds[-1],
        )
        # From each line's first q-gram, advance to the next non-overlapping one ``limit`` times using binary lifting.
        reached = np.searchsorted(positions, bounds[:-1])
        jumps = np.searchsorted(positions[:-1], positions + width)
        for bit in range(int(limits.max()).bit_length()):
            reached = np.where(limits >> bit & 1, jumps[reached], reached)
            jumps = jumps[jumps]
        has_enough = positions[reached] < bounds[1:]
        low = np.where(has_enough, low, middle + 1)
        high = np.where(has_enough, middle, high)
    return np.flatnonzero(ranks <= np.repeat(RANK_THRESHOLDS[high], counts))


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Bucket sizes into consecutively numbered classes, keeping ``WIDTH_BITS`` significant bits."""
    mantissas, exponents = np.frexp(sizes)
    return (exponents << WIDTH_BITS - 1) + (mantissas * (1 << WIDTH_BITS)).astype(
        np.int64
    )


def _segment_widths(
    size: int, other_sizes: range, shortest: int, n_segments: int
) -> list[int]:
    """Return the distinct segment widths for ``size`` and ``other_sizes``, starting with the width for ``size``."""
    max_widths = (
        max(length // n_segments, 1)
        for length in (size, *other_sizes)
        if min(size, length) >= shortest
    )
    return list(
        dict.fromkeys(
            width - width % (1 << max(width.bit_length() - WIDTH_BITS, 0))
            for width in max_widths
        )
    )


def _bigram_profiles(lines: list[str], sizes: np.ndarray) -> np.ndarray:
    """Compute each line's bigram histogram. Counts wrap on overflow, which can only underestimate profile distance."""
    code_points = np.frombuffer(
        "".join(f"{line}\n" for line in lines).encode("utf-32-le"), "<u4"
    )
    bins = (
        range_ids(sizes + 1) * PROFILE_BINS
        + (np.roll(code_points, 1) * 37 + code_points) % PROFILE_BINS
    )
    return (
        np.bincount(bins, minlength=len(lines) * PROFILE_BINS)
        .astype(np.int8)
        .reshape(-1, PROFILE_BINS)
    )


def _strip_common_prefix(first: str, second: str) -> tuple[str, str]:
    prefix_len = 0
    max_len = min(len(first), len(second))
    while prefix_len < max_len:
        middle = (prefix_len + max_len + 1) // 2
        if first[prefix_len:middle] == second[prefix_len:middle]:
            prefix_len = middle
        else:
            max_len = middle - 1
    return first[prefix_len:], second[prefix_len:]
