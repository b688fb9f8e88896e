"""Vectorized Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word are a selector that determines the layout of the 60-bit payload:

====== ===============================================================================
0      run-length escape: the count in the upper 28 bits, the value in the lower 32
1      wide-value escape: the bits above the lower 60 of the next word's only value
2..15  as many ``WIDTHS[selector - 2]``-bit values as fit, starting at the lowest bits
====== ===============================================================================

Every word is full, so words can be decoded without knowing how many values to expect.
"""

import numpy as np

from matinee.llm.kernels.ranges import sizes_to_bounds, expand_ranges, run_bounds

PAYLOAD_BITS = 60
RUN, WIDE, FIRST_PACKED = 0, 1, 2
WIDTHS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
COUNTS = tuple(PAYLOAD_BITS // width for width in WIDTHS)
RUN_VALUE_BITS = 32
MAX_RUN_LENGTH = (1 << PAYLOAD_BITS - RUN_VALUE_BITS) - 1

# Lookup tables: values per word by selector, and word capacity by the bit length of the largest value.
COUNT_BY_SELECTOR = np.array([0, 0, *COUNTS])
COUNT_BY_BITS = np.array(
    [max(PAYLOAD_BITS // max(bits, 1), 1) for bits in range(66)], np.uint8
)


def pack(values: np.ndarray, block_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the packed words with each block's word offsets. No word spans two blocks.

    Packing is greedy. The best selector is computed for every position, then all blocks advance in lockstep, one word
    at a time.
    """
    selectors = _densest_selectors(values, block_bounds)
    values = values.astype(np.uint64)
    counts = COUNT_BY_SELECTOR.take(selectors)
    repeats, run_lengths = _remaining_run_lengths(values, block_bounds)
    use_rle = (run_lengths > counts[repeats]) & (values[repeats] >> RUN_VALUE_BITS == 0)
    selectors[repeats[use_rle]], counts[repeats[use_rle]] = RUN, run_lengths[use_rle]

    is_start = np.zeros(len(values), bool)
    cursors = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(cursors := cursors[is_active := cursors < ends]):
        is_start[cursors] = True
        cursors = cursors + counts[cursors]
        ends = ends[is_active]

    starts = np.flatnonzero(is_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector, width in enumerate(WIDTHS, FIRST_PACKED):
        if len(idx := np.flatnonzero(selectors == selector)):
            offsets, payload = starts[idx], words[idx]
            for slot in range(PAYLOAD_BITS // width):
                payload |= _low_bits(values[slot:].take(offsets), width) << slot * width
            words[idx] = payload
    idx = np.flatnonzero(selectors == RUN)
    words[idx] |= (
        counts[starts[idx]].astype(np.uint64) << RUN_VALUE_BITS | values[starts[idx]]
    )

    wide_idx = np.flatnonzero(values[starts] >> PAYLOAD_BITS)
    words = np.insert(
        words, wide_idx, WIDE << PAYLOAD_BITS | values[starts[wide_idx]] >> PAYLOAD_BITS
    )
    return words, np.searchsorted(
        np.insert(starts, wide_idx, starts[wide_idx]), block_bounds
    )


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the words and return the values with each word's value offsets. Decoding is vectorized per selector."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    payloads = _low_bits(words, PAYLOAD_BITS)
    counts = COUNT_BY_SELECTOR[selectors]
    idx = np.flatnonzero(selectors == RUN)
    counts[idx] = payloads[idx] >> RUN_VALUE_BITS
    bounds = sizes_to_bounds(counts)

    values = np.empty(bounds[-1], np.uint64)
    values[expand_ranges(bounds[idx], counts[idx])] = np.repeat(
        _low_bits(payloads[idx], RUN_VALUE_BITS), counts[idx]
    )
    for selector, width in enumerate(WIDTHS, FIRST_PACKED):
        if len(idx := np.flatnonzero(selectors == selector)):
            offsets, payload = bounds[idx], payloads[idx]
            for slot in range(PAYLOAD_BITS // width):
                values[offsets + slot] = _low_bits(payload >> slot * width, width)
    idx = np.flatnonzero(selectors == WIDE)
    values[bounds[idx]] |= payloads[idx] << PAYLOAD_BITS
    return values, bounds


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & ((1 << n_bits) - 1)


def _densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    # Rounding to a float may overestimate a bit length, but never underestimates it.
    capacity = COUNT_BY_BITS.take(np.frexp(values.astype(np.float32))[1])
    lookahead_capacity = np.pad(capacity, (0, PAYLOAD_BITS))
    lookahead_capacity[block_bounds] = 0
    selectors = np.full(len(values), FIRST_PACKED, np.uint8)
    for count in range(2, PAYLOAD_BITS + 1):
        np.minimum(
            capacity, lookahead_capacity[count - 1 :][: len(values)], out=capacity
        )
        if not (fits := capacity >= count).any():
            break
        if count in COUNTS:
            selectors += fits
    return selectors


def _remaining_run_lengths(
    values: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose value equals the next in the same block, and the remaining run length at each."""
    continues_run = np.zeros(len(values) + 1, bool)
    continues_run[1:-1] = values[1:] == values[:-1]
    continues_run[block_bounds] = False
    repeats = np.flatnonzero(continues_run) - 1
    bounds = run_bounds(repeats - np.arange(len(repeats)))
    return repeats, np.minimum(
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(repeats)) + 1,
        MAX_RUN_LENGTH,
    )
