"""Split Arrow string arrays into dictionary-encoded words or chunks, so Python only processes distinct values."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matinee.llm.kernels.ranges import sizes_to_bounds

# UTF-8 lead bytes of non-ASCII whitespace, which is either two or three bytes long.
TWO_BYTE_SPACE_LEAD = 0xC2
IS_THREE_BYTE_SPACE_LEAD = np.isin(np.arange(256), (0xE1, 0xE2, 0xE3))
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# A cache that exceeds this many bytes evicts the least recently used half of its entries.
MEMO_BYTES = 40_000_000

# The multipliers of the SplitMix64 finalizer.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: text i consists of the entries ``codes[bounds[i]:bounds[i + 1]]`` of ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def without_empty(self) -> "Pieces":
        """Return the same texts with empty pieces removed."""
        is_non_empty = (pc.binary_length(self.distinct).to_numpy() > 0)[self.codes]
        return self._replace(
            codes=self.codes[is_non_empty],
            bounds=sizes_to_bounds(is_non_empty)[self.bounds],
        )


class MemoizedMapper:
    """Apply a function to arrays of distinct strings, reusing results across calls via a memory-bounded LRU cache."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute, self.calls = compute, 0
        self.keys = pa.array([], pa.string())
        self.last_used = np.empty(0, np.int32)
        self.values = compute(self.keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self.keys.nbytes + self.values.nbytes + self.last_used.nbytes > MEMO_BYTES:
            recent = np.argsort(self.last_used, kind="stable")[
                (len(self.keys) + 1) // 2 :
            ]
            self.keys, self.values, self.last_used = (
                self.keys.take(recent),
                self.values.take(recent),
                self.last_used[recent],
            )
        input_indices = pc.index_in(self.keys, strings).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(strings), -1)
        cache_indices[input_indices[hits]] = hits

        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.keys) + np.arange(len(misses))
        self.values = pa.concat_arrays([self.values, self.compute(misses)])
        self.keys = pa.concat_arrays([self.keys, misses])
        self.calls += 1
        self.last_used = np.pad(self.last_used, (0, len(misses)))
        self.last_used[cache_indices] = self.calls
        return self.values.take(cache_indices)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``bounds``, which are element offsets rather than byte offsets."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> Pieces:
    """Split the texts into words on ASCII whitespace."""
    lists = pc.ascii_split_whitespace(texts)
    return _encode_pieces(lists.flatten(), lists.offsets.to_numpy()).without_empty()


def split_chunks(texts: pa.Array, separators: bytes) -> Pieces:
    """Split the texts losslessly before each separator that ends a word.

    Whitespace ends a word if it follows non-whitespace. Any other separator does so if it follows an ASCII letter.
    """
    data, bounds = byte_view(texts)
    is_start = np.zeros(len(data) + 1, bool)
    padded = np.pad(data, (3, 0))
    for separator in separators:
        positions = np.flatnonzero(data == separator)
        third_last, second_last, last = (
            padded[offset:].take(positions) for offset in range(3)
        )
        if separator > 0x20:
            is_start[positions] = IS_ASCII_LETTER.take(last)
        else:
            maybe_multibyte_space = (
                second_last == TWO_BYTE_SPACE_LEAD
            ) | IS_THREE_BYTE_SPACE_LEAD[third_last]
            is_start[positions] = (last > 0x20) & ~maybe_multibyte_space
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return _encode_pieces(
        from_bytes(data, starts).view(pa.string()), np.searchsorted(starts, bounds)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def as_list(strings: pa.Array) -> list:
    """Convert the strings to a Python list, avoiding the Arrow scalar overhead of ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    for multiplier in MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier
    return hashes


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive word hashes."""
    count = max(len(words) - size + 1, 0)
    hashes = words[:count]
    for offset in range(1, size):
        hashes = mix_hashes(hashes) + words[offset : offset + count]
    return hashes


def _encode_pieces(flat: pa.Array, bounds: np.ndarray) -> Pieces:
    encoded = flat.dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), bounds)
