"""Checksums that have no built-in Spark SQL function."""

import zlib

import pyarrow as pa

from matinee.llm.kernels.ranges import from_lists


def crc32_of_ids(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, serialized as little-endian unsigned 32-bit integers."""
    ids, bounds = from_lists(lists)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.int64(),
    )
