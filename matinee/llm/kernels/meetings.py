"""Find the few blocking keys shared between lines without shuffling a row for each of the many unmatched keys.

Each key is encoded as one integer holding, from the most significant bits down, its group, its scheme, its position in
the line and a probe-only flag. A shuffled row packs all keys from a batch of lines that fall in one bucket of groups.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import coalesce_batches
from matinee.llm.kernels.edits import POSITION_BITS
from matinee.llm.kernels.ranges import run_bounds, sums, rebatch_by_group
from matinee.llm.kernels.texts import as_list, byte_view

PACK_BATCH_SIZE = 1_000_000
GROUP_SHIFT = POSITION_BITS + 1

# At most two blocking schemes, each given as (line lengths it applies to, kernel that generates the keys).
BlockingSchemes = Sequence[tuple[range, Callable]]


def packed_keys(
    batches: Iterator[pa.RecordBatch], schemes: BlockingSchemes, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack the lines' blocking keys into ``codes`` and ``items``, grouped by ``bucket``.

    To avoid skew from hot keys, only two copies of a key per batch go to its bucket. The rest are known to match those
    two and pass through a separate overflow bucket with a negative ID.
    """
    for keys in coalesce_batches(
        _encode_blocking_keys(batches, schemes), PACK_BATCH_SIZE
    ):
        order = np.argsort(keys["code"].to_numpy())
        codes, items = (keys[name].to_numpy()[order] for name in ("code", "item"))
        is_new = np.append(True, (codes[1:] != codes[:-1]) | (items[1:] != items[:-1]))
        is_overflow = np.zeros(len(codes), bool)
        is_overflow[2:] = codes[2:] == codes[:-2]

        overflow = np.flatnonzero(is_overflow & is_new)
        rows = [(~int(items[0]), codes[overflow], items[overflow])]
        codes = codes[~is_overflow]
        items = items[~is_overflow]
        splits = np.searchsorted(
            codes,
            np.arange(1, buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets),
        )
        rows += zip(range(buckets), np.split(codes, splits), np.split(items, splits))
        packed = [
            (bucket, key_codes.tobytes(), _byte_shuffle(ids))
            for bucket, key_codes, ids in rows
            if len(key_codes)
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*packed))), ["bucket", "codes", "items"]
        )


def met_keys(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``item``, ``group`` and ``scheme`` for keys that match another key at a nearby position.

    At least one matching key in the group must be indexed. Editing ``percent`` of a line shifts its unchanged parts by
    at most that percentage of its length.
    """
    max_shift = (percent << POSITION_BITS) // 100 + 1
    for rows, bucket_slices in rebatch_by_group(batches, "bucket"):
        for bucket in (rows[part] for part in bucket_slices):
            codes = byte_view(bucket["codes"])[0].view(np.uint64)
            planes = np.hstack(
                [
                    np.frombuffer(buffer, np.uint8).reshape(8, -1)
                    for buffer in as_list(bucket["items"])
                ]
            )
            matched = np.argsort(codes)
            if bucket["bucket"][0].as_py() >= 0:
                is_close = np.diff(codes[matched] >> 1) <= max_shift
                matched = matched[
                    np.append(is_close, False) | np.append(False, is_close)
                ]
                if not len(matched):
                    continue
                bounds = run_bounds(codes[matched] >> GROUP_SHIFT)
                matched = matched[
                    np.repeat(
                        sums(codes[matched] & 1 == 0, bounds) > 0, np.diff(bounds)
                    )
                ]
            items = planes.T[matched].ravel().view(np.int64)
            groups = (codes[matched] >> GROUP_SHIFT).view(np.int64)
            yield pa.record_batch(
                {
                    "item": items,
                    "group": groups,
                    "scheme": (groups & 1).astype(np.int32),
                }
            )


def _encode_blocking_keys(
    batches: Iterator[pa.RecordBatch], schemes: BlockingSchemes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.utf8_length(batch["line"]).to_numpy()
        for scheme_id, (size_range, generate_keys) in enumerate(schemes):
            for keys in generate_keys(
                [batch.filter((size_range.start <= sizes) & (sizes < size_range.stop))]
            ):
                codes = (
                    keys["group"].to_numpy().view(np.uint64) >> GROUP_SHIFT + 1 << 1
                    | scheme_id
                ) << GROUP_SHIFT
                codes |= ~keys["is_indexed"].to_numpy(zero_copy_only=False)
                if "place" in keys.column_names:
                    codes |= keys["place"].to_numpy().view(np.uint64) << 1
                yield pa.record_batch({"code": codes, "item": keys["item"]})


def _byte_shuffle(items: np.ndarray) -> bytes:
    """Transpose integers into byte planes: all first bytes, all second bytes, etc. Most planes compress very well."""
    return items.view(np.uint8).reshape(-1, 8).T.tobytes()
