"""Tokenize texts into records of packed token IDs, and unpack those records."""

import os
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from matinee.llm.kernels import simple8b
from matinee.llm.kernels.bpe import to_arrow_id_lists, encode_by_chunk
from matinee.llm.kernels.ranges import (
    as_lists,
    sizes_to_bounds,
    expand_ranges,
    from_lists,
    slices_by_weight,
)
from matinee.llm.kernels.texts import MemoizedMapper, as_list, byte_view, from_bytes
from matinee.llm.kernels.workers import get_or_init

BLOCK_IDS = 1_024
WORD_TYPE = np.dtype("<u8")
PACK_BATCH_SIZE = 400_000

# Matches chunks that are guaranteed to be a single pre-token for a byte-level tokenizer.
PLAIN_WORD = r"\A ?\p{L}+\z"

# Byte-level tokenizers map visible bytes to their Latin-1 characters, and the rest to code points from U+0100 in order.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)


def make_text_encoder(
    tokenizer_json: str, separators: bytes, match_special: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from texts to token IDs that tokenizes each distinct chunk once and caches the result.

    Only pass separators for a byte-level tokenizer. Plain words then go directly to its model, which is much faster.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not match_special
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode_chunk(chunk: bytes, is_plain: bool) -> Iterator[int]:
        if is_plain and separators:
            return map(
                get_id, tokenize(charmap_decode(chunk, "strict", BYTE_TO_UNICODE)[0])
            )
        return tokenizer.encode_batch_fast([chunk.decode()], add_special_tokens=False)[
            0
        ].ids

    @MemoizedMapper
    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD)
        return to_arrow_id_lists(
            map(encode_chunk, as_list(chunks.view(pa.binary())), as_list(is_plain))
        )

    return lambda texts: encode_by_chunk(texts, separators, encode_chunks)


def shard_records(
    batches: Iterator[pa.RecordBatch],
    start: Callable[[], Callable],
    slot: Broadcast,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Convert a shard's ordered ``doc_id`` and ``text`` rows to packed records, using the encoder from ``start``."""
    token_offset = 0
    for batch in batches:
        id_lists = get_or_init(start, slot)(batch["text"])
        for part in slices_by_weight(np.diff(id_lists.offsets), PACK_BATCH_SIZE):
            ids, bounds = from_lists(id_lists[part])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            metadata = {
                "doc_id": batch["doc_id"][part],
                "offset": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield pa.record_batch(metadata | _pack_ids(ids, bounds))
            token_offset += len(ids)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Decode each binary string of Simple-8b words into a list of token IDs."""
    data, bounds = byte_view(packed)
    ids, word_bounds = simple8b.unpack(data.view(WORD_TYPE))
    return as_lists(ids.astype(np.int32), word_bounds[bounds // WORD_TYPE.itemsize])


def _pack_ids(ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    block_counts = -(-np.diff(bounds) // BLOCK_IDS)
    block_starts = np.repeat(bounds[:-1], block_counts) + BLOCK_IDS * expand_ranges(
        0, block_counts
    )
    words, block_bounds = simple8b.pack(ids, np.append(block_starts, len(ids)))
    first_blocks = sizes_to_bounds(block_counts)
    word_bounds = block_bounds[first_blocks]
    offsets = block_bounds[
        expand_ranges(first_blocks[:-1], block_counts + 1)
    ] - np.repeat(word_bounds[:-1], block_counts + 1)
    return {
        "block_offsets": as_lists(
            offsets.astype(np.int32), sizes_to_bounds(block_counts + 1)
        ),
        "words": from_bytes(words.astype(WORD_TYPE), word_bounds),
    }
