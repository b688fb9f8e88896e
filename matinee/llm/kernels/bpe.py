"""Vectorized byte-pair encoding (BPE) of pre-tokens, using a bucket queue keyed by merge rank."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from matinee.kernels.arrays import is_not_null, lengths
from matinee.llm.kernels.ranges import (
    as_lists,
    sizes_to_bounds,
    expand_ranges,
    run_bounds,
    sums,
)
from matinee.llm.kernels.texts import (
    MemoizedMapper,
    as_list,
    byte_view,
    from_bytes,
    split_chunks,
)

# A leaf of the bitmap covers 256 ranks.
LEAF_SHIFT = 8
LEAF_MASK = (1 << LEAF_SHIFT) - 1

# Sentinel. As a token, it marks a pre-token boundary or a position consumed by a merge; as a rank, an unmergeable pair.
NO_RANK = 2**31 - 1


class RankQueue:
    """Bucket queue of positions, popped in ascending rank order.

    Non-empty buckets are tracked in a two-level bitmap: each leaf has one bit per rank and the summary has one bit per
    leaf. Two find-first-set operations locate the lowest rank regardless of how many positions are queued.
    """

    def __init__(self, highest_rank: int):
        self.buckets = {}
        self.leaves = [0] * ((highest_rank >> LEAF_SHIFT) + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK``."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        bounds = run_bounds(ranks)
        for rank, start, end in zip(
            ranks[bounds[:-1]].tolist(), bounds.tolist(), bounds[1:].tolist()
        ):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            elif rank != NO_RANK:
                self.buckets[rank] = [positions[start:end]]
                self.leaves[rank >> LEAF_SHIFT] |= 1 << (rank & LEAF_MASK)
                self.summary |= 1 << (rank >> LEAF_SHIFT)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until the queue is empty, including entries pushed during iteration."""
        while self.summary:
            leaf = _lowest_set_bit(self.summary)
            rank = (leaf << LEAF_SHIFT) + _lowest_set_bit(self.leaves[leaf])
            self.leaves[leaf] &= self.leaves[leaf] - 1
            if not self.leaves[leaf]:
                self.summary &= self.summary - 1
            yield rank, np.concatenate(self.buckets.pop(rank))


class BytePairMerger:
    """Encodes pre-tokens by vocabulary lookup, falling back to repeatedly merging the leftmost lowest-ranked pair."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.highest_rank = max(ranks.values())
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs, self.pair_ranks = np.array(
            [*sorted(merges), (2**63 - 1, NO_RANK)]
        ).T.copy()

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each pre-token within it."""
        data, bounds = byte_view(pa.array(pretokens, pa.large_binary()))
        starts = bounds + np.arange(1, len(bounds) + 1)
        sizes = np.diff(bounds)
        tokens = np.full(starts[-1], NO_RANK)
        tokens[expand_ranges(starts[:-1], sizes)] = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)]
        )[data]
        pretoken_ids = np.array(
            [self.ranks.get(pretoken, NO_RANK) for pretoken in pretokens], np.int64
        )
        in_vocab = np.flatnonzero(pretoken_ids != NO_RANK)
        tokens[expand_ranges(starts[in_vocab], sizes[in_vocab])] = NO_RANK
        tokens[starts[in_vocab]] = pretoken_ids[in_vocab]
        self._merge(tokens)
        return (
            tokens[tokens != NO_RANK].astype(np.int32),
            sizes_to_bounds(tokens != NO_RANK)[starts],
        )

    def _rank_of(self, pairs: np.ndarray) -> np.ndarray:
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], NO_RANK)

    def _merge(self, tokens: np.ndarray) -> None:
        """Merge tokens in place, tracking them in a doubly linked list indexed by start position.

        Queue entries invalidated by a merge are deleted lazily: they are skipped because the rank at their position has
        changed. Each bucket is merged in one step, which is equivalent to merging left to right unless a merge creates
        a lower-ranked pair. In that case the bucket is truncated after that merge and the remainder is requeued.
        """
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        ranks = self._rank_of(tokens[:-1] << 32 | tokens[1:])
        queue = RankQueue(self.highest_rank)
        queue.push(ranks, np.arange(len(ranks)))
        for rank, queued in queue.drain():
            if not len(valid := queued[ranks[queued] == rank]):
                continue
            valid.sort()
            lefts = _drop_overlapping_pairs(valid, next_pos)
            rights = next_pos[lefts]
            before, after = prev_pos[lefts], next_pos[rights]
            pairs = np.stack([rank << 32 | tokens[after], tokens[before] << 32 | rank])
            if len(adjacent := np.flatnonzero(after[:-1] == lefts[1:])):
                before[adjacent + 1], pairs[1, adjacent + 1] = (
                    lefts[adjacent],
                    rank << 32 | rank,
                )
            new_ranks = self._rank_of(pairs)
            if new_ranks.min() < rank:
                n_merges = (new_ranks < rank).any(axis=0).argmax() + 1
                lefts, rights, before, after = (
                    positions[:n_merges] for positions in (lefts, rights, before, after)
                )
                new_ranks = new_ranks[:, :n_merges]
                queue.push(ranks[valid], valid)

            tokens[lefts], tokens[rights] = rank, NO_RANK
            next_pos[lefts], prev_pos[after] = after, lefts
            ranks[rights], ranks[lefts], ranks[before] = (
                NO_RANK,
                new_ranks[0],
                new_ranks[1],
            )
            queue.push(new_ranks.ravel(), np.concatenate([lefts, before]))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _drop_overlapping_pairs(lefts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in ``aaaa``. ``lefts`` must be sorted."""
    overlaps = next_pos[lefts[:-1]] == lefts[1:]
    if not overlaps.any():
        return lefts
    return lefts[
        expand_ranges(0, np.diff(run_bounds(sizes_to_bounds(~overlaps)))) % 2 == 0
    ]


def encode_by_chunk(
    texts: pa.Array, separators: bytes, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, applying ``encode`` only to the distinct chunks."""
    chunks = split_chunks(texts, separators)
    ids = encode(chunks.distinct).take(chunks.codes)
    return pa.ListArray.from_arrays(ids.offsets.take(chunks.bounds), ids.values)


def to_arrow_id_lists(id_lists: Iterable[Iterable[int]]) -> pa.ListArray:
    """Convert lists of ids to an Arrow array without materializing them all as Python objects."""
    ids, bounds = array("i"), [0]
    for id_list in id_lists:
        ids.extend(id_list)
        bounds.append(len(ids))
    return as_lists(np.array(ids, np.int32), np.array(bounds))


def encoder(
    ranks: dict[bytes, int], pattern: str, separators: bytes
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-ids encoder. Matches of ``pattern`` must not span the chunk boundaries set by ``separators``."""
    merger = BytePairMerger(ranks)
    pretokenize = regex.compile(pattern).findall

    @MemoizedMapper
    def encode(chunks: pa.Array) -> pa.ListArray:
        pretokens = list(map(pretokenize, as_list(chunks)))
        ids, bounds = merger.encode(
            list(map(str.encode, chain.from_iterable(pretokens)))
        )
        return as_lists(ids, bounds[sizes_to_bounds(list(map(len, pretokens)))])

    return lambda texts: encode_by_chunk(texts, separators, encode)


def make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build an ids-to-bytes decoder. A list that is null or contains a null or unknown id decodes to null."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.large_binary()
    )

    def decode(id_lists: pa.Array) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = sizes_to_bounds(lengths(id_lists))
        tokens = vocab.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        data, token_bounds = byte_view(tokens)
        is_invalid = ~is_not_null(id_lists) | (sums(~is_not_null(tokens), bounds) > 0)
        return from_bytes(data, token_bounds[bounds]).take(
            pa.array(np.arange(len(id_lists)), mask=is_invalid)
        )

    return decode


def round_tripper(
    ranks: dict[bytes, int], pattern: str, separators: bytes
) -> Callable[[pa.Array], pa.StructArray]:
    """Build a function that encodes and then decodes texts, returning a struct of ``ids`` and ``decoded``."""
    encode = encoder(ranks, pattern, separators)
    decode = make_decoder(ranks)
    return lambda texts: pa.StructArray.from_arrays(
        [ids := encode(texts), decode(ids)], ["ids", "decoded"]
    )
