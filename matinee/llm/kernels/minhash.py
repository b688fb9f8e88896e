"""Compute shingle sets, MinHash sketches and spanning forests of each tile's similarity graph."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matinee.llm.kernels.ranges import (
    as_lists,
    sizes_to_bounds,
    expand_ranges,
    from_lists,
    sums,
    rebatch_by_group,
)
from matinee.llm.kernels.texts import (
    byte_view,
    from_bytes,
    hash_strings,
    mix_hashes,
    ngram_hashes,
    split_words,
)

# Number of shingles passed through all hash functions at a time; small enough to fit in the CPU cache.
HASH_BATCH_SIZE = 32_768

# Takes the index of a tile member and the indices of candidates; returns a mask of the candidates similar to it.
Comparison = Callable[[int, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    shingles, sets = ngram_hashes(hashes, size), []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < size:
            sets.append(ngram_hashes(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return as_lists(
        np.concatenate([hashes[:0], *sets]).view(np.int64),
        sizes_to_bounds([len(s) for s in sets]),
    )


def sketches(
    texts: pa.Array, size: int, bands: int, band_rows: int, seed: int
) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit shingle set digest, 8-bit MinHash signature and LSH band keys."""
    shingles, bounds = from_lists(shingle_sets(texts, size))
    minhashes = mix_hashes(
        _minhash_signatures(
            mix_hashes(shingles.view(np.uint64)), bounds, bands * band_rows, seed
        )
    )
    band_keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
    for row in range(band_rows):
        band_keys = mix_hashes(band_keys + minhashes[:, row::band_rows])
    text_offsets = np.arange(len(texts) + 1)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    fields = {
        "n_shingles": pa.array(np.diff(bounds)),
        "digest": pa.array(digests, pa.binary()),
        "signature": from_bytes(
            (minhashes >> 56).astype(np.uint8).ravel(), text_offsets * bands * band_rows
        ),
        "bands": as_lists(band_keys.ravel().view(np.int64), text_offsets * bands),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def signature_comparison(signatures: pa.Array, min_equal: int) -> Comparison:
    """Build a comparison that matches members whose signatures agree in at least ``min_equal`` positions."""
    matrix = byte_view(signatures)[0].reshape(len(signatures), -1)
    return (
        lambda query, candidates: (matrix[candidates] == matrix[query]).sum(
            axis=1, dtype=np.uint16
        )
        >= min_equal
    )


def set_comparison(sets: pa.Array, percent: int) -> Comparison:
    """Build a comparison that matches members whose Jaccard similarity is at least ``percent`` / 100."""
    encoded = sets.flatten().dictionary_encode()
    codes, bounds = encoded.indices.to_numpy(), from_lists(sets)[1]
    sizes = np.diff(bounds)
    in_query = np.zeros(len(encoded.dictionary), bool)
    # Drop shingles unique to one member, since they cannot be in any intersection.
    is_shared = np.bincount(codes)[codes] > 1
    codes, bounds = codes[is_shared], sizes_to_bounds(is_shared)[bounds]
    n_shared = np.diff(bounds)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray, members: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (sizes[query] + sizes[members] - overlap)

        is_match = meets_threshold(
            np.minimum(n_shared[query], n_shared[candidates]), candidates
        )
        if len(eligible := candidates[is_match]):
            query_codes = codes[bounds[query] : bounds[query + 1]]
            in_query[query_codes] = True
            overlap = sums(
                in_query[codes[expand_ranges(bounds[eligible], n_shared[eligible])]],
                sizes_to_bounds(n_shared[eligible]),
            )
            in_query[query_codes] = False
            is_match[is_match.copy()] = meets_threshold(overlap, eligible)
        return is_match

    return is_similar


def spanning_links(
    batches: Iterator[pa.RecordBatch], comparison: Callable[[pa.Array], Comparison]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from the first ``label`` of each connected component to its other labels.

    Components are computed per tile, by ``payload`` similarity.
    """
    for rows, tiles in rebatch_by_group(batches, "tile"):
        labels = rows["label"].to_numpy()
        payloads = rows["payload"]
        edges = set()
        for tile in tiles:
            if labels[tile.start] != labels[tile.stop - 1]:
                edges.update(
                    _find_spanning_edges(labels[tile], comparison(payloads[tile]))
                )
        sources, targets = np.array(sorted(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"source": sources, "target": targets})


def _find_spanning_edges(
    labels: np.ndarray, is_similar: Comparison
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges, comparing only against unvisited members so a near-duplicate cluster takes linear time.

    Members with the same label are already connected and are visited together.
    """
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        is_visited = labels[unvisited] == root
        frontier = unvisited[is_visited].tolist()
        unvisited = unvisited[~is_visited]
        while frontier and len(unvisited):
            if (is_match := is_similar(frontier.pop(), unvisited)).any():
                matched_labels = labels[unvisited[is_match]]
                is_visited = (
                    is_match
                    if is_match.all()
                    else np.isin(labels[unvisited], matched_labels)
                )
                frontier += unvisited[is_visited].tolist()
                unvisited = unvisited[~is_visited]
                yield from ((int(root), label) for label in matched_labels.tolist())


def _minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Return each set's minimum under ``n_hashes`` functions of the universal family (a * x + b) mod 2^64, a odd."""
    multipliers, addends = np.random.default_rng(seed).integers(
        0, 2**64, (2, n_hashes), np.uint64
    )
    multipliers |= np.uint64(1)
    signatures = np.full(
        (len(bounds) - 1, n_hashes), np.iinfo(np.uint64).max, np.uint64
    )
    for start in range(0, len(shingles), HASH_BATCH_SIZE):
        batch = shingles[start : start + HASH_BATCH_SIZE]
        offsets = np.clip(bounds - start, 0, len(batch))
        set_ids = np.flatnonzero(np.diff(offsets))
        hashed = np.empty_like(batch)
        minima = np.empty((n_hashes, len(set_ids)), np.uint64)
        offsets = offsets[set_ids]
        for multiplier, addend, minima_row in zip(multipliers, addends, minima):
            np.add(np.multiply(batch, multiplier, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, offsets, out=minima_row)
        signatures[set_ids] = np.minimum(signatures[set_ids], minima.T)
    return signatures
