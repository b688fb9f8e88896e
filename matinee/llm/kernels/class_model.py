"""Token counting and text scoring for a class-based language model."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from matinee.llm.kernels.exchange import (
    MAX_BUFFERED_PAIRS,
    partition_by_grid_cell,
    count_by_key,
)
from matinee.llm.kernels.ranges import sizes_to_bounds, sums
from matinee.llm.kernels.texts import Pieces, byte_view, mix_hashes, split_words

# End-of-text token. Words are never empty, so it cannot collide with one. It is unit 0 and the only member of class 0.
END = ""
ENDING_BYTES = 3


class Lexicon(NamedTuple):
    """Maps words to clustering units.

    ``frequent`` is a broadcast table of ``word`` and ``count``, sorted by descending count. The top ``n_own`` words
    each get a dedicated unit. All other words are hashed by suffix into ``n_endings`` shared units.
    """

    frequent: Broadcast
    n_own: int
    n_endings: int

    @property
    def n_units(self) -> int:
        return 1 + self.n_own + self.n_endings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit and count of each word. The count is 0 for words missing from ``frequent``."""
        table = self.frequent.value
        ranks = (
            pc.index_in(words, table["word"].combine_chunks())
            .fill_null(len(table))
            .to_numpy()
        )
        data, bounds = byte_view(words)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(words), np.uint64)
        for offset in range(1, ENDING_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[
                    np.where(
                        bounds[1:] - offset >= bounds[:-1], bounds[1:] - offset, -1
                    )
                ]
            )
        suffix_units = self.n_own + (
            (mix_hashes(suffixes) >> 32) % self.n_endings
        ).astype(np.int64)
        return (
            1 + np.where(ranks < self.n_own, ranks, suffix_units),
            np.append(table["count"].to_numpy(), 0)[ranks],
        )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct tokens of each batch with their counts."""
    for batch in filter(len, batches):
        words = _split_lowercase_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        tokens = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])])
        yield pa.record_batch({"word": tokens, "count": np.append(counts, len(batch))})


def count_pairs(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, side: int
) -> Iterator[pa.RecordBatch]:
    """Count unit bigrams and partition them by grid cell. ``END`` also precedes the first word of each text."""
    buffer = []
    for batch in batches:
        words = _split_lowercase_words(batch["text"])
        units = np.insert(
            lexicon.look_up(words.distinct)[0][words.codes], words.bounds[1:], 0
        )
        buffer.append(np.roll(units, 1) * lexicon.n_units + units)
        if sum(map(len, buffer)) > MAX_BUFFERED_PAIRS:
            yield partition_by_grid_cell(
                count_by_key(np.concatenate(buffer)), lexicon.n_units, side
            )
            buffer = []
    if buffer:
        yield partition_by_grid_cell(
            count_by_key(np.concatenate(buffer)), lexicon.n_units, side
        )


def count_members(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the words of each batch by class, with the class id as ``key``."""
    for batch in batches:
        counts = np.bincount(classes[lexicon.look_up(batch["word"])[0]])
        yield pa.record_batch({"key": np.arange(len(counts)), "count": counts})


def classifier(lexicon: Lexicon, classes: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps words to their class ids."""
    return lambda words: pa.array(classes[lexicon.look_up(words)[0]], pa.int32())


def scorer(
    lexicon: Lexicon, classes: np.ndarray, steps: np.ndarray, added: float
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that sums the log-score terms of each text. ``rare`` words count as unseen at this stage."""
    end_count = lexicon.look_up(pa.array([END]))[1][0]

    def score(texts: pa.Array) -> pa.StructArray:
        words = _split_lowercase_words(texts)
        units, counts = lexicon.look_up(words.distinct)
        class_ids = np.insert(classes[units][words.codes], words.bounds[1:], 0)
        is_rare = (counts == 0)[words.codes]
        rare_bounds = pa.array(sizes_to_bounds(is_rare)[words.bounds], pa.int32())
        fields = {
            "n_tokens": np.diff(words.bounds) + 1,
            "n_known": sums(~is_rare, words.bounds) + (end_count > 0),
            "log_counts": sums(np.log10(counts + added)[words.codes], words.bounds)
            + np.log10(end_count + added),
            "log_steps": sums(
                steps[np.roll(class_ids, 1), class_ids],
                words.bounds + np.arange(len(words.bounds)),
            ),
            "rare": pa.ListArray.from_arrays(
                rare_bounds, words.distinct.take(words.codes[is_rare]).cast(pa.string())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return score


def _split_lowercase_words(texts: pa.Array) -> Pieces:
    return split_words(pc.ascii_lower(texts))
