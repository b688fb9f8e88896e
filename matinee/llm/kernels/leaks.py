"""Detect benchmark contamination by searching passages against an index of test items and verifying the candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import find_in_sorted
from matinee.llm.kernels.ranges import as_lists, sizes_to_bounds, from_lists, range_ids
from matinee.llm.kernels.texts import (
    byte_view,
    from_bytes,
    hash_strings,
    ngram_hashes,
    split_words,
)
from matinee.llm.kernels.wand import SCORE_TOLERANCE, BlockMaxIndex

# Index terms are word bigrams, which unrelated texts share far less often than unigrams.
TERM_WORDS = 2

# Treat every non-alphanumeric ASCII character as a word separator.
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "word_no": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Return the word hashes of each text, ignoring case, punctuation and whitespace."""
    data, bounds = byte_view(texts)
    words = split_words(
        pc.ascii_lower(
            from_bytes(BYTE_NORMALIZATION_TABLE[data], bounds).view(pa.string())
        )
    )
    # Only words with non-ASCII characters need Unicode normalization.
    is_non_ascii = pc.invert(pc.string_is_ascii(words.distinct))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(words.distinct.filter(is_non_ascii), "NFKC")
    )
    normalized = pc.replace_substring_regex(normalized, r"[^\p{L}\p{M}\p{N}]", " ")
    parts = split_words(pc.replace_with_mask(words.distinct, is_non_ascii, normalized))
    hashes = as_lists(
        hash_strings(parts.distinct)[parts.codes].view(np.int64), parts.bounds
    )
    flat, word_bounds = from_lists(hashes.take(words.codes))
    return as_lists(flat, word_bounds[words.bounds])


def terms_of(words: pa.Array) -> pa.ListArray:
    """Extract the index terms from each list of word hashes."""
    flat, bounds = from_lists(words)
    terms, starts = _extract_terms(flat.view(np.uint64), bounds)
    return as_lists(terms, np.searchsorted(starts, bounds))


class LeakSearch:
    """Find the test items leaked by each text, using one index shard.

    ``items`` contains ``item_id``, ``question`` and ``answer`` (word hashes), ``entries`` (lists of postings) and
    ``thresholds`` (the minimum retrieval score of each entry).
    """

    def __init__(
        self,
        items: pa.Table,
        stride: int,
        run_words: int,
        min_overlap: float,
        telling_words: int,
    ):
        self.stride, self.run_words = stride, run_words
        self.min_overlap = min_overlap
        self.telling_words = telling_words
        self.item_ids = items["item_id"].to_pylist()
        self.fields = [
            from_lists(items[name].combine_chunks()) for name in ("question", "answer")
        ]
        entries = items["entries"].combine_chunks()
        self.item_of_entry = pc.list_parent_indices(entries).to_numpy()
        postings = entries.flatten().flatten()
        self.terms, term_ids = np.unique(
            postings.field("term").to_numpy(), return_inverse=True
        )
        entry_ids = pc.list_parent_indices(entries.flatten()).to_numpy()
        # Normalize impacts by their entry's threshold, so a single search with threshold 1 covers all entries.
        self.thresholds = items["thresholds"].combine_chunks().flatten().to_numpy()
        normalized_impacts = (
            postings.field("impact").to_numpy() / self.thresholds[entry_ids]
        )
        self.index = BlockMaxIndex(term_ids, entry_ids, normalized_impacts)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = from_lists(plain_words(texts))
        words = words.view(np.uint64)
        leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, word_no, item_idx, score in self._retrieve(words, bounds):
            overlaps = self._verify(
                words[bounds[text_idx] : bounds[text_idx + 1]], word_no, item_idx
            )
            if overlaps:
                match = (sum(overlaps), score, -word_no), (
                    self.item_ids[item_idx],
                    score,
                    word_no,
                    *overlaps,
                )
                if (
                    item_idx not in leaks[text_idx]
                    or match[0] > leaks[text_idx][item_idx][0]
                ):
                    leaks[text_idx][item_idx] = match
        return pa.array(
            [[match for _, match in text_leaks.values()] for text_leaks in leaks],
            pa.list_(MATCH_TYPE),
        )

    def _retrieve(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield candidates as (text index, passage word offset, item index, score).

        Passages are sliding windows that start at every stride and span two strides.
        """
        terms, starts = _extract_terms(words, bounds)
        is_indexed, terms = find_in_sorted(self.terms, terms)
        starts = starts[is_indexed]
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        passage_bounds = sizes_to_bounds(-(-np.diff(bounds) // self.stride))
        strides = (starts - bounds[text_indices]) // self.stride
        passages = np.concatenate([strides, np.maximum(strides - 1, 0)]) + np.tile(
            passage_bounds[text_indices], 2
        )
        pairs = np.unique(passages * len(self.terms) + np.tile(terms, 2))
        for passage, entry, norm_score in self.index.search(
            *np.divmod(pairs, len(self.terms)), 1 - SCORE_TOLERANCE
        ):
            score = norm_score * float(self.thresholds[entry])
            text_idx = int(np.searchsorted(passage_bounds, passage, "right")) - 1
            yield text_idx, int(passage - passage_bounds[text_idx]) * self.stride, int(
                self.item_of_entry[entry]
            ), score

    def _verify(
        self, text: np.ndarray, word_no: int, item_idx: int
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps with the window around a passage, or None if it is not a leak."""
        question, answer = (
            flat[bounds[item_idx] : bounds[item_idx + 1]].view(np.uint64)
            for flat, bounds in self.fields
        )
        margin = len(question) + len(answer)
        window = text[max(word_no - margin, 0) : word_no + 2 * self.stride + margin]
        q_overlap = self._overlap(question, window)
        a_overlap = self._overlap(answer, window)
        is_leak = q_overlap >= self.min_overlap or (
            a_overlap >= self.min_overlap and len(answer) >= self.telling_words
        )
        if (
            is_leak
            or _shared_ngrams(
                np.append(question, answer), window, self.telling_words
            ).any()
        ):
            return q_overlap, a_overlap
        return None

    def _overlap(self, field: np.ndarray, text: np.ndarray) -> float:
        """Return the fraction of the field's words covered by n-grams that also occur in the text."""
        if not len(field):
            return 0.0
        size = min(self.run_words, len(field))
        return np.count_nonzero(
            np.convolve(_shared_ngrams(field, text, size), np.ones(size))
        ) / len(field)


def _shared_ngrams(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the n-grams of length ``size`` in ``words`` that also occur in ``text``."""
    return find_in_sorted(np.sort(ngram_hashes(text, size)), ngram_hashes(words, size))[
        0
    ]


def _extract_terms(
    words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that do not cross a text boundary, and the word offset of each."""
    terms = ngram_hashes(words, TERM_WORDS)
    text_indices = range_ids(np.diff(bounds))
    starts = np.flatnonzero(
        text_indices[: len(terms)] == text_indices[TERM_WORDS - 1 :]
    )
    return terms[starts].view(np.int64), starts
