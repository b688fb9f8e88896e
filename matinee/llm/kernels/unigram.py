"""Count the pieces in the best unigram segmentation without building a lattice or a path."""

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from matinee.llm.kernels.ranges import sums
from matinee.llm.kernels.texts import MemoizedMapper, as_list, split_chunks

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Count pieces by running Viterbi over Aho-Corasick matches, storing only a score and a count per position.

    As in a unigram tokenizer, ties between paths to a position are broken in favor of the longer last piece. A
    character that is not itself a piece may be treated as unknown. With byte fallback it counts as one piece per UTF-8
    byte; otherwise, consecutive unknown characters count as a single piece.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        # Matches are ordered by ascending end position, then from longest to shortest.
        matches = self.automaton.iter(text)
        match_end, match = next(matches, (-1, None))
        for position, character in enumerate(text):
            best = None
            while match_end == position:
                piece_length, piece_score = match
                score = scores[-piece_length] + piece_score
                if best is None or score > best:
                    best, count = score, counts[-piece_length] + 1
                match_end, match = next(matches, (-1, None))
            is_unknown = character not in self.characters and (
                best is None or scores[-1] + self.unknown_score > best
            )
            if is_unknown:
                best = scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(character.encode())
                    if self.byte_fallback
                    else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            scores.append(best)
            counts.append(count)
        return counts[-1]


def safe_separators(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Return the whitespace separators before which text can be split without changing its segmentation.

    A separator is safe if no piece or run of unknown characters can span from the preceding word into it.
    """

    def is_safe(separator: str) -> bool:
        pairs = (
            pair
            for piece in scores
            if separator in piece[1:]
            for pair in zip(piece, piece[1:])
        )
        spans_boundary = any(
            first > " " and second == separator for first, second in pairs
        )
        return not spans_boundary and (byte_fallback or separator in scores)

    return "".join(filter(is_safe, " \n")).encode()


def make_chunk_counter(
    scores: dict[str, float], byte_fallback: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts the pieces in each normalized text."""
    counter = PieceCounter(scores, byte_fallback)
    separators = safe_separators(scores, byte_fallback)
    count_chunk_pieces = MemoizedMapper(
        lambda chunks: pa.array(map(counter.count, as_list(chunks)), pa.int64())
    )

    def count_pieces(texts: pa.Array) -> pa.Array:
        chunks = split_chunks(texts, separators)
        counts = count_chunk_pieces(chunks.distinct).to_numpy()
        return pa.array(sums(counts[chunks.codes], chunks.bounds))

    return count_pieces


def make_model_counter(model: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts the pieces in each raw text, given a serialized SentencePiece model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.vocab_size()))
    predicates = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    is_reserved = np.any([predicate(ids) for predicate in predicates], axis=0)
    pieces = zip(
        processor.id_to_piece(ids), processor.get_score(ids), is_reserved, strict=True
    )
    scores = {
        piece.replace(SPACE_MARK, " "): score
        for piece, score, reserved in pieces
        if not reserved
    }
    count_pieces = make_chunk_counter(scores, byte_fallback=any(processor.is_byte(ids)))

    def normalize_and_count(texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [processor.normalize(text) for text in as_list(texts)], pa.large_string()
        )
        return count_pieces(pc.replace_substring(normalized, SPACE_MARK, " "))

    return normalize_and_count
