"""Parse rendered conversations to audit what a trainer would see."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa

ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
AUDIT_BATCH_SIZE = 5_000
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def parse_turns(
    text: str, marks: dict[str, tuple[str, str]], other: tuple[str, str, str]
) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each rendered turn."""
    role_by_marker = {start_marker: role for role, (start_marker, _) in marks.items()}
    segments = iter(
        re.split(f"({'|'.join(map(re.escape, chain(other, *marks.values())))})", text)[
            1:
        ]
    )
    for start_marker in segments:
        role = role_by_marker.get(start_marker)
        if role is None:
            role, _ = _unescape(next(segments)), next(segments)
        body, _, _ = next(segments), next(segments), next(segments)
        yield role, _unescape(body)


def audit(
    batches: Iterator[pa.RecordBatch],
    marks: dict[str, tuple[str, str]],
    other: tuple[str, str, str],
) -> Iterator[pa.RecordBatch]:
    """Stream one row of counts and digests per conversation. Input must be sorted by conversation and part."""

    def summarize(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in parse_turns(part["text"], marks, other):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = _unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for summaries in batched(
        (summarize(*group) for group in groupby(rows, itemgetter("conv_id"))),
        AUDIT_BATCH_SIZE,
    ):
        yield pa.RecordBatch.from_pylist(summaries, AUDIT_SCHEMA)


def _unescape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"\1", text)
