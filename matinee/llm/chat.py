"""Convert a chat service's event log into training text with a loss mask.

An event has a ``conv_id``, a sequence number ``seq``, the ``turn`` and ``message_id`` of the message it applies to,
a ``kind``, a ``role`` and a ``text``:

============== ==========================================================
``message``    starts a message with its initial text, which may be empty
``delta``      appends streamed text
``edit``       replaces the text
``regenerate`` resets the text; new deltas follow
``delete``     deletes the message, unless a later event restarts it
============== ==========================================================
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.aggregates import collect_ordered_list
from matinee.llm.columns import map_batches, sanitize_text
from matinee.llm.kernels.chat import AUDIT_SCHEMA, audit
from matinee.operators.skew import cluster_by, paginate

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
MESSAGE_KEY = ("conv_id", "turn", "message_id")

# Opening and closing delimiters for the standard roles.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


def reconstruct_messages(events: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, keyed by ``conv_id``, ``turn`` and ``message_id``.

    The log is partitioned by conversation and sorted by sequence. Events are merged within chunks of ``chunk_size``
    sequence numbers and then across chunks, so a task holds at most one chunk or one final message.

    Events may arrive out of order and are deduplicated. Ties on sequence number sort with deltas last, then by kind,
    role and text; null sequence numbers sort first. Null text is treated as empty, and the last non-null role is used.
    Null keys are grouped like any other key. Unknown event kinds and extra columns are ignored.
    """
    valid_events = events.where(col("kind").isin(*RESET_EVENT_TYPES, "delta"))
    valid_events = valid_events.select(
        *MESSAGE_KEY, "seq", "kind", "role", sanitize_text().alias("text")
    ).distinct()
    changes = valid_events.select(
        *MESSAGE_KEY,
        floor(col("seq") / chunk_size).alias("stretch"),
        struct("seq", col("kind") == "delta", "kind", "role", "text").alias("order"),
        when(col("kind") != "delta", col("kind")).alias("restart"),
        "role",
        "text",
    )
    chunks = _merge_changes(
        cluster_by(changes, "conv_id", "stretch"), *MESSAGE_KEY, "stretch"
    )
    messages = _merge_changes(
        chunks.withColumnRenamed("stretch", "order"), *MESSAGE_KEY
    )
    return messages.where(~col("restart").eqNullSafe("delete")).drop("restart")


def _merge_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's ordered changes into one equivalent change: the last reset and the text from that point on."""
    window = Window.partitionBy(*keys)
    step = col("step")
    numbered = changes.withColumn(
        "step", row_number().over(window.orderBy("order"))
    ).drop("order")
    numbered = numbered.withColumn(
        "since", F.max(when(isnotnull("restart"), step).otherwise(0)).over(window)
    )
    last_non_null = (
        max_by(name, when(col(name).isNotNull(), step)).alias(name)
        for name in ("restart", "role")
    )
    texts_since_reset = collect_ordered_list(
        step, when(step >= col("since"), col("text"))
    )
    return numbered.groupBy(*keys).agg(
        *last_non_null, concat_ws("", texts_since_reset).alias("text")
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Wraps each turn in its role's delimiters. Unlisted roles are written by name using the three ``other`` ones.

    Text is escaped by doubling every backslash and inserting one after the first character of every control string.
    This prevents text from injecting a turn, and unescaping restores the original.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_DELIMITERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        openings = [self.other[0], *(opening for opening, _ in self.marks.values())]
        # Without this check, the end of a text and the following delimiter could combine into another delimiter.
        reserved = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string can't hold a backslash, nor past its start the first character of any"
            )
        if len(set(openings)) < len(openings) or any(
            a != b and a.startswith(b) for a in controls for b in controls
        ):
            raise ValueError(
                "each role needs its own opening, and no control string may begin another"
            )

    def render(
        self,
        messages: DataFrame,
        part_turns: int = 1_000,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Render messages as ``conv_id``, zero-based ``part``, ``text`` and ``loss_spans``.

        Loss spans are the code point ranges of the text of each ``learned_role`` turn. Conversations are split into
        parts of ``part_turns`` turns, which concatenate to the full text. Turns are ordered by ``turn`` and
        ``message_id``, nulls last. A null role or text is treated as empty. Empty input yields no rows.
        Pass the event log as ``skewed_like`` to detect very long conversations more cheaply.
        """
        order = [asc_nulls_last("turn"), asc_nulls_last("message_id"), "role", "text"]
        messages = messages.select(
            *MESSAGE_KEY,
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
        parts = paginate(
            messages,
            "conv_id",
            order,
            part_turns,
            self._turn(col("role"), col("text")),
            skewed_like,
        )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(turn["opening"])
            end = start + length(turn["body"])
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["is_learned"], extended_spans).otherwise(acc["spans"])
            return struct(
                (end + length(turn["closing"])).alias("length"), spans.alias("spans")
            )

        initial = struct(lit(0), array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        turns = transform(
            "entries",
            lambda turn: concat(turn["opening"], turn["body"], turn["closing"]),
        )
        return parts.select(
            "conv_id",
            col("page").alias("part"),
            concat_ws("", turns).alias("text"),
            aggregate("entries", initial, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )

    def audit(self, parts: DataFrame) -> DataFrame:
        """Parse rendered parts and return each conversation's sizes and digests of its turns and loss-span text.

        SHA-256 must be computed sequentially, so a conversation's parts stream through a single task, one at a time.
        """
        parts = parts.select(
            col("conv_id").cast("bigint"), "part", "text", "loss_spans"
        )
        kernel = partial(audit, marks=dict(self.marks), other=self.other)
        ordered = cluster_by(parts, "conv_id").sortWithinPartitions("conv_id", "part")
        return map_batches(ordered, kernel, from_arrow_schema(AUDIT_SCHEMA))

    def _controls(self) -> list[str]:
        return list(chain(self.other, *self.marks.values()))

    def _escaped(self, text: Column) -> Column:
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls()
        )
        return regexp_replace(replace(text, lit("\\"), lit("\\\\")), pattern, r"$0\\")

    def _turn(self, role: Column, text: Column) -> Column:
        role_prefix, text_prefix, closing = map(lit, self.other)
        fallback = array(concat(role_prefix, self._escaped(role), text_prefix), closing)
        delimiters = coalesce(
            *(when(role == name, lit(list(pair))) for name, pair in self.marks.items()),
            fallback,
        )
        return struct(
            delimiters[0].alias("opening"),
            self._escaped(text).alias("body"),
            delimiters[1].alias("closing"),
            (role == self.learned_role).alias("is_learned"),
        )
