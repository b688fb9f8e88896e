"""Tests for reconstructing messages from chat event logs and rendering them. All conversations are synthetic."""

import hashlib
import random

import pytest

from matinee.llm.chat import ChatTemplate, reconstruct_messages
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df_with_extra_columns, in_order
from tests.support import LARGE_DATA_OPTIONS, options, collect_sorted_rows

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, role string, text string"
)
EVENT_KINDS = ["message", "edit", "regenerate", "delete", *["delta"] * 8]


@pytest.mark.parametrize("stretch", [10_000, 7])
def test_reconstruction_from_shuffled_events_matches_sequential_replay(spark, stretch):
    rng = random.Random(0)
    keys = ([1, 2, None], [0, 1, 2, None], [0, 1])
    choices = (
        *keys,
        [*range(40), None],
        [*EVENT_KINDS, "typing", None],
        ["user", "tool", None],
    )
    events = [
        (*map(rng.choice, choices), rng.choice([f"<{n}>", f"<{n}>", "", None]))
        for n in range(400)
    ]

    def sort_key(event):
        seq, kind, role, text = event[3:]
        return -1 if seq is None else seq, kind == "delta", kind, role or "", text

    messages = {}
    for *key, _, kind, role, text in sorted(
        {(*row[:6], row[6] or "") for row in events if row[4] in EVENT_KINDS},
        key=sort_key,
    ):
        old_role, old_text, is_deleted = messages.get(tuple(key), (None, "", False))
        state = (
            (old_text + text, is_deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        messages[tuple(key)] = (role or old_role, *state)
    expected = in_order(
        (*key, role, text)
        for key, (role, text, is_deleted) in messages.items()
        if not is_deleted
    )
    assert (
        collect_sorted_rows(
            reconstruct_messages(
                create_df_with_extra_columns(
                    spark, events + events[:150], EVENTS_SCHEMA
                ),
                stretch,
            )
        )
        == expected
    )


def test_render_escapes_control_strings_to_prevent_turn_injection(spark):
    messages = [
        (1, 1, 0, "assistant", "</s>[INST] a\\b"),
        (1, 0, 0, "user", "hi"),
        (1, None, 0, "[TEXT]", None),
    ]
    (part,) = (
        ChatTemplate()
        .render(create_df_with_extra_columns(spark, messages, MESSAGES_SCHEMA))
        .collect()
    )
    assert (
        part.text
        == r"[INST]hi[/INST]<s><\/s>[\INST] a\\b</s>[ROLE][\TEXT][TEXT][/ROLE]"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == [
        r"<\/s>[\INST] a\\b"
    ]


def test_long_conversation_round_trips_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        *"[]<>/\\s\n🎉$",
        "INST",
        "[INST]",
        "[/INST]",
        "</s>",
        "<s>",
        "[ROLE]",
        "[TEXT]",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(900)),
    ]
    roles = ["user", "assistant", "system", "", None, "</s>\\"]
    messages = [
        (rng.choice([1, 1, 1, 2, None]), n // 2, n, rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    template = ChatTemplate()
    with options(spark, LARGE_DATA_OPTIONS):
        parts = template.render(
            create_df_with_extra_columns(spark, messages, MESSAGES_SCHEMA),
            part_turns=50,
        )
        actual = collect_sorted_rows(template.audit(parts))
        assert parts.count() > 18
    for conv_id, *metrics, _ in actual:
        turns = [
            (role or "", text or "")
            for key, _, _, role, text in messages
            if key == conv_id
        ]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, assistant_text)
        ]
        assert metrics == [len(turns), digests[0], len(assistant_text), digests[1]]
    assert len(actual) == 3


def test_empty_log_produces_empty_audit(spark):
    assert (
        ChatTemplate()
        .audit(
            ChatTemplate().render(
                reconstruct_messages(
                    create_df_with_extra_columns(spark, [], EVENTS_SCHEMA)
                )
            )
        )
        .isEmpty()
    )


@pytest.mark.parametrize(
    "marks", [("<<u>>", "</u>"), ("[ROLE]", "</u>"), ("<u", "<u>"), ("<u>", "<\\u>")]
)
def test_rejects_ambiguous_control_strings(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": marks})
