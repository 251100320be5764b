"""Tests for replaying chat events into final messages and round-tripping formatted text. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldmark.llm.chat import ChatTemplate, format_conversations, audit_conversations
from fieldmark.validation import InputError
from tests.support import as_dicts, as_tuples

EVENTS_SCHEMA = "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string, part string"
TEMPLATE = ChatTemplate()

_FRAGMENTS = (
    "</s> <s> [INST] [/INST] [ANSWER] [ROLE] [/ROLE] [END] \\ [ < INST] \n é😀".split(
        " "
    )
)
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=8).map("".join)


def parse_messages(parts_df):
    return {
        row["conv_id"]: list(TEMPLATE.parse(row["formatted"]))
        for row in as_dicts(parts_df)
    }


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=6,
    )
)
def test_messages_round_trip_and_loss_spans_cover_only_assistant_text(messages):
    formatted, spans = TEMPLATE.render(messages)
    assert list(TEMPLATE.parse(formatted)) == messages
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [
        TEMPLATE.unescape(formatted[start:stop]) for start, stop in spans
    ] == assistant_texts
    assert formatted.count("</s>") == len(assistant_texts) and "<s>" not in formatted


def test_applies_deltas_edits_regenerations_and_deletions_regardless_of_row_order(
    like_a_cluster, frame
):
    events = [
        (0, "message", "user", "Waht is 2+2?"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "It is 5"),
        (0, "edit", None, "What is 2+2?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "ha"),
        (2, "message", "user", "never mind"),
        (1, "delta", None, "ha"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (1, "thumbs_up", None, "no part of the text"),
        (1, "delta", None, ", 4"),
    ]
    rows = [(7, seq, *event) for seq, event in enumerate(events)] * 2
    random.Random(0).shuffle(rows)
    assert as_dicts(
        format_conversations(frame(EVENTS_SCHEMA, rows).repartition(3))
    ) == [
        {
            "conv_id": 7,
            "part": 0,
            "formatted": "[INST]What is 2+2?[/INST][ANSWER]haha, 4</s>",
            "loss_spans": [{"start": 33, "stop": 40}],
        }
    ]


def test_handles_nulls_ties_and_long_texts(frame):
    long_text = "word " * 600_000
    rows = [
        (None, None, None, None, None, None),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "message", "tool", "a"),
        (1, None, 0, "message", "user", "replaced"),
        (2, 0, 0, "delta", "assistant", long_text),
        (3, 0, 0, "delete", None, None),
    ]
    expected = {
        None: [("", "")],
        1: [("tool", "ab")],
        2: [("assistant", long_text)],
        3: [],
    }
    assert parse_messages(format_conversations(frame(EVENTS_SCHEMA, rows))) == expected
    assert audit_conversations(format_conversations(frame(EVENTS_SCHEMA, []))).isEmpty()


def test_splits_large_conversation_into_parts_and_preserves_digests(
    like_a_cluster, frame
):
    messages = [
        (["user", "assistant"][turn % 2], f"line {turn} </s>") for turn in range(3000)
    ]
    parts_df = format_conversations(
        frame(
            EVENTS_SCHEMA,
            [(1, n, n, "message", *message) for n, message in enumerate(messages)],
        )
    )
    full_text, _ = TEMPLATE.render(messages)
    part_texts = [text for _, text in as_tuples(parts_df, "part", "formatted")]
    assert len(part_texts) == 12 and "".join(part_texts) == full_text
    turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    ]
    assert as_tuples(audit_conversations(parts_df)) == [
        (1, 3000, digests[0], len(loss_text), digests[1], len(full_text))
    ]


def test_rejects_markers_that_could_overlap():
    with pytest.raises(InputError, match="control strings"):
        ChatTemplate({"user": ("### ", "\n")})
