"""Tests for chat transcript formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from spokehouse.llm import chat
from tests.compare import collect_sorted_tuples
from tests.llm.samples import create_corpus_df


def create_conversations_df(spark, rows):
    return create_corpus_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "é</s>"),
        (1, None, None, "last"),
        (1, 0, "user", "[INST]"),
        (1, 1, "user", None),
        *[(1, 2, "assistant", "&")] * 2,
        (None, 0, "user", "no conversation"),
    ]
    row, null_turn_row = (
        chat.format_chats(create_conversations_df(spark, rows))
        .orderBy("segment")
        .collect()
    )
    assert row.transcript == (
        "<s>user<body>&#91;INST]<turn></s>"
        "<s>assistant<body>&#38;<turn>&#38;<turn>é&#60;/s></s>"
    )
    assert (row.n_messages, null_turn_row.transcript) == (2, "<s><body>last</s>")
    assert [row.transcript[start:][:length] for start, length in row.loss_spans] == [
        "&#38;",
        "&#38;",
        "é&#60;/s>",
    ]


@pytest.mark.parametrize(
    ("template", "segment_turns"),
    [
        (chat.ChatTemplate(), 1_024),
        (chat.ChatTemplate("<|start|>", "[text]", "<|more|>", "<|end|>"), 3),
    ],
)
def test_adversarial_text_round_trips(spark, template, segment_turns):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "<",
        "s>",
        "[",
        "&",
        "&#38;",
        "#60;",
        "\n",
        "\\",
        "🚲",
        " ",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "system", f"tool{template.body}", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(conv_id)
        ]
        for conv_id in range(1, 40)
    }
    conversations[40] = [("assistant", "a very long answer </s> " * 20_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    transcripts = chat.format_chats(
        create_conversations_df(spark, rows), template, segment_turns
    )
    assert [
        row[:5]
        for row in collect_sorted_tuples(chat.audit_transcripts(transcripts, template))
    ] == expected
    max_turns = F.max(size(chat.parse_turns(col("transcript"), template)))
    assert transcripts.agg(max_turns).first()[0] == min(segment_turns, 39)


def test_merges_consecutive_same_role_turns_across_segments(spark):
    turns = [
        (0, "user", "a"),
        (1_023, "assistant", "b"),
        (1_024, "assistant", ""),
        (5_000, "assistant", "c"),
        (5_001, "user", "d"),
        (None, "user", "e"),
    ]
    transcripts = chat.format_chats(
        create_conversations_df(spark, [(1, *turn) for turn in turns])
    )
    rows = transcripts.orderBy("segment").collect()
    expected = "<s>user<body>a</s><s>assistant<body>b<turn><turn>c</s><s>user<body>d<turn>e</s>"
    assert "".join(row.transcript for row in rows) == expected
    assert [
        row.transcript[start:][:length]
        for row in rows
        for start, length in row.loss_spans
    ] == ["b", "", "c"]
    assert collect_sorted_tuples(
        chat.audit_transcripts(transcripts), "n_turns", "n_messages", "formatted_chars"
    ) == [(6, 3, len(expected))]


def test_handles_empty_input_and_rejects_unsafe_markers(spark):
    assert chat.audit_transcripts(
        chat.format_chats(create_conversations_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="enclosed"):
        chat.ChatTemplate(turn="\n\n")
