"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import random

import pytest

from draftlens.llm import queries
from draftlens.llm.chat import ChatTemplate, format_conversations, maximal_conversations
from tests.llm.corpora import with_clashing_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_deduplication_and_rendering_match_brute_force(spark, turns_per_part):
    rng = random.Random(1)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "🦊 é")]
    conversations = [rng.choices(choices, k=rng.randint(1, 7)) for _ in range(300)]
    log = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_no, turn in zip(sorted(rng.sample(range(-3, 12), len(turns))), turns)
    ]
    rng.shuffle(log)
    expected = {
        conv_id: turns
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        and not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    }
    log_df = spark.createDataFrame(log + log[:200], CHAT_LOG_SCHEMA)
    assert sorted(
        row.conv_id for row in maximal_conversations(log_df, turns_per_part).collect()
    ) == [*expected]

    parts = sorted(
        format_conversations(log_df, turns_per_part=turns_per_part).collect()
    )
    assert {part.conv_id for part in parts} == set(expected)
    for conv_id, turns in expected.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == list(range(len(conv_parts)))
        assert "".join(part.text for part in conv_parts) == render_chatml(turns)
        loss_texts = [
            part.text[start:end]
            for part in conv_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]


def test_handles_nulls_ties_long_turns_and_clashing_columns(spark):
    long_text = "word " * 300_000
    log = [
        (None, 0, "user", "lost"),
        (1, None, "user", "last"),
        (1, 0, None, None),
        (2, 0, "user", long_text),
    ]
    log += [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((3, "ab"), (4, "ba"))
        for text in texts
    ]
    log_df = with_clashing_columns(
        spark.createDataFrame(log, CHAT_LOG_SCHEMA), "part", "digest", "turns", "high"
    )
    actual = sorted(
        format_conversations(log_df)
        .select("conv_id", "part", "n_turns", "text")
        .collect()
    )
    assert actual[0] == (1, 0, 2, render_chatml([("unknown", ""), ("user", "last")]))
    assert actual[1] == (2, 0, 1, render_chatml([("user", long_text)]))
    assert [row[:3] for row in actual[2:]] == [(3, 0, 2)]


def test_renders_custom_template_and_flags_embedded_delimiters(spark):
    log_df = spark.createDataFrame(
        [(1, 0, "bot", "ok"), (2, 0, "me", "[bot] ok")], CHAT_LOG_SCHEMA
    )
    actual_df = format_conversations(
        log_df, ChatTemplate("[", "] ", "</s>", "", ("bot",))
    )
    assert sorted(
        actual_df.select("text", "loss_spans", "has_delimiter").collect()
    ) == [
        ("[bot] ok</s>", [(6, 12)], False),
        ("[me] [bot] ok</s>", [], True),
    ]


def test_chat_transcripts_preserves_all_turns_of_distinct_conversations(spark, season):
    turn_count = spark.read.parquet(f"{season}/conversations.parquet").count()
    assert (
        sum(row.n_turns for row in queries.chat_transcripts(spark, season).collect())
        == turn_count
    )
