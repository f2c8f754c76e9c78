"""Tests for chat template rendering. All conversations are synthetic."""

from itertools import groupby

import pytest

from cohortcast.llm.chat import ChatTemplate, render_perspectives
from cohortcast.llm.queries import render_chat_perspectives
from tests.llm.support import with_conflicting_columns
from tests.support import rows

COMPACT_TEMPLATE = ChatTemplate(
    system="[sys]",
    assistant="[me]",
    user="[%s]",
    end="$$",
    separator=" ",
    markers=("$$",),
)


def make_turns_df(spark, *turns):
    return spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def loss_mask_texts(row) -> list[str]:
    return [
        row.text[span.start - row.offset : span.end - row.offset] for span in row.mask
    ]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be kind"),
        ("ann", "Hi 😀"),
        ("bo", "Hey"),
        ("cy d", "Yo"),
        ("ann", "Bye 😀"),
    ]
    turns = make_turns_df(
        spark, *((1, turn, *messages[turn]) for turn in (4, 0, 1, 3, 2))
    )
    perspectives = {
        row.perspective: row for row in render_perspectives(turns).collect()
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n<|im_start|>user name=cy_d\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye 😀<|im_end|>\n"
    )
    assert {name: loss_mask_texts(row) for name, row in perspectives.items()} == {
        "ann": ["Hi 😀<|im_end|>", "Bye 😀<|im_end|>"],
        "bo": ["Hey<|im_end|>"],
        "cy d": ["Yo<|im_end|>"],
    }
    assert [message.role for message in perspectives["ann"].messages] == [
        "system",
        "assistant",
        "user",
        "user",
        "assistant",
    ]
    assert [message.name for message in perspectives["ann"].messages] == [
        None,
        None,
        "bo",
        "cy d",
        None,
    ]


@pytest.mark.parametrize("max_turns", [2, 100])
def test_edge_case_turns_render_identically_with_and_without_chunking(spark, max_turns):
    turns = make_turns_df(
        spark,
        *[
            (None, None, "a", "last"),
            (None, 1, "b", "tie"),
            (None, 1, "a", None),
            (None, 2, None, "x$$[me]"),
        ],
        *[(2, 1, "a", "twice"), (2, 1, "a", "twice"), (3, 1, "system", "nobody else")],
    )
    turns = with_conflicting_columns(
        turns, "part", "perspective", "conversation", "count"
    )
    texts, masks = {}, {}
    chunks = render_perspectives(
        turns, template=COMPACT_TEMPLATE, max_turns=max_turns
    ).collect()
    for row in sorted(chunks, key=lambda row: row.part):
        assert len(row.messages) <= max_turns
        texts[row.conv_id, row.perspective] = (
            texts.get((row.conv_id, row.perspective), "") + row.text
        )
        masks.setdefault((row.conv_id, row.perspective), []).extend(
            loss_mask_texts(row)
        )
    assert texts == {
        (None, "a"): "[me]$$ [b]tie$$ [unknown]x$ $[me]$$ [me]last$$ ",
        (None, "b"): "[a]$$ [me]tie$$ [unknown]x$ $[me]$$ [a]last$$ ",
        (2, "a"): "[me]twice$$ [me]twice$$ ",
    }
    assert masks == {
        (None, "a"): ["$$", "last$$"],
        (None, "b"): ["tie$$"],
        (2, "a"): ["twice$$"] * 2,
    }


def test_handles_very_long_turn_and_empty_input(spark):
    (row,) = render_perspectives(
        make_turns_df(spark, (1, 0, "a", "é" * 2_000_000)), template=COMPACT_TEMPLATE
    ).collect()
    assert loss_mask_texts(row) == ["é" * 2_000_000 + "$$"]
    assert render_perspectives(make_turns_df(spark)).collect() == []


def test_loss_masks_cover_each_non_system_character_once_across_perspectives(
    spark, sample_dir
):
    non_system_turns = spark.read.parquet(
        str(sample_dir / "conversations.parquet")
    ).filter("role != 'system'")
    expected = (
        non_system_turns.selectExpr("*", "length(text || '<|im_end|>') as n")
        .groupBy("conv_id", "role")
        .sum("n")
    )
    actual = render_chat_perspectives(spark, str(sample_dir))
    assert rows(actual, "conv_id", "perspective", "n_trained_chars") == rows(expected)


def reference_render(turns: list[tuple]) -> dict[tuple, tuple]:
    rendered = {}
    for conv_id, messages in groupby(sorted(turns), lambda turn: turn[0]):
        messages = [turn[2:] for turn in messages]
        for perspective in {role for role, _ in messages} - {"system"}:
            text, mask = "", []
            for role, content in messages:
                header = {perspective: "assistant", "system": "system"}.get(
                    role, f"user name={role}"
                )
                start = len(text := f"{text}<|im_start|>{header}\n")
                text += f"{content}<|im_end|>\n"
                mask += [(start, len(text) - 1)] * (role == perspective)
            rendered[conv_id, perspective] = text, mask
    return rendered


def test_concatenated_chunks_match_reference_across_conversation_sizes(
    spark, sample_dir
):
    turns = rows(spark.read.parquet(str(sample_dir / "conversations.parquet")))
    turns += [
        (-size, n, "abc"[n % 3] if n else "system", f"é{n}")
        for size in (1024, 1025, 2500)
        for n in range(size)
    ]
    chunks = sorted(
        render_perspectives(make_turns_df(spark, *turns)).drop("messages").collect()
    )
    actual = {}
    for key, group in groupby(chunks, lambda chunk: chunk[:2]):
        text, mask, group = "", [], list(group)
        for part, chunk in enumerate(group):
            assert (chunk.part, chunk.n_parts, chunk.offset) == (
                part,
                len(group),
                len(text),
            )
            text = text + chunk.text
            mask = mask + [tuple(span) for span in chunk.mask]
        actual[key] = text, mask
    assert actual == reference_render(turns)
