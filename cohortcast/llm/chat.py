"""Render multi-party conversations from the perspective of every participant.

Chat models support a single assistant. Rotating that role through the participants turns a conversation
of n people into n training examples: the selected speaker is the assistant, the others are named users,
and the loss mask covers only the selected speaker's messages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import let
from cohortcast.operators.skew import (
    prepare_for_skew_join,
    with_row_number,
    with_running_total,
)
from cohortcast.sources.scratch import materialize

MAX_TURNS = 1024
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters; ChatML by default. ``user`` has a ``%s`` placeholder for the speaker's name.

    The loss mask covers the assistant's content and the trailing ``end``, so that a model learns to stop.
    Any special token from ``markers`` that appears inside a message is escaped by inserting a space, so that
    the message cannot inject another turn.
    """

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def disarm(self, text: Column) -> Column:
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, perspective: Column) -> Column:
        """Convert a turn to a struct of ``role``, user ``name`` and ``content``, with ``perspective`` as assistant."""
        role = (
            F.when(turn["system"], "system")
            .when(turn["speaker"] == perspective, "assistant")
            .otherwise("user")
        )
        name = F.when(
            role == "user", F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER))
        )
        return F.struct(
            role.alias("role"), name.alias("name"), turn["content"].alias("content")
        )

    def render(self, messages: Column) -> Column:
        """Render messages as ``text`` with a loss ``mask`` of end-exclusive code point spans."""

        def format_message(message: Column) -> Column:
            user_header = F.format_string(
                self.user,
                self.disarm(F.regexp_replace(message["name"], r"(?U)\s+", "_")),
            )
            is_assistant = message["role"] == "assistant"
            header = (
                F.when(is_assistant, self.assistant)
                .when(message["role"] == "system", self.system)
                .otherwise(user_header)
            )
            text = F.concat(
                header, message["content"], F.lit(self.end + self.separator)
            )
            return F.struct(is_assistant.alias("own"), text.alias("text"))

        def build_text_and_mask(segments: Column) -> Column:
            def append_offset(offsets: Column, segment: Column) -> Column:
                return F.concat(
                    offsets,
                    F.array(F.element_at(offsets, -1) + F.length(segment["text"])),
                )

            def build_mask(offsets: Column) -> Column:
                def build_span(segment: Column, index: Column) -> Column:
                    start = offsets[index] + len(self.assistant)
                    end = offsets[index + 1] - len(self.separator)
                    return F.when(
                        segment["own"], F.struct(start.alias("start"), end.alias("end"))
                    )

                return F.array_compact(F.transform(segments, build_span))

            mask = let(
                F.aggregate(segments, F.array(F.lit(0)), append_offset), build_mask
            )
            return F.struct(
                F.array_join(segments["text"], "").alias("text"), mask.alias("mask")
            )

        return let(F.transform(messages, format_message), build_text_and_mask)


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    return turns.groupBy("conversation", part.cast("long").alias("part")).agg(
        sorted_turns
    )


def _is_participant(turn: Column) -> Column:
    return turn["speaker"].isNotNull() & ~turn["system"]


def render_perspectives(
    conversations: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    *,
    template: ChatTemplate = ChatTemplate(),
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render every conversation once for each of its participants.

    Each conversation is split into ``n_parts`` chunks of up to ``max_turns`` turns, so that no task or value has to
    hold a huge one. Rows have ``conv_id``, ``perspective``, ``part`` (zero-based), ``n_parts``, the ``messages`` with
    their rotated roles, and their ``text``, which starts at ``offset`` in the full conversation. ``mask`` spans are
    also relative to the full conversation, so the concatenated texts and masks do not depend on ``max_turns``.

    System messages are the same in every perspective and excluded from the loss mask. A null speaker becomes
    the user ``unknown`` and has no perspective, so a conversation without a known participant produces no rows.
    Null text is treated as empty, and text is never truncated. Null turn numbers sort last, ties are broken by
    speaker and text, and duplicate rows are kept as separate turns. Rows with a null id form one conversation.
    Other columns are not read, and empty input produces no rows.
    """
    turn_struct = F.struct(
        F.col(turn).isNull().alias("unnumbered"),
        F.col(turn).alias("number"),
        F.col(speaker).cast("string").alias("speaker"),
        template.disarm(F.coalesce(text, F.lit(""))).alias("content"),
        F.coalesce(
            F.col(speaker).cast("string").isin(list(system_speakers)), F.lit(False)
        ).alias("system"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        F.struct(F.col(conv_id).alias("id")).alias("conversation"),
        turn_struct.alias("turn"),
    )
    part_counts = turns.groupBy("conversation").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    oversized = materialize(part_counts.filter("n_parts > 1"))

    def render_chunks(df: DataFrame) -> DataFrame:
        messages = F.transform(
            "turns", lambda entry: template.message(entry, F.col("perspective"))
        )
        messages_df = df.select(
            "conversation", "perspective", "part", "n_parts", messages.alias("messages")
        )
        return messages_df.select(
            "*", F.inline(F.array(template.render(F.col("messages"))))
        )

    # Single-chunk conversations need neither row numbers nor a running offset.
    single_chunks = _collect_turns(
        turns.join(oversized, "conversation", "left_anti"), F.lit(0)
    ).withColumn("n_parts", F.lit(1))
    speakers = F.explode(
        F.array_distinct(F.filter("turns", _is_participant)["speaker"])
    )
    result = render_chunks(
        single_chunks.withColumn("perspective", speakers)
    ).withColumn("end", F.length("text"))
    if not oversized.isEmpty():
        numbered_turns = with_row_number(
            turns.join(oversized, "conversation", "left_semi"),
            "place",
            ["turn"],
            ["conversation"],
        )
        participants = numbered_turns.filter(_is_participant(F.col("turn"))).selectExpr(
            "conversation", "turn.speaker as perspective"
        )
        chunks = _collect_turns(
            numbered_turns, F.floor((F.col("place") - 1) / max_turns)
        )
        rendered = render_chunks(
            chunks.join(
                prepare_for_skew_join(
                    participants.distinct().join(oversized, "conversation")
                ),
                "conversation",
            )
        )
        with_offsets = with_running_total(
            rendered, "end", F.length("text"), ["part"], ["conversation", "perspective"]
        )
        result = result.unionByName(with_offsets)
    return result.withColumn(
        "offset", F.col("end").cast("long") - F.length("text")
    ).selectExpr(
        *(
            "conversation.id as conv_id",
            "perspective",
            "part",
            "bigint(n_parts) as n_parts",
            "offset",
        ),
        *("messages", "text"),
        "transform(mask, span -> struct(span.start + offset as start, span.end + offset as end)) as mask",
    )
