"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

from cohortcast.llm import prefix_trie
from cohortcast.llm.prefix_trie import ROOT, build_prefix_trie, with_end_digests
from tests.llm.plain_trie import COLUMNS, build_trie_rows
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_trie_matches_reference_implementation(spark):
    rng = random.Random(1)
    message_pool = [
        (role, text) for role in ("user", "bot") for text in ("yes", "no way\tat all")
    ]
    conversations = {
        conv_id: rng.choices(message_pool, [6, 1, 1, 1], k=rng.randrange(9))
        for conv_id in range(-50, 150)
    }
    conversations |= dict.fromkeys(range(1000, 1100), message_pool)
    turns = [
        (conv_id, 3 * n, *turn)
        for conv_id, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    rng.shuffle(turns)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(spark.createDataFrame(turns, SCHEMA), roster=conv_ids_df)
    assert rows(with_end_digests(trie, ids_per_piece=7), *COLUMNS) == build_trie_rows(
        conversations
    )

    nodes = {row.node: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent].conv_id == row.parent_conv_id
        for row in nodes.values()
        if row.node != ROOT
    )
    assert all(row.turn == 3 * (row.depth - 1) for row in nodes.values() if row.depth)
    terminal_nodes = trie.ends.collect()
    assert {conv_id: nodes[node].depth for conv_id, node in terminal_nodes} == {
        conv_id: len(messages) for conv_id, messages in conversations.items()
    }
    assert all(
        row.n_ends == sum(node == row.node for _, node in terminal_nodes)
        for row in nodes.values()
    )


def test_iteration_count_depends_on_branch_points_not_conversation_length(
    spark, monkeypatch
):
    calls, original_peel = [], prefix_trie._peel
    monkeypatch.setattr(
        prefix_trie,
        "_peel",
        lambda frontier: calls.append(1) or original_peel(frontier),
    )
    turns = spark.range(140_000).selectExpr(
        "id % 2 as conv_id",
        "id div 2 as turn",
        "'user' as role",
        "if(id = 133333, 'other', 'two words') as text",
    )
    nodes = build_prefix_trie(turns).nodes
    assert len(calls) == 2
    assert nodes.count() == 1 + 66_666 + 2 * 3334
    assert rows(
        nodes.filter("depth in (0, 65536, 66666, 66667, 70000)"), *COLUMNS[:-1]
    ) == [
        (0, 0, None, 2, 1, 2, 2 * 66_666),
        (0, 65_536, 0, 2, 1, 2, 2 * 1131),
        (0, 66_666, 0, 2, 2, 2, 2),
        *((0, 66_667, 0, 1, 1, 1, 0), (0, 70_000, 0, 1, 0, 1, 0)),
        *((1, 66_667, 0, 1, 1, 1, 0), (1, 70_000, 1, 1, 0, 1, 0)),
    ]


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    turns = [
        *(
            (1, None, None, None),
            (1, 0, "a", LONG_TEXT),
            (1, 1, "a", "b"),
            (1, 1, "a", "b"),
        ),
        *((2, 5, "", ""), (2, 6, "a", LONG_TEXT), (2, 7, "ab", "")),
        *((3, 5, "", ""), (3, 6, "a", f"{LONG_TEXT}!"), (None, 0, "a", "of nobody")),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, SCHEMA),
        "depth",
        "node",
        "words",
        "total",
        "digest",
        "_range",
    )
    assert rows(
        with_end_digests(build_prefix_trie(turns_df)), *COLUMNS
    ) == build_trie_rows(
        {
            1: [("", ""), ("a", LONG_TEXT), ("a", "b"), ("a", "b")],
            2: [("", ""), ("a", LONG_TEXT), ("ab", "")],
            3: [("", ""), ("a", f"{LONG_TEXT}!")],
        }
    )


def test_breaks_turn_number_ties_consistently_across_conversations(spark):
    turns = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")]
    nodes = build_prefix_trie(spark.createDataFrame(turns, SCHEMA)).nodes
    assert rows(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_produces_no_nodes(spark):
    assert with_end_digests(
        build_prefix_trie(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
