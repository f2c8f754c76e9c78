"""Build a prefix trie over conversation turns using bottom-up truncation and aggregation.

Conversations with a common prefix can share the computation for that prefix, in training and in serving. The trie
records where they diverge and how much the sharing saves.

Aggregation starts at the greatest depth and works towards the root. At each depth, the conversations that end there
are unioned with the nodes from the level below, truncated by one turn, and grouped by prefix into their parents.
A single aggregation both creates a node and computes its subtree totals, so nothing is visited twice.
Partial aggregation runs before the shuffle, so a prefix shared by most conversations does not cause skew.

Rows can only merge at a *branch depth*, where two conversations diverge or one is a prefix of the other.
All turns between two branch depths are truncated in one step, so the number of steps is bounded by the number of
branch depths, regardless of conversation length. Steps are batched into jobs, each materialized to shared storage.

Texts are read once and never shuffled: a turn is represented by its digest, and a prefix by a 128-bit fingerprint.
Each turn remains a separate row, so no task holds a whole conversation in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.skew import RunningTotals, apply_by_group_size, join_salted
from cohortcast.sources.scratch import materialize

ROOT = bytes(16)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of 32-bit hashes per (depth, turn digest) pair. Their running sums identify a prefix.
_LANES = 4
_TURNS_PER_BLOCK = 1 << 12
_STEPS_PER_JOB = 6
_IDS_PER_CHUNK = 1 << 16
_COUNT_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves"]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``nodes`` has one row per distinct prefix, including the empty prefix:

    * ``node`` and ``parent``: fingerprints; the root is ``ROOT`` and has no parent;
    * ``conv_id`` and ``parent_conv_id``: the minimum conversation id with this prefix and with the parent prefix;
    * ``depth``, and the ``turn`` number and word count (``words``) of the prefix's last turn in that conversation;
    * ``n_convs`` and ``n_ends``: the number of conversations that start with the prefix and that equal it;
    * ``n_children`` and ``n_leaves``: the number of child nodes and of leaves in the subtree;
    * ``saved_tokens``: the number of words in the subtree that need not be reprocessed.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def _compute_prefixes(
    conversations: DataFrame, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    """Return each turn with its ``depth``, ``node`` and ``parent`` fingerprints, and running word count ``total``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)
    )
    digest = F.unhex(
        F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    )
    turns = conversations.select(
        conv_id,
        turn,
        F.substring(digest, 1, 16),
        F.regexp_count(text, F.lit(_WORD_PATTERN)),
    )
    turns = turns.toDF("conv_id", "turn", "digest", "words").filter(
        "conv_id is not null"
    )
    lanes = {
        f"lane_{n}": F.shiftright(F.xxhash64(F.lit(n), "depth", "digest"), 32)
        for n in range(_LANES)
    }

    def add_running_totals(df: DataFrame, with_totals: RunningTotals) -> DataFrame:
        numbered = with_totals(df, ["turn", "digest"], ["conv_id"], depth=F.lit(1))
        return with_totals(
            numbered, ["depth"], ["conv_id"], total=F.col("words"), **lanes
        )

    def fingerprint(depth: Column, sums: Iterable[Column]) -> Column:
        return F.when(depth == 0, ROOT).otherwise(
            F.unhex(F.md5(F.concat_ws(",", depth, *sums)))
        )

    node = fingerprint(F.col("depth"), map(F.col, lanes)).alias("node")
    parent = fingerprint(
        F.col("depth") - 1,
        (F.col(name) - turn_hash for name, turn_hash in lanes.items()),
    ).alias("parent")
    totals = apply_by_group_size(
        turns, ["conv_id"], add_running_totals, _TURNS_PER_BLOCK
    )
    return materialize(
        totals.select("conv_id", "turn", "depth", node, parent, "words", "total")
    )


def _find_branch_depths(prefixes: DataFrame) -> list[int]:
    """Return the depths where conversations diverge or only some end, deepest first. Always includes 0."""
    transitions = prefixes.selectExpr(
        "stack(2, node, depth, bigint(null), 1, parent, depth - 1, xxhash64(node), -1) as (node, depth, way, stays)"
    )
    is_branch = F.expr(
        "min(way) != max(way) or count(way) > 0 and sum(stays) > 0 as forks"
    )
    depths = (
        transitions.groupBy("node", "depth")
        .agg(is_branch)
        .filter("forks")
        .agg(F.collect_set("depth"))
        .first()[0]
    )
    return sorted({0, *depths}, reverse=True)


def _find_conversation_ends(
    prefixes: DataFrame, roster: DataFrame | None, branch_depths: list[int]
) -> DataFrame:
    """Return each conversation's final ``depth``, ``node`` and ``total``, and their ``path`` over the branch depths.

    ``level`` is the depth of the last entry in ``path``.
    """
    nodes = prefixes.select("conv_id", "depth", "node", "total")
    root = [
        F.lit(0).cast("long").alias("depth"),
        F.lit(ROOT).alias("node"),
        F.lit(0).cast("long").alias("total"),
    ]
    if roster is not None:
        nodes = nodes.union(roster.dropna().select("*", *root))
    node_struct = F.struct("depth", "node", "total")
    branch_nodes = F.sort_array(
        F.collect_list(F.when(F.col("depth").isin(branch_depths[:-1]), node_struct))
    )
    path = F.concat(F.array(F.struct(*root)), branch_nodes).alias("path")
    ends = nodes.groupBy("conv_id").agg(F.max(node_struct).alias("last"), path)
    return materialize(
        ends.selectExpr(
            "conv_id", "last.*", "path", "element_at(path, -1).depth as level"
        )
    )


def _build_leaves(ends: DataFrame) -> DataFrame:
    """Build one leaf per distinct conversation, stored sorted by level so each step reads only the rows it needs."""
    grouped = ends.groupBy("path", "depth", "node", "total", "level")
    deduplicated = grouped.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    leaves = deduplicated.selectExpr(
        "*",
        "n_convs as n_ends",
        "0L as n_children",
        "1L as n_leaves",
        "0L as saved_below",
    )
    return materialize(leaves.sortWithinPartitions("level"))


def _peel(frontier: DataFrame) -> DataFrame:
    """Truncate each row to the last node in its ``path`` and aggregate the rows that share that prefix."""
    ancestor = F.element_at("path", -1)
    is_child = F.col("depth") > ancestor["depth"]
    truncated_words = F.col("total") - ancestor["total"]
    aggs = {
        "conv_id": F.min("conv_id"),
        "n_convs": F.sum("n_convs"),
        "n_ends": F.sum(F.when(is_child, 0).otherwise(F.col("n_ends"))),
        "n_children": F.count_if(is_child),
        "n_leaves": F.coalesce(F.sum(F.when(is_child, F.col("n_leaves"))), F.lit(1)),
        "saved_below": F.sum(
            F.col("saved_below") + (F.col("n_convs") - 1) * truncated_words
        ),
    }
    nodes = frontier.groupBy("path").agg(
        *(value.alias(name) for name, value in aggs.items())
    )
    return nodes.select(
        F.expr("slice(path, 1, size(path) - 1) as path"),
        F.inline(F.array(ancestor)),
        *aggs,
    )


def _aggregate_bottom_up(leaves: DataFrame, branch_depths: list[int]) -> DataFrame:
    """Aggregate from the deepest branch to the root. Return the nodes at branch depths and the leaves between them."""
    node_dfs = [leaves.filter("depth > level").drop("level")]
    frontier = None
    for depths in batched(branch_depths, _STEPS_PER_JOB):
        levels = []
        for depth in depths:
            level_leaves = leaves.filter(F.col("level") == depth).drop("level")
            levels.append(
                frontier := _peel(
                    level_leaves
                    if frontier is None
                    else level_leaves.unionByName(frontier)
                )
            )
        node_dfs.append(
            materialize(reduce(DataFrame.unionByName, levels).hint("rebalance"))
        )
        frontier = node_dfs[-1].filter(F.col("depth") == depths[-1])
    return reduce(DataFrame.unionByName, node_dfs)


def _expand_compressed_paths(
    found: DataFrame, prefixes: DataFrame, branch_depths: list[int]
) -> DataFrame:
    """Restore the single-child nodes skipped above each ``found`` node, which cover the same conversations."""
    non_root_nodes = found.filter("depth > 0").selectExpr(
        *(
            "conv_id",
            "depth as bottom",
            "total as bottom_total",
            *_COUNT_COLUMNS,
            "saved_below",
        ),
        *(
            "element_at(path, -1).node as fork",
            "element_at(path, -1).depth as fork_depth",
        ),
    )
    branch_nodes = found.filter("n_children > 0").selectExpr(
        "node as fork", "conv_id as fork_conv_id"
    )
    blocks = f"explode(sequence((fork_depth + 1) div {_TURNS_PER_BLOCK}, bottom div {_TURNS_PER_BLOCK})) as block"
    chains = join_salted(non_root_nodes, branch_nodes, "fork", "conv_id").selectExpr(
        "*", blocks
    )
    prev_branch_depth = F.array_max(
        F.filter(F.lit(branch_depths).cast("array<long>"), lambda d: d < F.col("depth"))
    )
    turns = prefixes.withColumns(
        {
            "fork_depth": prev_branch_depth,
            "block": F.expr(f"depth div {_TURNS_PER_BLOCK}"),
        }
    )
    expanded = turns.join(chains, ["conv_id", "fork_depth", "block"]).selectExpr(
        *(
            "node",
            "parent",
            "conv_id",
            "if(depth = fork_depth + 1, fork_conv_id, conv_id) as parent_conv_id",
        ),
        *(
            "depth",
            "turn",
            "words",
            "n_convs",
            "if(depth = bottom, n_ends, 0) as n_ends",
        ),
        *("if(depth = bottom, n_children, 1) as n_children", "n_leaves"),
        "saved_below + (n_convs - 1) * (bottom_total - total + words) as saved_tokens",
    )
    root = found.filter("depth = 0").selectExpr(
        "node", "conv_id", "depth", *_COUNT_COLUMNS, "saved_below as saved_tokens"
    )
    return expanded.unionByName(
        root.withColumn("words", F.lit(0)), allowMissingColumns=True
    )


def build_prefix_trie(
    conversations: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    *,
    roster: DataFrame | None = None,
) -> PrefixTrie:
    """Build the trie from a table with one row per turn. ``roster`` may add ``conv_id`` values that have no turns.

    Two turns are equal if their roles and full texts match, treating null as empty. Turns are ordered by number,
    nulls first, with ties broken by a digest of role and text. Duplicate rows count as repeated turns. Words are
    split on ASCII whitespace. Rows with a null conversation id are dropped and other columns are not read.
    If there are no conversations, the trie has no nodes, not even the root.
    """
    prefixes = _compute_prefixes(conversations, conv_id, turn, role, text)
    branch_depths = _find_branch_depths(prefixes)
    ends = _find_conversation_ends(
        prefixes, None if roster is None else roster.select(conv_id), branch_depths
    )
    return PrefixTrie(
        _expand_compressed_paths(
            _aggregate_bottom_up(_build_leaves(ends), branch_depths),
            prefixes,
            branch_depths,
        ),
        ends.select("conv_id", "node"),
    )


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's SHA-256 incrementally, without buffering its chunks. Input must be sorted by node and chunk."""

    def digest(chunks: Iterable[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            hasher.update(b"," + ids if index else ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for output_rows in batched(
        ((node, digest(chunks)) for node, chunks in groupby(rows, itemgetter(0))),
        10_000,
    ):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["node", "ends_sha256"]
        )


def with_end_digests(
    trie: PrefixTrie, ids_per_piece: int = _IDS_PER_CHUNK
) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the sorted, comma-separated ids of conversations ending there.

    The ids must be integers. They are sorted and serialized in parallel, in chunks that each cover a range of
    ``ids_per_piece`` values. Only the hashing of those chunks is sequential, as SHA-256 requires.
    """
    serialized = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = trie.ends.groupBy(
        "node", F.expr(f"conv_id div {ids_per_piece} as piece")
    ).agg(serialized.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    digests = sorted_chunks.mapInArrow(_hash_chunks, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
