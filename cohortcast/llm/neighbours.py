"""Approximate nearest neighbour (ANN) search using an NN-descent graph and greedy beam search.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from random edges,
each iteration self-joins the graph to find every node's two-hop candidates and keeps the nearest ones.
Only paths with an edge added in the previous iteration are evaluated, so iterations get cheaper, and they
stop when few edges change.

The vector space is partitioned into cells (see ``cells``), and large cells are hash-partitioned into shards.
Each shard has a bounded size and its own graph. As a result, joins are shard-local and candidates are
never shuffled, no cluster or hub can overload a task, and recall does not degrade as the table
grows. A query searches only the shards of its nearest cells.

The defaults achieve recall above 0.9 on worst-case input, random 64-dimensional vectors, where a query
has to probe most cells and compute distances to a third or more of each shard. Real embeddings have
structure that the cells and graph can exploit: increase ``shard_rows`` for them as far as recall allows,
since a search costs about the same in a larger shard.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.cells import Cells, as_matrix
from cohortcast.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    sequence_indices,
    element_positions,
)
from cohortcast.sources.scratch import materialize, materialize_with_metrics

_CELL_KEYS = ["length", "cell"]
_NODE_KEYS = ["shard", "node"]
_GRAPH_SCHEMA = "shard long, node int, neighbours array<int>, fresh array<int>"
_SEARCH_RESULT_SCHEMA = "query_id long, ids array<long>, score double"
_NO_NODE = -1
_ENTRY_POINTS = 4
_NODE_BATCH_SIZE = 8
_QUERY_BATCH_SIZE = 128
_QUERIES_PER_TASK = 20_000

# Maps (shard vectors, adjacency lists, queries) to each query's nodes, nearest first, and their squared distances.
_SearchFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    vectors_df = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    ).filter("id is not null")
    return vectors_df.filter(is_finite & F.exists("vector", lambda value: value != 0))


def _pad_node_lists(node_lists: pa.ChunkedArray) -> np.ndarray:
    """Convert node lists to a matrix with one row per list, padded with ``_NO_NODE``."""
    node_lists = node_lists.combine_chunks()
    sizes = node_lists.value_lengths().to_numpy()
    matrix = np.full((len(node_lists), sizes.max(initial=1)), _NO_NODE, np.int32)
    matrix[sequence_indices(sizes), element_positions(sizes)] = (
        node_lists.flatten().to_numpy()
    )
    return matrix


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances. Modifies ``left`` in place."""
    left -= right
    return np.einsum("...d,...d->...", left, left)


def _keep_nearest(candidates: pa.Table, points: pa.Table, degree: int) -> pa.Table:
    """Select the nearest of each node's ``neighbours`` and ``candidates`` in a shard, and record which are new."""
    vectors = as_matrix(points.sort_by("node")["vector"])
    nodes = candidates["node"].to_numpy()
    vectors -= np.median(vectors, axis=0)
    half_norms = np.append(np.square(vectors).sum(axis=1) / 2, np.inf)
    current_neighbours = _pad_node_lists(candidates["neighbours"])
    nearest = np.full((len(nodes), degree), _NO_NODE, np.int32)
    for start in range(0, len(nodes), _NODE_BATCH_SIZE):
        batch = slice(start, start + _NODE_BATCH_SIZE)
        candidate_nodes = np.sort(
            np.hstack(
                [
                    current_neighbours[batch],
                    _pad_node_lists(candidates["candidates"][batch]),
                ]
            ),
            axis=1,
        )
        candidate_nodes[
            (np.diff(candidate_nodes, prepend=_NO_NODE) == 0)
            | (candidate_nodes == nodes[batch, None])
        ] = _NO_NODE
        # This key gives the same ordering as Euclidean distance and sorts padding last.
        sort_keys = (
            half_norms[candidate_nodes]
            - (vectors.take(candidate_nodes, axis=0) @ vectors[nodes[batch], :, None])[
                ..., 0
            ]
        )
        top_nodes = np.take_along_axis(
            candidate_nodes, np.argsort(sort_keys, axis=1)[:, :degree], axis=1
        )
        nearest[batch, : top_nodes.shape[1]] = top_nodes
    is_valid = nearest != _NO_NODE
    is_new = is_valid & (nearest[:, :, None] != current_neighbours[:, None, :]).all(
        axis=2
    )
    node_lists = [
        to_list_array(sizes_to_offsets(mask.sum(axis=1)), nearest[mask])
        for mask in (is_valid, is_new)
    ]
    return pa.table(
        [candidates["shard"], candidates["node"], *node_lists],
        [*_NODE_KEYS, "neighbours", "fresh"],
    )


@contextmanager
def _allow_shard_partitioned_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow joins on (shard, node) to use inputs partitioned by shard only.

    By default Spark reshuffles such inputs to avoid skew, which is unnecessary because shard size is bounded.
    """
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _add_reverse_neighbours(graph_df: DataFrame, max_neighbours: int) -> DataFrame:
    """Add ``around``, the union of each node's top ``max_neighbours`` forward and reverse neighbours.

    The limit applies per direction. ``fresh`` becomes the subset of ``around`` connected by a new edge.
    """
    graph_df = graph_df.repartition("shard")
    edges_df = graph_df.select(
        *_NODE_KEYS, "fresh", F.posexplode("neighbours").alias("place", "other")
    )
    edge = F.struct(
        "place", "node", F.array_contains("fresh", F.col("other")).alias("fresh")
    )
    reverse_edges_df = (
        edges_df.groupBy("shard", "other")
        .agg(
            F.slice(F.sort_array(F.collect_list(edge)), 1, max_neighbours).alias("back")
        )
        .withColumnRenamed("other", "node")
    )
    forward_neighbours = F.slice("neighbours", 1, max_neighbours)
    reverse_edges = F.coalesce("back", F.array())
    new_reverse_neighbours = F.filter(reverse_edges, lambda edge: edge["fresh"])["node"]
    return graph_df.join(reverse_edges_df, _NODE_KEYS, "left").select(
        *_NODE_KEYS,
        "neighbours",
        F.array_union(forward_neighbours, reverse_edges["node"]).alias("around"),
        F.array_union(
            F.array_intersect(forward_neighbours, "fresh"), new_reverse_neighbours
        ).alias("fresh"),
    )


def _find_two_hop_candidates(adjacency_df: DataFrame) -> DataFrame:
    """Self-join the graph to find each node's ``candidates`` within two hops, using paths with a new edge."""
    adjacency_df = adjacency_df.repartition("shard")
    first_hop_df = adjacency_df.withColumnRenamed("node", "origin").selectExpr(
        "*", "posexplode_outer(around) as (at, node)"
    )
    # Attach a node's current neighbours to its first edge only, so they are collected once.
    current_neighbours = F.when(F.zeroifnull("at") == 0, F.col("neighbours")).alias(
        "known"
    )
    first_hop_df = first_hop_df.select(
        *_NODE_KEYS,
        "origin",
        current_neighbours,
        F.array_contains("fresh", F.col("node")).alias("is_new"),
    )
    candidates = F.when(
        F.col("is_new"), F.array_append("around", F.col("node"))
    ).otherwise(F.col("fresh"))
    return (
        first_hop_df.join(adjacency_df, _NODE_KEYS, "left")
        .groupBy("shard", F.col("origin").alias("node"))
        .agg(
            F.flatten(F.collect_list("known")).alias("neighbours"),
            F.flatten(F.collect_list(candidates)).alias("candidates"),
        )
    )


def _beam_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest nodes found per query and their squared distances, using vectorised greedy search.

    Each query starts from a few entry points and repeatedly expands the nearest unexpanded node in its beam
    until none remain. Unfilled slots have infinite distance.
    """
    query_indices = np.arange(len(queries))
    shape = (len(queries), beam)
    nodes = np.full(shape, _NO_NODE)
    distances = np.full(shape, np.inf)
    # Nodes are numbered in hash order, so the first few serve as random entry points.
    entry_points = np.arange(min(_ENTRY_POINTS, beam, len(vectors)))
    nodes[:, entry_points] = entry_points
    distances[:, entry_points] = _squared_distances(
        vectors[nodes[:, entry_points]], queries[:, None]
    )
    unexpanded = nodes != _NO_NODE
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, entry_points] = visited[:, _NO_NODE] = True
    while len(active := query_indices[unexpanded.any(axis=1)]):
        beam_idx = unexpanded[active].argmax(axis=1)
        unexpanded[active, beam_idx] = False
        neighbours = links[nodes[active, beam_idx]]
        unvisited = ~visited[active[:, None], neighbours]
        query_idx = active[np.nonzero(unvisited)[0]]
        visited[query_idx, neighbours[unvisited]] = True
        neighbour_distances = np.full(neighbours.shape, np.inf)
        neighbour_distances[unvisited] = _squared_distances(
            vectors[neighbours[unvisited]], queries[query_idx]
        )
        order = np.argsort(
            np.hstack([distances[active], neighbour_distances]), axis=1, kind="stable"
        )[:, : nodes.shape[1]]
        for beam_values, new_values in (
            (nodes, neighbours),
            (distances, neighbour_distances),
            (unexpanded, unvisited),
        ):
            beam_values[active] = np.take_along_axis(
                np.hstack([beam_values[active], new_values]), order, axis=1
            )
    return nodes, distances


def _brute_force_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all nodes sorted by distance from each query, and their squared distances. ``links`` is unused."""
    distances = np.stack(
        [_squared_distances(vectors.copy(), query) for query in queries]
    )
    nodes = np.argsort(distances, axis=1)
    return nodes, np.take_along_axis(distances, nodes, axis=1)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, search_fn: _SearchFunction
) -> pa.Table:
    """Return each query's ``k + 1`` nearest nodes in one shard, including ties. The extra node allows for a self-match."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "ids": shard["ids"].type, "score": pa.float64()}
        ).empty_table()
    ]
    if len(queries) and len(shard):
        shard = shard.sort_by("node").combine_chunks()
        vectors = as_matrix(shard["vector"])
        links = _pad_node_lists(shard["around"])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            nodes, distances = search_fn(vectors, links, as_matrix(batch["vector"]))
            row, rank = np.nonzero(
                (distances <= distances[:, : k + 1].max(axis=1)[:, None])
                & (nodes != _NO_NODE)
            )
            columns = [
                batch["id"].take(row),
                shard["ids"].take(nodes[row, rank]),
                np.sqrt(distances[row, rank]),
            ]
            results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _deduplicate_vectors(valid_df: DataFrame, max_k: int) -> DataFrame:
    """Return one row per distinct ``vector``, with the ``ids`` of its duplicates."""
    # Ties are broken by lower id, so a search can only return a vector's first max_k + 1 ids.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped_df = (
        valid_df.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= max_k + 1)
    )
    return capped_df.groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def _run_nn_descent(
    points_df: DataFrame, degree: int, max_steps: int, min_change: float
) -> DataFrame:
    """Run NN-descent on all shards in parallel and return each node with its ``neighbours``."""
    random_neighbours = F.transform(
        F.sequence(F.lit(1), F.lit(degree)),
        lambda i: F.pmod(F.xxhash64("node", i), "size"),
    )
    random_neighbours = F.array_distinct(random_neighbours.cast("array<int>"))
    graph_df = points_df.select(
        *_NODE_KEYS,
        random_neighbours.alias("neighbours"),
        random_neighbours.alias("fresh"),
    )
    for _ in range(max_steps):
        candidates_df = _find_two_hop_candidates(
            materialize(_add_reverse_neighbours(graph_df, (degree + 1) // 2))
        )
        cogrouped = candidates_df.groupBy("shard").cogroup(
            points_df.select(*_NODE_KEYS, "vector").groupBy("shard")
        )
        graph_df, edge_counts = materialize_with_metrics(
            cogrouped.applyInArrow(
                lambda left, right: _keep_nearest(left, right, degree), _GRAPH_SCHEMA
            ),
            fresh=F.sum(F.size("fresh")),
            total=F.sum(F.size("neighbours")),
        )
        if (
            not edge_counts["total"]
            or edge_counts["fresh"] < min_change * edge_counts["total"]
        ):
            break
    return graph_df


@dataclass(frozen=True)
class NeighbourGraph:
    """An ANN index. Each row of ``nodes`` holds a distinct ``vector``, its ``ids`` and its adjacency list, ``around``.

    ``layout`` holds the number of ``rows`` and ``shards`` for each of the ``cells``, and ``probes`` is
    the number of cells searched per query.
    """

    nodes: DataFrame
    cells: Cells
    layout: DataFrame
    probes: int
    max_k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        *,
        degree: int = 24,
        max_k: int = 100,
        shard_rows: int = 8192,
        max_steps: int = 10,
        min_change: float = 0.2,
        sample_size: int = 32_768,
        coverage: float = 0.99,
    ) -> "NeighbourGraph":
        """Build an index over all rows that supports searches for up to ``max_k`` results.

        Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
        non-finite component. Identical vectors share a single node, and duplicate rows are dropped.
        NN-descent stops after ``max_steps``, or when the fraction of new edges falls below ``min_change``.

        Only the cell centroids are fitted on a sample, of at most ``sample_size`` vectors. The number of
        probes is calibrated so that the probed cells contain ``coverage`` of the true top-10 neighbours.
        """
        distinct_df = materialize(
            _deduplicate_vectors(_filter_valid_vectors(vectors, vec_id, vector), max_k)
        )
        # Cell sizes are uneven, so leave enough headroom for most cells to fit in one shard.
        cells = Cells.fit(distinct_df, max(1, shard_rows * 4 // 5), sample_size)
        assigned_df = materialize(
            distinct_df.withColumns({"length": F.size("vector"), "cell": cells.home()})
        )
        num_shards = F.ceil(F.count("*") / shard_rows)
        layout_df = materialize(
            assigned_df.groupBy(*_CELL_KEYS).agg(
                F.count("*").alias("rows"), num_shards.alias("shards")
            )
        )
        vector_hash = F.xxhash64("vector")
        points_df = materialize(
            assigned_df.join(layout_df, _CELL_KEYS)
            .withColumn("shard", F.xxhash64(*_CELL_KEYS, F.pmod(vector_hash, "shards")))
            .withColumn(
                "node",
                F.row_number().over(
                    Window.partitionBy("shard").orderBy(vector_hash, "ids")
                )
                - 1,
            )
            .select(
                *_NODE_KEYS,
                "cell",
                "ids",
                "vector",
                F.count("*").over(Window.partitionBy("shard")).alias("size"),
            )
        )
        # Link each shard's nodes in a ring to keep its graph connected, however far apart the clusters are.
        adjacency = F.array_union(
            "around", F.array(((F.col("node") + 1) % F.col("size")).cast("int"))
        ).alias("around")
        with _allow_shard_partitioned_joins(vectors.sparkSession):
            adjacency_df = _add_reverse_neighbours(
                _run_nn_descent(points_df, degree, max_steps, min_change), degree
            )
            nodes_df = materialize(
                points_df.repartition("shard")
                .join(adjacency_df, _NODE_KEYS)
                .select(*_NODE_KEYS, "ids", "vector", adjacency)
            )
        return cls(
            nodes_df, cells, layout_df, cells.probes_needed(points_df, coverage), max_k
        )

    def _visits(self, queries: DataFrame, probes: int, k: int) -> DataFrame:
        """Return one row per query and ``shard`` to search, covering at least ``k`` other rows where available."""
        cell_sizes = np.zeros(len(self.cells.centres), np.int64)
        nonempty_cells = self.layout.filter(
            F.col("length") == self.cells.length
        ).toArrow()
        cell_sizes[nonempty_cells["cell"].to_numpy()] = nonempty_cells[
            "rows"
        ].to_numpy()
        return (
            queries.withColumns(
                {
                    "length": F.size("vector"),
                    "cells": self.cells.near(probes, cell_sizes, k + 1),
                }
            )
            .select("id", "vector", "length", F.explode("cells").alias("cell"))
            .join(self.layout, _CELL_KEYS)
            .withColumn(
                "part",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)),
            )
            .select(F.xxhash64(*_CELL_KEYS, "part").alias("shard"), "id", "vector")
        )

    def search(
        self,
        queries: DataFrame,
        query_id: str = "vec_id",
        vector: str = "embedding",
        *,
        k: int = 10,
        beam: int = 96,
        probes: int | None = None,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact Euclidean distance in double precision, with ties broken by lower id. Results
        exclude the query's own id and vectors of a different dimension. Queries that are invalid for indexing
        return no rows, and results for queries with the same id are merged. To improve recall, increase ``beam``
        or set ``probes`` above the calibrated value, which may be necessary when ``k`` is much larger than 10.
        """
        search_fn = partial(_beam_search, beam=max(beam, k + 1))
        return self._nearest(
            _filter_valid_vectors(queries, query_id, vector),
            k,
            probes or self.probes,
            search_fn,
        )

    def exact(
        self,
        queries: DataFrame,
        query_id: str = "vec_id",
        vector: str = "embedding",
        *,
        k: int = 10,
    ) -> DataFrame:
        """Compute ground truth for ``search`` by comparing query batches with every row. Intended for test sets."""
        return self._nearest(
            _filter_valid_vectors(queries, query_id, vector),
            k,
            len(self.cells.centres),
            _brute_force_search,
        )

    def recall(
        self,
        queries: DataFrame,
        query_id: str = "vec_id",
        vector: str = "embedding",
        *,
        k: int = 10,
        **options,
    ) -> float | None:
        """Return the fraction of ``exact`` neighbours found by ``search`` with ``options``, or None if there are none."""
        approximate_df = self.search(
            queries, query_id, vector, k=k, **options
        ).selectExpr("query_id", "vec_id", "1 as hit")
        comparison_df = self.exact(queries, query_id, vector, k=k).join(
            approximate_df, ["query_id", "vec_id"], "left"
        )
        return comparison_df.agg(F.avg(F.zeroifnull("hit"))).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, probes: int, search_fn: _SearchFunction
    ) -> DataFrame:
        if k > self.max_k:
            raise ValueError(f"the index was built for at most {self.max_k} results")
        query_shards_df = self._visits(queries.distinct(), probes, k)
        # Replicate hot shards and salt their queries across the replicas to avoid skew.
        replica_counts_df = materialize(
            query_shards_df.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("blocks")
            )
        )
        salted_queries_df = query_shards_df.join(replica_counts_df, "shard").withColumn(
            "block", F.pmod(F.xxhash64("id", "vector"), "blocks")
        )
        replicas_df = replica_counts_df.selectExpr(
            "shard", "explode(sequence(0L, blocks - 1)) as block"
        )
        nodes_df = self.nodes.join(replicas_df, "shard")
        cogrouped = salted_queries_df.groupBy("shard", "block").cogroup(
            nodes_df.groupBy("shard", "block")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            cogrouped.applyInArrow(
                lambda left, right: _search_shard(left, right, k, search_fn),
                _SEARCH_RESULT_SCHEMA,
            )
            .select("query_id", F.explode("ids").alias("vec_id"), "score")
            .filter("vec_id != query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k)
        )
