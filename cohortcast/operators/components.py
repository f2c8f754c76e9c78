"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into local components, one bounded chunk at a time.
A node seen by several tasks connects their components, and only those cross-component edges go into
the next iteration. The graph shrinks by at least a constant factor per iteration, regardless of its
diameter, and a high-degree node is simply spread over more tasks.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.skew import join_salted
from cohortcast.sources.scratch import materialize, materialize_with_metrics

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000

_ROOTS_PER_SALT = 1024


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to its root, the first-seen node of its component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    left, right = endpoints.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(endpoints.dictionary))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return pa.record_batch(
        {"node": endpoints.dictionary, "root": endpoints.dictionary.take(parent)}
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= limit:
            yield _find_roots(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _find_roots(pa.Table.from_batches(buffer))


def _assign_components(local_roots: DataFrame, seed: Column) -> DataFrame:
    """Pick one root per ``node`` as its ``component``; ``ties`` flags nodes shared by several local components."""
    # Most nodes have one root, so the aggregation state is as large as its input and must store each root only once.
    selected_root = F.min(F.struct(F.xxhash64(seed, "root"), "root"))["root"]
    return local_roots.groupBy("node").agg(
        selected_root.alias("component"), (F.count("*") > 1).alias("ties")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the string or binary edges (``a``, ``b``) with a representative node as ``component``."""
    label_stack = []
    node_type = edges.schema["a"].dataType.simpleString()
    default_parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        # Materializing counts the edges in the same pass and makes sampling for range partitioning cheap.
        edges, metrics = materialize_with_metrics(edges, count=F.count("*"))
        if not (edge_count := metrics["count"]):
            break
        # Roots are chosen in a new pseudo-random order each iteration, so no assignment of node IDs is a worst case.
        # Sorting also ensures that a retried task produces the same local components.
        seed = F.lit(len(label_stack))
        sort_cols = [F.xxhash64(seed, "a"), "a", "b"]
        num_partitions = max(
            -(-edge_count // links_per_task), 1 if label_stack else default_parallelism
        )
        local_roots = materialize(
            edges.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(
                partial(_contract_edges, limit=2 * links_per_task),
                f"node {node_type}, root {node_type}",
            )
        )
        assignments, metrics = materialize_with_metrics(
            _assign_components(local_roots, seed), tied=F.bool_or("ties")
        )
        label_stack.append(assignments.drop("ties"))
        if not metrics["tied"]:
            break
        # Salt the join, since a high-degree node has a root in every task.
        shared_nodes = join_salted(
            local_roots,
            assignments.filter("ties"),
            "node",
            "root",
            rows_per_salt=_ROOTS_PER_SALT,
        )
        edges = (
            shared_nodes.filter("root != component")
            .selectExpr("component as a", "root as b")
            .distinct()
        )
    labels = label_stack.pop() if label_stack else edges.toDF("node", "component")
    while label_stack:
        merged = join_salted(
            label_stack.pop(),
            labels.toDF("component", "merged_into"),
            "component",
            "node",
            "left",
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels
