import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import neighbours
from cohortcast.llm.neighbours import NeighbourGraph
from cohortcast.llm.queries import find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def brute_force_neighbours(vectors: np.ndarray, query_index: int, k: int) -> list[int]:
    return np.argsort(
        np.linalg.norm(vectors - vectors[query_index], axis=1), kind="stable"
    )[1 : k + 1].tolist()


def make_embeddings_df(spark, records):
    return spark.createDataFrame(
        records, "vec_id long, embedding array<float>"
    ).coalesce(2)


def test_nn_descent_and_narrow_beam_search_achieve_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 20)
    vectors = np.random.default_rng(0).normal(size=(3000, 12))
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    graph = NeighbourGraph.build(embeddings)
    nodes = rows(graph.nodes, "node", "ids", "around")
    vec_id_by_node = np.array([ids[0] for _, ids, _ in nodes])
    edge_hits = [
        np.isin(
            brute_force_neighbours(vectors, vec_id_by_node[node], 10),
            vec_id_by_node[adjacent],
        )
        for node, _, adjacent in nodes[:200]
    ]
    assert len(nodes) == len(vectors) and np.mean(edge_hits) > 0.9

    actual = set(
        rows(
            graph.search(embeddings.filter("vec_id % 50 = 0"), beam=20),
            "query_id",
            "vec_id",
        )
    )
    expected = {
        (query, neighbour)
        for query in range(0, len(vectors), 50)
        for neighbour in brute_force_neighbours(vectors, query, 10)
    }
    assert len(actual) == len(expected) and len(actual & expected) > 0.95 * len(
        expected
    )

    queries = embeddings.filter("vec_id % 50 = 0")
    assert set(rows(graph.exact(queries), "query_id", "vec_id")) == expected
    pruned_graph = replace(
        graph, nodes=graph.nodes.withColumn("around", F.slice("around", 1, 3))
    )
    actual = set(rows(pruned_graph.search(queries, beam=1), "query_id", "vec_id"))
    assert (
        0.9
        > pruned_graph.recall(queries, beam=1)
        == pytest.approx(len(actual & expected) / len(expected))
    )


def test_two_hop_candidates_shuffle_only_on_shard_key(spark):
    adjacency_rows = [
        (7, 0, [1], [1], [1]),
        (7, 1, [2], [2, 0], []),
        (7, 2, [1], [1], []),
        (8, 0, [], [], []),
    ]
    schema = "shard long, node int, neighbours array<int>, around array<int>, fresh array<int>"
    with neighbours._allow_shard_partitioned_joins(spark):
        candidates_df = neighbours._find_two_hop_candidates(
            spark.createDataFrame(adjacency_rows, schema)
        )
        shuffles = re.findall(
            r"hashpartitioning\((.*)",
            candidates_df._jdf.queryExecution().executedPlan().toString(),
        )
        assert rows(candidates_df) == [
            (7, 0, [1], [2, 0, 1]),
            (7, 1, [2], [1]),
            (7, 2, [1], []),
            (8, 0, [], []),
        ]
    assert shuffles and all(re.match(r"shard#\w+, \d+\)", keys) for keys in shuffles)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_clustered_vectors_need_few_probes_and_oversized_cells_are_sharded(spark):
    rng = np.random.default_rng(1)
    centres = 10 * rng.normal(size=(40, 16))
    clustered_vectors = centres[rng.integers(1, 40, 4000)] + rng.normal(size=(4000, 16))
    vectors = np.vstack(
        [clustered_vectors, centres[0] + 1e-3 * rng.normal(size=(2000, 16))]
    )
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    embeddings = embeddings.union(
        make_embeddings_df(spark, [(-50, [1.0, 2.0]), (-1, [1.0, 3.0])])
    )
    graph = NeighbourGraph.build(
        embeddings, shard_rows=150, sample_size=2000, degree=12
    )
    assert len(graph.cells.centres) == 50 and graph.probes <= 20
    assert (
        graph.layout.filter("shards > 1").count()
        and not graph.nodes.filter("node > 200").count()
    )
    assert graph.nodes.count() == len(vectors) + 2

    actual = set(
        rows(
            graph.search(embeddings.filter("vec_id % 50 = 0"), beam=30),
            "query_id",
            "vec_id",
        )
    )
    expected = {
        (query, neighbour)
        for query in range(0, len(vectors), 50)
        for neighbour in brute_force_neighbours(vectors, query, 10)
    }
    assert (
        (-50, -1) in actual
        and len(actual) == len(expected) + 1
        and len(actual & expected) > 0.95 * len(expected)
    )

    # Some cells hold fewer than k vectors, so their queries must probe additional cells.
    assert graph.layout.filter("length = 16 and rows < 100").count()
    counts_df = (
        graph.search(embeddings.filter("vec_id % 50 = 1"), k=100, probes=1)
        .groupBy("query_id")
        .count()
    )
    assert rows(counts_df, "count") == [(100,)] * 120


def test_recall_and_exact_scores_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    table = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    actual = rows(find_nearest_neighbours(spark, str(data_dir)))
    expected = {
        (ids[n], ids[neighbour])
        for n in range(len(ids))
        if ids[n] % 100 == 0
        for neighbour in brute_force_neighbours(vectors, n, 10)
    }
    assert len(actual) == len(expected)
    assert len(
        {(query, neighbour) for query, _, neighbour, _ in actual} & expected
    ) >= 0.95 * len(expected)
    distances = [
        np.linalg.norm(vectors[ids.index(query)] - vectors[ids.index(neighbour)])
        for query, _, neighbour, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(distances, rel=1e-12)


def test_nn_descent_improves_recall_over_random_graph(spark, sample_dir):
    embeddings = spark.read.parquet(
        str(sample_dir.with_name("sf0.1") / "embeddings.parquet")
    )
    graphs = (
        NeighbourGraph.build(embeddings, **options)
        for options in ({"max_steps": 0}, {})
    )
    baseline_recall, nn_descent_recall = (
        graph.recall(embeddings.filter("vec_id % 20 = 0")) for graph in graphs
    )
    assert nn_descent_recall > 0.97 and baseline_recall < nn_descent_recall - 0.05


def test_handles_invalid_vectors_duplicates_ties_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    duplicate_rows = [(n, [1.0, 0.0]) for n in (*range(100, 400), 100, 101)]
    other_rows = [
        (None, [1.0, 0.0]),
        (10, [5.0, 5.0]),
        (12, [5.0, 6.0]),
        (11, [6.0, 5.0]),
    ]
    other_rows += [(20, [1.0, 1.0, 1.0]), (21, [2.0, 1.0, 1.0])]
    embeddings = with_conflicting_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *duplicate_rows, *other_rows]
        ),
        "id",
        "vector",
        "shard",
        "node",
    )
    graph = NeighbourGraph.build(embeddings, max_k=3, shard_rows=3)
    assert rows(
        graph.search(embeddings.filter("vec_id <= 10 or vec_id in (20, 101)"), k=3)
    ) == [
        *[(10, 1, 11, 1), (10, 2, 12, 1), (10, 3, 100, math.sqrt(41))],
        (20, 1, 21, 1),
        *[(101, 1, 100, 0), (101, 2, 102, 0), (101, 3, 103, 0)],
    ]


def test_handles_empty_input(spark):
    graph = NeighbourGraph.build(make_embeddings_df(spark, []))
    assert graph.search(make_embeddings_df(spark, [(1, [1.0])])).collect() == []
    assert graph.recall(make_embeddings_df(spark, [(1, [1.0])])) is None
    with pytest.raises(ValueError, match="at most"):
        graph.search(make_embeddings_df(spark, []), k=101)
