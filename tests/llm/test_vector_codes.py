from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortcast.llm.queries import compress_embeddings
from cohortcast.llm.vector_codes import Balls, Codebooks
from tests.llm.support import with_conflicting_columns
from tests.support import rows, sha

SCHEMA = "vec_id long, embedding array<float>"


def reference_kmeans(
    vectors: np.ndarray,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
):
    """Return codebooks, codes and quantization errors from brute-force k-means. Vectors must be sorted by ID."""
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(
        np.floor(vectors.astype(np.float64) * scale).astype(np.int64), parts, axis=1
    ):
        codebook = subvectors[:entries].copy()
        for _ in range(rounds):
            assignments = (
                np.square(subvectors[:, None] - codebook).sum(axis=2).argmin(axis=1)
            )
            for cluster in set(assignments):
                codebook[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        distances = np.square(subvectors[:, None] - codebook).sum(axis=2)
        codebooks.append(codebook)
        codes.append(distances.argmin(axis=1))
        errors += distances.min(axis=1)
    return np.stack(codebooks), np.column_stack(codes).tolist(), errors.tolist()


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def test_ball_kmeans_matches_brute_force_with_many_ties(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 4)).astype(np.float32)
    codebooks, codes, errors = reference_kmeans(vectors, parts=2, entries=9, scale=1)
    model = Codebooks.fit(table(spark, vectors), parts=2, entries=9, scale=1)
    assert np.array_equal(model.entries, codebooks)
    encoded_df = model.encode(table(spark, vectors))
    assert rows(encoded_df, "vec_id", "codes", "error") == list(
        zip(range(600), codes, errors)
    )


def test_stable_regions_skip_most_distance_computations_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.tile(rng.normal(size=(16, 16)), (50, 1)) + rng.normal(0, 0.01, (800, 16))
    ).astype(np.float32)
    model = Codebooks.fit(table(spark, vectors), parts=2, rounds=3)
    assert np.array_equal(
        model.entries, reference_kmeans(vectors, parts=2, rounds=3)[0]
    )
    assert model.distances[0] > 10 * 1600 and model.distances[1:] == (1600, 1600)
    decoded_df = model.encode(table(spark, vectors)).select("vec_id", model.decode())
    assert (
        np.abs(np.array([vector for _, vector in rows(decoded_df)]) - vectors).max()
        < 0.06
    )


def test_radius_prunes_neighbours_and_annulus_prunes_candidates():
    balls = Balls.around(np.array([[20], [0], [-30], [100]]), np.array([0, 16, 0, 0]))
    assert balls.neighbours[1].tolist() == [0, 2]
    results = [
        balls.assign(np.array([[value]]), np.array([1])) for value in (9, 10, -16)
    ]
    assert [(nearest[0], num_distances) for nearest, _, num_distances in results] == [
        (1, 1),
        (0, 2),
        (2, 3),
    ]


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
    ]
    valid_rows = [(None, [9.0, 9.0, 9.0]), (5, []), (6, [-0.5, 2.0]), (6, [-0.5, 2.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(invalid_rows + valid_rows, SCHEMA),
        "codes",
        "vector",
        "id",
    )
    model = Codebooks.fit(df, parts=2, rounds=2, scale=1)
    assert model.entries.tolist() == [
        [[0, 0], [-1, 2], [-1, 2], [9, 9]],
        [[0, 0], [0, 0], [0, 0], [9, 0]],
    ]
    assert rows(model.encode(df), "vec_id", "codes", "error", "vector") == [
        (None, [3, 3], 0, "mine"),
        (5, [0, 0], 0, "mine"),
        (6, [1, 0], 0, "mine"),
        (6, [1, 0], 0, "mine"),
    ]


def test_handles_empty_table_and_zero_length_vectors(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    zero_length_df = spark.createDataFrame([(1, [])], SCHEMA)
    assert Codebooks.fit(empty_df).encode(empty_df).isEmpty()
    assert rows(
        Codebooks.fit(zero_length_df, rounds=1).encode(zero_length_df), "codes", "error"
    ) == [([0] * 8, 0)]


def test_fit_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        Codebooks.fit(spark.createDataFrame([(1, [-3e38] * 8)], SCHEMA))


def test_compress_embeddings_matches_reference_kmeans(spark, sample_dir, tmp_path):
    sample = pq.read_table(sample_dir / "embeddings.parquet").sort_by("vec_id")
    labels = [label or None for label in sample["label"].to_pylist()]
    pq.write_table(
        sample.drop("label").append_column("label", pa.array(labels)),
        tmp_path / "embeddings.parquet",
    )
    codebooks, codes, errors = reference_kmeans(
        np.array(sample["embedding"].to_pylist())
    )
    error_by_label = Counter()
    digest = sha(",".join(str(value) for value in codebooks.ravel().tolist()))
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    assert rows(compress_embeddings(spark, str(tmp_path))) == [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(
            sample["vec_id"].to_pylist(), codes, errors, labels
        )
    ]
