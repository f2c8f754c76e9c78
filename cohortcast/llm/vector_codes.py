"""Vector compression by product quantisation, with codebooks trained by ball k-means.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. Ball k-means (Xia et al., 2020) finds the same centroids as Lloyd's algorithm with fewer
distance computations:

* The subvectors assigned to a centroid lie in a *ball* around it. They can only be reassigned to a *neighbour*:
  a centroid within twice the ball's radius.
* A subvector less than halfway to the nearest neighbour lies in the *stable area* and needs no comparisons.
* Outside the stable area, the half distances to the neighbours divide the ball into *annuli*. A subvector in the
  n-th annulus is compared with the n nearest neighbours only.

Integer arithmetic makes the result independent of partitioning and summation order. Each iteration is one pass
over all rows and materializes their codes for the next; only the per-centroid aggregates are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import with_struct_fields
from cohortcast.llm.ragged import to_list_array, sequence_indices, element_positions
from cohortcast.sources.scratch import materialize_with_metrics, release

_MAX_DISTANCE = np.iinfo(np.int64).max
_ENCODED_TYPE = pa.struct({"codes": pa.list_(pa.int32()), "error": pa.int64()})
_CLUSTER_STATS_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "members": pa.int64(),
        "reach": pa.int64(),
        "sums": pa.list_(pa.int64()),
    }
)
# Each output row of an iteration holds a vector with its codes, a task's partial statistics for one cluster,
# or a task's count of distance computations.
_ITERATION_SCHEMA = pa.schema(
    {
        "vector": pa.list_(pa.int32()),
        "codes": pa.list_(pa.int32()),
        "tally": _CLUSTER_STATS_TYPE,
        "distances": pa.int64(),
    }
)
_ITERATION_DDL = """vector array<int>, codes array<int>,
    tally struct<slot: long, members: long, reach: long, sums: array<long>>, distances long"""


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


@dataclass(frozen=True)
class Balls:
    """One codebook's centroids (``entries``), their ``neighbours`` (nearest first) and squared distances (``gaps``)."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def around(cls, entries: np.ndarray, radii: np.ndarray | None = None) -> "Balls":
        """Build each centroid's neighbour list. Without ``radii``, every other centroid is a neighbour."""
        sq_dists = np.stack(
            [_squared_norms(entries - centroid) for centroid in entries]
        )
        if radii is not None:
            sq_dists[np.sqrt(sq_dists) > 2 * radii[:, None]] = _MAX_DISTANCE
        np.fill_diagonal(sq_dists, _MAX_DISTANCE)
        neighbours = np.argsort(sq_dists, axis=1, kind="stable")[
            :, : (sq_dists < _MAX_DISTANCE).sum(axis=1).max()
        ]
        return cls(
            entries, neighbours, np.take_along_axis(sq_dists, neighbours, axis=1)
        )

    def assign(
        self, parts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Assign the subvectors in ``parts`` to their nearest centroids, starting from their current ``labels``.

        Return the centroid indices, the squared distances and the number of distance computations.
        """
        current_dist = _squared_norms(parts - self.entries[labels])
        nearest = labels.copy()
        min_dist = current_dist.copy()
        active = np.arange(len(parts))
        distance_count = len(parts)
        for annulus in range(self.gaps.shape[1]):
            # The first pass prunes the stable area. The bound is inclusive because a point exactly halfway may tie.
            active = active[
                self.gaps[labels[active], annulus] <= 4 * current_dist[active]
            ]
            if not len(active):
                break
            candidate = self.neighbours[labels[active], annulus]
            dist = _squared_norms(parts[active] - self.entries[candidate])
            is_better = (dist < min_dist[active]) | (dist == min_dist[active]) & (
                candidate < nearest[active]
            )
            nearest[active[is_better]], min_dist[active[is_better]] = (
                candidate[is_better],
                dist[is_better],
            )
            distance_count += len(active)
        return nearest, min_dist, distance_count


def _split_subvectors(
    vectors: pa.ListArray, parts: int, subvector_dim: int
) -> np.ndarray:
    """Split vectors into an array indexed by (subspace, row, component), zero-padding short vectors."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if sizes.max(initial=0) > parts * subvector_dim:
        raise ValueError(f"the codebooks cover only {parts * subvector_dim} components")
    if np.abs(values).max(initial=0) > _max_safe_component(parts * subvector_dim):
        raise ValueError(
            "a component is too large for exact 64-bit distances: lower the scale"
        )
    matrix = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    matrix[sequence_indices(sizes), element_positions(sizes)] = values
    return np.ascontiguousarray(
        matrix.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1)
    )


def _max_safe_component(dim: int) -> int:
    """Return the component magnitude limit that keeps four times a squared distance within int64."""
    return isqrt(_MAX_DISTANCE // max(dim, 1)) // 4


def _assign_and_aggregate(
    batches: Iterable[pa.RecordBatch], books: list[Balls]
) -> Iterator[pa.RecordBatch]:
    """Run one task's assignment step. Yield its vectors with updated codes, then its per-cluster statistics."""
    num_centroids, subvector_dim = books[0].entries.shape
    counts, max_sq_dists = np.zeros((2, len(books), num_centroids), np.int64)
    sums = np.zeros((len(books), num_centroids, subvector_dim), np.int64)
    total_distance_count = 0
    for batch in filter(len, batches):
        codes = (
            batch["codes"].flatten().to_numpy().reshape(len(batch), len(books)).copy()
        )
        for subspace, subvectors in enumerate(
            _split_subvectors(batch["vector"], len(books), subvector_dim)
        ):
            nearest, sq_dists, distance_count = books[subspace].assign(
                subvectors, codes[:, subspace]
            )
            codes[:, subspace], total_distance_count = (
                nearest,
                total_distance_count + distance_count,
            )
            counts[subspace] += np.bincount(nearest, minlength=num_centroids)
            np.maximum.at(max_sq_dists[subspace], nearest, sq_dists)
            np.add.at(sums[subspace], nearest, subvectors)
        null_columns = [
            pa.nulls(len(batch), dtype) for dtype in _ITERATION_SCHEMA.types[2:]
        ]
        yield pa.record_batch(
            [
                batch["vector"].cast(_ITERATION_SCHEMA.types[0]),
                _matrix_to_list_array(codes),
                *null_columns,
            ],
            _ITERATION_SCHEMA,
        )
    cluster_stats = zip(
        np.flatnonzero(counts),
        counts[counts > 0],
        max_sq_dists[counts > 0],
        sums[counts > 0].tolist(),
    )
    yield pa.RecordBatch.from_pylist(
        [
            {"distances": total_distance_count},
            *({"tally": stats} for stats in cluster_stats),
        ],
        _ITERATION_SCHEMA,
    )


def _update_centroids(
    entries: np.ndarray, cluster_stats: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids (cluster means, rounded down) and an upper bound on each cluster's radius."""
    totals = (
        cluster_stats.selectExpr("tally.*")
        .selectExpr(
            "slot", "members", "reach", "posexplode(sums) as (component, value)"
        )
        .groupBy("slot", "component")
        .agg(
            F.sum("value").alias("value"),
            F.sum("members").alias("members"),
            F.max("reach").alias("reach"),
        )
        .toArrow()
    )
    flat_idx, component, sums, counts, max_sq_dists = (
        column.to_numpy() for column in totals.columns
    )
    subspace, cluster = np.divmod(flat_idx, entries.shape[1])
    new_centroids = entries.copy()
    radii = np.zeros(entries.shape[:2])
    new_centroids[subspace, cluster, component] = sums // counts
    radii[subspace, cluster] = np.sqrt(max_sq_dists)
    # A radius grows by at most the centroid shift. Adding 1 covers rounding error in the square roots.
    return new_centroids, radii + np.sqrt(_squared_norms(new_centroids - entries)) + 1


def _is_finite_vector(vector_col: str) -> Column:
    return F.forall(
        vector_col, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )


def _to_fixed_point(vector_col: str, scale: float) -> Column:
    """Convert to fixed point, clamping components that would overflow int64 to a value ``_split_subvectors`` rejects."""
    limit = F.lit(2.0**62)
    return F.transform(
        vector_col,
        lambda value: F.floor(
            F.greatest(-limit, F.least(value.cast("double") * scale, limit))
        ),
    )


@dataclass(frozen=True)
class Codebooks:
    """Trained product quantisation codebooks.

    ``entries`` holds the centroids, indexed by (subspace, centroid, component), in units of ``1 / scale``.
    ``distances`` holds the number of distance computations in each training iteration. Lloyd's algorithm would
    need one per row, subspace and centroid.
    """

    entries: np.ndarray
    scale: float
    distances: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        scale: float = 4096,
    ) -> "Codebooks":
        """Train ``parts`` codebooks on all rows, seeding the centroids from the vectors with the smallest ids.

        Each component ``x`` is converted to the integer ``floor(scale * x)``; one large enough to overflow 64-bit
        distances raises an error. Rows whose vector is null or has a null or non-finite component are ignored.
        Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Null ids sort
        last, ties are broken by vector, and rows are not deduplicated. An empty cluster keeps its centroid.
        With fewer rows than ``entries`` the codebooks are smaller, and empty input gives empty codebooks.
        """
        valid_vectors = (
            vectors.filter(_is_finite_vector(vector_col))
            .select(id_col, _to_fixed_point(vector_col, scale))
            .toDF("id", "vector")
        )
        materialized, metrics = materialize_with_metrics(
            valid_vectors, length=F.zeroifnull(F.max(F.size("vector")))
        )
        seeds = (
            materialized.orderBy(F.asc_nulls_last("id"), "vector")
            .limit(entries)
            .collect()
        )
        subvector_dim = -(-metrics["length"] // parts)
        centroids = _split_subvectors(
            pa.array([row.vector for row in seeds], pa.list_(pa.int64())),
            parts,
            subvector_dim,
        )
        # Initially assign every subvector to cluster 0, whose radius is unknown.
        encoded, radii, distance_counts = (
            materialized.select("vector", F.lit([0] * parts).alias("codes")),
            [None] * parts,
            [],
        )
        for _ in range(rounds if seeds else 0):
            codebooks = [Balls.around(*args) for args in zip(centroids, radii)]
            assigned = encoded.mapInArrow(
                partial(_assign_and_aggregate, books=codebooks), _ITERATION_DDL
            )
            previous, (materialized, metrics) = materialized, materialize_with_metrics(
                assigned, distances=F.sum("distances")
            )
            release(previous)
            distance_counts.append(metrics["distances"])
            centroids, radii = _update_centroids(
                centroids, materialized.filter("tally is not null")
            )
            encoded = materialized.filter("codes is not null").select("vector", "codes")
        release(materialized)
        return cls(centroids, scale, tuple(distance_counts))

    def encode(self, vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add each row's ``codes`` and ``error``, the squared reconstruction error in scaled units.

        Ties go to the lower centroid index. Rows whose vector is null or has a null or non-finite component are
        dropped, as are all rows if the codebooks are empty. Duplicate rows are preserved, and existing ``codes``
        and ``error`` columns are overwritten. No shuffle is required.
        """
        num_subspaces, num_centroids, subvector_dim = self.entries.shape
        codebooks = [
            Balls.around(centroids) for centroids in self.entries if num_centroids
        ]

        def encode_batch(values: pa.Array) -> pa.Array:
            initial_labels = np.zeros(len(values), np.int32)
            assignments = [
                codebook.assign(subvectors, initial_labels)
                for codebook, subvectors in zip(
                    codebooks, _split_subvectors(values, num_subspaces, subvector_dim)
                )
            ]
            codes = _matrix_to_list_array(
                np.column_stack([nearest for nearest, _, _ in assignments])
            )
            return pa.StructArray.from_arrays(
                [codes, sum(sq_dists for _, sq_dists, _ in assignments)],
                type=_ENCODED_TYPE,
            )

        encode_udf = F.arrow_udf(
            encode_batch, "codes array<int>, error long"
        ).asNondeterministic()
        valid_vectors = vectors.filter(
            _is_finite_vector(vector_col) & F.lit(num_centroids > 0)
        )
        return with_struct_fields(
            valid_vectors, encode_udf(_to_fixed_point(vector_col, self.scale))
        )

    def decode(self, codes: Column | str = "codes") -> Column:
        """Reconstruct the approximate vector from ``codes``, in the original units."""
        centroids = F.from_json(
            F.lit(str((self.entries / self.scale).tolist())),
            "array<array<array<double>>>",
        )
        return F.flatten(
            F.transform(codes, lambda code, subspace: centroids[subspace][code])
        )
