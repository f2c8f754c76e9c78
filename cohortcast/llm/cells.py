"""Inverted file (IVF) partitioning of vectors into cells, so that a query need not scan the whole index.

Centroids are fitted with k-means on a bounded sample. The number of cells a query must probe depends on
the data: a few for well-clustered embeddings, most for noisy ones. It is therefore calibrated by finding
the exact nearest neighbours of held-out vectors across all rows and checking which cells contain them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.ragged import to_list_array, sizes_to_offsets

_FEWEST_PER_CELL, _MOST_PER_CELL = 16, 128
_KMEANS_ITERATIONS = 8
_NUM_TRIAL_QUERIES = 256
_TRIAL_NEIGHBOURS = 10
_VECTOR_BATCH_SIZE = 512


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared Euclidean distances from ``vectors`` to all ``targets``, in bounded batches of rows."""
    origin = np.median(targets, axis=0)
    targets = targets - origin
    squared_norms = np.square(targets).sum(axis=1)
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        batch = vectors[start : start + _VECTOR_BATCH_SIZE] - origin
        yield np.square(batch).sum(
            axis=1, keepdims=True
        ) + squared_norms - 2 * batch @ targets.T


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in _squared_distances(vectors, centroids)
        ]
    )


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first vectors of an already shuffled sample."""
    centroids = sample[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_clusters(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _find_nearest_rows(
    batches: Iterable[pa.RecordBatch], trials: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cell and distance of each trial vector's ``k`` nearest rows in every batch."""
    for batch in filter(len, batches):
        distances = np.vstack(
            list(_squared_distances(trials, as_matrix(batch["vector"])))
        )
        top_k = np.argpartition(distances, min(k, len(batch)) - 1, axis=1)[:, :k]
        trial = np.repeat(np.arange(len(trials)), top_k.shape[1])
        row = top_k.ravel()
        yield pa.record_batch(
            {
                "trial": trial,
                "cell": batch["cell"].take(row),
                "distance": distances[trial, row],
            }
        )


@dataclass(frozen=True)
class Cells:
    """Coarse quantizer that assigns each vector to the cell of its nearest centroid in ``centres``.

    Vectors of any other dimension go to cell 0 of that dimension. ``trials`` are indexed vectors held out from fitting.
    """

    centres: np.ndarray
    trials: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, cell_rows: int, sample_size: int) -> "Cells":
        """Fit cells of about ``cell_rows`` rows to distinct ``vector`` rows, sampling at most ``sample_size``.

        Only vectors of the most common dimension are partitioned. Each cell uses 16 to 128 sampled vectors,
        so cells exceed ``cell_rows`` when the sample is too small for the table.
        """
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, num_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        if num_rows <= cell_rows:
            return cls(np.zeros((1, dim)), np.zeros((0, dim)))
        target_cells = -(-num_rows // cell_rows)
        sample_hash = F.xxhash64(F.lit("sample"), "vector")
        sample_size = min(
            sample_size, _NUM_TRIAL_QUERIES + _MOST_PER_CELL * target_cells
        )
        sampled_df = vectors.filter(
            (F.size("vector") == dim)
            & (F.pmod(sample_hash, max(1, num_rows // (2 * sample_size))) == 0)
        )
        sample = as_matrix(
            sampled_df.select("vector")
            .orderBy(sample_hash)
            .limit(sample_size)
            .toArrow()["vector"]
        )
        trials, sample = np.split(sample, [min(_NUM_TRIAL_QUERIES, len(sample) // 2)])
        num_cells = max(1, min(target_cells, len(sample) // _FEWEST_PER_CELL))
        return cls(_fit_kmeans(sample, num_cells), trials)

    @property
    def length(self) -> int:
        return self.centres.shape[1]

    def _chosen(self, mask_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Return the cell ids that ``mask_fn`` selects for each ``vector``, given its distances to all centroids."""
        centroids = self.centres
        default_cells = F.array(F.lit(0))
        if len(centroids) == 1:
            return default_cells

        def select_cells(vectors: pa.Array) -> pa.Array:
            masks = map(mask_fn, _squared_distances(as_matrix(vectors), centroids))
            cell_ids = [
                to_list_array(
                    sizes_to_offsets(mask.sum(axis=1)),
                    mask.nonzero()[1].astype(np.int32),
                )
                for mask in masks
            ]
            return pa.concat_arrays(cell_ids)

        dim_matches = F.size("vector") == self.length
        vector = F.when(dim_matches, F.col("vector")).otherwise(
            F.array_repeat(F.lit(0).cast("float"), self.length)
        )
        return F.when(
            dim_matches,
            F.arrow_udf(select_cells, "array<int>").asNondeterministic()(vector),
        ).otherwise(default_cells)

    def home(self) -> Column:
        """Return the id of the cell that each ``vector`` is assigned to."""
        return self._chosen(
            lambda distances: np.arange(distances.shape[1])
            == distances.argmin(axis=1)[:, None]
        )[0]

    def near(self, num_probes: int, cell_sizes: np.ndarray, min_rows: int) -> Column:
        """Return the ``num_probes`` nearest cells per ``vector``, plus more until their sizes total ``min_rows``."""

        def build_probe_mask(distances: np.ndarray) -> np.ndarray:
            order = np.argsort(distances, axis=1, kind="stable")
            below_min_rows = (
                np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order] < min_rows
            )
            mask = np.zeros(distances.shape, bool)
            np.put_along_axis(
                mask,
                order,
                below_min_rows | (np.arange(len(cell_sizes)) < num_probes),
                axis=1,
            )
            return mask

        return self._chosen(build_probe_mask)

    def probes_needed(self, points: DataFrame, coverage: float) -> int:
        """Estimate how many cells to probe to reach a mean recall of ``coverage`` on the trial queries.

        ``points`` has the ``vector`` and ``cell`` of every row, and is scanned once.
        """
        if len(self.centres) == 1:
            return 1
        k = _TRIAL_NEIGHBOURS + 1
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy("distance", "cell")
        )
        # Skip rank 1, which is the trial vector itself.
        ground_truth = (
            points.filter(F.size("vector") == self.length)
            .select("vector", "cell")
            .mapInArrow(
                partial(_find_nearest_rows, trials=self.trials, k=k),
                "trial long, cell int, distance double",
            )
            .withColumn("rank", rank)
            .filter(F.col("rank").between(2, k))
            .toArrow()
        )
        distances = np.vstack(list(_squared_distances(self.trials, self.centres)))
        cell_ranks = distances.argsort(axis=1, kind="stable").argsort(axis=1)
        return 1 + int(
            np.quantile(
                cell_ranks[ground_truth["trial"], ground_truth["cell"]],
                coverage,
                method="higher",
            )
        )
