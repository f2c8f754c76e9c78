import numpy as np
import pyarrow as pa

from cohortcast.llm.cells import Cells


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(pa.table({"vector": vectors.tolist()}))


def count_probes_needed(spark, vectors: np.ndarray) -> int:
    df = make_vectors_df(spark, vectors)
    cells = Cells.fit(df, cell_rows=100, sample_size=2000)
    assert len(cells.centres) == 30
    return cells.probes_needed(df.withColumn("cell", cells.home()), coverage=0.99)


def test_probe_count_is_high_for_noise_and_low_for_plane_far_from_origin(spark):
    rng = np.random.default_rng(0)
    assert count_probes_needed(spark, rng.normal(size=(3000, 64))) >= 20
    assert (
        count_probes_needed(
            spark, 1e9 + rng.normal(size=(3000, 2)) @ rng.normal(size=(2, 64))
        )
        <= 3
    )


def test_sample_size_caps_cell_count_and_fit_is_independent_of_partitioning(spark):
    df = make_vectors_df(spark, np.random.default_rng(0).normal(size=(3000, 4)))
    single_partition_cells, multi_partition_cells = (
        Cells.fit(df.repartition(n_partitions), cell_rows=10, sample_size=320)
        for n_partitions in (1, 5)
    )
    assert (
        len(single_partition_cells.centres),
        len(single_partition_cells.trials),
    ) == (10, 160)
    assert np.array_equal(single_partition_cells.centres, multi_partition_cells.centres)
