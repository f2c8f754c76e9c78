"""Intermediate tables on shared storage that survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cohortcast.sources.filesystem import FileSystem

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the application's own on Spark's default file system."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    root = FileSystem(spark).qualified(f"/tmp/cohortcast-{sc.applicationId}")
    if root.startswith("file:") and not sc.master.startswith("local"):
        raise ValueError(
            "the default file system is not shared: set spark.checkpoint.dir to a folder that is"
        )
    return root


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under ``shared_root``."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path that is cleaned up when the enclosing ``scratch_scope`` exits."""
    folder = new_folder_path(spark, "scratch")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    *,
    partition_by: str | None = None,
) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and read it back in ``spark``, which defaults to its own session.

    Unlike a checkpoint, a Parquet table supports column pruning and has a known size, so downstream
    joins choose their strategy from actual sizes instead of estimates.
    """
    spark = spark or frame.sparkSession
    folder = scratch_folder(spark)
    frame.write.parquet(folder, partitionBy=partition_by)
    table = spark.read.schema(frame.schema).parquet(folder)
    _folders[table] = folder
    return table


def release(table: DataFrame) -> None:
    """Delete a table returned by ``materialize``; it must not be read again. No-op for any other DataFrame."""
    if (folder := _folders.pop(table, None)) is not None:
        FileSystem(table.sparkSession).remove(folder)


def observed(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``frame`` and an ``Observation`` that collects the aggregate ``metrics`` when it is written."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    frame: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and collect the aggregate ``metrics`` without running an extra Spark job."""
    frame, observation = observed(frame, **metrics)
    return materialize(frame, spark), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` on the executors for the duration of the block, without writing it to shared storage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    scoped_folders = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem = FileSystem(spark)
        for folder in scoped_folders:
            filesystem.remove(folder)
