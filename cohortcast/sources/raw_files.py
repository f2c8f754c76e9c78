"""Read the files listed in a DataFrame, numbering every row within its file.

This is the fallback for files that ``text_scans`` and ``parquet_scans`` cannot pass to Spark's native readers,
and for large numbers of small files, which those readers would spend far longer listing and opening than reading.
Files are divided into splits that are read in parallel. The first pass only counts the rows in each split, which
also detects missing or corrupt files. The second pass uses the resulting row offsets. Only counts are stored
between passes, so no file content is copied, and the file listing stays distributed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.sources.file_readers import (
    TextLineReader,
    ParquetRecordReader,
    FileSystemResolver,
)
from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.scratch import materialize, materialize_with_metrics

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING = "missing_file"
UNREADABLE = "unreadable_file"

# Maximum number of files in a native scan.
SCANNED_FILES = 100_000
# Maximum number of small files among them. The driver looks up every file in a scan and plans a task for every few.
MAX_SCANNED_SMALL_FILES = 100
# Spark interprets these paths as hidden files, in-progress copies, glob patterns or other file systems.
UNSUPPORTED_PATH_PATTERN = r"/[_.][^/]*\z|\._COPYING_\z|[*?\[\]{}\\]|:[^/]*\z"

_SPLITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "failure": pa.string()})
)
_READ_ERRORS = (OSError, pa.ArrowException)
_ROWS_PER_TASK = 500_000
_GATHERED_BYTES, _GATHERED_BATCHES = 1 << 20, 256
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
# Metadata and temporary files that Hadoop and Spark write alongside data files.
_METADATA_PATH_PATTERN = r"/(?:_SUCCESS|_(?:common_)?metadata|\.[^/]*\.crc)\z|/(?:_temporary|_spark_metadata)/"


class FileRows(NamedTuple):
    """The rows of readable files, and each failed ``file`` with its ``failure``. Table sources have no failures."""

    rows: DataFrame
    failures: DataFrame | None

    @classmethod
    def of(
        cls,
        scanned_rows: DataFrame | None,
        remaining_files: DataFrame,
        read_fallback: Callable[[DataFrame], "FileRows"],
    ) -> "FileRows":
        """Combine the rows of a native scan, if any, with the result of ``read_fallback`` on the remaining files."""
        if scanned_rows is not None and remaining_files.isEmpty():
            return cls(
                scanned_rows,
                remaining_files.limit(0)
                .withColumns({"file": F.col("path"), "failure": F.lit("")})
                .drop("path"),
            )
        rows, failures = read_fallback(remaining_files)
        return cls(
            rows if scanned_rows is None else scanned_rows.unionByName(rows), failures
        )


def piece_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def select_files_for_native_scan(
    files: DataFrame, size_col: str, size_threshold: int
) -> DataFrame:
    """Select the ``files`` large enough to justify a native scan's per-file overhead, plus the largest few of the rest."""
    is_small = F.col(size_col) < size_threshold
    return files.filter(~is_small).union(
        files.filter(is_small)
        .orderBy(F.desc(size_col), "path")
        .limit(MAX_SCANNED_SMALL_FILES)
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small record batches, since passing a batch to Spark costs more than reading a small file."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _GATHERED_BYTES or len(buffer) == _GATHERED_BATCHES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _list_entries(
    folders: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """List the entries in each folder. Only files have a non-null size."""
    resolver = FileSystemResolver()
    for folder in (path for batch in folders for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolver.locate(folder)
        entries = filesystem.get_file_info(
            fs.FileSelector(fs_path, recursive=recursive)
        )
        paths = [folder + entry.path[len(fs_path) :] for entry in entries]
        yield pa.record_batch(
            [
                paths,
                [entry.size for entry in entries],
                [entry.mtime for entry in entries],
            ],
            _ENTRY_SCHEMA,
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified`` time of every file in a folder, on the executors.

    Spark's built-in listing would skip empty files and names that start with ``_`` or ``.``, which sellers do use.
    """
    filesystem = FileSystem(spark)
    schema = "path string, size bigint, modified timestamp"
    if not filesystem.exists(folder):
        raise FileNotFoundError(folder)
    root = filesystem.qualified(folder).rstrip("/")
    root_df = spark.range(0, 1, numPartitions=1).select(F.lit(root).alias("path"))
    root_entries = materialize(
        root_df.mapInArrow(partial(_list_entries, recursive=False), schema)
    )
    folders = root_entries.filter("size is null").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files = root_entries.union(
        folders.mapInArrow(partial(_list_entries, recursive=True), schema)
    ).filter("size is not null")
    return files.filter(
        ~F.substr("path", F.lit(len(root) + 1)).rlike(_METADATA_PATH_PATTERN)
    )


def _compute_split_offsets(
    files: DataFrame, reader: TextLineReader | ParquetRecordReader
) -> DataFrame:
    """Return each file's splits with their row offset (``before``) and the file-level ``failure``."""

    def plan_splits(resolver: FileSystemResolver, path: str) -> list[tuple]:
        # An unreachable file system is not a per-file failure, so let it fail the job.
        location = resolver.locate(path)
        try:
            return [(*split, None) for split in reader.pieces(*location)]
        except _READ_ERRORS as error:
            return [
                (0, 0, MISSING if isinstance(error, FileNotFoundError) else UNREADABLE)
            ]

    def count_rows(
        resolver: FileSystemResolver, path: str, start: int, stop: int
    ) -> int | None:
        chunks = reader.read(*resolver.locate(path), start, stop) if stop else ()
        try:
            return sum(pa.record_batch(chunk).num_rows for chunk in chunks)
        except _READ_ERRORS:
            return None

    @F.arrow_udf("array<struct<start: bigint, stop: bigint, failure: string>>")
    def plan_splits_udf(paths: pa.Array) -> pa.Array:
        resolver = FileSystemResolver()
        return pa.array(
            [plan_splits(resolver, path) for path in paths.to_pylist()], _SPLITS_TYPE
        )

    @F.arrow_udf("bigint")
    def count_rows_udf(splits: pa.Array) -> pa.Array:
        resolver = FileSystemResolver()
        return pa.array(
            [count_rows(resolver, **split) for split in splits.to_pylist()], pa.int64()
        )

    # These rows are few but expensive to process, so set the partition count explicitly rather than by data size.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = files.repartition(num_partitions, "path").withColumn(
        "pieces", plan_splits_udf.asNondeterministic()("path")
    )
    splits = splits.select(*files.columns, F.inline("pieces")).repartition(
        num_partitions, "path", "start"
    )
    file_window = Window.partitionBy(*files.columns)
    failure = F.coalesce("failure", F.when(F.col("rows").isNull(), UNREADABLE))
    return splits.withColumn(
        "rows", count_rows_udf.asNondeterministic()(F.struct("path", "start", "stop"))
    ).withColumns(
        {
            "before": F.sum("rows").over(file_window.orderBy("start")) - F.col("rows"),
            "failure": F.max(failure).over(file_window),
        }
    )


def read_files(
    files: DataFrame, reader: TextLineReader | ParquetRecordReader, schema: str
) -> FileRows:
    """Read each of the distinct ``files`` from its ``path``.

    Each row has its file's other columns, its zero-based ``number`` within the file, and the columns that
    ``reader`` produces, as declared by ``schema``. A file that cannot be read in full yields no rows.
    """
    key_schema = files.drop("path").schema
    splits, metrics = materialize_with_metrics(
        _compute_split_offsets(files, reader), rows=F.sum("rows")
    )

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            for index, split in enumerate(
                batch.select(["path", "start", "stop", "before", "rows"]).to_pylist()
            ):
                row_offset = split["before"]
                for chunk in reader.read(
                    *resolver.locate(split["path"]), split["start"], split["stop"]
                ):
                    num_rows = pa.record_batch(chunk).num_rows
                    key_arrays = {
                        name: pa.repeat(batch[name][index], num_rows)
                        for name in key_schema.names
                    }
                    yield pa.record_batch(
                        key_arrays
                        | {"number": np.arange(row_offset, row_offset + num_rows)}
                        | chunk
                    )
                    row_offset += num_rows
                if row_offset != split["before"] + split["rows"]:
                    raise OSError(
                        f"{split['path']} has changed while it was being read"
                    )

    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (metrics["rows"] or 0) // _ROWS_PER_TASK,
    )
    readable_splits = splits.filter("failure is null").repartition(
        num_partitions, "path", "start"
    )
    rows = readable_splits.mapInArrow(
        lambda batches: coalesce_batches(read_splits(batches)),
        f"{key_schema.toDDL()}, number bigint, {schema}",
    )
    failures = splits.filter("failure is not null and start = 0").withColumn(
        "file", F.col("path")
    )
    return FileRows(
        rows, failures.select(*dict.fromkeys([*key_schema.names, "file"]), "failure")
    )
