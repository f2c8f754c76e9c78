"""Storage layouts for the large input tables, so that a small incremental run reads only the data it needs::

    <layout_dir>/delivery_lines/shard=<hash of the revision>/*.parquet
    <layout_dir>/dataset_rows/shard=<hash of the dataset and snapshot>/*.parquet
    <layout_dir>/delivery_commands/buckets-<N>/*.parquet
    <layout_dir>/delivery_settings/buckets-<N>/*.parquet

Content tables are hash-partitioned into a fixed number of shards by the ids that a job references. Most revisions and
snapshots are small, so one partition each would mean millions of tiny files to write, list and open. A delivery reads
only the shards of its jobs, however scattered their ids are. Rows are sorted within a shard, so Parquet statistics let
a small increment skip the row groups of other revisions. Commands and settings are bucketed by key. A lookup of a few
keys reads only their buckets, and a join on many keys shuffles only the unbucketed side.
"""

import hashlib
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.schemas import SCHEMAS, STATE_KEYS

NUM_BUCKETS = 32

# For each content table: the shard key columns, and the sort columns for rows with the same key.
_PARTITIONED_TABLES = {
    "delivery_lines": (["event_revision"], ["file_name", "line_no"]),
    "dataset_rows": (["dataset_id", "snapshot_id"], ["file_name", "row_no"]),
}
TABLES = (*_PARTITIONED_TABLES, "delivery_commands", "delivery_settings")

_BUCKET_FOLDER_PREFIX = "buckets-"
# Part of the storage format: changing it would send lookups of existing rows to the wrong shard.
_NUM_SHARDS = 256
# Maximum number of revisions or snapshots to list in an IN filter.
_MAX_IN_LIST_IDS = 256


def _shard_column(id_cols: list[str]) -> Column:
    # Cast to bigint because the hash depends on the integer width.
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("bigint") for name in id_cols)),
        F.lit(_NUM_SHARDS),
    ).alias("shard")


def _build_id_filter(ids_df: DataFrame) -> Column:
    """Build a pruning filter that keeps all rows with ids in ``ids_df``. Its size is bounded for any number of ids."""
    id_cols = ids_df.columns
    sharded_df = ids_df.dropna().select(*id_cols, _shard_column(id_cols))
    id_rows = sharded_df.distinct().limit(_MAX_IN_LIST_IDS + 1).collect()
    if len(id_rows) > _MAX_IN_LIST_IDS:
        return F.col("shard").isin(
            [shard for (shard,) in sharded_df.select("shard").distinct().collect()]
        )
    return reduce(
        and_,
        (
            F.col(name).isin([row[name] for row in id_rows])
            for name in sharded_df.columns
        ),
    )


class TableLayout:
    """A folder that stores a subset of ``TABLES``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = self._files.qualified(folder)

    def has(self, name: str) -> bool:
        return name in TABLES and self._files.exists(f"{self._folder}/{name}")

    def read(self, name: str, requested_files: DataFrame | None = None) -> DataFrame:
        """Read a table. If given, ``requested_files`` is evaluated eagerly to prune a content table's partitions."""
        if name not in _PARTITIONED_TABLES:
            return self._spark.table(self._bucketed(name))
        df = self._spark.read.schema(SCHEMAS[name]).parquet(f"{self._folder}/{name}")
        # An empty table has no partitions, and therefore no shard column.
        if requested_files is not None and "shard" in df.columns:
            df = df.filter(
                _build_id_filter(requested_files.select(*_PARTITIONED_TABLES[name][0]))
            )
        return df.select(*StructType.fromDDL(SCHEMAS[name]).names)

    def append(self, name: str, df: DataFrame, buckets: int = NUM_BUCKETS) -> None:
        """Append rows to a table. ``buckets`` sets the bucket count only when a bucketed table is first created."""
        df = df.select(*StructType.fromDDL(SCHEMAS[name]).names)
        if name not in _PARTITIONED_TABLES:
            df.repartition(buckets, *STATE_KEYS[name]).write.insertInto(
                self._bucketed(name, buckets)
            )
            return
        id_cols, sort_cols = _PARTITIONED_TABLES[name]
        # Rebalance so that a small shard is written as one file and a large shard is split across tasks.
        sorted_df = (
            df.select("*", _shard_column(id_cols))
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", *id_cols, *sort_cols)
        )
        sorted_df.write.parquet(f"{self._folder}/{name}", "append", "shard")

    def _bucketed(self, name: str, buckets: int = NUM_BUCKETS) -> str:
        """Register the folder as an external table and return its name. Spark reads bucketing only from the catalog."""
        bucket_dirs = [
            entry
            for entry in self._files.names(f"{self._folder}/{name}")
            if entry.startswith(_BUCKET_FOLDER_PREFIX)
        ]
        buckets = (
            int(bucket_dirs[0].removeprefix(_BUCKET_FOLDER_PREFIX))
            if bucket_dirs
            else buckets
        )
        (key,), location = (
            STATE_KEYS[name],
            f"{self._folder}/{name}/{_BUCKET_FOLDER_PREFIX}{buckets}",
        )
        table = (
            f"cohortcast_{name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""
            create table if not exists {table} ({SCHEMAS[name]}) using parquet
            clustered by ({key}) sorted by ({key}) into {buckets} buckets location '{escaped_location}'"""
        )
        self._spark.catalog.refreshTable(table)
        return table
