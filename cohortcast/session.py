"""Spark session settings that the jobs depend on."""

from pyspark.sql import SparkSession

# Required for correct results: days and hours are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only where the deployment has not set its own value.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Allow small partitions: a megabyte of shuffled JSON or members takes seconds to parse or hash.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Blocks and batches are megabytes each, and Spark does not track the memory used by their aggregation buffers.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16",
    # A Python worker holds several copies of each Arrow batch, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Most of the output is hexadecimal text, which Snappy cannot compress.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The log streams keep the ids they have counted as deduplication state, which must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Each worker pass generates several hundred classes, which the next pass reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session. Called by every ``Workspace``."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    preferred = dict(PREFERRED_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Streams keep one state store per shuffle partition, and the default of 200 is too many for one machine.
        preferred["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cohortcast").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
