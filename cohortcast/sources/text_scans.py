"""Read text files with Spark's native reader and number each line within its file.

Spark divides files into splits and numbers rows per task. A first scan records each split's starting row index in
its task and its line count. A second scan uses these to convert task row indexes to file line numbers, so lines are
never shuffled or persisted. The first scan also ignores corrupt files and uses byte counts to find the complete ones.

The remaining files fall back to ``raw_files``, which reports missing or corrupt files. This includes paths and formats
Spark does not support, and small files in long lists, because Spark resolves and tracks every scanned file on the driver.
"""

import sys
from codecs import BOM_UTF8

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.sources.file_readers import (
    TextLineReader,
    FileSystemResolver,
    read_text_size_and_bounds,
)
from cohortcast.sources.raw_files import (
    UNSUPPORTED_PATH_PATTERN,
    SCANNED_FILES,
    FileRows,
    piece_bytes,
    read_files,
    select_files_for_native_scan,
)
from cohortcast.sources.scratch import materialize, materialize_with_metrics

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of splits to broadcast. Above this, lines are matched to their splits with a shuffle join.
SHIPPED_SPLITS = 250_000

_SMALL_FILE_BYTES = 1 << 20
# Spark would interpret these extensions as Hadoop block compression formats.
_UNSUPPORTED_CODEC_PATTERN = r"(?i)\.(?:lz4|snappy|deflate)\z"
# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_SPLIT_KEY = ["uri", "split_start"]


def _expected_scan_bytes(paths: pa.Array) -> pa.Array:
    """Return each file's expected scan size in bytes, counting one line feed per line, and whether it has a BOM."""
    resolver = FileSystemResolver()

    def get_size_info(path: str) -> tuple[int, bool] | None:
        location = resolver.locate(path)
        try:
            size, head, last_byte = read_text_size_and_bounds(*location)
        except (OSError, pa.ArrowException):
            return None
        # Spark strips the byte order mark.
        has_bom = head.startswith(BOM_UTF8)
        return size + (last_byte not in (b"", b"\n")) - has_bom * len(BOM_UTF8), has_bom

    return pa.array(
        map(get_size_info, paths.to_pylist()),
        pa.struct({"promised": pa.int64(), "marked": pa.bool_()}),
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` so that file splits stay deterministic even if the executor count or settings change."""
    session = spark.newSession()
    settings = spark.conf.getAll
    settings.setdefault(
        "spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism)
    )
    for name, value in settings.items() - session.conf.getAll.items():
        # Non-Spark settings are passed through to the file systems.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def _scan_text(session: SparkSession, paths: set[str], lenient: bool) -> DataFrame:
    reader = session.read.options(
        lineSep="\n", ignoreCorruptFiles=lenient, ignoreMissingFiles=lenient
    )
    return reader.text(sorted(paths)).selectExpr(
        "_metadata.file_path as uri",
        "_metadata.file_block_start as split_start",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} as slot",
        "value",
    )


def _find_complete_splits(scanned_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the splits of ``files`` scanned to their expected size, with the preceding line count in ``before``."""
    agg_exprs = [
        "min(slot) as first_slot",
        "count(*) as lines",
        "sum(octet_length(value) + 1L) as bytes",
    ]
    file_window = Window.partitionBy("uri")
    splits_df = (
        scanned_df.groupBy(*_SPLIT_KEY)
        .agg(*map(F.expr, agg_exprs))
        .withColumns(
            {
                "path": F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))),
                "promised": F.sum("bytes").over(file_window),
                "before": F.sum("lines").over(file_window.orderBy("split_start"))
                - F.col("lines"),
            }
        )
    )
    return splits_df.join(files, ["path", "promised"])


def _add_line_numbers(
    lines: DataFrame, splits_df: DataFrame, file_columns: list[str]
) -> DataFrame:
    offset = F.col("slot") - F.col("first_slot")
    changed_error = F.raise_error(
        F.concat("uri", F.lit(" has changed while it was being read"))
    )
    line_number = F.when(
        (offset >= 0) & (offset < F.col("lines")), F.col("before") + offset
    ).otherwise(changed_error)
    with_bom = F.when(
        F.col("marked") & (line_number == 0),
        F.concat(F.lit(BOM_UTF8.decode()), "value"),
    )
    line = F.make_valid_utf8(with_bom.otherwise(F.col("value")))
    # The result inherits the SparkSession of the left side of the join.
    return splits_df.join(lines, _SPLIT_KEY).select(
        *file_columns, line_number.alias("number"), line.alias("line")
    )


def scan_lines(files: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Scan the ``files`` whose ``path`` Spark can read. Return their lines (or None) and the remaining files."""
    spark = files.sparkSession
    size_udf = F.arrow_udf(
        _expected_scan_bytes, "promised bigint, marked boolean"
    ).asNondeterministic()
    repartitioned_df = files.repartition(spark.sparkContext.defaultParallelism, "path")
    sizes_df = materialize(
        repartitioned_df.withColumn("extent", size_udf("path")).select(
            *files.columns, "extent.*"
        )
    )
    supported_df = sizes_df.filter("promised > 0").filter(
        ~F.col("path").rlike(f"{UNSUPPORTED_PATH_PATTERN}|{_UNSUPPORTED_CODEC_PATTERN}")
    )
    candidates_df = select_files_for_native_scan(
        supported_df, "promised", _SMALL_FILE_BYTES
    )
    largest_df = (
        candidates_df.orderBy(F.desc("promised"), "path")
        .limit(SCANNED_FILES)
        .select("path")
    )
    unread_df = sizes_df.filter("promised is distinct from 0").select(*files.columns)
    paths = {path for (path,) in largest_df.collect()}
    session = _with_fixed_splits(spark)
    while paths:
        complete_splits_df = _find_complete_splits(
            _scan_text(session, paths, lenient=True), supported_df
        )
        splits_df, metrics = materialize_with_metrics(
            complete_splits_df, spark, count=F.count("*"), paths=F.collect_set("path")
        )
        if paths == (complete_paths := set(metrics.get("paths") or ())):
            lookup_df = (
                F.broadcast(splits_df)
                if metrics["count"] <= SHIPPED_SPLITS
                else splits_df
            )
            lines_df = _add_line_numbers(
                _scan_text(session, paths, lenient=False),
                lookup_df,
                files.drop("path").columns,
            )
            return lines_df, unread_df.join(splits_df, "path", "left_anti").select(
                *files.columns
            )
        # Dropping incomplete files changes how the rest are assigned to tasks, so scan again.
        paths = complete_paths
    return None, unread_df


def read_lines(files: DataFrame) -> FileRows:
    """Read each of the distinct ``files`` from its ``path`` as plain or compressed UTF-8 text.

    Each row has its file's other columns, a zero-based line ``number`` and the ``line``. Only a line feed
    terminates a line. A file that cannot be read completely produces no rows.
    """

    def read_fallback(remaining_df: DataFrame) -> FileRows:
        lines_df, failures = read_files(
            remaining_df, TextLineReader(piece_bytes(files.sparkSession)), "line binary"
        )
        return FileRows(
            lines_df.withColumn(
                "line", F.make_valid_utf8(F.col("line").cast("string"))
            ),
            failures,
        )

    return FileRows.of(*scan_lines(files), read_fallback)
