"""Read the sellers' raw files as the ``delivery_lines`` and ``dataset_rows`` tables::

    <subscription_dir>/event_revision=<R>/<file name>               UTF-8 JSON lines
    <dataset_dir>/dataset_id=<D>/snapshot_id=<S>/<file name>        Parquet

A job's file is opened by path, so other files in the folder are ignored. File names may include subfolders; a name
that is not a valid path is replaced by its SHA-256 hash. Large files are read in parallel with row order preserved.
A missing or partly unreadable file yields no rows and is reported as a failure, without affecting other files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.functions.instants import parse_iso_timestamp
from cohortcast.functions.strict_json import parse_exact_long
from cohortcast.sources.file_readers import ParquetRecordReader
from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.parquet_scans import scan_records
from cohortcast.sources.raw_files import FileRows, list_files, piece_bytes, read_files
from cohortcast.sources.schemas import RECORD_FIELDS, RECORD_ORIGIN
from cohortcast.sources.text_scans import read_lines

_SNAPSHOT_KEY = ["dataset_id", "snapshot_id"]
# Sellers control the file name, so guard against path traversal out of the delivery's folder.
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"
_MAX_NAME_BYTES = 255
# Intermediate types that reader tasks return for fields with custom conversion rules.
_RAW_TYPES = {"timestamp": "struct<micros: bigint, text: string>", "bigint": "string"}


def relative_file_path(partition_columns: list[str]) -> Column:
    """Build a file's path relative to the root from its ``partition_columns`` and ``file_name``."""
    is_too_long = F.exists(
        F.split("file_name", "/"),
        lambda segment: F.octet_length(segment) > _MAX_NAME_BYTES,
    )
    hashed_name = F.when(
        F.col("file_name").rlike(_UNSAFE_PATH_PATTERN) | is_too_long,
        F.sha2("file_name", 256),
    )
    return F.concat(
        *(F.concat(F.lit(f"{key}="), key, F.lit("/")) for key in partition_columns),
        hashed_name.otherwise(F.col("file_name")),
    )


def _files(
    spark: SparkSession,
    root: str,
    partition_columns: list[str],
    wanted: DataFrame | None,
) -> DataFrame:
    """Return the partition values, ``file_name`` and ``path`` of the ``wanted`` files, or of all under ``root``."""
    filesystem = FileSystem(spark)
    if not filesystem.exists(root):
        raise FileNotFoundError(root)
    prefix = filesystem.qualified(root).rstrip("/") + "/"
    if wanted is not None:
        path = F.concat(F.lit(prefix), relative_file_path(partition_columns))
        return (
            wanted.select(*partition_columns, "file_name")
            .distinct()
            .withColumn("path", path)
        )
    path_pattern = (
        r"(?s)\A"
        + "".join(rf"{name}=(0|-?[1-9]\d*)/" for name in partition_columns)
        + "(.+)"
    )
    relative_path = F.substr("path", F.lit(len(prefix) + 1))
    *partition_strings, file_name = (
        F.regexp_extract(relative_path, path_pattern, group + 1)
        for group in range(len(partition_columns) + 1)
    )
    partition_values = (
        value.try_cast("bigint").alias(name)
        for value, name in zip(partition_strings, partition_columns)
    )
    return (
        list_files(spark, root)
        .select(*partition_values, file_name.alias("file_name"), "path")
        .dropna()
    )


def _read_records(files: DataFrame, fields: dict[str, str]) -> FileRows:
    """Read Parquet records with the type rules of JSON lines: a mistyped field is null and others are unaffected."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    return FileRows.of(
        *scan_records(files, schema),
        lambda fallback_files: _read_records_with_arrow(fallback_files, fields, schema),
    )


def _read_records_with_arrow(
    files: DataFrame, fields: dict[str, str], wanted: StructType
) -> FileRows:
    """Fall back to PyArrow for files that Spark's native reader cannot handle."""
    raw_schema = ", ".join(
        f"{name} {_RAW_TYPES.get(data_type, data_type)}"
        for name, data_type in fields.items()
    )
    rows, failures = read_files(
        files,
        ParquetRecordReader(piece_bytes(files.sparkSession), to_arrow_schema(wanted)),
        raw_schema,
    )

    def parse_field(name: str) -> Column:
        if fields[name] == "bigint":
            return parse_exact_long(name)
        return F.coalesce(
            F.timestamp_micros(f"{name}.micros"), parse_iso_timestamp(f"{name}.text")
        )

    return FileRows(
        rows.withColumns(
            {name: parse_field(name) for name in fields if fields[name] in _RAW_TYPES}
        ),
        failures,
    )


def read_subscription_files(
    spark: SparkSession, root: str, wanted: DataFrame | None = None
) -> FileRows:
    """Read JSON-lines files, numbering each file's lines from 0."""
    rows, failures = read_lines(_files(spark, root, ["event_revision"], wanted))
    return FileRows(rows.withColumnRenamed("number", "line_no"), failures)


def read_dataset_files(
    spark: SparkSession, root: str, wanted: DataFrame | None = None
) -> FileRows:
    """Read Parquet files with any schema, numbering each file's rows from 0. Unknown columns are ignored."""
    rows, failures = _read_records(
        _files(spark, root, _SNAPSHOT_KEY, wanted), RECORD_FIELDS
    )
    return FileRows(rows.withColumnRenamed("number", "row_no"), failures)


def read_dataset_folder(spark: SparkSession, folder: str) -> FileRows:
    """Read all Parquet files under ``folder``. Failures report the path in their ``file`` column.

    A record is identified by its own key columns. Missing values fall back to the partition folder names,
    the file name and the record's row number in the file.
    """
    files = list_files(spark, folder).selectExpr("path", "path as file")
    rows, failures = _read_records(files, RECORD_ORIGIN | RECORD_FIELDS)
    fallbacks = {
        name: F.regexp_extract("file", rf"(?s)\A.*/{name}=(-?\d+)/", 1).try_cast(
            "bigint"
        )
        for name in _SNAPSHOT_KEY
    }
    fallbacks |= {
        "file_name": F.substring_index("file", "/", -1),
        "row_no": F.col("number"),
    }
    origin_columns = (
        F.coalesce(name, fallbacks[name]).alias(name) for name in RECORD_ORIGIN
    )
    return FileRows(rows.select(*origin_columns, *RECORD_FIELDS), failures)
