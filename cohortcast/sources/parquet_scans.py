"""Read Parquet files with heterogeneous schemas using Spark's native reader.

Footers are read on the executors, and files whose requested fields have the same types share a scan. Row numbers come
from the scan's row index, so they need no count or shuffle. Spark cannot report which file failed a scan, so a
validation scan that ignores corrupt files first finds those whose row counts match their footers.

The remaining files are returned to the caller: missing and corrupt files, files with names or types that Spark rejects,
and the small files of a large listing, since Spark looks up and tracks every file of a scan on the driver.
"""

import sys
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from cohortcast.functions.instants import parse_iso_timestamp
from cohortcast.functions.strict_json import parse_exact_long
from cohortcast.sources.file_readers import FileSystemResolver, is_string_type
from cohortcast.sources.raw_files import (
    UNSUPPORTED_PATH_PATTERN,
    SCANNED_FILES,
    select_files_for_native_scan,
)
from cohortcast.sources.scratch import materialize

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SCAN_SCHEMAS = 64

_SMALL_FILE_ROWS = 10_000
_ARROW_TO_SPARK_NUMERIC_TYPES = {
    "int8": "byte",
    "int16": "short",
    "int32": "int",
    "int64": "long",
    "float": "float",
    "double": "double",
}


def _resolve_read_type(
    kind: pa.DataType, target_type: pa.DataType, is_int96: bool = False
) -> str | None:
    """Return the Spark type to read a field as, or None if the field cannot hold a ``target_type`` value.

    Raises ``NotImplementedError`` if the types are compatible but Spark would not read the values accurately.
    """
    kind = kind.value_type if pa.types.is_dictionary(kind) else kind
    if pa.types.is_struct(target_type):
        if pa.types.is_map(kind):
            raise NotImplementedError(kind)
        return (
            f"struct<{fields_ddl}>"
            if pa.types.is_struct(kind)
            and (fields_ddl := _build_read_schema(kind, target_type))
            else None
        )
    if is_string_type(kind):
        return "string"
    if (
        pa.types.is_timestamp(target_type)
        and pa.types.is_timestamp(kind)
        and (kind.tz or is_int96)
    ):
        if kind.unit == "ns" and not is_int96:
            raise NotImplementedError(kind)
        return "timestamp"
    if pa.types.is_integer(target_type):
        if (
            pa.types.is_decimal(kind)
            or pa.types.is_unsigned_integer(kind)
            or pa.types.is_float16(kind)
        ):
            raise NotImplementedError(kind)
        return _ARROW_TO_SPARK_NUMERIC_TYPES.get(str(kind))
    return None


def _build_read_schema(
    found: pa.Schema | pa.StructType,
    target_schema: pa.Schema | pa.StructType,
    legacy: tuple[str, ...] = (),
) -> str:
    """Build the read schema as DDL. Spark is case-insensitive, so target fields with ambiguous matches are rejected."""
    present_fields = [field for field in target_schema if field.name in found.names]
    source_names = [name.lower() for name in found.names]
    if any(source_names.count(field.name) > 1 for field in present_fields):
        raise NotImplementedError(source_names)
    read_types = {
        field.name: _resolve_read_type(
            found.field(field.name).type, field.type, field.name in legacy
        )
        for field in present_fields
    }
    return ", ".join(
        f"{name} {data_type}" for name, data_type in read_types.items() if data_type
    )


def _read_footers(paths: pa.Array, target_schema: pa.Schema) -> pa.Array:
    resolver = FileSystemResolver()

    def read_footer(path: str) -> tuple[str, int] | None:
        filesystem, fs_path = resolver.locate(path)
        try:
            with filesystem.open_input_file(fs_path) as source, pq.ParquetFile(
                source
            ) as parquet_file:
                int96_cols = tuple(
                    column.path
                    for column in parquet_file.schema
                    if column.physical_type == "INT96"
                )
                return (
                    _build_read_schema(
                        parquet_file.schema_arrow, target_schema, int96_cols
                    ),
                    parquet_file.metadata.num_rows,
                )
        except (OSError, pa.ArrowException, NotImplementedError):
            return None

    return pa.array(
        map(read_footer, paths.to_pylist()),
        pa.struct({"layout": pa.string(), "rows": pa.int64()}),
    )


def _cast_field(field: StructField, read_schema: StructType) -> Column:
    """Cast a scanned field to its target type, using the same rules as for a value in a JSON line."""
    if field.name not in read_schema.names:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    source_type = read_schema[field.name].dataType
    if source_type == field.dataType:
        return value
    if field.dataType == TimestampType():
        return parse_iso_timestamp(field.name)
    if field.dataType == LongType():
        return parse_exact_long(f"string({field.name})")
    nested_fields = (
        (value[name] if name in source_type.names else F.lit(None)).alias(name)
        for name in field.dataType.names
    )
    return F.when(value.isNotNull(), F.struct(*nested_fields)).cast(field.dataType)


def _build_scans(
    spark: SparkSession, files: list[Row], **options: bool
) -> list[DataFrame]:
    paths_by_schema = defaultdict(list)
    for file in files:
        paths_by_schema[file.layout].append(file.path)
    return [
        spark.read.load(paths_by_schema[schema], "parquet", schema, **options)
        for schema in list(paths_by_schema)[:MAX_SCAN_SCHEMAS]
    ]


def _find_readable_files(spark: SparkSession, files: list[Row]) -> dict[str, str]:
    """Map the path of each fully readable file to the URI that a scan reports for it."""
    validation_scans = _build_scans(
        spark, files, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    # Hashing forces the scan to decode every column.
    row_hashes = reduce(
        DataFrame.union,
        (
            scan.selectExpr("_metadata.file_path as uri", "hash(*) as hash")
            for scan in validation_scans
        ),
    )
    expected_counts = {file.path: file.rows for file in files}
    actual_counts = row_hashes.groupBy("uri").agg(F.count("*"), F.max("hash")).collect()
    return {
        unquote(uri): uri
        for uri, count, _ in actual_counts
        if expected_counts.get(unquote(uri)) == count
    }


def scan_records(
    files: DataFrame, target_schema: StructType
) -> tuple[DataFrame | None, DataFrame]:
    """Scan the ``files`` that Spark can read by ``path``. Return their rows (None if there are none) and the remaining files.

    Each row has its file's other columns, its zero-based ``number`` within the file, and the ``target_schema`` fields.
    """
    spark = files.sparkSession
    arrow_schema = to_arrow_schema(target_schema)
    footer_udf = F.arrow_udf(
        lambda paths: _read_footers(paths, arrow_schema), "layout string, rows bigint"
    ).asNondeterministic()
    repartitioned_files = files.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    footers = materialize(
        repartitioned_files.withColumn("footer", footer_udf("path")).select(
            *files.columns, "footer.*"
        )
    )
    supported_files = footers.where("layout != '' and rows > 0").where(
        ~F.col("path").rlike(UNSUPPORTED_PATH_PATTERN)
    )
    largest_files = (
        select_files_for_native_scan(supported_files, "rows", _SMALL_FILE_ROWS)
        .orderBy(F.desc("rows"), "path")
        .limit(SCANNED_FILES)
        .collect()
    )
    pending_files = footers.where("rows is distinct from 0").select(*files.columns)
    if not largest_files or not (uris := _find_readable_files(spark, largest_files)):
        return None, pending_files
    scans = _build_scans(spark, [file for file in largest_files if file.path in uris])
    metadata_cols = [
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.row_index").alias("number"),
    ]
    typed_scans = (
        scan.select(
            *metadata_cols,
            *(
                _cast_field(field, scan.schema).alias(field.name)
                for field in target_schema
            ),
        )
        for scan in scans
    )
    readable_files = spark.createDataFrame(
        pa.table({"path": list(uris), "uri": list(uris.values())})
    )
    # Safe to broadcast: at most SCANNED_FILES rows.
    rows = reduce(DataFrame.union, typed_scans).join(
        F.broadcast(pending_files.join(readable_files, "path")), "uri"
    )
    return rows.select(
        *files.drop("path").columns, "number", *target_schema.names
    ), pending_files.join(readable_files, "path", "left_anti")
