"""Executor-side readers that divide a raw file into splits and read each split.

Spark's built-in readers take a folder and a single schema. Here file paths come from rows, any file name is allowed,
each file has its own schema, and a corrupt file must be reported instead of failing the job.
"""

import io
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Ship the task functions with the job so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compressed file extensions and their magic bytes.
_COMPRESSION_MAGIC_BYTES = {
    ".bz2": b"BZh",
    ".gz": b"\x1f\x8b",
    ".lz4": b"\x04\x22\x4d\x18",
    ".zst": b"\x28\xb5\x2f\xfd",
}
_HEAD_BYTES = 4
_CHUNK_BYTES = 4 << 20
_CHUNK_ROWS = 10_000


class FileSystemResolver:
    """Resolves a Hadoop path to a PyArrow file system and path, caching one client per file system."""

    def __init__(self):
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, remainder = path.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
        authority, _, relative_path = remainder.removeprefix("//").partition("/")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._systems[root_uri]
        return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def _is_compressed(filesystem: fs.FileSystem, path: str) -> bool:
    """Check both the extension and the magic bytes, since a file decompressed in transit may keep its name."""
    if (magic_bytes := _COMPRESSION_MAGIC_BYTES.get(path[path.rfind(".") :])) is None:
        return False
    with filesystem.open_input_file(path) as file:
        return file.read(len(magic_bytes)) == magic_bytes


def read_text_size_and_bounds(
    filesystem: fs.FileSystem, path: str
) -> tuple[int, bytes, bytes]:
    """Return a text file's uncompressed size, first bytes and last byte. Only compressed files are read in full."""
    if _is_compressed(filesystem, path):
        with filesystem.open_input_stream(path) as stream:
            head = last_chunk = stream.read(_HEAD_BYTES)
            size = len(head)
            while chunk := stream.read(_CHUNK_BYTES):
                size, last_chunk = size + len(chunk), chunk
            return size, head, last_chunk[-1:]
    with filesystem.open_input_file(path) as file:
        return (
            file.size(),
            file.read(_HEAD_BYTES),
            file.read_at(1, max(file.size() - 1, 0)),
        )


@dataclass(frozen=True)
class TextLineReader:
    """Reads text files. A split holds the lines that start within a byte range; compressed files are not splittable."""

    piece_bytes: int

    def pieces(self, filesystem: fs.FileSystem, path: str) -> list[tuple[int, int]]:
        with filesystem.open_input_file(path) as file:
            if _is_compressed(filesystem, path):
                return [(0, sys.maxsize)]
            return [
                (start, start + self.piece_bytes)
                for start in range(0, file.size(), self.piece_bytes)
            ]

    def read(
        self, filesystem: fs.FileSystem, path: str, start: int, stop: int
    ) -> Iterator[dict[str, pa.Array]]:
        with (
            filesystem.open_input_stream(path)
            if _is_compressed(filesystem, path)
            else filesystem.open_input_file(path)
        ) as raw_file:
            file = io.BufferedReader(raw_file, 1 << 16)
            if start:
                file.seek(start - 1)
                start += len(file.readline()) - 1
            while start < stop and (
                chunk := file.read(min(_CHUNK_BYTES, stop - start))
            ):
                if not chunk.endswith(b"\n"):
                    chunk += file.readline()
                start += len(chunk)
                yield {
                    "line": pc.split_pattern(
                        pa.array([chunk.removesuffix(b"\n")]), b"\n"
                    ).flatten()
                }


def is_string_type(data_type: pa.DataType) -> bool:
    return data_type in (pa.string(), pa.large_string(), pa.string_view())


def _get_struct_field(values: pa.Array, name: str) -> pa.Array:
    """Extract a field from each struct or map. Names must match exactly; duplicates resolve to the last occurrence."""
    if pa.types.is_struct(values.type) and (
        field_indices := values.type.get_all_field_indices(name)
    ):
        field_values = pc.struct_field(values, field_indices[-1])
    elif pa.types.is_map(values.type) and is_string_type(values.type.key_type):
        field_values = pc.map_lookup(
            values, pa.scalar(name, values.type.key_type), "last"
        )
    else:
        return pa.nulls(len(values))
    return (
        field_values.dictionary_decode()
        if pa.types.is_dictionary(field_values.type)
        else field_values
    )


def _conform_to_type(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Conform ``values`` to a string or struct-of-strings type, replacing values of any other type with null."""
    if pa.types.is_struct(target_type) and (
        pa.types.is_struct(values.type) or pa.types.is_map(values.type)
    ):
        child_arrays = [
            _conform_to_type(_get_struct_field(values, field.name), field.type)
            for field in target_type
        ]
        return pa.StructArray.from_arrays(
            child_arrays, fields=list(target_type), mask=values.is_null()
        )
    return (
        values.cast(target_type)
        if is_string_type(target_type) and is_string_type(values.type)
        else pa.nulls(len(values), target_type)
    )


def _number_to_string(values: pa.Array) -> pa.Array:
    is_number = any(
        predicate(values.type)
        for predicate in (
            pa.types.is_integer,
            pa.types.is_floating,
            pa.types.is_decimal,
        )
    )
    return (
        values.cast(pa.string()) if is_number else _conform_to_type(values, pa.string())
    )


def _to_epoch_micros(values: pa.Array, is_int96: bool) -> pa.Array:
    """Convert timezone-aware and legacy INT96 timestamps to epoch microseconds. Other values become null."""
    if not pa.types.is_timestamp(values.type) or not (values.type.tz or is_int96):
        return pa.nulls(len(values), pa.int64())
    ticks = values.cast(pa.int64()).fill_null(0).to_numpy()
    micros = (
        ticks // 1000
        if values.type.unit == "ns"
        else ticks * {"s": 10**6, "ms": 1000, "us": 1}[values.type.unit]
    )
    return pa.array(micros, mask=values.is_null().to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class ParquetRecordReader:
    """Reads Parquet files with any schema. A split is a range of row groups.

    For the ``wanted`` fields, strings and structs are returned as is, integers as the string form of any number,
    and timestamps as a struct of ``micros`` and ``text``. Values with an incompatible type in the file are null.
    """

    piece_bytes: int
    wanted: pa.Schema

    def pieces(self, filesystem: fs.FileSystem, path: str) -> list[tuple[int, int]]:
        with filesystem.open_input_file(path) as raw_file:
            num_row_groups = pq.read_metadata(raw_file).num_row_groups
            groups_per_split = max(
                1, num_row_groups * self.piece_bytes // raw_file.size()
            )
        return [
            (start, min(start + groups_per_split, num_row_groups))
            for start in range(0, num_row_groups, groups_per_split)
        ]

    def read(
        self, filesystem: fs.FileSystem, path: str, start: int, stop: int
    ) -> Iterator[dict[str, pa.Array]]:
        with filesystem.open_input_file(path) as raw_file, pq.ParquetFile(
            raw_file, coerce_int96_timestamp_unit="us"
        ) as file:
            int96_columns = {
                column.path for column in file.schema if column.physical_type == "INT96"
            }
            # If none of the requested columns exist, read the first column to get the row count.
            columns = [
                name for name in self.wanted.names if name in file.schema_arrow.names
            ]
            columns = columns or file.schema_arrow.names[:1]
            for batch in file.iter_batches(
                _CHUNK_ROWS, range(start, stop), columns, use_threads=False
            ):
                records = batch.to_struct_array()
                yield {
                    field.name: self._field(
                        _get_struct_field(records, field.name), field, int96_columns
                    )
                    for field in self.wanted
                }

    @staticmethod
    def _field(values: pa.Array, field: pa.Field, int96_columns: set[str]) -> pa.Array:
        if pa.types.is_timestamp(field.type):
            child_arrays = [
                _to_epoch_micros(values, field.name in int96_columns),
                _conform_to_type(values, pa.string()),
            ]
            return pa.StructArray.from_arrays(child_arrays, ["micros", "text"])
        return (
            _number_to_string(values)
            if pa.types.is_integer(field.type)
            else _conform_to_type(values, field.type)
        )
