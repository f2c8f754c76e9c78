"""A sink that publishes each batch's JSON payload as a separate file::

    <folder>/audience-<audience id>/job-<job id>-batch-<batch number>.json
    <folder>/_receipts/<write>.json

Each task attempt writes to its own hidden staging folder. Once all its files are staged, it renames each to the
batch's final path, unless that file already exists. Failed, retried and speculative attempts therefore leave no
partial or duplicate batches, and a published file is never modified. The commit records a receipt for the whole
write; commit and abort both delete the write's staged files. No payload passes through the driver.

Job ids are scoped to a state, so a folder must not be shared between states.
"""

import hashlib
import json
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from cohortcast.sources.file_readers import FileSystemResolver
from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.raw_files import coalesce_batches

# Pickle the writer and task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_KEY = ["audience_id", "job_id", "batch_no"]
_FILE_NAME_PATTERN = r"/job-(-?\d+)-batch-(\d+)\.json\z"
_MAX_AUDIENCE_FOLDER_LENGTH = 200
_PAYLOAD_SCHEMA = pa.schema(
    {"job_id": pa.int64(), "batch_no": pa.int64(), "payload": pa.string()}
)


def _audience_folder(audience_id: str) -> str:
    """Return an audience's folder name, using its percent-encoded id, or a hash if that is too long."""
    encoded_id = quote(audience_id, safe="")
    if len(encoded_id) > _MAX_AUDIENCE_FOLDER_LENGTH:
        encoded_id = hashlib.sha256(audience_id.encode()).hexdigest()
    return f"audience-{encoded_id}"


def payload_path(audience_id: str, job_id: int, batch_no: int) -> str:
    """Return a batch's file path relative to the output folder."""
    return f"{_audience_folder(audience_id)}/job-{job_id}-batch-{batch_no}.json"


@dataclass
class PayloadCommitMessage(WriterCommitMessage):
    """Counts of the batches that a task published (``new``) and skipped as already published (``found``)."""

    new: int
    found: int


@dataclass
class PayloadWriter(DataSourceArrowWriter):
    folder: str
    write_id: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> PayloadCommitMessage:
        filesystem, root = FileSystemResolver().locate(self.folder)
        attempt_dir = f"{root}/_drafts/{self.write_id}/{uuid.uuid4().hex}"
        target_paths = []
        filesystem.create_dir(attempt_dir)
        for record_batch in iterator:
            for batch_key, payload in zip(
                record_batch.select(_BATCH_KEY).to_pylist(), record_batch["payload"]
            ):
                with filesystem.open_output_stream(
                    f"{attempt_dir}/{len(target_paths)}"
                ) as staged_file:
                    staged_file.write(payload.as_buffer())
                target_paths.append(f"{root}/{payload_path(**batch_key)}")
        new_indices = [
            index
            for index, file_info in enumerate(filesystem.get_file_info(target_paths))
            if not file_info.is_file
        ]
        for index in new_indices:
            filesystem.create_dir(target_paths[index].rpartition("/")[0])
            filesystem.move(f"{attempt_dir}/{index}", target_paths[index])
        return PayloadCommitMessage(
            len(new_indices), len(target_paths) - len(new_indices)
        )

    def commit(self, messages: list[PayloadCommitMessage]) -> None:
        filesystem, root = FileSystemResolver().locate(self.folder)
        staging_dir = f"{root}/_drafts/{self.write_id}"
        receipts_dir = f"{root}/_receipts"
        counts = {
            "new": sum(message.new for message in messages),
            "found": sum(message.found for message in messages),
        }
        for folder in (staging_dir, receipts_dir):
            filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{staging_dir}/receipt") as receipt:
            receipt.write(json.dumps(counts).encode())
        filesystem.move(
            f"{staging_dir}/receipt", f"{receipts_dir}/{self.write_id}.json"
        )
        filesystem.delete_dir(staging_dir)

    def abort(self, messages: list[PayloadCommitMessage | None]) -> None:
        filesystem, root = FileSystemResolver().locate(self.folder)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(f"{root}/_drafts/{self.write_id}")


class PayloadDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cohortcast_payload_files"

    def writer(self, schema: StructType, overwrite: bool) -> PayloadWriter:
        if overwrite:
            raise ValueError("published batches are never replaced")
        return PayloadWriter(self.options["path"], uuid.uuid4().hex)


def publish_payloads(payloads: DataFrame, folder: str) -> None:
    """Publish each ``payload`` by ``audience_id``, ``job_id`` and ``batch_no``, skipping those already published."""
    spark = payloads.sparkSession
    spark.dataSource.register(PayloadDataSource)
    payloads.select(*_BATCH_KEY, "payload").write.save(
        FileSystem(spark).qualified(folder), PayloadDataSource.name(), "append"
    )


def _list_payload_files(
    audiences: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the ``path``, relative to ``folder``, of each file for the given audiences."""
    filesystem, root = FileSystemResolver().locate(folder)
    for audience_dir in (
        _audience_folder(audience_id)
        for batch in audiences
        for audience_id in batch["audience_id"].to_pylist()
    ):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{audience_dir}", allow_not_found=True)
        )
        if paths := [
            f"{audience_dir}/{entry.base_name}" for entry in entries if entry.is_file
        ]:
            yield pa.record_batch({"path": paths})


def _read_payload_files(
    files: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystemResolver().locate(folder)
    for file in (file for batch in files for file in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{file['path']}") as payload_file:
            yield pa.record_batch(
                [[file["job_id"]], [file["batch_no"]], [payload_file.read()]],
                _PAYLOAD_SCHEMA,
            )


def published_payloads(jobs: DataFrame, folder: str) -> DataFrame:
    """Return the ``job_id``, ``batch_no`` and ``payload`` of each file that ``jobs`` published to their audiences.

    Executors list the audience folders and read only the matching files, so the file listing stays distributed.
    """
    spark = jobs.sparkSession
    folder = FileSystem(spark).qualified(folder)
    # These rows are few but expensive to process, so set the partition count explicitly rather than by data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    audiences = (
        jobs.select("audience_id").distinct().repartition(num_partitions, "audience_id")
    )
    job_id, batch_no = (
        F.regexp_extract("path", _FILE_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    audience_files = audiences.mapInArrow(
        lambda batches: coalesce_batches(_list_payload_files(batches, folder)),
        "path string",
    )
    job_files = audience_files.withColumns(
        {"job_id": job_id, "batch_no": batch_no}
    ).join(jobs, "job_id", "left_semi")
    return job_files.repartition(num_partitions, "path").mapInArrow(
        lambda batches: coalesce_batches(_read_payload_files(batches, folder)),
        "job_id bigint, batch_no bigint, payload string",
    )
