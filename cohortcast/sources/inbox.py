"""A file-based queue through which other processes submit jobs to a state's single writer process::

    state_dir/inbox/jobs/<id>/*.parquet
    state_dir/inbox/tickets/<number>.json

A submission writes its jobs and then creates the next ticket, which references them. Only one concurrent submitter
can claim a given ticket number, so the sequence has no gaps and the worker only needs to track the next number.
"""

import json
import uuid
from contextlib import suppress
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from cohortcast.sources.filesystem import FileSystem

_JOB_SCHEMA = "event_revision bigint, file_name string, payload string"


class Inbox:
    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._files = FileSystem(spark)
        self._job_dir = f"{state_dir}/inbox/jobs"
        self.ticket_dir = f"{state_dir}/inbox/tickets"

    def submit(self, jobs: DataFrame, request_id: str | None = None) -> int:
        """Submit jobs and return their ticket number. Resubmitting a ``request_id`` returns its existing ticket number."""
        folder = None
        for ticket_number in count():
            if not self._has(ticket_number):
                folder = folder or self._write(jobs)
                with suppress(FileExistsError):
                    self._files.publish_text(
                        self._path(ticket_number),
                        json.dumps({"folder": folder, "request": request_id}),
                    )
                    return ticket_number
            if (
                request_id is not None
                and self._ticket(ticket_number)["request"] == request_id
            ):
                return ticket_number

    def numbers(self, start: int) -> list[int]:
        """Return the existing ticket numbers from ``start`` onward."""
        return list(takewhile(self._has, count(start)))

    def jobs(self, ticket_number: int) -> DataFrame:
        return self._spark.read.schema(_JOB_SCHEMA).parquet(
            f"{self._job_dir}/{self._ticket(ticket_number)['folder']}"
        )

    def _write(self, jobs: DataFrame) -> str:
        folder = uuid.uuid4().hex
        jobs.write.parquet(f"{self._job_dir}/{folder}")
        return folder

    def _path(self, ticket_number: int) -> str:
        return f"{self.ticket_dir}/{ticket_number:012d}.json"

    def _has(self, ticket_number: int) -> bool:
        return self._files.exists(self._path(ticket_number))

    def _ticket(self, ticket_number: int) -> dict:
        return json.loads(self._files.read_text(self._path(ticket_number)))
