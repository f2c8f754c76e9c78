"""Helpers to build small test deployments and compare results with SQL. All IDs, names and tokens are synthetic."""

import hashlib
import json
import os
import time
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast import Workspace
from cohortcast.result_sql import build_result_sql
from cohortcast.sources.schemas import SCHEMAS
from cohortcast.workspace import TRIAL_RUN_TIME

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def uid(number: int) -> str:
    return str(uuid.UUID(int=0xABC << 64 | number))


PROFILE = uid(1)
SUBSCRIPTION = uid(2)
CONNECTION = uid(3)
DATASET = 50
SUBSCRIPTION_KEY = f"profile_{PROFILE}:subscription_{SUBSCRIPTION}"
CONNECTION_KEY = f"profile_{PROFILE}:connection_{CONNECTION}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    records = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def final_plan(executed_df: DataFrame) -> str:
    return (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes(executed_df: DataFrame) -> Iterator:
    """Yield the physical plan nodes of a DataFrame that has already been collected."""
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]


def sum_scan_metric(executed_df: DataFrame, folder: str, metric: str) -> int:
    """Sum a metric over the Parquet scans whose path contains ``folder``."""
    scans = (
        node
        for node in plan_nodes(executed_df)
        if node.nodeName().startswith("Scan parquet")
    )
    matching_scans = (
        scan
        for scan in scans
        if folder in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply(metric).value() for scan in matching_scans)


def count_scanned_rows(df: DataFrame, folder: str) -> int:
    """Execute a DataFrame and return the number of rows scanned from the tables in ``folder``."""
    df.collect()
    return sum_scan_metric(df, folder, "numOutputRows")


def sql_result(
    data_dir: Path, job_name: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(
            f"WITH result AS ({build_result_sql(job_name)}) {query}"
        ).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""

    def sort_rows(table: pa.Table) -> list[tuple]:
        records = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            records,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


class Deployment:
    """Test deployment whose state persists across runs. Input tables start empty; each ``add`` appends one file."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.data_dir = folder / "data"
        self._landed_at = 0.0
        for table in SCHEMAS:
            (self.data_dir / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *records: dict) -> None:
        self.add_table(
            table,
            pa.Table.from_pylist(
                records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            ),
        )

    def add_table(self, table: str, data: pa.Table) -> None:
        staging_path = self.folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(data, staging_path)
        # Streams read files in mtime order. File system timestamps are too coarse, so force increasing values.
        self._landed_at = max(self._landed_at + 0.01, time.time())
        os.utime(staging_path, (self._landed_at, self._landed_at))
        staging_path.rename(self.data_dir / f"{table}.parquet" / staging_path.name)

    def open(self, **options) -> Workspace:
        """Open a new workspace on the existing data and state, as after a process restart."""
        options = {
            "state_dir": self.folder / "state",
            "run_time": TRIAL_RUN_TIME,
        } | options
        return Workspace(self.spark, self.data_dir, **options)

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, self.open(), **options)

    def crash(self, streaming_job, after_commits: int = 1, **options) -> None:
        """Fail a streaming job after ``after_commits`` store commits, before Spark checkpoints the last one."""
        workspace = self.open()
        commit = workspace.store.commit
        remaining = count(after_commits - 1, -1)
        workspace.store.commit = lambda **changes: (
            commit(**changes),
            1 / next(remaining),
        )[0]
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            streaming_job(self.spark, workspace, **options)

    def add_sample(self, sample_dir: Path, *excluded_tables: str) -> None:
        for table in SCHEMAS.keys() - set(excluded_tables):
            self.add_table(table, pq.read_table(sample_dir / f"{table}.parquet"))

    def check(self, job) -> pa.Table:
        """Run a job on fresh state and assert that the result matches its reference SQL."""
        result = job(self.spark, str(self.data_dir)).toArrow()
        assert_same_table(result, sql_result(self.data_dir, job.__name__))
        return result

    def statuses(self) -> dict[int, dict]:
        status_rows = rows(
            self.open().table("delivery_commands"), "event_revision", "status"
        )
        return {
            revision: json.loads(status).get("files")
            for revision, status in status_rows
        }

    def add_customer(
        self, *, with_settings: bool = True, quick_settings: dict | None = None
    ) -> None:
        """Add one profile with an ad account, two audiences, a subscription and a connection."""
        self.add("stored_profiles", make_stored_profile())
        self.add(
            "api_objects",
            {
                "object_id": "7",
                "kind": "ad_account",
                "business": {"id": "8", "name": "Shop"},
                "user_ids": ["u"],
            },
            *(
                {"object_id": name, "kind": "custom_audience", "account_id": "7"}
                for name in ("aud-s", "aud-c")
            ),
        )
        connection = {
            "connection_id": CONNECTION,
            "profile_id": PROFILE,
            "dataset_id": DATASET,
        }
        self.add(
            "dataset_connections",
            connection | {"quick_settings": json.dumps(quick_settings)},
        )
        if with_settings:
            self.add(
                "delivery_settings",
                settings(SUBSCRIPTION_KEY, "aud-s"),
                settings(CONNECTION_KEY, "aud-c"),
            )


def make_stored_profile(**overrides) -> dict:
    text_fields = dict.fromkeys(
        ("ad_account_name", "business_id", "business_name", "user_name"), "x"
    )
    timestamps = dict.fromkeys(("created_at", "updated_at", "token_issued_at"), START)
    ids = {
        "profile_id": PROFILE,
        "ad_account_id": "act_7",
        "company_id": 1,
        "user_id": "u",
        "token_encrypted": b"\xab",
    }
    return text_fields | timestamps | ids | overrides


def settings(settings_id: str, audience_id: str) -> dict:
    return {
        "settings_id": settings_id,
        "audience_id": audience_id,
        "created_at": START,
        "updated_at": START,
    }


def event(revision: int, payload_type: str, when: datetime = START, **payload) -> dict:
    return {
        "revision": revision,
        "event_time": when,
        "payload_type": payload_type,
        "payload": json.dumps(payload),
    }


def delivery_event(revision: int, **members) -> dict:
    ids = {
        "profileId": PROFILE,
        "subscriptionId": SUBSCRIPTION,
        "transactionBatchId": uid(9),
    }
    return event(revision, "PerformDelivery", **ids | members)


def make_snapshot_event(revision: int, snapshot_id: int) -> dict:
    return event(
        revision, "snapshot-appended", connection_id=CONNECTION, snapshot_id=snapshot_id
    )


def make_command(event_row: dict, file_statuses: dict[str, str]) -> dict:
    return {
        "event_revision": event_row["revision"],
        "payload": json.dumps(
            {
                "payload_type": event_row["payload_type"],
                "payload": json.loads(event_row["payload"]),
            }
        ),
        "settings_id": (
            SUBSCRIPTION_KEY
            if event_row["payload_type"] == "PerformDelivery"
            else CONNECTION_KEY
        ),
        "status": json.dumps({"type": "processing_files", "files": file_statuses}),
        "created_at": START,
        "updated_at": START,
    }


def job(job_id: int, revision: int, file: str, snapshot_id: int | None = None) -> dict:
    return {
        "job_id": job_id,
        "payload": json.dumps(
            {"event_revision": revision, "file": file, "snapshot_id": snapshot_id}
        ),
    }


def make_listing_entry(
    entry_id: int, file: str, when: datetime = START, **owner_fields
) -> dict:
    return {"entry_id": entry_id, "file_name": file, "file_time": when, **owner_fields}


def device_line(device: str) -> str:
    return json.dumps({"data": {"apple_idfa": {"value": device}}})


def lines(revision: int, file: str, *texts: str) -> list[dict]:
    return [
        {"event_revision": revision, "file_name": file, "line_no": n, "line": text}
        for n, text in enumerate(texts)
    ]


def make_device_rows(snapshot_id: int, file: str, *devices: str) -> list[dict]:
    file_key = {"dataset_id": DATASET, "snapshot_id": snapshot_id, "file_name": file}
    return [
        file_key | {"row_no": n, "apple_idfa": {"value": device}}
        for n, device in enumerate(devices)
    ]


def make_metric_point(
    minute: int, value: float | None, stage: str = "prod", delay: float = 0
) -> dict:
    timestamps = {
        "ts": at(minutes=minute),
        "ingested_at": at(minutes=minute, seconds=delay),
    }
    return {
        "stage": stage,
        "metric_name": "QueueSize",
        "metric_value": value,
        "unit": "Count",
    } | timestamps


def request(log_id: int, minute: float, status: int) -> dict:
    when = at(minutes=minute)
    return log(
        log_id,
        when,
        "access",
        requestTime=f"{when:%d/%b/%Y:%H:%M:%S} +0000",
        status=str(status),
    )


def log(
    log_id: int, when: datetime, group: str = "worker", stage: str = "prod", **members
) -> dict:
    row = {
        "log_id": log_id,
        "stage": stage,
        "log_group": group,
        "logged_at": when,
        "ingested_at": when,
    }
    return row | {"line": json.dumps(members)}
