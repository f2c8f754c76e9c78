"""Publishing batches as files. The payloads and corrupt files are synthetic test data."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cohortcast.plans import files
from cohortcast.plans.files import raw_file_delivery
from cohortcast.sources.delivery_files import (
    read_dataset_files,
    read_subscription_files,
)
from cohortcast.sources.payload_files import (
    PayloadWriter,
    PayloadCommitMessage,
    payload_path,
    publish_payloads,
    published_payloads,
)
from tests.support import (
    DATASET,
    make_command,
    delivery_event,
    device_line,
    job,
    rows,
    sha,
    make_snapshot_event,
)
from tests.test_files import make_devices_table, write_file


def read_folder_contents(folder: Path, pattern: str = "audience-*/*") -> dict[str, str]:
    return {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.glob(pattern)
        if file.is_file()
    }


def batch(number: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "audience_id": ["a"],
            "job_id": [1],
            "batch_no": [number],
            "payload": [f"é{number}"],
        }
    )


def test_retried_task_writes_each_batch_exactly_once(tmp_path):
    def failing_batches():
        yield batch(0)
        raise OSError("executor lost")

    writer = PayloadWriter(f"file:{tmp_path}", "write")
    with pytest.raises(OSError):
        writer.write(failing_batches())
    assert read_folder_contents(tmp_path) == {}
    message, duplicate_message = (writer.write(map(batch, range(2))) for _ in range(2))
    assert (message, duplicate_message) == (
        PayloadCommitMessage(2, 0),
        PayloadCommitMessage(0, 2),
    )
    writer.commit([message])
    assert read_folder_contents(tmp_path, "**/*") == {
        "audience-a/job-1-batch-0.json": "é0",
        "audience-a/job-1-batch-1.json": "é1",
        "_receipts/write.json": '{"new": 2, "found": 0}',
    }


def test_aborted_write_leaves_no_staged_files_and_retry_adds_missing_batches(
    spark, tmp_path
):
    def make_payloads(payload_expr: str):
        columns = [
            "'a' as audience_id",
            "id div 3 as job_id",
            "id % 3 as batch_no",
            f"{payload_expr} as payload",
        ]
        return spark.range(0, 6, numPartitions=2).selectExpr(*columns)

    with pytest.raises(PySparkException, match="disk full"):
        publish_payloads(
            make_payloads("if(id = 5, raise_error('disk full'), string(id))").coalesce(
                1
            ),
            str(tmp_path),
        )
    assert read_folder_contents(tmp_path, "**/*") == {}
    publish_payloads(make_payloads("string(id)").filter("job_id = 0"), str(tmp_path))
    publish_payloads(make_payloads("if(id < 3, 'changed', string(id))"), str(tmp_path))
    assert read_folder_contents(tmp_path) == {
        payload_path("a", *divmod(i, 3)): str(i) for i in range(6)
    }


def test_payload_path_prevents_path_traversal_via_audience_id():
    assert payload_path("../_é", -1, 2) == "audience-..%2F_%C3%A9/job--1-batch-2.json"
    assert (
        payload_path("x" * 999, 1, 2) == f"audience-{sha('x' * 999)}/job-1-batch-2.json"
    )


def test_delivery_interrupted_before_commit_publishes_each_batch_once(
    spark, deployment, tmp_path, monkeypatch
):
    deployment.add_customer()
    statuses = dict.fromkeys(("good", "bad"), "pending")
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), statuses),
        make_command(make_snapshot_event(2, 70), statuses),
    )
    deployment.add(
        "job_queue",
        job(1, 1, "good"),
        job(2, 1, "bad"),
        job(3, 2, "good", 70),
        job(4, 2, "bad", 70),
    )
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    write_file(
        raw_dir / "event_revision=1" / "good",
        f"{device_line('a')}\n\n \nnull\n{device_line('b')[:-1]}".encode(),
    )
    write_file(
        raw_dir / f"dataset_id={DATASET}" / "snapshot_id=70" / "good",
        make_devices_table("c", "d", "e"),
    )
    write_file(raw_dir / f"dataset_id={DATASET}" / "snapshot_id=70" / "bad", b"")

    def deliver():
        workspace = deployment.open(subscription_dir=raw_dir, dataset_dir=raw_dir)
        return raw_file_delivery(
            spark, workspace, payload_dir=str(output_dir), batch_size=2
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "published_payloads", lambda *_: 1 / 0)
        deliver()
    inodes = {file: file.stat().st_ino for file in output_dir.glob("audience-*/*")}
    assert rows(deliver()) == [
        (1, "ok", 2, 1, 2, sha("a\n")),
        (2, "missing_file", 0, 0, 0, ""),
        (3, "ok", 0, 2, 3, ",".join(map(sha, ("c\nd", "e")))),
        (4, "unreadable_file", 0, 0, 0, ""),
    ]
    assert inodes == {
        file: file.stat().st_ino for file in output_dir.glob("audience-*/*")
    }
    assert {
        name: json.loads(text)["data"]
        for name, text in read_folder_contents(output_dir).items()
    } == {
        "audience-aud-s/job-1-batch-0.json": [["a"], [""]],
        "audience-aud-c/job-3-batch-0.json": [["c"], ["d"]],
        "audience-aud-c/job-3-batch-1.json": [["e"]],
    }
    assert deployment.statuses() == dict.fromkeys(
        (1, 2), {"good": "delivered", "bad": "failed"}
    )


def test_tasks_list_and_read_payloads_only_for_requested_jobs(spark, tmp_path):
    batch_keys = [("../é", -1, 0), ("a", 3, 0), ("a", 3, 1), ("x" * 999, 4, 0)]
    for key in (*batch_keys, ("a", 2, 0)):
        write_file(tmp_path / payload_path(*key), f"é\n{key[1:]}".encode())
    job_keys = [("../é", -1), ("a", 3), ("x" * 999, 4), ("without files", 5)]
    payloads_df = published_payloads(
        spark.createDataFrame(job_keys, "audience_id string, job_id long"),
        str(tmp_path),
    )
    assert rows(payloads_df) == [(*key[1:], f"é\n{key[1:]}") for key in batch_keys]
    assert payloads_df.inputFiles() == []


def test_scan_includes_large_files_and_limits_small_file_paths(spark, tmp_path):
    sizes = {f"{n:03}": 1 + n % 3 for n in range(150)} | {"large": 10_000}
    expected = [
        (name, n, f"{name}{n:120}") for name, size in sizes.items() for n in range(size)
    ]
    for name, size in sizes.items():
        values = [f"{name}{n:120}" for n in range(size)]
        write_file(tmp_path / "event_revision=1" / name, "\n".join(values).encode())
        write_file(
            tmp_path / "dataset_id=1" / "snapshot_id=2" / name,
            make_devices_table(*values),
        )
    readers = {
        read_subscription_files: ("line_no", "line"),
        read_dataset_files: ("row_no", "apple_idfa.value"),
    }
    for reader, columns in readers.items():
        result = reader(spark, str(tmp_path))
        assert (
            rows(result.rows, "file_name", *columns) == expected
            and result.failures.isEmpty()
        )
        scanned_files = [
            Path(file).name
            for file in result.rows.inputFiles()
            if str(tmp_path) in file
        ]
        assert "large" in scanned_files and len(scanned_files) <= 101
