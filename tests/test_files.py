"""Tests for reading directories of raw files. The corrupt files are synthetic test data."""

import gzip
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortcast.operators.delivery import build_job_payloads
from cohortcast.plans import logs
from cohortcast.plans.delivery import load_delivery_inputs, queue_drain
from cohortcast.plans.logs import access_requests, log_records
from cohortcast.plans.members import (
    dataset_json_export,
    line_validation,
    mixed_schema_ingest,
)
from cohortcast.plans.queue import validate_queue
from cohortcast.sources import parquet_scans
from cohortcast.sources.delivery_files import (
    read_dataset_files,
    read_subscription_files,
)
from tests.support import (
    DATASET,
    START,
    make_command,
    delivery_event,
    device_line,
    final_plan,
    job,
    plan_nodes,
    rows,
    sha,
    make_snapshot_event,
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_file(path: Path, content: bytes | pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(content, path, row_group_size=200)


def make_devices_table(*values) -> pa.Table:
    return pa.table(
        {"unknown": values, "apple_idfa": [{"value": value} for value in values]}
    )


def test_json_line_order_is_preserved_across_splits(spark, tmp_path, small_splits):
    large_file_lines = [f"line {n} é" for n in range(2000)]
    files = {
        "a b+c%20,é.json": "\n".join(large_file_lines).encode(),
        "windows": b"x\r\n\r\ny\r\n",
        "marked": b"\xef\xbb\xbfx\ny\xff\n",
        "empty": b"",
        "packed.gz": gzip.compress(b"x\ny"),
        "cut.gz": gzip.compress("\n".join(large_file_lines).encode())[:999],
    }
    for name, content in files.items():
        write_file(tmp_path / "event_revision=5000000000" / name, content)
    write_file(tmp_path / "event_revision=2.tmp" / "stray", b"1")
    result = read_subscription_files(spark, str(tmp_path))
    assert result.rows.filter("event_revision != 5000000000").isEmpty()
    assert rows(
        result.rows.filter("event_revision = 5000000000"),
        "file_name",
        "line_no",
        "line",
    ) == [
        *(("a b+c%20,é.json", n, line) for n, line in enumerate(large_file_lines)),
        *(("marked", 0, "\ufeffx"), ("marked", 1, "y\ufffd")),
        *(("packed.gz", 0, "x"), ("packed.gz", 1, "y")),
        *(("windows", 0, "x\r"), ("windows", 1, "\r"), ("windows", 2, "y\r")),
    ]
    assert rows(result.failures, "file_name", "failure") == [
        ("cut.gz", "unreadable_file")
    ]


def test_parquet_row_order_is_preserved_and_missing_columns_are_null(
    spark, tmp_path, small_splits
):
    snapshot_dir = tmp_path / "dataset_id=1" / "snapshot_id=2"
    write_file(snapshot_dir / "a b.parquet", make_devices_table(*map(str, range(2000))))
    write_file(snapshot_dir / "empty.parquet", make_devices_table("x").slice(0, 0))
    write_file(snapshot_dir / "junk.parquet", b"PAR1 no footer PAR1")
    write_file(
        snapshot_dir / "torn.parquet",
        bytes(2000) + (snapshot_dir / "a b.parquet").read_bytes()[2000:],
    )
    result = read_dataset_files(spark, str(tmp_path))
    assert rows(
        result.rows, "file_name", "row_no", "apple_idfa.value", "birthdate"
    ) == [("a b.parquet", n, str(n), None) for n in range(2000)]
    assert rows(result.failures, "file_name") == [("junk.parquet",), ("torn.parquet",)]


def test_mismatched_field_types_are_read_as_json_values_without_rejecting_file(
    deployment, tmp_path
):
    birthdate = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    all_null = (None, None, None)
    schema_cases = {
        "nanoseconds": (
            "birthdate",
            pa.array([-1], pa.timestamp("ns", "UTC")),
            ("31", "1969", None),
        ),
        "legacy": ("birthdate", [birthdate], ("31", "1969", None)),
        "text": ("birthdate", ["1970-01-01T00:30:00+01:00"], ("31", "1969", None)),
        "date": ("birthdate", [date(1969, 12, 31)], all_null),
        "zoneless": ("birthdate", [birthdate.replace(tzinfo=None)], all_null),
        "double": ("birth_year", [1999.0], (None, "1999", None)),
        "decimal": ("birth_year", [Decimal("1999.00")], (None, "1999", None)),
        "coded": (
            "birth_year",
            pa.array(["1999"]).dictionary_encode(),
            (None, "1999", None),
        ),
        "fraction": ("birth_year", [1999.5], all_null),
        "list": ("birth_year", [[1999]], all_null),
        "plain": ("hl7_gender", ["male"], all_null),
        "number": ("hl7_gender", [{"gender": 1}], all_null),
        "renamed": ("HL7_gender", [{"gender": "male"}], all_null),
        "map": (
            "hl7_gender",
            pa.array([{"gender": "male"}], pa.map_(pa.string(), pa.string())),
            (None, None, "m"),
        ),
    }
    snapshot_dir = tmp_path / "rows" / "dataset_id=1" / "snapshot_id=2"
    write_file(snapshot_dir / "junk", b"junk")
    for name, (column, values, _) in schema_cases.items():
        table = make_devices_table(name).append_column(column, pa.array(values))
        pq.write_table(
            table, snapshot_dir / name, use_deprecated_int96_timestamps=name == "legacy"
        )
    members_df = deployment.run(mixed_schema_ingest, folder=str(tmp_path / "rows"))
    assert rows(
        members_df,
        "maid",
        "file_name",
        "snapshot_id",
        "row_no",
        "birth_day",
        "birth_year",
        "gender",
    ) == [
        (name, name, 2, 0, *(value and sha(value) for value in schema_cases[name][2]))
        for name in sorted(schema_cases)
    ]
    assert rows(deployment.open().store.output("unreadable_files")) == [
        (f"file:{snapshot_dir}/junk", "unreadable_file")
    ]


def test_native_parquet_scan_avoids_python_workers_and_matches_fallback_reader(
    spark, tmp_path, monkeypatch
):
    snapshot_dir = tmp_path / "dataset_id=1" / "snapshot_id=2"
    write_file(
        snapshot_dir / "a b+c%20,é",
        make_devices_table("a", "b").append_column(
            "birth_year", pa.array([1999, None], pa.int16())
        ),
    )
    write_file(
        snapshot_dir / "sub" / "text",
        pa.table(
            {"birthdate": ["2001-02-03T04:05:06Z"], "unique_id": [{"value": "v"}]}
        ),
    )
    native_df = read_dataset_files(spark, str(tmp_path)).rows
    native_rows = rows(native_df)
    assert len(native_rows) == 3 and "Arrow" not in final_plan(native_df)
    for limit in (0, 1):
        monkeypatch.setattr(parquet_scans, "SCANNED_FILES", limit)
        assert (
            rows(read_dataset_files(spark, str(tmp_path)).rows, *native_df.columns)
            == native_rows
        )


@pytest.mark.parametrize("absent", [10, 30_000])
def test_reads_only_requested_files_regardless_of_request_size(spark, tmp_path, absent):
    names = ["ok.json", "_u.json", ".d.json", "sub/b é*.json"]
    for dir_suffix in ("1", "2", "2.tmp", "1/old"):
        for name in names:
            write_file(
                tmp_path / f"event_revision={dir_suffix}" / name,
                f"{dir_suffix}/{name}\n".encode(),
            )
    write_file(tmp_path / "event_revision=1" / "empty", b"")
    requested_files = [
        (1, name)
        for name in (*names, "ok.json", "empty", "../event_revision=2/ok.json", "old")
    ]
    requested_df = spark.createDataFrame(
        requested_files, "event_revision long, file_name string"
    )
    requested_df = requested_df.union(spark.range(absent).selectExpr("2", "string(id)"))
    result = read_subscription_files(spark, str(tmp_path), requested_df)
    assert rows(result.rows) == [(1, name, 0, f"1/{name}") for name in sorted(names)]
    assert rows(result.failures.groupBy("event_revision", "failure").count()) == [
        (1, "missing_file", 1),
        (1, "unreadable_file", 1),
        (2, "missing_file", absent),
    ]


def test_every_data_file_is_counted_or_reported_as_unreadable(
    spark, deployment, tmp_path
):
    files = {
        "ok.json": b"1\n{",
        "_u.json": b"1",
        ".d/plain.gz": b"1\n",
        "cut.gz": gzip.compress(b"1\n" * 999)[:-12],
    }
    for name, content in (files | {"_SUCCESS": b"", ".ok.json.crc": b"crc"}).items():
        write_file(tmp_path / "raw" / "event_revision=1" / name, content)
    workspace = deployment.open(subscription_dir=tmp_path / "raw")
    line_counts = rows(
        line_validation(spark, workspace), "file_name", "kept", "dropped"
    )
    assert line_counts == [(".d/plain.gz", 1, 0), ("_u.json", 1, 0), ("ok.json", 1, 1)]
    unreadable_files = rows(workspace.store.output("unreadable_files"))
    assert unreadable_files == [
        (f"file:{tmp_path}/raw/event_revision=1/cut.gz", "unreadable_file")
    ]


def test_gapless_parquet_rows_produce_same_batches_with_one_member_shuffle(
    spark, deployment, tmp_path, small_splits
):
    deployment.add_customer()
    deployment.add("delivery_commands", make_command(make_snapshot_event(2, 70), {}))
    deployment.add("job_queue", job(1, 2, "a", 70), job(2, 2, "a", 70))
    write_file(
        tmp_path / "raw" / f"dataset_id={DATASET}" / "snapshot_id=70" / "a",
        make_devices_table(*map(str, range(2000))),
    )
    workspace = deployment.open(dataset_dir=tmp_path / "raw")
    inputs = load_delivery_inputs(workspace, validate_queue(workspace), ["dataset"])
    gapless_df, baseline_df = (
        build_job_payloads(*inputs, batch_size=700, gapless_rows=gapless)
        for gapless in (True, False)
    )
    assert len(rows(gapless_df)) == 6 and rows(gapless_df) == rows(baseline_df)
    for payloads_df, expected_shuffles in ((gapless_df, 1), (baseline_df, 2)):
        exchange_schemas = (
            node.schema().toString()
            for node in plan_nodes(payloads_df)
            if node.nodeName() == "Exchange"
        )
        # Partially aggregated members are shuffled in the aggregation buffer.
        assert (
            sum("(maid," in schema or "(buf," in schema for schema in exchange_schemas)
            == expected_shuffles
        )


def test_delivery_from_raw_files_does_not_persist_plaintext_names(
    spark, deployment, tmp_path
):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {}),
        make_command(make_snapshot_event(2, 70), {}),
    )
    deployment.add("job_queue", job(1, 1, "a"), job(2, 2, "a", 70))
    person = {"person_name": {"given_name": "quentinella"}}
    write_file(
        tmp_path / "raw" / "event_revision=1" / "a",
        json.dumps({"data": person}).encode(),
    )
    write_file(
        tmp_path / "raw" / f"dataset_id={DATASET}" / "snapshot_id=70" / "a",
        pa.Table.from_pylist([person]),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())

    workspace = deployment.open(
        subscription_dir=tmp_path / "raw", dataset_dir=tmp_path / "raw"
    )
    queue_drain(spark, workspace)
    output_dirs = [
        *(set(checkpoint_dir.iterdir()) - existing_dirs),
        deployment.folder / "state",
    ]
    written = str(
        [
            pq.read_table(file).to_pylist()
            for output_dir in output_dirs
            for file in output_dir.rglob("part-*.parquet")
        ]
    )
    assert written.count(sha("quentinella")) == 2 and "quentinella" not in written


def test_json_export_is_sorted_by_source_file_and_row(spark, sample_dir):
    files = sorted(
        dataset_json_export(spark, str(sample_dir.with_name("sf0.1"))).inputFiles()
    )
    exported_lines = (
        line
        for file in files
        for line in Path(urlparse(file).path).read_bytes().splitlines()
    )
    source_keys = [tuple(json.loads(line).values())[:4] for line in exported_lines]
    assert len(source_keys) > 10_000 and source_keys == sorted(source_keys)


def test_missing_or_corrupt_file_does_not_block_other_jobs(spark, deployment, tmp_path):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), dict.fromkeys(("good", "gone"), "pending")),
        make_command(
            make_snapshot_event(2, 70), dict.fromkeys(("good", "junk"), "pending")
        ),
    )
    deployment.add(
        "job_queue",
        job(1, 1, "good"),
        job(2, 1, "gone"),
        job(3, 2, "good", 70),
        job(4, 2, "junk", 70),
    )
    write_file(
        tmp_path / "lines" / "event_revision=1" / "good",
        f"{device_line('a')}\n{{\n{device_line('b')}".encode(),
    )
    snapshot_dir = tmp_path / "rows" / f"dataset_id={DATASET}" / "snapshot_id=70"
    write_file(snapshot_dir / "good", make_devices_table("c"))
    write_file(snapshot_dir / "junk", b"junk")

    workspace = deployment.open(
        subscription_dir=tmp_path / "lines", dataset_dir=tmp_path / "rows"
    )
    queue_drain(spark, workspace)
    assert rows(workspace.store.output("payloads"), "job_id", "payload") == [
        (1, '{"schema":["MADID"],"data":[["a"],["b"]]}'),
        (3, '{"schema":["MADID"],"data":[["c"]]}'),
    ]
    assert rows(workspace.store.output("failed_jobs"), "job_id", "reason") == [
        (2, "missing_file"),
        (4, "unreadable_file"),
    ]
    assert deployment.statuses() == {
        1: {"good": "delivered", "gone": "failed"},
        2: {"good": "delivered", "junk": "failed"},
    }


def test_log_files_are_parsed_and_loaded_incrementally(
    deployment, tmp_path, monkeypatch
):
    line = json.dumps(
        {
            "@timestamp": "2025-03-03T01:00:00.000+01:00",
            "level": "INFO",
            "message": "up",
        }
    )
    write_file(
        tmp_path / "worker" / "day" / "1.log", f"{line}\n{line}\nplain text\n".encode()
    )
    write_file(
        tmp_path / "access" / "1.log",
        b'{"requestTime": "03/Mar/2025:02:00:00 +0200", "status": "503", "ip": "-"}',
    )

    records_df = deployment.run(
        log_records, log_dir=str(tmp_path / "worker"), stage="dev"
    )
    assert rows(records_df, "stage", "is_json", "message") == [
        ("dev", False, None),
        *[("dev", True, "up")] * 2,
    ]
    assert records_df.filter("is_json").toArrow()["logged_at"].to_pylist() == [
        START,
        START,
    ]
    (request,) = (
        deployment.run(access_requests, log_dir=str(tmp_path / "access"))
        .toArrow()
        .to_pylist()
    )
    assert (request["request_time"], request["status"], request["ip"]) == (
        START,
        503,
        None,
    )

    write_file(tmp_path / "worker" / "day" / "0.log", b"a later file")
    files_read = []
    original_read = logs.read_log_files
    monkeypatch.setattr(
        logs,
        "read_log_files",
        lambda files_df, *args: files_read.extend(rows(files_df))
        or original_read(files_df, *args),
    )
    rerun_df = deployment.run(
        log_records, log_dir=str(tmp_path / "worker"), stage="dev"
    )
    assert len(rows(rerun_df)) == len(set(rows(rerun_df, "log_id"))) == 4
    assert [Path(path).name for path, *_ in files_read] == ["0.log"]
