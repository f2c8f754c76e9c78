"""Test text scans using Spark's reader and incremental log ingestion. The corrupt files are synthetic."""

import bz2
import gzip
import json
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cohortcast.plans.logs import log_records
from cohortcast.session import configure_session
from cohortcast.sources import text_scans
from cohortcast.sources.delivery_files import read_subscription_files
from tests.support import final_plan, plan_nodes, rows


@pytest.fixture
def session(spark):
    isolated_session = configure_session(spark.newSession())
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    # Spark only packs multiple splits into one task if the file open cost is low.
    isolated_session.conf.set("spark.sql.files.openCostInBytes", "1")
    return isolated_session


def text(seed: int, num_lines: int) -> bytes:
    rng = random.Random(seed)
    return b"\n".join(
        rng.randbytes(rng.choice([0, 1, 40])).hex().encode() + b"\r" * (n % 2)
        for n in range(num_lines)
    )


def fill(base_dir, files: dict[str, bytes]) -> str:
    (base_dir / "event_revision=1").mkdir(exist_ok=True)
    for name, content in files.items():
        (base_dir / "event_revision=1" / name).write_bytes(content)
    return str(base_dir)


def reference_lines(files: dict[str, bytes]) -> list[tuple]:
    lines = {
        name: content.removesuffix(b"\n").split(b"\n")
        for name, content in sorted(files.items())
        if content
    }
    return [
        (1, name, n, line.decode(errors="replace"))
        for name in lines
        for n, line in enumerate(lines[name])
    ]


def test_valid_files_avoid_python_workers_and_shuffles_and_match_across_read_paths(
    session, tmp_path, monkeypatch
):
    files = {f"small {n}+%20é": text(n % 3, 20) + b"\n" for n in range(12)}
    files |= {
        "large": text(0, 3000),
        "wide": b"a\n" + b"w" * 50_000 + b"\n\n",
        "empty": b"",
        "blank": b"\n",
    }
    files |= {"marked": b"\xef\xbb\xbf" + text(1, 900) + b"\xff"}
    compressors = {"a.gz": gzip.compress, "a.bz2": lambda raw: bz2.compress(raw, 1)}
    compressors["a.zst"] = lambda raw: pa.compress(raw, "zstd", asbytes=True)
    files |= dict.fromkeys(compressors, text(2, 9000))
    input_dir = fill(
        tmp_path,
        {
            name: compressors.get(name, bytes)(content)
            for name, content in files.items()
        },
    )

    result = read_subscription_files(session, input_dir)
    assert result.rows.sparkSession is session and result.failures.isEmpty()
    assert rows(result.rows) == reference_lines(files) and "Arrow" not in final_plan(
        result.rows
    )
    assert "Exchange" not in [node.nodeName() for node in plan_nodes(result.rows)]

    monkeypatch.setattr(text_scans, "SCANNED_FILES", 4)
    monkeypatch.setattr(text_scans, "SHIPPED_SPLITS", 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert rows(read_subscription_files(session, input_dir).rows) == reference_lines(
        files
    )


def test_files_spark_would_misread_use_fallback_reader_or_are_reported(
    session, tmp_path
):
    files = dict.fromkeys(
        ["sound", "unpacked.gz", "a.snappy", "a[1]", "_a", "a:b"], text(0, 9)
    )
    files["only a mark"] = b"\xef\xbb\xbf"
    compressed = gzip.compress(text(0, 9))
    corrupt_files = {
        "wrong sum.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "cut.gz": compressed[:-20],
    }
    result = read_subscription_files(session, fill(tmp_path, files | corrupt_files))
    assert rows(result.rows) == reference_lines(files)
    assert rows(result.failures, "file_name", "failure") == [
        (name, "unreadable_file") for name in sorted(corrupt_files)
    ]


def test_line_numbers_are_stable_across_parallelism_and_modified_file_raises(
    session, tmp_path
):
    files = {"a": text(0, 2000), "b": text(1, 30), "c": text(2, 30)}
    lines_df = read_subscription_files(session, fill(tmp_path, files)).rows
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "999")
    assert rows(lines_df.filter("line_no % 2 = 1")) == [
        row for row in reference_lines(files) if row[2] % 2
    ]
    fill(tmp_path, {"b": b"\n" * len(files["b"])})
    with pytest.raises(PySparkException, match="has changed"):
        lines_df.collect()


def test_appended_and_rotated_logs_are_ingested_once_with_consecutive_ids(
    deployment, tmp_path
):
    def ingest_logs(**files: str) -> list[str | None]:
        for name, content in files.items():
            (tmp_path / "logs" / name).write_text(content)
        records = rows(
            deployment.run(log_records, log_dir=str(tmp_path / "logs")),
            "log_id",
            "message",
        )
        assert [log_id - records[0][0] for log_id, _ in records] == list(
            range(len(records))
        )
        return [message for _, message in records]

    def to_jsonl(messages: str) -> str:
        return "".join(json.dumps({"message": message}) + "\n" for message in messages)

    (tmp_path / "logs").mkdir()
    assert ingest_logs(grows="") == []
    assert ingest_logs(
        grows=to_jsonl("aa"), half=to_jsonl("bc")[:-3], rotated=to_jsonl("def")
    ) == [*"aab", None, *"def"]
    assert ingest_logs(
        grows=to_jsonl("aaa"), half=to_jsonl("bcg"), rotated=to_jsonl("dxfy")
    )[7:] == [*"acgdxfy"]
    assert ingest_logs(grows=to_jsonl("aaa"), rotated=to_jsonl("dxfyz"))[14:] == ["z"]
