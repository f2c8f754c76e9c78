import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cohortcast import Workspace
from cohortcast.plans.queue import job_decode
from cohortcast.sources import state
from cohortcast.sources.scratch import materialize, new_folder_path, scratch_scope
from cohortcast.sources.state import ConcurrentCommitError
from tests.support import rows, settings


def jobs(spark, *records):
    return spark.createDataFrame(records, "job_id bigint, payload string").coalesce(1)


def test_write_failure_during_commit_leaves_state_unchanged(spark, deployment):
    deployment.open().store.commit(
        replace={"job_queue": jobs(spark, (1, "a"))},
        append={"log": jobs(spark, (1, "a"))},
    )
    failing_df = jobs(spark, (2, "b")).withColumn(
        "payload", F.raise_error("payload").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        deployment.open().store.commit(
            replace={"job_queue": failing_df},
            append={"log": jobs(spark, (2, "b"))},
            cursors={"n": 1},
        )
    store = deployment.open().store
    assert (
        rows(store.table("job_queue")),
        rows(store.output("log")),
        store.cursor("n"),
    ) == ([(1, "a")], [(1, "a")], None)


def test_commit_moves_no_files_and_uncommitted_rows_are_not_visible(spark, deployment):
    store = deployment.open().store
    uncommitted, staged = (store.stage("log", jobs(spark, (n, "a"))) for n in (1, 2))
    store.append("log", staged)
    reopened_store = deployment.open().store
    assert reopened_store.output("log").inputFiles() == staged.frame.inputFiles()
    assert reopened_store.superseded_folders() == [
        f"{store.home('log')}/{uncommitted.folder}"
    ]


def test_upserts_apply_on_top_of_input_and_are_compacted_periodically(
    spark, deployment, monkeypatch
):
    monkeypatch.setattr(state, "PARTS_PER_MERGE", 2)
    deployment.add("delivery_settings", settings("0", "seed"), settings("1", "seed"))
    expected = {"0": "seed"}
    columns = ["settings_id", "audience_id"]
    for step in range(1, 6):
        updates = {str(step): f"v{step}", str(step + 1): f"v{step}"}
        snapshot_df = deployment.open().table("delivery_settings")
        snapshot_rows = rows(snapshot_df)
        updates_df = spark.createDataFrame(
            [settings(*update) for update in updates.items()], snapshot_df.schema
        )
        deployment.open().store.commit(
            upsert={"delivery_settings": updates_df.coalesce(1)}
        )
        expected |= updates
        assert rows(deployment.open().table("delivery_settings"), *columns) == sorted(
            expected.items()
        )
        assert rows(snapshot_df) == snapshot_rows
    assert len(deployment.open().store.superseded_folders()) == 6
    deployment.add("delivery_settings", settings("9", "added later"))
    assert rows(deployment.open().table("delivery_settings"), *columns)[-1] == (
        "9",
        "added later",
    )


def test_manifest_size_stays_bounded_across_appends(spark, deployment, monkeypatch):
    monkeypatch.setattr(state, "FOLDERS_PER_MANIFEST", 2)
    for row_id in range(5):
        deployment.open().store.append(
            "log", spark.range(row_id, row_id + 1, numPartitions=1)
        )
    assert rows(deployment.open().store.output("log")) == [
        (row_id,) for row_id in range(5)
    ]
    manifests = (
        json.loads(path.read_text())
        for path in (deployment.folder / "state" / "manifests").glob("0*.json")
    )
    assert (
        max(len(manifest["entries"]["log"]["folders"]) for manifest in manifests) == 2
    )


def test_concurrent_commit_from_stale_writer_is_rejected(spark, deployment):
    first_writer = deployment.open().store
    second_writer = deployment.open().store
    first_writer.commit(cursors={"n": 1})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(cursors={"n": 2})
    assert deployment.open().store.cursor("n") == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_requires_shared_default_filesystem(spark):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master, applicationId="app-1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(
            conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert new_folder_path(make_stub_session("local[2]"), "scratch").startswith(
        "file:/tmp/cohortcast-app-1/scratch-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder_path(make_stub_session("yarn"), "scratch")


def test_read_only_job_does_not_require_shared_root(spark, deployment, monkeypatch):
    monkeypatch.setattr(state, "shared_root", lambda spark: 1 / 0)
    assert job_decode(spark, str(deployment.data_dir)).collect() == []


def test_state_stores_sharing_output_dir_are_isolated(spark, deployment, tmp_path):
    deployment.open(output_dir=tmp_path / "shared").store.append(
        "log", jobs(spark, (1, "a"))
    )
    other_store = Workspace(
        spark, deployment.data_dir, output_dir=tmp_path / "shared"
    ).store
    other_store.append("log", jobs(spark, (2, "b")))
    assert rows(
        deployment.open(output_dir=tmp_path / "shared").store.output("log")
    ) == [(1, "a")]
    assert rows(other_store.output("log")) == [(2, "b")]
