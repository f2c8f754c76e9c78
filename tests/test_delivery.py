import json
import re

import pytest
from pyspark.sql import functions as F

from cohortcast import Workspace
from cohortcast.operators import batches
from cohortcast.operators.delivery import build_job_payloads, build_key_range_filter
from cohortcast.plans.delivery import (
    ALL_FILE_KINDS,
    dataset_delivery,
    load_delivery_inputs,
    queue_drain,
    subscription_delivery,
)
from cohortcast.plans.queue import validate_queue, queue_metrics_export
from cohortcast.plans.retries import retry_whole_deliveries, retry_with_snapshot_ids
from cohortcast.sources.scratch import materialize
from cohortcast.sources.state import StateStore
from tests.support import (
    CONNECTION,
    SUBSCRIPTION,
    make_command,
    delivery_event,
    device_line,
    make_device_rows,
    final_plan,
    job,
    lines,
    rows,
    make_snapshot_event,
    uid,
)


@pytest.fixture
def queued(deployment):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(
            delivery_event(1), {"a": "pending", "empty": "pending", "idle": "pending"}
        ),
        make_command(make_snapshot_event(2, 70), {"p": "pending", "q": "delivered"}),
        make_command(delivery_event(3), {"untouched": "pending"}),
    )
    deployment.add(
        "job_queue",
        *(
            job(10, 1, "a"),
            job(11, 1, "a"),
            job(12, 1, "empty"),
            job(13, 1, "unlisted"),
        ),
        *(job(20, 2, "p", 70), job(21, 2, "q", 70), job(22, 2, "q"), job(30, 99, "a")),
        {"job_id": 31, "payload": "{"},
    )
    deployment.add(
        "delivery_lines",
        *lines(1, "a", device_line("a0"), "{", device_line("a1"), device_line("a2")),
    )
    deployment.add(
        "dataset_rows",
        *make_device_rows(70, "p", "p0"),
        *make_device_rows(71, "p", "other"),
        *make_device_rows(70, "q", "q0"),
    )
    return deployment


def sent(deployment) -> list[tuple]:
    payload_rows = rows(
        deployment.open().store.output("payloads"),
        "job_id",
        "batch_no",
        "audience_id",
        "payload",
    )
    return [
        (*key, [value for row in json.loads(payload)["data"] for value in row])
        for *key, payload in payload_rows
    ]


def queue(deployment) -> list[int]:
    return [
        job_id for (job_id,) in rows(deployment.open().table("job_queue"), "job_id")
    ]


def test_failed_drain_publishes_nothing_and_retry_delivers_exactly_once(
    queued, monkeypatch
):
    before = rows(queued.open().table("delivery_commands"))
    with monkeypatch.context() as patch:
        patch.setattr(StateStore, "_publish", lambda self, manifest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            queued.run(queue_drain, batch_size=2)
    assert len(queue(queued)) == 9

    queued.run(queue_drain, batch_size=2)
    queued.run(queue_drain, batch_size=2)
    assert sent(queued) == [
        *((10, 0, "aud-s", ["a0", "a1"]), (10, 1, "aud-s", ["a2"])),
        *((11, 0, "aud-s", ["a0", "a1"]), (11, 1, "aud-s", ["a2"])),
        *((20, 0, "aud-c", ["p0"]), (21, 0, "aud-c", ["q0"])),
    ]
    assert queue(queued) == []
    assert queued.statuses() == {
        1: {"a": "delivered", "empty": "delivered", "idle": "pending"},
        2: {"p": "delivered", "q": "failed"},
        3: {"untouched": "pending"},
    }
    after = rows(queued.open().table("delivery_commands"))
    assert after[2] == before[2]
    assert [row[:3] + row[4:] for row in after] == [row[:3] + row[4:] for row in before]
    failed = rows(queued.open().store.output("failed_jobs"), "job_id", "reason")
    assert failed == [(22, "no_snapshot_id"), (30, "no_command"), (31, "bad_job")]


def test_each_delivery_type_consumes_only_its_own_jobs(queued):
    queued.run(subscription_delivery)
    assert queue(queued) == [20, 21, 22, 30, 31]
    queued.run(dataset_delivery)
    assert queue(queued) == [30, 31]
    assert [job_id for job_id, *_ in sent(queued)] == [10, 11, 20, 21]


def test_retried_dataset_file_is_delivered_after_snapshot_id_is_restored(queued):
    retried_df = queued.run(retry_whole_deliveries, revisions=[2], file_name="q")
    assert rows(retried_df) == [
        (2, "q", '{"event_revision":"2","file":"q","type":"file"}', 32)
    ]
    assert queued.open().store.output("queue_heads").count() == 10
    assert rows(queued.run(retry_with_snapshot_ids), "job_id", "snapshot_id") == [
        (22, 70),
        (32, 70),
    ]
    assert rows(queued.run(dataset_delivery), "job_id") == [(20,), (21,), (22,), (32,)]
    assert queued.statuses()[2] == {"p": "delivered", "q": "delivered"}


def test_queue_metrics_count_jobs_in_total_and_per_target(queued):
    assert rows(
        queued.run(queue_metrics_export, stage="dev"),
        "metric_name",
        "dimensions",
        "metric_value",
    ) == [
        ("DeliveryQueueSize", f"ConnectionId:{CONNECTION},Stage:dev", 3),
        ("LegacyDeliveryQueueSize", f"SubscriptionId:{SUBSCRIPTION},Stage:dev", 4),
        ("QueueSize", "Stage:dev", 9),
    ]


def test_metrics_are_exported_in_batches_of_1000(deployment):
    events = [delivery_event(n, subscriptionId=uid(n)) for n in range(2100)]
    deployment.add("delivery_commands", *(make_command(event, {}) for event in events))
    deployment.add("job_queue", *(job(n, n, "a") for n in range(2100)))
    counts_df = (
        deployment.run(queue_metrics_export)
        .groupBy("export_group", "_metadata.file_path")
        .count()
    )
    assert rows(counts_df, "export_group", "count") == [(0, 1000), (1, 1000), (2, 101)]


def test_empty_queue_exports_only_total_metric(deployment):
    assert rows(
        deployment.run(queue_metrics_export), "metric_name", "metric_value"
    ) == [("QueueSize", 0)]


@pytest.mark.parametrize("hot_from", [1, 1000])
def test_file_shared_by_multiple_jobs_is_parsed_once(
    spark, queued, monkeypatch, hot_from
):
    monkeypatch.setattr(batches, "_HOT_FILE_USES", hot_from)
    session = spark.newSession()
    # Simulate large tables, where Spark injects runtime Bloom filters into the scans below a join.
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0"
    )
    workspace = Workspace(session, queued.data_dir)
    payloads_df = build_job_payloads(
        materialize(validate_queue(workspace)),
        *workspace.tables("delivery_lines", "dataset_rows"),
    )
    assert sorted((row.job_id, row.member_count) for row in payloads_df.collect()) == [
        (10, 3),
        (11, 3),
        (20, 1),
        (21, 1),
    ]
    assert (
        sum(
            "from_json" in plan_line
            for plan_line in final_plan(payloads_df).splitlines()
        )
        == 1
    )


def test_packed_blocks_are_not_shuffled_before_slicing(queued, capsys):
    workspace = queued.open()
    build_job_payloads(
        materialize(validate_queue(workspace)), workspace.table("delivery_lines"), None
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("slice#" in columns for columns in exchange_inputs) == 1
    assert not any("members#" in columns for columns in exchange_inputs)


def test_job_key_filters_are_pushed_down_to_scans(queued, capsys):
    workspace = queued.open()
    _, *source_dfs = load_delivery_inputs(
        workspace,
        validate_queue(workspace).filter("job_id in (10, 20, 30)"),
        ALL_FILE_KINDS,
    )
    keys = [
        {"event_revision": 1, "file_name": "a"},
        {"dataset_id": 50, "snapshot_id": 70, "file_name": "p"},
    ]
    for source_df, key in zip(source_dfs, keys):
        source_df.explain("formatted")
        (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
        assert all(
            f"{op}ThanOrEqual({name},{key[name]})" in pushed_filters
            for name in key
            for op in ("Greater", "Less")
        )


def test_scan_skips_revision_gap_between_old_and_new_jobs(queued, capsys):
    workspace = queued.open()
    old_job_df = materialize(validate_queue(workspace).filter("job_id = 10"))
    _, lines_df, _ = load_delivery_inputs(
        workspace,
        old_job_df.union(old_job_df.withColumn("event_revision", F.lit(2**40))),
        ALL_FILE_KINDS,
    )
    lines_df.explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        f"LessThanOrEqual(event_revision,1)),And(GreaterThanOrEqual(event_revision,{2**40})"
        in pushed_filters
    )
    assert set(rows(lines_df, "event_revision", "file_name")) == {(1, "a")}


@pytest.mark.parametrize(
    "wanted, skipped",
    [
        ([3, 4, 5000, 9998, 9999], [5, 4999, 5001, 9997]),
        ([-(2**63), -1, 1, 2**63 - 1], [-(2**62), 2**62]),
        (list(range(0, 100_000, 7)), []),
    ],
)
def test_key_range_filter_skips_gaps_and_retains_requested_keys(spark, wanted, skipped):
    keys_df = spark.createDataFrame(
        [(key, key not in skipped) for key in wanted + skipped],
        "key long, wanted boolean",
    )
    filtered_df = keys_df.filter(
        build_key_range_filter(keys_df.filter("wanted"), "key", wanted[0], wanted[-1])
    )
    assert sorted(key for (key,) in rows(filtered_df, "key")) == wanted


def test_finished_job_writes_one_state_row_without_rewriting_queue_or_commands(
    spark, queued
):
    queued.run(dataset_delivery)
    (table_dir,) = (queued.folder / "state" / "tables").iterdir()
    assert (table_dir.name, spark.read.parquet(f"{table_dir}/*").count()) == (
        "job_results",
        3,
    )
