"""Test that streams match their reference SQL regardless of micro-batch boundaries and restarts."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from cohortcast.operators.logs import heartbeats
from cohortcast.plans.delivery import queue_drain
from cohortcast.plans.retries import retry_whole_deliveries
from cohortcast.streaming import increments, live_queue, monitors, worker
from cohortcast.streaming.service import log_progress, worker_service_loop
from tests.support import (
    assert_same_table,
    at,
    make_command,
    delivery_event,
    device_line,
    job,
    lines,
    make_listing_entry,
    log,
    rows,
    sql_result,
)

STREAMS = {
    worker.event_consumer_stream: "event_feed",
    live_queue.queue_worker_stream: "job_queue",
    worker.member_ingest_stream: "delivery_lines",
    monitors.error_log_alerts: "service_logs",
    monitors.heartbeat_stream: "service_logs",
    monitors.api_error_stream: "service_logs",
    monitors.file_status_stream: "service_logs",
    monitors.queue_monitor_stream: "metric_points",
    live_queue.queue_size_stream: "job_queue",
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_reference_sql_after_crash_and_restart(
    deployment, sample_dir, stream
):
    source_name = STREAMS[stream]
    deployment.add_sample(sample_dir, source_name)
    source_table = pq.read_table(sample_dir / f"{source_name}.parquet")
    if source_name == "event_feed":
        source_table = source_table.sort_by("revision")
    else:
        source_table = source_table.take(
            random.Random(5).sample(range(len(source_table)), len(source_table))
        )
    midpoint = len(source_table) // 2
    redelivered_count = (
        midpoint // 2 if source_name in ("event_feed", "service_logs") else 0
    )

    deployment.add_table(source_name, source_table.slice(0, midpoint))
    deployment.crash(stream)
    deployment.add_table(source_name, source_table.slice(midpoint - redelivered_count))
    assert_same_table(
        deployment.run(stream).toArrow(), sql_result(sample_dir, stream.__name__)
    )


@pytest.mark.parametrize(
    ("stream", "counted"),
    [
        (monitors.error_log_alerts, "count(*)"),
        (monitors.heartbeat_stream, "sum(heartbeats)"),
        (monitors.api_error_stream, "sum(requests) / 12"),
        (monitors.file_status_stream, "sum(report_count)"),
    ],
)
def test_late_and_duplicate_rows_are_counted_exactly_once(deployment, stream, counted):
    def add_logs(*hours: int) -> None:
        fields = {
            "level": "ERROR",
            "message": "delivery failed. revision=1 file=event consumer heartbeat",
        }
        requests = (
            log(
                -hour,
                at(hours=hour),
                "access",
                requestTime="03/Mar/2025:00:00:00 +0000",
            )
            for hour in hours
        )
        deployment.add(
            "service_logs",
            *(log(hour, at(hours=hour), **fields) for hour in hours),
            *requests,
        )

    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {"event consumer heartbeat": "pending"}),
    )
    add_logs(10_000)
    deployment.run(stream)
    add_logs(1, 9_990, 10_000)
    assert rows(deployment.run(stream).selectExpr(counted)) == [(3,)]


def test_consumer_retry_and_input_jobs_share_one_queue(deployment):
    def get_queue_sizes() -> list[tuple]:
        return rows(
            deployment.run(live_queue.queue_size_stream),
            "metric_name",
            "metric_value",
            "newest_job_id",
        )

    deployment.add_customer()
    deployment.add("event_feed", delivery_event(1))
    deployment.add("file_listings", make_listing_entry(1, "a", event_revision=1))
    deployment.add(
        "delivery_lines",
        *(line for name in "abc" for line in lines(1, name, device_line(name))),
    )
    deployment.run(worker.event_consumer_stream)
    assert get_queue_sizes() == [("LegacyDeliveryQueueSize", 1, 1), ("QueueSize", 1, 1)]
    deployment.run(queue_drain)
    deployment.run(retry_whole_deliveries, revisions=[1])
    # The first job's ID collides with one the consumer has already assigned.
    deployment.add("job_queue", job(1, 1, "b"), job(7, 1, "c"))
    assert get_queue_sizes() == [("LegacyDeliveryQueueSize", 3, 8), ("QueueSize", 3, 8)]

    deployment.crash(live_queue.queue_worker_stream)
    assert rows(deployment.run(live_queue.queue_worker_stream), "job_id") == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]
    payloads_df = deployment.open().store.output("payloads")
    assert rows(payloads_df, "job_id", "file_name") == [
        (1, "a"),
        (2, "a"),
        (7, "c"),
        (8, "b"),
    ]
    assert get_queue_sizes() == [("QueueSize", 0, None)]


def test_stream_returns_result_without_input_files(deployment):
    for file in (deployment.data_dir / "job_queue.parquet").iterdir():
        file.unlink()
    assert rows(deployment.run(live_queue.queue_size_stream)) == [
        ("QueueSize", "Stage:prod", 0, None)
    ]


def test_service_delivers_events_that_arrive_while_running(spark, deployment):
    deployment.add_customer()
    deployment.add("file_listings", make_listing_entry(1, "a", event_revision=1))
    deployment.add("delivery_lines", *lines(1, "a", device_line("x")))
    workspace = deployment.open()
    stop = threading.Event()

    def wait_for_job_results(expected_count: int) -> None:
        deadline = time.monotonic() + 300
        while (
            results_df := workspace.table("job_results")
        ) is None or results_df.count() != expected_count:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            worker_service_loop,
            spark,
            workspace,
            until_idle=False,
            stop=stop,
            metrics_seconds=2,
        )
        try:
            wait_for_job_results(0)
            deployment.add("event_feed", delivery_event(1))
            wait_for_job_results(1)
        finally:
            stop.set()
    assert rows(
        future.result(), "event_revision", "delivered_jobs", "member_count"
    ) == [(1, 1, 1)]
    assert (
        workspace.store.output("queue_metrics")
        .filter("metric_name = 'QueueSize'")
        .count()
        > 1
    )
    assert spark.streams.active == []


def test_stop_waits_for_in_flight_micro_batch(deployment):
    def process_slow_batch(*_) -> None:
        started.set()
        time.sleep(2)
        finished.set()

    workspace = deployment.open()
    started = threading.Event()
    finished = threading.Event()
    with increments.running(
        workspace, "slow", workspace.stream("event_feed"), process_slow_batch, 0.1
    ) as query:
        assert started.wait(120)
    assert finished.is_set() and not query.isActive


def test_blocked_consumer_emits_no_heartbeat(deployment):
    def monitor_and_count_heartbeats() -> int:
        stop = threading.Event()
        threading.Timer(1, stop.set).start()
        log_progress(workspace, consumer, stop, every_seconds=0.1)
        return heartbeats(workspace.table("service_logs")).count()

    workspace = deployment.open()
    unblocked = threading.Event()
    consumer = increments.start(
        workspace,
        "stuck",
        workspace.stream("event_feed"),
        lambda *_: unblocked.wait(),
        0.1,
    )
    try:
        assert monitor_and_count_heartbeats() == 0 and consumer.isActive
        unblocked.set()
        consumer.processAllAvailable()
        assert monitor_and_count_heartbeats() > 0
    finally:
        unblocked.set()
        consumer.stop()
