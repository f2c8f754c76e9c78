"""Live queue behavior: retries submitted by other processes and incremental queue size updates after each commit."""

from concurrent.futures import ThreadPoolExecutor

from cohortcast.operators import queue_metrics
from cohortcast.plans.delivery import queue_drain, process_jobs
from cohortcast.plans.events import event_ingest
from cohortcast.plans.queue import (
    validate_queue,
    export_metrics,
    get_last_job_id,
    get_jobs_above_floor,
)
from cohortcast.plans.retries import submit_retries
from cohortcast.streaming import increments, live_queue
from cohortcast.streaming.live_queue import (
    export_queue_sizes_incrementally,
    update_queue_sizes,
    live_operator_retry,
    queue_size_stream,
)
from tests.support import (
    make_command,
    delivery_event,
    device_line,
    make_device_rows,
    job,
    lines,
    make_listing_entry,
    rows,
    count_scanned_rows,
    make_snapshot_event,
)


def finish_jobs(workspace, *job_ids: int) -> None:
    results = workspace.spark.range(
        min(job_ids), max(job_ids) + 1, numPartitions=1
    ).toDF("job_id")
    workspace.store.commit(
        upsert={"job_results": results.filter(results.job_id.isin(*job_ids))}
    )


def test_incremental_sizes_match_full_recount_after_each_change(spark, deployment):
    def assert_update_matches_recount(new_jobs_df=None) -> None:
        update_queue_sizes(workspace, new_jobs_df)
        expected_df = queue_metrics.queue_sizes(
            workspace.queue(), workspace.store.table("delivery_commands"), "prod"
        )
        assert rows(workspace.table("queue_sizes")) == rows(expected_df.drop("target"))

    deployment.add_customer()
    deployment.add("delivery_commands", make_command(delivery_event(1), {}))
    malformed_jobs = [
        {"job_id": 4, "payload": "{"},
        {"job_id": 5, "payload": '{"event_revision": 1}'},
    ]
    deployment.add(
        "job_queue",
        job(1, 1, "a"),
        job(2, 1, "a"),
        job(3, 2, "a", 7),
        *malformed_jobs,
        job(6, 1, "b")
    )
    workspace = deployment.open()
    finish_jobs(workspace, 6)
    assert_update_matches_recount(workspace.input("job_queue"))
    # A revision's latest job finishes first, and all jobs are replayed as new arrivals.
    finish_jobs(workspace, 4, 5)
    assert_update_matches_recount(workspace.input("job_queue"))
    # A command arrives after its job.
    deployment.add("event_feed", make_snapshot_event(2, 7))
    event_ingest(spark, workspace)
    assert_update_matches_recount()
    finish_jobs(workspace, 1, 2, 3)
    assert_update_matches_recount()
    totals = workspace.store.output("queue_size_history").filter(
        "metric_name = 'QueueSize'"
    )
    assert [size for _, size in rows(totals, "state_version", "metric_value")] == [
        5,
        3,
        3,
        0,
    ]

    version = workspace.store.version
    update_queue_sizes(workspace, None)
    assert workspace.store.version == version


def test_incremental_update_scans_only_changed_jobs(spark, deployment, monkeypatch):
    deployment.add(
        "job_queue", *(job(job_id, job_id % 7, "a") for job_id in range(1, 2001))
    )
    workspace = deployment.open()
    finish_jobs(workspace, *range(1, 1001))
    update_queue_sizes(workspace, workspace.input("job_queue"))
    deployment.add("job_queue", job(5000, 1, "a"), job(5001, 1, "a"))
    finish_jobs(workspace, 5000)

    deltas, original = [], queue_metrics.signed_moves
    monkeypatch.setattr(
        queue_metrics,
        "signed_moves",
        lambda *tables: deltas.append(original(*tables)) or deltas[0],
    )
    update_queue_sizes(workspace, workspace.input("job_queue").filter("job_id >= 5000"))
    assert rows(workspace.table("queue_sizes"), "metric_value", "newest_job_id") == [
        (1001, 5001)
    ]
    assert count_scanned_rows(deltas[0], str(deployment.folder)) == 3


def test_sizes_update_when_previously_seen_staged_rows_are_committed(spark, deployment):
    deployment.add("job_queue", job(1, 1, "a"))
    workspace = deployment.open()
    results = workspace.store.stage("job_results", spark.range(1, 2).toDF("job_id"))
    assert rows(queue_size_stream(spark, workspace), "metric_value") == [(1,)]
    workspace.store.commit(upsert={"job_results": results})
    assert rows(deployment.run(queue_size_stream), "metric_value") == [(0,)]


def test_concurrent_submissions_get_unique_tickets_unless_request_id_repeats(
    spark, deployment
):
    jobs = spark.sql("select 1L as event_revision, 'a' as file_name, '{}' as payload")
    request_ids = [None, None, "same", "same", "other"]
    with ThreadPoolExecutor() as pool:
        tickets = list(
            pool.map(
                lambda request_id: deployment.open().inbox.submit(jobs, request_id),
                request_ids,
            )
        )
    assert tickets[2] == tickets[3] and sorted(
        set(tickets)
    ) == deployment.open().inbox.numbers(0) == [0, 1, 2, 3]


def test_running_worker_delivers_external_retry_exactly_once(deployment):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {"a": "failed", "b": "failed"}),
    )
    deployment.add("delivery_lines", *lines(1, "a", device_line("x")))
    workspace = deployment.open()
    signals = live_queue.queue_signals(workspace)
    handler = live_queue.make_job_handler(workspace)
    with increments.running(
        workspace, live_queue.QUEUE_WORKER, signals, handler, 0.1
    ) as worker:
        worker.processAllAvailable()
        for _ in range(2):
            deployment.run(
                submit_retries, revisions=[1], file_name="a", request_id="ticket 17"
            )
        worker.processAllAvailable()
        assert worker.isActive
    assert rows(workspace.store.output("payloads"), "file_name", "member_count") == [
        ("a", 1)
    ]
    assert deployment.statuses() == {1: {"a": "delivered", "b": "failed"}}


def test_retry_takes_precedence_over_input_job_after_crash(deployment):
    deployment.add_customer()
    deployment.add(
        "delivery_commands", make_command(make_snapshot_event(2, 70), {"a": "failed"})
    )
    deployment.add("dataset_rows", *make_device_rows(70, "a", "x", "y"))
    deployment.run(submit_retries)
    deployment.run(queue_drain)
    deployment.add("job_queue", job(9, 2, "a", 70))
    workspace = deployment.open()
    process_jobs(workspace, validate_queue(workspace))
    assert deployment.statuses() == {2: {"a": "failed"}}

    deployment.crash(live_operator_retry, after_commits=2)
    assert rows(deployment.run(live_operator_retry)) == [
        (2, "a", "failed", "failed", 3, 2, 1, 2)
    ]
    assert rows(deployment.open().table("queue_sizes")) == [
        ("QueueSize", "Stage:prod", 0, None)
    ]


def test_job_id_assignment_scans_only_jobs_since_last_increment(spark, deployment):
    deployment.add_customer()
    deployment.add("job_queue", *(job(job_id, 9, "old") for job_id in range(1, 51)))
    deployment.add("file_listings", make_listing_entry(1, "a", event_revision=1))
    deployment.add("event_feed", delivery_event(1))
    event_ingest(spark, deployment.open())
    restarted = deployment.open()
    assert (
        get_last_job_id(restarted) == 51
        and count_scanned_rows(get_jobs_above_floor(restarted), "job_queue") == 1
    )
    deployment.add("job_queue", job(70, 9, "late"))
    assert get_last_job_id(restarted) == 70


def test_incremental_export_matches_full_recount_without_running_worker(deployment):
    def export_and_verify() -> list[float]:
        incremental_df = export_queue_sizes_incrementally(workspace).drop(
            "ts", "ingested_at"
        )
        assert rows(incremental_df) == rows(
            export_metrics(workspace), *incremental_df.columns
        )
        return [value for (value,) in rows(incremental_df, "metric_value")]

    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {}),
        make_command(make_snapshot_event(2, 70), {}),
    )
    deployment.add("job_queue", job(1, 1, "a"), job(2, 2, "a", 70))
    workspace = deployment.open()
    assert export_and_verify() == [1, 1, 2]
    finish_jobs(workspace, 1)
    deployment.add("job_queue", job(3, 2, "b", 70), job(4, 9, "a"))
    assert export_and_verify() == [2, 3]
