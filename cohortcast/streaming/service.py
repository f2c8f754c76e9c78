"""Long-running worker service: runs the event consumer, queue worker and metric export concurrently on shared state."""

import threading
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.delivery import aggregate_revision_results
from cohortcast.operators.telemetry import heartbeat
from cohortcast.plans.journal import commit_with_logs
from cohortcast.sources.scratch import scratch_scope
from cohortcast.streaming import increments
from cohortcast.streaming.live_queue import (
    QUEUE_WORKER,
    export_queue_sizes_incrementally,
    make_job_handler,
    queue_signals,
)
from cohortcast.streaming.worker import EVENT_CONSUMER, make_event_handler
from cohortcast.workspace import Source, Workspace


def log_progress(
    workspace: Workspace,
    consumer: StreamingQuery,
    stop: threading.Event,
    every_seconds: float,
) -> None:
    """Log a heartbeat whenever the consumer has completed a new poll. A hung query stays active but completes none."""
    last_timestamp = None
    while not stop.wait(every_seconds):
        if (
            progress := consumer.lastProgress
        ) is not None and progress.timestamp != last_timestamp:
            last_timestamp = progress.timestamp
            commit_with_logs(workspace, heartbeat(workspace.spark))


def worker_service_loop(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    batch_size: int = BATCH_SIZE,
    poll_seconds: float = 0.5,
    metrics_seconds: float = 60,
    until_idle: bool = True,
    stop: threading.Event | None = None,
) -> DataFrame:
    """Consume events, deliver jobs and export queue metrics concurrently, then return results per revision.

    The service exits when ``stop`` is set, when one of its tasks fails or, with ``until_idle``, when the feed
    and queue are both drained. Payloads are built outside the state lock, so a long delivery blocks
    neither events nor metrics. Operators can enqueue retries with ``submit_retries``.
    """
    workspace = Workspace.of(spark, source, stage)
    stop = stop or threading.Event()
    feed = workspace.stream("event_feed")
    event_handler = make_event_handler(workspace)
    # Jobs enqueued before startup may belong to commands that are still in the feed, so catch up first.
    increments.run(workspace, EVENT_CONSUMER, feed, event_handler)
    jobs = queue_signals(workspace)
    job_handler = make_job_handler(workspace, batch_size)

    def await_completion() -> None:
        if until_idle:
            consumer.processAllAvailable()
        else:
            stop.wait()
        if until_idle or not increments.has_committed(workspace, QUEUE_WORKER):
            worker.processAllAvailable()

    def export_metrics() -> None:
        while not stop.is_set():
            with scratch_scope(spark):
                export_queue_sizes_incrementally(workspace)
            stop.wait(metrics_seconds)

    def emit_heartbeats() -> None:
        log_progress(workspace, consumer, stop, metrics_seconds)

    with (
        ThreadPoolExecutor() as pool,
        increments.running(
            workspace, EVENT_CONSUMER, feed, event_handler, poll_seconds
        ) as consumer,
        increments.running(
            workspace, QUEUE_WORKER, jobs, job_handler, poll_seconds
        ) as worker,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(task))
            for task in (
                consumer.awaitTermination,
                worker.awaitTermination,
                await_completion,
                export_metrics,
                emit_heartbeats,
            )
        ]
        try:
            done, _ = wait(futures, return_when=FIRST_COMPLETED)
        finally:
            stop.set()
    for future in done:
        future.result()
    return aggregate_revision_results(workspace.table("job_results"))
