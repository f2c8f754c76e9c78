"""Streaming queue processing: deliver jobs as they arrive and update queue sizes incrementally.

These streams are triggered by new input files, inbox tickets and commits. They never read uncommitted files: each
tracks the last state version it processed and reads only the rows committed since.
All other data is looked up by the micro-batch's job ids and revisions, so the cost per micro-batch does not grow
with history. ``every_seconds`` and ``files_per_increment`` work as in ``streaming.worker``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators import queue_metrics
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.commands import COMMAND_FILE_KEY
from cohortcast.operators.delivery import aggregate_file_results
from cohortcast.operators.lookups import build_key_filter
from cohortcast.plans.delivery import process_jobs
from cohortcast.plans.queue import (
    enqueue_late_jobs,
    enqueue_submissions,
    validate_queue,
    export_metrics,
)
from cohortcast.plans.retries import get_files_to_retry
from cohortcast.sources.scratch import materialize, materialize_with_metrics
from cohortcast.sources.state import TableFilter, upsert_rows
from cohortcast.streaming import increments
from cohortcast.workspace import Source, Workspace

QUEUE_WORKER = "queue_worker"

_WORKED_VERSION = "queue_worker_version"
_COUNTED_VERSION = "queue_sizes_version"
_RETRY_COUNT_COLUMNS = ["job_count", "submitted_jobs", "batch_count", "member_count"]


def queue_signals(
    workspace: Workspace, files_per_increment: int | None = None
) -> DataFrame:
    """Return a stream with the ``job_id`` of each input job, plus a null for each commit and each ticket."""
    signals_df = workspace.stream("job_queue", files_per_increment).select("job_id")
    for folder in (workspace.store.manifest_dir, workspace.inbox.ticket_dir):
        signals_df = signals_df.union(
            workspace.spark.readStream.text(f"{folder}/[0-9]*.json").selectExpr(
                "bigint(null)"
            )
        )
    return signals_df


def _enqueue_pending_jobs(
    workspace: Workspace, signals_df: DataFrame
) -> DataFrame | None:
    """Enqueue pending jobs and return the micro-batch's input job ids, or None if it has none."""
    arrivals_df, metrics = materialize_with_metrics(
        signals_df, workspace.spark, jobs=F.count("job_id")
    )
    if metrics["jobs"] and workspace.store.has("job_queue"):
        enqueue_late_jobs(workspace, build_key_filter(arrivals_df))
    enqueue_submissions(workspace)
    return arrivals_df if metrics["jobs"] else None


def _build_job_id_filter(*job_dfs: DataFrame | None) -> TableFilter:
    id_dfs = [df.select("job_id") for df in job_dfs if df is not None]
    return (
        build_key_filter(reduce(DataFrame.union, id_dfs))
        if id_dfs
        else lambda df: df.limit(0)
    )


def update_queue_sizes(
    workspace: Workspace,
    arrivals_df: DataFrame | None,
    cursors: dict[str, int] | None = None,
) -> None:
    """Update ``queue_sizes`` from the given input jobs and all new commits, and append to ``queue_size_history``.

    Sizes are aggregated from ``queued_revisions``, which has one row per revision with pending jobs. Each job
    contributes +1 when enqueued and -1 when dequeued. ``counted_jobs`` stores the latest delta for each job.
    """
    store = workspace.store
    with store.lock:
        version = store.version
        counted_version = store.cursor(_COUNTED_VERSION)
        enqueued_df, finished_df, commands_df = (
            store.changes(name, counted_version or 0)
            for name in ("job_queue", "job_results", "delivery_commands")
        )
        if counted_version is not None and all(
            df is None for df in (arrivals_df, enqueued_df, finished_df, commands_df)
        ):
            return
        job_filter = _build_job_id_filter(arrivals_df, enqueued_df, finished_df)
        deltas_df = queue_metrics.signed_moves(
            workspace.queue(job_filter), store.table("counted_jobs", only=job_filter)
        )
        staged_deltas = store.stage("counted_jobs", deltas_df)
        revisions_df, recompute_range = materialize_with_metrics(
            queue_metrics.apply_revision_deltas(
                store.table("queued_revisions"), staged_deltas.frame
            ),
            low=F.min(F.when(F.col("loose"), F.col("oldest"))),
            high=F.max(F.when(F.col("loose"), F.col("job_id"))),
        )
        if recompute_range.get("low") is not None:
            in_range = F.col("job_id").between(
                recompute_range["low"], recompute_range["high"]
            )
            counted_df = store.table(
                "counted_jobs", only=lambda df: df.filter(in_range)
            )
            revisions_df = queue_metrics.with_latest_jobs(
                revisions_df, upsert_rows(counted_df, staged_deltas.frame, ["job_id"])
            )
        # A command may arrive after its jobs, so repeat the lookup for revisions that have no metric.
        missing_metric_filter = build_key_filter(
            revisions_df.filter("metric is null").select("event_revision")
        )
        enriched_df = queue_metrics.with_metrics(
            revisions_df.drop("loose"),
            store.table("delivery_commands", only=missing_metric_filter),
        )
        staged_revisions = store.stage("queued_revisions", enriched_df)
        sizes_df = queue_metrics.aggregate_revision_sizes(
            staged_revisions.frame, workspace.stage
        ).drop("target")
        store.commit(
            upsert={"counted_jobs": staged_deltas},
            replace={"queued_revisions": staged_revisions, "queue_sizes": sizes_df},
            append={
                "queue_size_history": sizes_df.selectExpr(
                    f"{version}L as state_version", "*"
                )
            },
            cursors={**(cursors or {}), _COUNTED_VERSION: version},
        )


def make_job_handler(
    workspace: Workspace, batch_size: int = BATCH_SIZE, with_sizes: bool = False
) -> increments.MicroBatchHandler:
    """Build a handler that delivers the jobs signaled by a ``queue_signals`` micro-batch, skipping finished ones."""
    store = workspace.store

    def process_batch(signals_df: DataFrame, cursors: dict[str, int]) -> None:
        arrivals_df = _enqueue_pending_jobs(workspace, signals_df)
        if with_sizes:
            update_queue_sizes(workspace, arrivals_df)
        with store.lock:
            enqueued_df = store.changes("job_queue", store.cursor(_WORKED_VERSION) or 0)
            if (
                arrivals_df is None
                and enqueued_df is None
                and increments.has_committed(workspace, QUEUE_WORKER)
            ):
                return
            cursors = cursors | {_WORKED_VERSION: store.version}
            jobs_df = materialize(
                workspace.queue(_build_job_id_filter(arrivals_df, enqueued_df))
            )
            validated_jobs = validate_queue(workspace, jobs_df)
        process_jobs(
            workspace,
            validated_jobs,
            batch_size=batch_size,
            cursors=cursors,
            jobs=jobs_df,
        )
        # If the stream stops here, the commit above triggers a micro-batch on restart, which updates the sizes first.
        if with_sizes:
            update_queue_sizes(workspace, None)

    return process_batch


def queue_worker_stream(
    spark: SparkSession,
    source: Source,
    *,
    batch_size: int = BATCH_SIZE,
    with_sizes: bool = False,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Deliver jobs from any source as they are enqueued, and return the results of all jobs finished so far.

    ``with_sizes`` also updates ``queue_sizes`` before and after each delivery.
    """
    workspace = Workspace.of(spark, source)
    signals_df = queue_signals(workspace, files_per_increment)
    handler = make_job_handler(workspace, batch_size, with_sizes)
    increments.run(workspace, QUEUE_WORKER, signals_df, handler, every_seconds)
    results_df = workspace.table("job_results")
    return results_df.select(
        "job_id", "outcome", "status", "batch_count", "member_count", "schema_codes"
    )


def queue_size_stream(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Update the queue-size metrics in the ``queue_sizes`` table as jobs arrive and finish."""
    workspace = Workspace.of(spark, source, stage)

    def process_batch(signals_df: DataFrame, cursors: dict[str, int]) -> None:
        update_queue_sizes(
            workspace, _enqueue_pending_jobs(workspace, signals_df), cursors
        )

    increments.run(
        workspace,
        "queue_sizes",
        queue_signals(workspace, files_per_increment),
        process_batch,
        every_seconds,
    )
    return workspace.table("queue_sizes")


def export_queue_sizes_incrementally(workspace: Workspace) -> DataFrame:
    """Run ``export_metrics``, processing only changes since the last call and revisions that are still queued.

    Sizes are refreshed independently of the queue worker, so they reflect a growing backlog even if it hangs.
    """
    queue_size_stream(workspace.spark, workspace)
    return export_metrics(
        workspace,
        queue_metrics.aggregate_revision_sizes(
            workspace.table("queued_revisions"), workspace.stage
        ),
    )


def live_operator_retry(
    spark: SparkSession,
    source: Source,
    *,
    revisions: Sequence[int] | None = None,
    file_name: str | None = None,
    batch_size: int = BATCH_SIZE,
    files_per_increment: int | None = None,
    poll_seconds: float = 0.2,
) -> DataFrame:
    """Retry the input's failed deliveries, or the given ``revisions``, on a running worker until the queue drains.

    Retries are selected from the input's command table and submitted through the worker's inbox, as in
    ``submit_retries``. Submission is idempotent across reruns of the same request. Returns each command
    file processed by a job, with its old and new status and its delivery counts.
    """
    workspace = Workspace.of(spark, source)
    input_files_df = Workspace(spark, workspace.data_dir).commands().files()
    signals_df = queue_signals(workspace, files_per_increment)
    handler = make_job_handler(workspace, batch_size, with_sizes=True)
    with increments.running(
        workspace, QUEUE_WORKER, signals_df, handler, poll_seconds
    ) as query:
        request_key = (
            f"retry of the input: {revisions and sorted(revisions)}, {file_name!r}"
        )
        workspace.inbox.submit(
            get_files_to_retry(input_files_df, revisions, file_name), request_key
        )
        query.processAllAvailable()
    submissions_by_file = workspace.store.output("submitted_jobs").groupBy(
        *COMMAND_FILE_KEY
    )
    return (
        input_files_df.withColumnRenamed("status", "old_status")
        .join(workspace.commands().files(), COMMAND_FILE_KEY)
        .join(
            aggregate_file_results(workspace.table("job_results")).drop("status"),
            COMMAND_FILE_KEY,
        )
        .join(
            submissions_by_file.agg(F.count("*").alias("submitted_jobs")),
            COMMAND_FILE_KEY,
            "left",
        )
        .select(
            *COMMAND_FILE_KEY,
            "old_status",
            "status",
            *fill_null_counts(*_RETRY_COUNT_COLUMNS),
        )
    )
