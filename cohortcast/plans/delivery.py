"""Jobs that process the queue: validate each job, deliver its file, and record the result.

Payloads and results are committed atomically. A job's result is a single row that both dequeues the job and
sets its file's status. A run that stops before the commit leaves its jobs queued and publishes nothing, so the
next run neither loses nor duplicates a batch.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators import delivery, telemetry
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.commands import COMMAND_FILE_KEY, FAILED
from cohortcast.operators.events import SUBSCRIPTION_DELIVERY
from cohortcast.operators.members import (
    DATASET,
    DATASET_FILE_KEY,
    SUBSCRIPTION,
    SUBSCRIPTION_FILE_KEY,
)
from cohortcast.plans.journal import commit_with_logs
from cohortcast.plans.queue import enqueue_pending_jobs, validate_queue
from cohortcast.sources.scratch import materialize, materialize_with_metrics
from cohortcast.sources.state import RowsByTable, Staged
from cohortcast.workspace import Source, Workspace

ALL_FILE_KINDS = (SUBSCRIPTION, DATASET)
BATCH_SUMMARY_COLUMNS = ["member_count", "schema_codes", "rows_sha256"]

# A single payload is several megabytes, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary#payload": "false",
}


class Delivered(NamedTuple):
    """The payloads and job results published by one delivery run."""

    payloads: DataFrame
    results: DataFrame


def load_validated_queue(workspace: Workspace) -> DataFrame:
    """Enqueue pending jobs and return the full queue with each job's validation outcome."""
    enqueue_pending_jobs(workspace)
    return validate_queue(workspace)


def load_delivery_inputs(
    workspace: Workspace, validated_jobs: DataFrame, kinds: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return the jobs, subscription lines and dataset rows to deliver, marking jobs with unreadable files as failed.

    Content is filtered to the file key ranges of the valid jobs. The filters are pushed down to the scan, so a small
    increment reads little data regardless of table size, even if it mixes new files with a retry of an old one.
    """
    bound_exprs = {
        f"{kind}_{key_column}_{agg_func.__name__}": agg_func(
            F.when(delivery.is_valid_job(kind), F.col(key_column))
        )
        for kind in kinds
        for key_column in delivery.FILE_KEYS[kind]
        for agg_func in (F.min, F.max)
    }
    validated_jobs, key_bounds = materialize_with_metrics(validated_jobs, **bound_exprs)
    readers = {
        SUBSCRIPTION: workspace.subscription_files,
        DATASET: workspace.dataset_files,
    }
    content = {}
    for kind in kinds:
        required_files = delivery.get_required_files(validated_jobs, kind)
        content[kind], failures = readers[kind](required_files)
        for key_column in delivery.FILE_KEYS[kind]:
            low, high = (
                key_bounds[f"{kind}_{key_column}_{agg_name}"]
                for agg_name in ("min", "max")
            )
            content[kind] = content[kind].filter(
                F.col(key_column).between(F.lit(low), F.lit(high))
            )
            if key_column == delivery.FILE_KEYS[kind][0] and low != high:
                content[kind] = content[kind].filter(
                    delivery.build_key_range_filter(
                        required_files, key_column, low, high
                    )
                )
        if failures is not None:
            validated_jobs = materialize(
                delivery.mark_jobs_failed(
                    validated_jobs, failures, delivery.FILE_KEYS[kind]
                )
            )
    return validated_jobs, content.get(SUBSCRIPTION), content.get(DATASET)


def stage_payloads(workspace: Workspace, name: str, payloads: DataFrame) -> Staged:
    return workspace.store.stage(name, payloads, **_LARGE_ROW_WRITE_OPTIONS)


def finish_jobs(
    workspace: Workspace,
    validated_jobs: DataFrame,
    sent_batches: DataFrame,
    append: RowsByTable,
    upsert: RowsByTable | None = None,
    cursors: Mapping[str, int] | None = None,
    jobs: DataFrame | None = None,
) -> DataFrame:
    """Compute job results from ``sent_batches``, commit them with the given changes, and return them.

    Failed jobs are reported with their payloads, which are looked up in ``jobs`` or, by default, the full job queue.
    """
    upsert = upsert or {}
    results = workspace.store.stage(
        "job_results", delivery.job_results(validated_jobs, sent_batches)
    )
    failed_jobs = results.frame.filter(F.col("status") == FAILED).selectExpr(
        "job_id", "outcome as reason"
    )
    if jobs is None:
        jobs = (
            upsert["job_queue"]
            if "job_queue" in upsert
            else workspace.store.table("job_queue")
        ).drop("input_id")
    commit_with_logs(
        workspace,
        telemetry.build_delivery_log_entries(sent_batches, results.frame),
        upsert={**upsert, "job_results": results},
        append={**append, "failed_jobs": failed_jobs.join(jobs, "job_id", "left")},
        cursors=cursors,
    )
    return results.frame


def process_jobs(
    workspace: Workspace,
    validated_jobs: DataFrame,
    kinds: Sequence[str] = ALL_FILE_KINDS,
    batch_size: int = BATCH_SIZE,
    *,
    upsert: RowsByTable | None = None,
    append: RowsByTable | None = None,
    cursors: Mapping[str, int] | None = None,
    jobs: DataFrame | None = None,
) -> Delivered:
    """Deliver valid jobs to the ``payloads`` output and record every job's result in a single commit."""
    validated_jobs, lines, rows = load_delivery_inputs(workspace, validated_jobs, kinds)
    payloads = delivery.build_job_payloads(
        validated_jobs,
        lines,
        rows,
        batch_size=batch_size,
        gapless_rows=bool(workspace.dataset_dir),
    )
    staged = stage_payloads(workspace, "payloads", payloads)
    append = {**(append or {}), "payloads": staged}
    return Delivered(
        staged.frame,
        finish_jobs(
            workspace, validated_jobs, staged.frame, append, upsert, cursors, jobs
        ),
    )


def subscription_delivery(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Deliver every queued subscription file, leave the other jobs queued, and list the batches written."""
    workspace = Workspace.of(spark, source)
    jobs = load_validated_queue(workspace).filter(
        F.col("payload_type") == SUBSCRIPTION_DELIVERY
    )
    payloads = process_jobs(workspace, jobs, [SUBSCRIPTION], batch_size).payloads
    return payloads.select(
        "job_id",
        "batch_no",
        "audience_id",
        *SUBSCRIPTION_FILE_KEY,
        *BATCH_SUMMARY_COLUMNS,
    )


def dataset_delivery(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Deliver every queued dataset file, leave the other jobs queued, and list the batches written."""
    workspace = Workspace.of(spark, source)
    jobs = load_validated_queue(workspace).filter(
        F.col("payload_type") != SUBSCRIPTION_DELIVERY
    )
    payloads = process_jobs(workspace, jobs, [DATASET], batch_size).payloads
    return payloads.select(
        "job_id",
        "batch_no",
        "audience_id",
        "event_revision",
        *DATASET_FILE_KEY,
        *BATCH_SUMMARY_COLUMNS,
    )


def queue_drain(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Process all queued jobs and report each command file's old and new status."""
    workspace = Workspace.of(spark, source)
    old_statuses = (
        workspace.commands().files().withColumnRenamed("status", "old_status")
    )
    results = process_jobs(
        workspace, load_validated_queue(workspace), batch_size=batch_size
    ).results
    return old_statuses.join(
        delivery.aggregate_file_results(results), COMMAND_FILE_KEY, "left"
    ).select(
        *old_statuses.columns,
        F.coalesce("status", "old_status").alias("status"),
        *fill_null_counts("job_count", "batch_count", "member_count"),
    )
