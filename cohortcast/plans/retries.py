"""Jobs for manually retrying failed deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.commands import COMMAND_FILE_KEY, FAILED
from cohortcast.operators.jobs import recover_snapshot_ids, retry_payload, with_job_ids
from cohortcast.operators.members import SUBSCRIPTION
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.plans.delivery import ALL_FILE_KINDS, process_jobs
from cohortcast.plans.queue import (
    validate_queue,
    load_current_queue,
    get_last_job_id,
    to_job_queue_rows,
    queue_head,
)
from cohortcast.sources.scratch import materialize
from cohortcast.sources.state import upsert_rows
from cohortcast.workspace import Source, Workspace


def _build_retry_jobs(workspace: Workspace, files: DataFrame) -> DataFrame:
    jobs_with_ids = with_job_ids(
        materialize(files.select(*COMMAND_FILE_KEY)),
        COMMAND_FILE_KEY,
        get_last_job_id(workspace),
    )
    return jobs_with_ids.select(
        *COMMAND_FILE_KEY, retry_payload().alias("payload"), "job_id"
    )


def get_files_to_retry(
    files: DataFrame, revisions: Sequence[int] | None, file_name: str | None
) -> DataFrame:
    """Return the command files and retry payloads for ``revisions``, or for every delivery with a failed file."""
    if revisions is None:
        failed_revisions = (
            files.filter(F.col("status") == FAILED).select("event_revision").distinct()
        )
        files = files.join(
            prepare_for_skew_join(failed_revisions), "event_revision", "left_semi"
        )
    else:
        files = files.filter(F.col("event_revision").isin(list(revisions)))
    files = (
        files if file_name is None else files.filter(F.col("file_name") == file_name)
    )
    return files.select(*COMMAND_FILE_KEY, retry_payload().alias("payload"))


def _build_failed_file_jobs(workspace: Workspace) -> DataFrame:
    failed_files = workspace.commands().files().filter(F.col("status") == FAILED)
    return _build_retry_jobs(workspace, failed_files).select("job_id", "payload")


def _repair_jobs(workspace: Workspace, jobs: DataFrame) -> DataFrame:
    validated_jobs = materialize(validate_queue(workspace, jobs))
    return materialize(
        recover_snapshot_ids(validated_jobs, workspace.table("file_listings"))
    )


def _deliver_immediately(
    workspace: Workspace, jobs: DataFrame, file_kinds: Sequence[str], batch_size: int
) -> DataFrame:
    """Enqueue and process ``jobs``. Enqueuing first lets the worker pick them up if this run is interrupted."""
    workspace.store.commit(upsert={"job_queue": to_job_queue_rows(jobs)})
    results = process_jobs(
        workspace, validate_queue(workspace, jobs), file_kinds, batch_size
    ).results
    return results.select(
        *COMMAND_FILE_KEY, "outcome", "status", "batch_count", "member_count"
    )


def retry_whole_deliveries(
    spark: SparkSession,
    source: Source,
    *,
    revisions: Sequence[int] | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Re-enqueue all files of ``revisions``, defaulting to every delivery with a failed file.

    ``file_name`` restricts the retry to files with that name. The head of the resulting queue is
    written to ``queue_heads`` to show which jobs are ahead of the retries. Returns the new jobs.

    This writes directly to the state. Use ``submit_retries`` while a worker is running in another process.
    """
    workspace = Workspace.of(spark, source)
    jobs = _build_retry_jobs(
        workspace,
        get_files_to_retry(workspace.commands().files(), revisions, file_name),
    )
    workspace.store.commit(upsert={"job_queue": to_job_queue_rows(jobs)})
    workspace.store.replace("queue_heads", queue_head(spark, workspace))
    return jobs


def submit_retries(
    spark: SparkSession,
    source: Source,
    *,
    revisions: Sequence[int] | None = None,
    file_name: str | None = None,
    request_id: str | None = None,
) -> DataFrame:
    """Submit the jobs that ``retry_whole_deliveries`` would enqueue to the worker's inbox and return them.

    This only reads the state, so it is safe alongside a running worker, which enqueues the jobs on its next poll.
    Passing a ``request_id`` makes the call idempotent, so it can be repeated, e.g. after a lost connection.
    """
    workspace = Workspace.of(spark, source)
    jobs = get_files_to_retry(workspace.commands().files(), revisions, file_name)
    return workspace.inbox.jobs(workspace.inbox.submit(jobs, request_id))


def retry_failed_files(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Re-enqueue only the failed files, process those jobs immediately, and report which files recover.

    A plain retry has no snapshot id, so dataset files fail again; ``failed_file_recovery`` restores it.
    """
    workspace = Workspace.of(spark, source)
    return _deliver_immediately(
        workspace, _build_failed_file_jobs(workspace), [SUBSCRIPTION], batch_size
    )


def failed_file_recovery(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Redeliver failed subscription and dataset files, reading dataset files from their original snapshot."""
    workspace = Workspace.of(spark, source)
    jobs = _build_failed_file_jobs(workspace)
    repaired_jobs = (
        _repair_jobs(workspace, jobs).dropna(subset="payload").select(*jobs.columns)
    )
    return _deliver_immediately(
        workspace,
        materialize(upsert_rows(jobs, repaired_jobs, ["job_id"])),
        ALL_FILE_KINDS,
        batch_size,
    )


def retry_with_snapshot_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Fill in missing snapshot ids on queued dataset jobs so that they can be delivered."""
    workspace = Workspace.of(spark, source)
    repaired_jobs = _repair_jobs(workspace, load_current_queue(workspace))
    job_id_mapping = workspace.store.table("job_queue").drop("payload")
    updated_jobs = (
        repaired_jobs.filter("payload is not null")
        .select("job_id", "payload")
        .join(job_id_mapping, "job_id")
    )
    workspace.store.commit(upsert={"job_queue": updated_jobs})
    return repaired_jobs
