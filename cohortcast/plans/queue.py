"""The job queue, and the jobs that inspect it without processing it.

A single queue receives jobs from the input table, the event consumer, retries and the inbox. All are appended
to one log and never deleted from it. A job is pending until ``job_results`` has a row for it.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.commands import COMMAND_FILE_KEY
from cohortcast.operators.jobs import validate_jobs, decode_jobs, with_job_ids
from cohortcast.operators.lookups import build_key_filter
from cohortcast.operators.queue_metrics import (
    EXPORT_GROUP_SIZE,
    build_export_rows,
    queue_sizes,
)
from cohortcast.sources.state import TableFilter
from cohortcast.workspace import Source, Workspace

HEAD_LENGTH = 10
# Cursor storing the result of ``get_last_job_id`` as of an earlier commit.
JOB_ID_FLOOR = "job_id_floor"

_NEXT_TICKET = "next_ticket"
# Far above any realistic database sequence value, so submitted jobs sort after input jobs, even late-arriving ones.
_FIRST_SUBMITTED_ID = 2**62


def get_jobs_above_floor(workspace: Workspace) -> DataFrame:
    """Return jobs with an id above ``JOB_ID_FLOOR``. Parquet statistics let the scan skip the other row groups."""
    jobs = workspace.store.history("job_queue")
    floor = workspace.store.cursor(JOB_ID_FLOOR)
    return jobs if floor is None else jobs.filter(F.col("job_id") > floor)


def get_last_job_id(workspace: Workspace) -> int:
    """Return the highest job id so far, or 0. Job ids identify batches, so they are never reused."""
    with workspace.store.lock:
        recent_jobs = get_jobs_above_floor(workspace)
        floor = workspace.store.cursor(JOB_ID_FLOOR) or 0
    return recent_jobs.agg(F.coalesce(F.max("job_id"), F.lit(floor))).first()[0]


def to_job_queue_rows(jobs: DataFrame) -> DataFrame:
    """Convert jobs whose ids were assigned by this deployment to rows to upsert into ``job_queue``."""
    return jobs.selectExpr("job_id", "payload", "bigint(null) as input_id")


def enqueue_late_jobs(
    workspace: Workspace, job_filter: TableFilter | None = None
) -> None:
    """Enqueue input jobs under new ids if their own ids collide with ones this deployment already assigned.

    ``job_filter`` optionally restricts which jobs are considered.
    """
    store = workspace.store
    job_filter = job_filter or (lambda jobs: jobs)
    with store.lock:
        if not store.has("job_queue"):
            return
        assigned_jobs = store.history("job_queue").filter(
            "input_id is distinct from job_id"
        )
        colliding_jobs = job_filter(workspace.input("job_queue")).join(
            job_filter(assigned_jobs), "job_id", "left_semi"
        )
        late_jobs = colliding_jobs.toDF("input_id", "payload").join(
            assigned_jobs.dropna(subset="input_id"), "input_id", "left_anti"
        )
        if not late_jobs.isEmpty():
            renumbered_jobs = with_job_ids(
                late_jobs, ["input_id"], get_last_job_id(workspace)
            )
            store.commit(
                upsert={
                    "job_queue": renumbered_jobs.select("job_id", "payload", "input_id")
                }
            )


def enqueue_submissions(workspace: Workspace) -> None:
    """Enqueue the jobs from new inbox tickets and record them in ``submitted_jobs``.

    Both happen in a single commit, so each job is enqueued exactly once.
    """
    store = workspace.store
    with store.lock:
        if not store.has_folder or not (
            tickets := workspace.inbox.numbers(store.cursor(_NEXT_TICKET) or 0)
        ):
            return
        jobs = reduce(
            DataFrame.union,
            (
                workspace.inbox.jobs(ticket).selectExpr("*", f"{ticket}L as ticket")
                for ticket in tickets
            ),
        )
        last_job_id = get_last_job_id(workspace)
        jobs_with_ids = with_job_ids(
            jobs,
            ["ticket", *COMMAND_FILE_KEY],
            max(last_job_id, _FIRST_SUBMITTED_ID - 1),
        )
        store.commit(
            upsert={"job_queue": to_job_queue_rows(jobs_with_ids)},
            append={"submitted_jobs": jobs_with_ids.drop("payload")},
            cursors={_NEXT_TICKET: tickets[-1] + 1, JOB_ID_FLOOR: last_job_id},
        )


def enqueue_pending_jobs(workspace: Workspace) -> None:
    """Enqueue late input jobs and new inbox submissions."""
    enqueue_late_jobs(workspace)
    enqueue_submissions(workspace)


def load_current_queue(workspace: Workspace) -> DataFrame:
    """Enqueue pending jobs and return the queue. Only for callers that may write to the state."""
    enqueue_pending_jobs(workspace)
    return workspace.queue()


def validate_queue(workspace: Workspace, queue: DataFrame | None = None) -> DataFrame:
    """Validate the jobs in ``queue``, by default the entire job queue, against the current state.

    A micro-batch references only a few commands and settings, so only those are read when ``queue`` is given.
    """
    store = workspace.store
    with store.lock:
        if queue is None:
            queue, commands, settings = workspace.queue(), *map(
                store.table, ("delivery_commands", "delivery_settings")
            )
        else:
            commands = store.table(
                "delivery_commands",
                only=build_key_filter(decode_jobs(queue).select("event_revision")),
            )
            settings = store.table(
                "delivery_settings",
                only=build_key_filter(commands.select("settings_id")),
            )
        connections, profiles = workspace.tables(
            "dataset_connections", "stored_profiles"
        )
    return validate_jobs(queue, commands, connections, settings, profiles)


def export_metrics(workspace: Workspace, sizes: DataFrame | None = None) -> DataFrame:
    """Append the queue sizes to ``queue_metrics`` and return them with all metric point columns.

    If ``sizes`` is omitted, the entire queue is counted. Each output file holds one export group, sized to the
    number of rows the monitoring service accepts per call.
    """
    store = workspace.store
    if sizes is None:
        sizes = queue_sizes(
            workspace.table("job_queue"),
            store.table("delivery_commands"),
            workspace.stage,
        )
    metric_points = build_export_rows(sizes, workspace.stage, workspace.now())
    export_groups = metric_points.repartition("export_group").sortWithinPartitions(
        "export_group"
    )
    return store.append(
        "queue_metrics",
        store.stage(
            "queue_metrics", export_groups, maxRecordsPerFile=EXPORT_GROUP_SIZE
        ),
    )


def job_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each queue payload, in worker or retry format, into its revision, file and snapshot id."""
    return decode_jobs(Workspace.of(spark, source).table("job_queue"))


def job_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each queued job with its first failed precondition, or with ``ok`` and its audience."""
    validated_jobs = validate_queue(Workspace.of(spark, source))
    return validated_jobs.select(
        "job_id",
        "event_revision",
        "file_name",
        "outcome",
        "payload_type",
        "audience_id",
    )


def queue_head(
    spark: SparkSession, source: Source, *, length: int = HEAD_LENGTH
) -> DataFrame:
    """Return the oldest jobs in the queue with their queue positions."""
    oldest_jobs = (
        Workspace.of(spark, source).table("job_queue").orderBy("job_id").limit(length)
    )
    sorted_jobs = oldest_jobs.agg(
        F.sort_array(F.collect_list(F.struct("job_id", "payload"))).alias("jobs")
    )
    return sorted_jobs.select(F.posexplode("jobs").alias("index", "job")).selectExpr(
        "job.job_id", "index + 1L as queue_position", "job.payload"
    )


def queue_metrics_export(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Append the total, per-subscription and per-connection queue sizes to ``queue_metrics``."""
    workspace = Workspace.of(spark, source, stage, timestamp)
    enqueue_pending_jobs(workspace)
    return export_metrics(workspace).select(
        "metric_name", "dimensions", "metric_value", "unit", "ts", "export_group"
    )
