"""End-to-end jobs that consume events and write delivery batches."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import sum_columns
from cohortcast.operators import delivery, logs, progress, queue_monitors, settings
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.commands import COMMAND_FILE_KEY
from cohortcast.operators.events import CONNECTION_CREATED
from cohortcast.operators.jobs import OK
from cohortcast.operators.members import DATASET, DATASET_FILE_KEY
from cohortcast.plans import events
from cohortcast.plans.delivery import BATCH_SUMMARY_COLUMNS, process_jobs
from cohortcast.plans.journal import WORKER_LOGS, next_log_id
from cohortcast.plans.queue import enqueue_pending_jobs, validate_queue, export_metrics
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace

# Simulated duration of the delivery phase in a trial run.
TRIAL_DELIVERY_TIME = timedelta(minutes=5)


def _consume_and_export_metrics(
    workspace: Workspace,
) -> tuple[events.FeedExpansion, DataFrame]:
    """Consume new events and export metrics for the resulting queue."""
    enqueue_pending_jobs(workspace)
    return events.consume_feed(
        workspace,
        events.get_unprocessed_events(workspace, workspace.table("event_feed")),
    ), export_metrics(workspace)


def worker_end_to_end(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the worker once: consume new events, export the queue metrics, then process the entire queue.

    Each of the three steps is a single commit, so an interrupted run can simply be restarted. Returns
    this run's delivery results per revision.
    """
    workspace = Workspace.of(spark, source, stage)
    _consume_and_export_metrics(workspace)
    return delivery.aggregate_revision_results(
        process_jobs(
            workspace, validate_queue(workspace), batch_size=batch_size
        ).results
    )


def _to_measure_rows(measure: str, df: DataFrame, subject: Column) -> DataFrame:
    return df.select(F.lit(measure), subject, F.col(measure).cast("double")).toDF(
        "measure", "subject", "value"
    )


def worker_self_monitoring(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    ingest_time: datetime | None = None,
    delivery_time: datetime | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the worker once and evaluate its monitors on the logs and metrics written by this run.

    The queue is measured before and after delivery. ``ingest_time`` and ``delivery_time`` override the
    clock for the two phases of the run. Returns one ``value`` per ``measure`` and ``subject``: the queue
    size per minute, posts and members per audience, and latency and failure alerts per file.
    """
    ingest_workspace = Workspace.of(spark, source, stage, ingest_time)
    if delivery_time is None and not isinstance(source, Workspace):
        delivery_time = ingest_workspace.now() + TRIAL_DELIVERY_TIME
    delivery_workspace = Workspace.of(spark, ingest_workspace, run_time=delivery_time)
    first_log_id = next_log_id(ingest_workspace)
    expansion, metric_points = _consume_and_export_metrics(ingest_workspace)
    process_jobs(
        delivery_workspace, validate_queue(delivery_workspace), batch_size=batch_size
    )
    metric_points = metric_points.union(export_metrics(delivery_workspace))
    log_lines = delivery_workspace.store.output(WORKER_LOGS).filter(
        F.col("log_id") >= first_log_id
    )

    sizes_by_minute = queue_monitors.evaluate_monitors(
        queue_monitors.aggregate_sizes_by_minute(metric_points)
    )
    # Label audiences that this run has only planned by their settings id, which is easier to recognise.
    planned_audiences = settings.audiences_to_create(expansion.events).withColumn(
        "audience_id", settings.planned_audience_id()
    )
    posts = (
        logs.count_daily_posts(log_lines)
        .groupBy("audience_id")
        .agg(*sum_columns("post_count", "member_count"))
    )
    posts = materialize(
        posts.join(
            planned_audiences.select("audience_id", "settings_id"),
            "audience_id",
            "left",
        )
    )
    reports = materialize(
        logs.parse_delivery_reports(log_lines, delivery_workspace.stage)
    )
    alerts = (
        reports.filter("failed")
        .join(logs.error_records(log_lines), "log_id", "left_semi")
        .groupBy(*COMMAND_FILE_KEY)
    )
    audience_label = F.coalesce("settings_id", "audience_id")
    file_label = F.concat_ws("/", *COMMAND_FILE_KEY)
    measures = [
        _to_measure_rows(
            "queue_size", sizes_by_minute, F.date_format("minute_start", "HH:mm")
        ),
        _to_measure_rows("post_count", posts, audience_label),
        _to_measure_rows("member_count", posts, audience_label),
        _to_measure_rows(
            "latency_seconds",
            progress.compute_file_latencies(delivery_workspace.commands(), reports),
            file_label,
        ),
        _to_measure_rows(
            "failure_alerts",
            alerts.agg(F.count("*").alias("failure_alerts")),
            file_label,
        ),
    ]
    return reduce(DataFrame.union, measures)


def historical_backfill(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Backfill a dataset's history for each new connection that requests it, and list the batches written.

    The jobs never wait in the queue, so a large backfill does not block current deliveries: settings, commands,
    jobs, payloads and results are written in a single commit. The backfill and the event consumer each skip
    connections that the other has already handled.
    """
    workspace = Workspace.of(spark, source)
    feed = events.get_unprocessed_events(
        workspace,
        workspace.table("event_feed").filter(
            F.col("payload_type") == CONNECTION_CREATED
        ),
    )
    expansion = events.expand_feed(workspace, feed)
    validation_columns = {
        "audience_id": F.coalesce("audience_id", settings.planned_audience_id()),
        "outcome": F.when(F.col("snapshot_id").isNull(), "no_snapshot_id").otherwise(
            OK
        ),
    }
    delivery_result = process_jobs(
        workspace,
        expansion.jobs.withColumns(validation_columns),
        [DATASET],
        batch_size,
        upsert=events.build_state_upserts(workspace, expansion),
        append=events.build_side_outputs(expansion),
        cursors=events.get_next_cursors(
            workspace, events.NEXT_BACKFILL_REVISION, expansion
        ),
    )
    origin_columns = ["connection_id", "settings_id"]
    return delivery_result.payloads.join(
        expansion.jobs.select("job_id", "entry_id", *origin_columns), "job_id"
    ).selectExpr(
        "event_revision as revision",
        "entry_id",
        "batch_no",
        *origin_columns,
        *DATASET_FILE_KEY,
        *BATCH_SUMMARY_COLUMNS,
    )
