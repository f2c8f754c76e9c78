"""Streaming monitors. ``every_seconds`` and ``files_per_increment`` work as in ``streaming.worker``.

Late rows are counted and duplicates are detected no matter how late they arrive; see ``first_copies`` for how the
log monitors deduplicate with bounded state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import fill_null_counts, sum_columns
from cohortcast.operators import log_monitors, logs, queue_monitors
from cohortcast.operators.commands import COMMAND_FILE_KEY
from cohortcast.operators.timeline import with_spans
from cohortcast.sources.schemas import STATE_KEYS
from cohortcast.sources.state import upsert_rows
from cohortcast.streaming import increments
from cohortcast.streaming.first_copies import aggregate_deduplicated_logs
from cohortcast.workspace import Source, Workspace


def error_log_alerts(
    spark: SparkSession,
    source: Source,
    *,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append deduplicated error-level log lines from the worker and the API to ``error_alerts``."""
    workspace = Workspace.of(spark, source)
    lines = workspace.stream("service_logs", files_per_increment).filter(
        logs.may_contain("ERROR")
    )
    return aggregate_deduplicated_logs(
        workspace, "error_alerts", lines, logs.error_records, every_seconds
    )


def heartbeat_stream(
    spark: SparkSession,
    source: Source,
    *,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain each stage's hourly heartbeat state in the ``heartbeat_hours`` table."""
    workspace = Workspace.of(spark, source)

    def compute_updates(lines: DataFrame) -> DataFrame:
        merge_exprs = [
            *sum_columns("heartbeats"),
            F.max("last_heartbeat_at").alias("last_heartbeat_at"),
        ]
        hours = increments.merge_with_state(
            workspace,
            "heartbeat_hours",
            log_monitors.count_hourly_heartbeats(lines),
            *merge_exprs,
        )
        return hours.withColumn(
            "state", log_monitors.heartbeat_state(F.col("heartbeats"))
        )

    # For non-heartbeat lines only their presence matters, so null out their text.
    lines = workspace.stream("service_logs", files_per_increment).filter(
        "log_group = 'worker'"
    )
    lines = lines.withColumn(
        "line", F.when(logs.may_contain(logs.HEARTBEAT), F.col("line"))
    )
    return aggregate_deduplicated_logs(
        workspace,
        "heartbeat_hours",
        lines,
        compute_updates,
        every_seconds,
        F.col("line").isNotNull(),
    )


def api_error_stream(
    spark: SparkSession,
    source: Source,
    *,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain API server error counts per one-hour sliding window in the ``api_error_windows`` table."""
    workspace = Workspace.of(spark, source)

    def compute_updates(lines: DataFrame) -> DataFrame:
        batch_counts = log_monitors.count_errors_by_window(lines)
        windows = increments.merge_with_state(
            workspace,
            "api_error_windows",
            batch_counts,
            *sum_columns("requests", "errors"),
        )
        return windows.withColumn("alert", F.col("errors") > 0)

    lines = workspace.stream("service_logs", files_per_increment).filter(
        "log_group = 'access'"
    )
    return aggregate_deduplicated_logs(
        workspace, "api_error_windows", lines, compute_updates, every_seconds
    )


def file_status_stream(
    spark: SparkSession,
    source: Source,
    *,
    stage: str | None = None,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain each file's latest logged status in ``file_statuses`` and apply it to the command files.

    The table also retains reports for unknown commands; they take effect once the command arrives.
    """
    workspace = Workspace.of(spark, source, stage)

    def compute_updates(lines: DataFrame) -> DataFrame:
        batch_reports = logs.get_latest_reports(
            logs.parse_delivery_reports(lines, workspace.stage)
        )
        order_columns = ["last_report_at", "last_log_id", "status"]
        latest_exprs = (
            F.max(F.struct(*order_columns))[name].alias(name) for name in order_columns
        )
        return increments.merge_with_state(
            workspace,
            "file_statuses",
            batch_reports,
            *sum_columns("report_count", "failure_count"),
            *latest_exprs,
        )

    lines = workspace.stream("service_logs", files_per_increment).filter(
        logs.may_contain(logs.REPORT_MARKER)
    )
    lines = lines.filter(F.col("stage") == workspace.stage)
    reported_statuses = aggregate_deduplicated_logs(
        workspace, "file_statuses", lines, compute_updates, every_seconds
    )
    files = workspace.commands().files().withColumnRenamed("status", "stored")
    return files.join(reported_statuses, COMMAND_FILE_KEY, "left").select(
        *COMMAND_FILE_KEY,
        F.coalesce("status", "stored").alias("status"),
        *fill_null_counts("report_count", "failure_count"),
        "last_report_at",
    )


def queue_monitor_stream(
    spark: SparkSession,
    source: Source,
    *,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain the queue monitor's state for every full window in ``queue_monitor_states``.

    Each micro-batch is merged into the per-minute sums in ``queue_minutes``. For each stage, only the
    days whose windows include an updated minute are re-evaluated.
    """
    workspace = Workspace.of(spark, source)

    def process_batch(points: DataFrame, cursors: dict[str, int]) -> None:
        batch_minutes = queue_monitors.aggregate_sizes_by_minute(points)
        stored_minutes = workspace.table("queue_minutes")
        updated_minutes = increments.merge_with_state(
            workspace,
            "queue_minutes",
            batch_minutes,
            *sum_columns("point_count", "size_sum"),
        )
        minutes = (
            updated_minutes
            if stored_minutes is None
            else upsert_rows(
                stored_minutes, updated_minutes, STATE_KEYS["queue_minutes"]
            )
        )
        affected_spans = (
            with_spans(updated_minutes, "minute", queue_monitors.LOOKBACK_MINUTES)
            .select("stage", "span")
            .distinct()
        )
        states = queue_monitors.evaluate_monitors(minutes, affected_spans).filter(
            "full_window"
        )
        states = states.select(
            "stage", "minute_start", "queue_size", *queue_monitors.MONITORS
        )
        workspace.store.commit(
            upsert={"queue_minutes": updated_minutes, "queue_monitor_states": states},
            cursors=cursors,
        )

    points = workspace.stream("metric_points", files_per_increment)
    increments.run(workspace, "queue_monitor", points, process_batch, every_seconds)
    return workspace.table("queue_monitor_states")
