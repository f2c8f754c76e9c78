"""Jobs that evaluate alarms over the full history of logs and metric points, including the worker's own.

They are safe to run on a schedule. Each run appends only new notifications and corrections, tagged with the
next ``run_no``; a correction records the superseded state in ``retracts``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import log_monitors, queue_monitors
from cohortcast.operators.alarm_changes import get_unsent_notifications
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace


def _load_minute_sizes(workspace: Workspace) -> DataFrame:
    return queue_monitors.aggregate_sizes_by_minute(workspace.table("metric_points"))


def _commit_notifications(
    workspace: Workspace,
    output_name: str,
    states: DataFrame,
    time_column: str,
    state_column: str,
    initial_state: str | bool,
) -> None:
    store = workspace.store
    run_cursor = f"{output_name}_runs"
    with store.lock:
        run_no = (store.cursor(run_cursor) or 0) + 1
        unsent = get_unsent_notifications(
            states,
            store.output(output_name) if store.has(output_name) else None,
            time_column,
            state_column,
            initial_state,
        )
        store.commit(
            append={output_name: unsent.withColumn("run_no", F.lit(run_no))},
            cursors={run_cursor: run_no},
        )


def heartbeat_alarm(
    spark: SparkSession, source: Source, *, as_of: datetime | None = None
) -> DataFrame:
    """Return each stage's hourly heartbeat state and write state changes to ``heartbeat_notifications``.

    Each stage is evaluated up to its last record or, if ``as_of`` is set, the last hour complete at that time.
    """
    workspace = Workspace.of(spark, source)
    hourly_states = materialize(
        log_monitors.heartbeat_hours(workspace.table("service_logs"), as_of)
    )
    _commit_notifications(
        workspace,
        "heartbeat_notifications",
        hourly_states,
        "hour_start",
        "state",
        log_monitors.NO_HEARTBEAT,
    )
    return hourly_states


def api_error_alarm(spark: SparkSession, source: Source) -> DataFrame:
    """Flag minutes with an API server error in the trailing hour, and write changes to ``api_error_notifications``."""
    workspace = Workspace.of(spark, source)
    minute_states = materialize(
        log_monitors.flag_error_minutes(workspace.table("service_logs"))
    )
    _commit_notifications(
        workspace,
        "api_error_notifications",
        minute_states,
        "minute_start",
        "alert",
        False,
    )
    return minute_states


def queue_minute_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage's queue size per minute, with its five-minute change."""
    series = queue_monitors.evaluate_monitors(
        _load_minute_sizes(Workspace.of(spark, source))
    )
    return series.select(
        "stage", "minute_start", "point_count", "queue_size", "change_5m"
    )


def queue_out_of_control(spark: SparkSession, source: Source) -> DataFrame:
    """Flag minutes where the queue has been growing, stalled or non-empty for a full hour."""
    evaluated = queue_monitors.evaluate_monitors(
        _load_minute_sizes(Workspace.of(spark, source))
    )
    return evaluated.select(
        "stage",
        "minute_start",
        "full_window",
        "min_size",
        "min_change",
        *queue_monitors.MONITORS,
    )


def queue_monitor_notifications(
    spark: SparkSession, source: Source, *, as_of: datetime | None = None
) -> DataFrame:
    """Write the queue monitor's alert, recovery, no-data and reminder notifications to ``queue_notifications``.

    Each stage is evaluated up to its last metric point or, if ``as_of`` is set, the last minute evaluable at that time.
    """
    workspace = Workspace.of(spark, source)
    notifications = materialize(
        queue_monitors.build_notifications(
            queue_monitors.evaluate_monitors(_load_minute_sizes(workspace)), as_of
        )
    )
    _commit_notifications(
        workspace,
        "queue_notifications",
        notifications.withColumn("notify", F.lit(True)),
        "minute_start",
        "state",
        "ok",
    )
    return notifications


def queue_alert_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group out-of-control minutes into incidents, each with the subscription or connection lagging the most."""
    workspace = Workspace.of(spark, source)
    return queue_monitors.find_alert_episodes(
        queue_monitors.evaluate_monitors(_load_minute_sizes(workspace)),
        workspace.table("metric_points"),
    )


def queue_drain_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage's hourly queue trend and the estimated minutes until the queue drains."""
    return queue_monitors.forecast_queue_drain(
        _load_minute_sizes(Workspace.of(spark, source))
    )
