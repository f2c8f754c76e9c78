"""Clock-driven alarms that detect outages even when no data arrives.

The clock tracks row arrival times and, once the stream has caught up, advances to ``as_of`` (default: now).
It never moves backwards. If ``files_per_increment`` limits the micro-batch size, files must land in the order
their rows arrived. With ``every_seconds``, a job repeats until ``stop`` is set.
"""

import threading
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import alarm_changes
from cohortcast.operators.outage_watch import stream_queue_notifications
from cohortcast.operators.timeline import ceil_to_epoch_minute
from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.scratch import materialize, scratch_scope
from cohortcast.streaming import increments
from cohortcast.workspace import Source, Workspace

_OUTAGE_CLOCK = "outage_clock"
_JUDGED_MINUTE = "log_alarm_minute"


def _clock_minutes(
    workspace: Workspace,
    as_of: datetime | None,
    every_seconds: float | None,
    stop: threading.Event | None,
) -> Iterator[int]:
    """Yield the epoch minute to advance the clock to on each iteration."""
    stop = stop or threading.Event()
    while True:
        yield int((as_of or workspace.now()).timestamp() // 60)
        if every_seconds is None or stop.wait(every_seconds):
            return


def queue_outage_watch(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
    stop: threading.Event | None = None,
) -> DataFrame:
    """Append each queue monitor's alerts, recoveries, no-data events and hourly reminders to ``outage_notifications``.

    Each minute is evaluated 15 minutes after it ends. A stage with no queue size for an hour becomes ``no_data``,
    whether or not it ever reports again. Returns all notifications so far, each written exactly once.
    """
    workspace = Workspace.of(spark, source)
    store = workspace.store
    output_name = "outage_notifications"
    tick_prefix = f"{store.state_dir}/clocks/{_OUTAGE_CLOCK}/minute-"

    def catch_up(minute: int) -> None:
        def process_batch(batch_df: DataFrame, cursors: dict[str, int]) -> None:
            store.commit(
                append={output_name: store.stage(output_name, batch_df)},
                cursors=cursors | {_OUTAGE_CLOCK: minute},
            )

        ticks_df = spark.readStream.text(f"{tick_prefix}*").selectExpr(
            "timestamp_seconds(60 * bigint(value)) as arrived"
        )
        points_df = workspace.stream("metric_points", files_per_increment)
        end_time = datetime.fromtimestamp(60 * minute, UTC)
        increments.run(
            workspace,
            "outage_watch",
            stream_queue_notifications(points_df, ticks_df, end_time),
            process_batch,
        )

    for minute in _clock_minutes(workspace, as_of, every_seconds, stop):
        minute = max(minute, store.cursor(_OUTAGE_CLOCK) or minute)
        if files_per_increment:
            # Drain the backlog first so the tick is not processed ahead of points in later micro-batches.
            catch_up(minute)
        with suppress(FileExistsError):
            FileSystem(spark).publish_text(f"{tick_prefix}{minute}", str(minute))
        catch_up(minute)
    return store.output(output_name)


def log_alarm_changelog(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
    stop: threading.Event | None = None,
) -> DataFrame:
    """Append heartbeat and API-error alarm state changes, including corrections, to ``alarm_notifications``.

    Each minute is evaluated from the log lines ingested by then and compared with the last notified state in
    ``alarm_states``. Only the last two hours of heartbeats and errors are retained between micro-batches.
    Returns all notifications so far.
    """
    workspace = Workspace.of(spark, source)
    store = workspace.store
    output_name = "alarm_notifications"
    logs_df = workspace.stream("service_logs", files_per_increment)

    def evaluate_alarms(
        batch_df: DataFrame, end_minute: int, cursors: dict[str, int]
    ) -> None:
        last_evaluated, (retained_df, states_df) = store.cursor(
            _JUDGED_MINUTE
        ), workspace.tables("alarm_evidence", "alarm_states")
        end_minute = (
            end_minute if last_evaluated is None else max(end_minute, last_evaluated)
        )
        events_df = materialize(
            alarm_changes.merge_alarm_events(
                retained_df,
                alarm_changes.extract_alarm_events(batch_df),
                last_evaluated,
            ),
            spark,
        )
        staged_changes = store.stage(
            output_name,
            alarm_changes.detect_state_changes(
                events_df, states_df, last_evaluated, end_minute
            ),
        )
        store.commit(
            replace={
                "alarm_evidence": alarm_changes.filter_active_events(
                    events_df, end_minute
                )
            },
            upsert={
                "alarm_states": alarm_changes.get_latest_states(staged_changes.frame)
            },
            append={output_name: staged_changes},
            cursors=cursors | {_JUDGED_MINUTE: end_minute},
        )

    def catch_up(minute: int) -> None:
        def process_batch(batch_df: DataFrame, cursors: dict[str, int]) -> None:
            # Leave the last minute open: the next micro-batch may have more lines with the same ingestion time.
            if (
                open_minute := batch_df.agg(
                    ceil_to_epoch_minute(F.max("ingested_at"))
                ).first()[0]
            ) is not None:
                evaluate_alarms(batch_df, min(open_minute - 1, minute), cursors)

        increments.run(workspace, "log_alarms", logs_df, process_batch)

    for minute in _clock_minutes(workspace, as_of, every_seconds, stop):
        catch_up(minute)
        if not store.has(output_name) or store.cursor(_JUDGED_MINUTE) < minute:
            with scratch_scope(spark):
                evaluate_alarms(
                    spark.createDataFrame([], logs_df.schema).limit(0), minute, {}
                )
    return store.output(output_name)
