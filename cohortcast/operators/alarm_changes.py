"""Keep alarm notifications accurate as new logs arrive. Sent notifications are append-only.

Log alarms are evaluated every minute against the log lines ingested so far. Each heartbeat or server error *event*
counts towards one hour of evaluations, less any that it missed by arriving late. An event therefore becomes a +1
and a -1 delta, an alarm's count is the running sum of the deltas, and only minutes with a delta need evaluating.
Expired events can be evicted from state, since a late duplicate would not affect any count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import sum_columns
from cohortcast.operators.log_monitors import heartbeat_state, is_server_error
from cohortcast.operators.logs import heartbeats, requests
from cohortcast.operators.timeline import (
    to_epoch_minute,
    ceil_to_epoch_minute,
    tick_to_span,
    minute_to_timestamp,
)

HEARTBEAT, API_ERRORS = "heartbeat", "api_errors"
ALARM_KEY = ["stage", "monitor"]

_PERIOD_MINUTES = 60


def extract_alarm_events(logs: DataFrame) -> DataFrame:
    """Extract heartbeat and server error events from the logs.

    ``since`` is the minute an event enters the evaluation window, and ``known`` is its ingestion minute, rounded up.
    Heartbeats are evaluated over the last full clock hour, and errors over the trailing 60 minutes.
    """
    ingestion_minute = ceil_to_epoch_minute("ingested_at")
    next_hour = (F.floor(to_epoch_minute("logged_at") / 60) + 1) * 60
    heartbeat_events = heartbeats(logs, "ingested_at").select(
        "stage", F.lit(HEARTBEAT), "log_id", next_hour, ingestion_minute
    )
    error_events = requests(
        logs, "stage", "request_time", "status", "ingested_at"
    ).filter(is_server_error())
    error_events = error_events.select(
        "stage",
        F.lit(API_ERRORS),
        "log_id",
        to_epoch_minute("request_time") + 1,
        ingestion_minute,
    )
    return (
        heartbeat_events.union(error_events)
        .toDF(*ALARM_KEY, "log_id", "since", "known")
        .filter("since is not null")
    )


def filter_active_events(events: DataFrame, watermark: int) -> DataFrame:
    """Keep the events that affect a minute after ``watermark``, the last evaluated minute."""
    return events.filter(F.col("since") + _PERIOD_MINUTES > watermark)


def merge_alarm_events(
    stored_events: DataFrame | None, new_events: DataFrame, watermark: int | None
) -> DataFrame:
    """Merge and deduplicate events, keeping the earliest ingestion minute of each.

    New events ingested at or before ``watermark`` are treated as arriving in the minute after it.
    """
    if stored_events is not None:
        new_events = stored_events.unionByName(
            new_events.withColumn("known", F.greatest("known", F.lit(watermark + 1)))
        )
    deduplicated = new_events.groupBy(*ALARM_KEY, "log_id", "since").agg(
        F.min("known").alias("known")
    )
    return deduplicated.filter(F.col("known") <= F.col("since") + _PERIOD_MINUTES)


def _alarm_state(count: Column) -> Column:
    return (
        F.when(F.col("monitor") == HEARTBEAT, heartbeat_state(count))
        .when(count > 0, "alert")
        .otherwise("ok")
    )


def detect_state_changes(
    events: DataFrame,
    last_sent: DataFrame | None,
    watermark: int | None,
    end_minute: int,
) -> DataFrame:
    """Return notifications for the minutes in ``(watermark, end_minute]``, given each alarm's ``last_sent`` state.

    A change is a ``correction`` if late-arriving events also invalidate the previous minute's state.
    """
    start = F.greatest("since", "known").alias("start")
    stop = F.col("since") + _PERIOD_MINUTES
    # The running sum is partitioned by alarm and day, so replicate an event's two deltas to every day it affects.
    deltas = (
        events.groupBy(*ALARM_KEY, "since", start)
        .count()
        .withColumns(
            {
                "stop": stop,
                "span": F.explode(
                    F.sequence(tick_to_span(F.col("start")), tick_to_span(stop))
                ),
            }
        )
        .selectExpr(
            *ALARM_KEY,
            "span",
            "stack(2, start, count, if(start > since, count, 0), stop, -count, 0L)",
        )
        .toDF(*ALARM_KEY, "span", "minute", "step", "late")
        .withColumn("sent", F.lit(None).cast("string"))
    )
    if last_sent is not None:
        initial_states = last_sent.select(
            *ALARM_KEY,
            F.lit(watermark + 1).alias("minute"),
            F.col("state").alias("sent"),
        )
        deltas = deltas.unionByName(
            initial_states.withColumn("span", tick_to_span(F.col("minute"))),
            allowMissingColumns=True,
        )
    minute = F.col("minute")
    previous_count = F.col("observed") - F.col("step")
    previous_state = F.coalesce("sent", _alarm_state(previous_count))
    return (
        deltas.groupBy(*ALARM_KEY, "span", "minute")
        .agg(*sum_columns("step", "late"), F.max("sent").alias("sent"))
        .withColumn(
            "observed",
            F.sum("step").over(
                Window.partitionBy(*ALARM_KEY, "span").orderBy("minute")
            ),
        )
        .filter(
            (tick_to_span(minute) == F.col("span"))
            & (minute <= end_minute)
            & (F.lit(watermark is None) | (minute > watermark))
        )
        .select(
            *ALARM_KEY,
            minute_to_timestamp(minute).alias("sent_at"),
            _alarm_state(F.col("observed")).alias("state"),
            previous_state.alias("previous_state"),
            "observed",
            F.when(
                _alarm_state(previous_count + F.col("late")) != previous_state,
                "correction",
            )
            .otherwise("change")
            .alias("kind"),
        )
        .filter("state != previous_state")
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each alarm's latest state and the time it was sent."""
    return changes.groupBy(*ALARM_KEY).agg(
        F.max_by("state", "sent_at").alias("state"), F.max("sent_at").alias("sent_at")
    )


def get_unsent_notifications(
    states: DataFrame,
    sent: DataFrame | None,
    time_col: str,
    state_col: str,
    initial_state: str | bool,
) -> DataFrame:
    """Return the notifications to append to ``sent`` after recomputing a stage's full history.

    The ``notify`` flag in ``states`` marks the currently correct notifications; ``sent`` must have a ``run_no``.
    If a timestamp's recomputed state differs from the one sent, the new row records the old state in ``retracts``.
    If such a correction would leave an outdated state as the last notification, the current state is re-emitted
    after it. The latest row therefore reflects the current state, whether ordered by time or by run.
    """
    if sent is None:
        return (
            states.filter("notify")
            .drop("notify")
            .withColumn("retracts", F.when(F.lit(False), F.col(state_col)))
        )
    last_sent = sent.groupBy("stage", time_col).agg(
        F.max_by(state_col, "run_no").alias("standing")
    )
    # Window partitions stay small: they contain only state changes and hourly reminders.
    stage_window = Window.partitionBy("stage").orderBy(time_col)
    is_unsent = ~F.col(state_col).eqNullSafe(F.col("standing"))
    last_unsent_state = F.last(
        F.when(is_unsent, F.col(state_col)), ignorenulls=True
    ).over(stage_window)
    return (
        states.join(last_sent, ["stage", time_col], "full")
        .filter("notify or standing is not null")
        .withColumn(
            state_col,
            F.coalesce(
                F.last(state_col, ignorenulls=True).over(stage_window),
                F.lit(initial_state),
            ),
        )
        .withColumn(
            "repeated",
            F.lead(time_col).over(stage_window).isNull()
            & (last_unsent_state != F.col(state_col)),
        )
        .filter(is_unsent | F.col("repeated"))
        .select(
            *states.drop("notify").columns,
            F.when(is_unsent, F.col("standing")).alias("retracts"),
        )
    )
