"""Log-based monitors for missing event consumer heartbeats and API server errors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators.logs import heartbeats, requests
from cohortcast.operators.timeline import (
    SPAN_TICKS,
    span_window,
    to_epoch_minute,
    tick_to_span,
    minute_to_timestamp,
    with_change_flag,
    with_spans,
    drop_lookback_rows,
)

NO_HEARTBEAT = "insufficient_data"


def heartbeat_state(heartbeat_count: Column) -> Column:
    return (
        F.when(heartbeat_count == 0, NO_HEARTBEAT)
        .when(heartbeat_count == 1, "alarm")
        .otherwise("ok")
    )


def is_server_error() -> Column:
    return F.col("status").between(500, 599)


def _error_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("errors"),
    ]


def _get_timestamped_requests(logs: DataFrame) -> DataFrame:
    return requests(logs, "stage", "request_time", "status").filter(
        "request_time is not null"
    )


def count_hourly_heartbeats(logs: DataFrame) -> DataFrame:
    """Count heartbeats per stage for each hour with any worker log activity."""
    activity = logs.filter("log_group = 'worker'").select("stage", "logged_at")
    return (
        heartbeats(logs)
        .unionByName(activity, allowMissingColumns=True)
        .groupBy("stage", F.date_trunc("hour", "logged_at").alias("hour_start"))
        .agg(
            F.count("log_id").alias("heartbeats"),
            F.max(F.when(F.col("log_id").isNotNull(), F.col("logged_at"))).alias(
                "last_heartbeat_at"
            ),
        )
    )


def heartbeat_hours(logs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the gap-filled hourly state and ``notify`` flag from each stage's first worker record to its last.

    With ``as_of``, the range ends at the last complete hour by that time, so a dead worker is detected.
    """
    hour = F.floor(to_epoch_minute("logged_at") / 60).alias("hour")
    last_hour = (
        F.max(hour)
        if as_of is None
        else F.floor(to_epoch_minute(F.lit(as_of)) / 60) - 1
    )
    bounds = (
        logs.filter("log_group = 'worker'")
        .groupBy("stage")
        .agg(F.min(hour).alias("first"), last_hour.alias("last"))
    )
    bounds = bounds.filter("first <= last")
    span_start = F.col("span") * SPAN_TICKS
    hours = F.sequence(
        F.greatest("first", span_start), F.least("last", span_start + SPAN_TICKS - 1)
    )
    states = (
        bounds.withColumn(
            "span",
            F.explode(
                F.sequence(tick_to_span(F.col("first")), tick_to_span(F.col("last")))
            ),
        )
        .withColumn("hour", F.explode(hours))
        .join(
            heartbeats(logs)
            .groupBy("stage", hour)
            .agg(F.count("*").alias("heartbeats")),
            ["stage", "hour"],
            "left",
        )
        .select("stage", "span", "hour", *fill_null_counts("heartbeats"))
        .withColumn("state", heartbeat_state(F.col("heartbeats")))
    )
    return with_change_flag(states, "notify", "hour", "state", NO_HEARTBEAT).select(
        "stage",
        minute_to_timestamp(F.col("hour") * 60).alias("hour_start"),
        "heartbeats",
        "state",
        "notify",
    )


def flag_error_minutes(logs: DataFrame) -> DataFrame:
    """For each minute with a request, flag whether the stage had a server error in the trailing hour."""
    minute_counts = (
        _get_timestamped_requests(logs)
        .groupBy("stage", to_epoch_minute("request_time").alias("minute"))
        .agg(*_error_count_aggs())
    )
    rolling_errors = F.sum("errors").over(span_window("minute").rangeBetween(-59, 0))
    spans = with_spans(minute_counts, "minute", look_back=59).withColumn(
        "errors_last_hour", rolling_errors
    )
    states = drop_lookback_rows(spans, "minute").withColumn(
        "alert", F.col("errors_last_hour") > 0
    )
    return with_change_flag(states, "notify", "minute", "alert", False).select(
        "stage",
        minute_to_timestamp(F.col("minute")).alias("minute_start"),
        *("requests", "errors", "errors_last_hour", "alert", "notify"),
    )


def count_errors_by_window(logs: DataFrame) -> DataFrame:
    """Count requests and server errors per stage in one-hour windows that slide every five minutes."""
    return (
        _get_timestamped_requests(logs)
        .groupBy("stage", F.window("request_time", "1 hour", "5 minutes"))
        .agg(*_error_count_aggs())
        .selectExpr("stage", "window.start as window_start", "requests", "errors")
    )
