"""Monitors on the exported queue size that detect a growing or stalled queue and forecast when it will drain."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.queue_metrics import (
    CONNECTION_METRIC,
    SUBSCRIPTION_METRIC,
    TOTAL_METRIC,
)
from cohortcast.operators.timeline import (
    span_window,
    to_epoch_minute,
    minute_to_timestamp,
    with_spans,
    drop_lookback_rows,
)

# Monitors wait this long for late points, evaluate the last hour, and compare each minute with five minutes earlier.
EVALUATION_DELAY_SECONDS = 900
WINDOW_MINUTES = 60
CHANGE_MINUTES = 5
LOOKBACK_MINUTES = WINDOW_MINUTES + CHANGE_MINUTES - 1
# How long data may be missing before it is reported, and the reminder interval for an ongoing alert or data gap.
NO_DATA_MINUTES = 60
REMINDER_MINUTES = 60

MONITORS = ["growing", "not_changing", "not_empty", "out_of_control"]

_EPSILON = 1e-9


def _is_finite() -> Column:
    return F.abs("metric_value") < float("inf")


def is_on_time_size_point() -> Column:
    """Check whether a metric point is a finite total queue size ingested within the evaluation delay."""
    is_on_time = (
        F.unix_micros("ingested_at") - F.unix_micros("ts")
        <= EVALUATION_DELAY_SECONDS * 1_000_000
    )
    return (F.col("metric_name") == TOTAL_METRIC) & _is_finite() & is_on_time


def evaluate_alert_conditions[Values](
    min_size: Values, min_change: Values
) -> dict[str, Values]:
    """Evaluate each of the ``MONITORS`` on a window's minimum size and change. Accepts Spark or pandas columns."""
    growing = min_change > 0
    not_changing = min_change == 0
    not_empty = min_size > 0
    return dict(
        zip(
            MONITORS,
            (growing, not_changing, not_empty, growing | (not_empty & not_changing)),
        )
    )


def notify_at() -> Column:
    return F.timestamp_seconds(F.col("minute") * 60 + EVALUATION_DELAY_SECONDS).alias(
        "notify_at"
    )


def aggregate_sizes_by_minute(points: DataFrame) -> DataFrame:
    """Count and sum the on-time queue size points per stage and ``minute``."""
    return (
        points.where(is_on_time_size_point())
        .groupBy("stage", to_epoch_minute("ts").alias("minute"))
        .agg(F.count("*").alias("point_count"), F.sum("metric_value").alias("size_sum"))
    )


def _with_mean(minutes: DataFrame) -> DataFrame:
    return minutes.selectExpr("*", "size_sum / point_count as queue_size")


def evaluate_monitors(minutes: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Add the five-minute change and the monitor results, which are null without a full window.

    ``spans`` limits the evaluation to the given (``stage``, ``span``) pairs.
    """
    series = with_spans(_with_mean(minutes), "minute", LOOKBACK_MINUTES)
    if spans is not None:
        series = series.join(spans, ["stage", "span"], "left_semi")
    ordered_window = span_window("minute")
    has_full_window = F.col("full_window")
    rolling_window = ordered_window.rangeBetween(1 - WINDOW_MINUTES, 0)
    earlier_size = F.max("queue_size").over(
        ordered_window.rangeBetween(-CHANGE_MINUTES, -CHANGE_MINUTES)
    )
    is_contiguous = (
        F.lag("minute", LOOKBACK_MINUTES)
        .over(ordered_window)
        .eqNullSafe(F.col("minute") - LOOKBACK_MINUTES)
    )
    rolling_minimums = {
        "min_size": F.when(has_full_window, F.min("queue_size").over(rolling_window)),
        "min_change": F.when(has_full_window, F.min("change_5m").over(rolling_window)),
    }
    series = series.withColumns(
        {"change_5m": F.col("queue_size") - earlier_size, "full_window": is_contiguous}
    )
    result_columns = {
        "minute_start": minute_to_timestamp(F.col("minute"))
    } | evaluate_alert_conditions(F.col("min_size"), F.col("min_change"))
    return drop_lookback_rows(
        series.withColumns(rolling_minimums), "minute"
    ).withColumns(result_columns)


def _runs(evaluated: DataFrame, *aggregations: Column) -> DataFrame:
    """Collapse consecutive minutes of a span with the same alert state into one row, from ``first`` to ``last``.

    Stage-wide windows then only have to sort these few rows.
    """
    state_window = Window.partitionBy("stage", "span", "out_of_control").orderBy(
        "minute"
    )
    return (
        evaluated.withColumn("run", F.col("minute") - F.row_number().over(state_window))
        .groupBy("stage", "span", "out_of_control", "run")
        .agg(
            F.min("minute").alias("first"), F.max("minute").alias("last"), *aggregations
        )
    )


def build_notifications(
    evaluated: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each transition between ``ok``, ``alert`` and ``no_data``, plus reminders while the state is not ``ok``.

    A stage's timeline ends at its last minute or, if ``as_of`` is given, at the last minute that can be evaluated by then.
    """
    stage_window = Window.partitionBy("stage")
    end = F.max("last").over(stage_window)
    if as_of is not None:
        end = to_epoch_minute(F.lit(as_of)) - EVALUATION_DELAY_SECONDS // 60 - 1
        evaluated = evaluated.where(F.col("minute") <= end)
    alert_state = F.when(F.col("out_of_control"), "alert").when(
        ~F.col("out_of_control"), "ok"
    )
    has_data_gap = (
        F.coalesce(F.lead("first").over(stage_window.orderBy("first")), end + 1)
        - F.col("last")
        > NO_DATA_MINUTES
    )
    state_events = (
        _runs(evaluated)
        .withColumns(
            {
                "verdict": alert_state,
                "silence": F.when(has_data_gap, "no_data"),
                "end": end,
            }
        )
        .selectExpr(
            "stage",
            "end",
            f"stack(2, first, verdict, last + {NO_DATA_MINUTES}, silence) as (since, state)",
        )
        .where("state is not null")
    )
    ordered_window = stage_window.orderBy("since")
    transitions = state_events.withColumn(
        "before", F.lag("state", 1, "ok").over(ordered_window)
    ).where("state != before")
    state_end = F.coalesce(F.lead("since").over(ordered_window) - 1, "end")
    minute = F.col("minute")
    return (
        transitions.withColumn(
            "until", F.when(F.col("state") == "ok", F.col("since")).otherwise(state_end)
        )
        .withColumn(
            "minute", F.explode(F.sequence("since", "until", F.lit(REMINDER_MINUTES)))
        )
        .select(
            "stage",
            minute_to_timestamp(minute).alias("minute_start"),
            "state",
            F.when(minute == F.col("since"), "change")
            .otherwise("reminder")
            .alias("kind"),
            notify_at(),
        )
    )


def find_alert_episodes(evaluated: DataFrame, points: DataFrame) -> DataFrame:
    """Return each run of consecutive alerting minutes, and the subscription or connection with the largest backlog."""
    name = F.col("metric_name")
    value = F.col("metric_value")
    target = F.when(name == SUBSCRIPTION_METRIC, F.col("subscription_id")).otherwise(
        F.col("connection_id")
    )
    top_backlogs = (
        points.where(
            name.isin(SUBSCRIPTION_METRIC, CONNECTION_METRIC)
            & target.isNotNull()
            & _is_finite()
        )
        .groupBy("stage", to_epoch_minute("ts").alias("minute"))
        .agg(
            F.min(
                F.struct(
                    (-value).alias("rank"),
                    target.alias("target"),
                    value.alias("backlog"),
                )
            ).alias("top")
        )
    )
    runs = _runs(
        evaluated.where("out_of_control").join(
            top_backlogs, ["stage", "minute"], "left"
        ),
        F.count_if("growing").alias("growing"),
        F.max("queue_size").alias("peak"),
        F.min("top").alias("top"),
    )
    ordered_window = Window.partitionBy("stage").orderBy("first")
    return (
        runs.withColumn(
            "opens", ~F.lag("last").over(ordered_window).eqNullSafe(F.col("first") - 1)
        )
        .withColumn("episode", F.count_if("opens").over(ordered_window))
        .groupBy("stage", "episode")
        .agg(
            minute_to_timestamp(F.min("first")).alias("first_minute"),
            minute_to_timestamp(F.max("last")).alias("last_minute"),
            (F.max("last") - F.min("first") + 1).alias("minute_count"),
            F.sum("growing").alias("growing_minutes"),
            F.max("peak").alias("peak_size"),
            F.min("top")["target"].alias("top_target"),
            F.min("top")["backlog"].alias("top_backlog"),
        )
        .drop("episode")
    )


def forecast_queue_drain(minutes: DataFrame) -> DataFrame:
    """Fit a least-squares trend to the queue size per stage and hour, and estimate when it would reach zero."""

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    minute_of_hour = F.pmod("minute", F.lit(60))
    trend = F.regr_slope("queue_size", minute_of_hour)
    size_at_hour_end = F.avg("queue_size") + trend * (60 - F.avg(minute_of_hour))
    slope = F.col("slope_per_minute")
    size = F.col("forecast_size")
    return (
        _with_mean(minutes)
        .groupBy(
            "stage",
            minute_to_timestamp(F.col("minute") - minute_of_hour).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("minute_count"),
            snap_to_zero(trend).alias("slope_per_minute"),
            F.greatest(snap_to_zero(size_at_hour_end), F.lit(0.0)).alias(
                "forecast_size"
            ),
        )
        .where("minute_count >= 2")
        .withColumn(
            "minutes_to_empty", F.when(size == 0, 0.0).when(slope < 0, size / -slope)
        )
    )
