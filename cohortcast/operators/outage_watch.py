"""Stateful streaming queue monitors that use event-time timeouts to detect stages that stop sending data.

Event time is the latest arrival in the stream, of a metric point from any stage or of a clock tick. The watermark
trails it by the time a minute must wait for evaluation, so it *is* the start of the last minute to evaluate. Each stage
sets a timeout for the next minute at which an evaluation, a no-data alert or a reminder would be due without new points.

Points are pre-aggregated per minute before the shuffle, so a high-volume stage does not cause skew.
A stage's state holds the minutes still in the lookback window, plus each monitor's state and its start minute.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortcast.operators import queue_monitors
from cohortcast.operators.queue_monitors import (
    CHANGE_MINUTES,
    EVALUATION_DELAY_SECONDS,
    LOOKBACK_MINUTES,
    MONITORS,
    NO_DATA_MINUTES,
    REMINDER_MINUTES,
    WINDOW_MINUTES,
    evaluate_alert_conditions,
)
from cohortcast.operators.timeline import to_epoch_minute, minute_to_timestamp

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(queue_monitors)

# Delay between the start of a minute and its evaluation.
_WAIT_SECONDS = 60 + EVALUATION_DELAY_SECONDS

_SUM_COLUMNS = ["point_count", "size_sum"]
_PARTIAL_AGG_SCHEMA = (
    "stage string, minute long, point_count long, size_sum double, arrived timestamp"
)
_STATE_SCHEMA = """minutes array<long>, point_counts array<long>, size_sums array<double>,
    judged long, states array<string>, since array<long>"""
_NOTIFICATION_FIELDS = {
    "stage": "string",
    "monitor": "string",
    "minute": "long",
    "state": "string",
    "kind": "string",
}


@dataclass
class Watch:
    """A stage's per-minute ``sums``, last evaluated minute (``judged``), and each monitor's state and start minute."""

    sums: pd.DataFrame
    judged: int
    states: list[str]
    since: list[int]

    @classmethod
    def resume(cls, saved_state: tuple | None, new_sums: list[pd.DataFrame]) -> "Watch":
        """Restore ``saved_state``, or initialize every monitor as ok, and merge in ``new_sums``."""
        if saved_state is None:
            sums = pd.concat(new_sums).groupby("minute")[_SUM_COLUMNS].sum()
            previous_minute = int(sums.index[0]) - 1
            return cls(
                sums,
                previous_minute,
                ["ok"] * len(MONITORS),
                [previous_minute] * len(MONITORS),
            )
        *saved_sums, last_evaluated, states, since = saved_state
        saved_sums = pd.DataFrame(
            dict(zip(["minute", *_SUM_COLUMNS], saved_sums))
        ).astype({"minute": int, "point_count": int})
        return cls(
            pd.concat([saved_sums, *new_sums]).groupby("minute")[_SUM_COLUMNS].sum(),
            last_evaluated,
            list(states),
            list(since),
        )

    def saved(self) -> tuple:
        columns = (self.sums.index, *(self.sums[name] for name in _SUM_COLUMNS))
        return (
            *(column.tolist() for column in columns),
            self.judged,
            self.states,
            self.since,
        )

    def _signals(self, end_minute: int) -> pd.DataFrame:
        """Compute each monitor's state for the minutes that complete a full window or an hour without data."""
        avg_sizes = (self.sums["size_sum"] / self.sums["point_count"]).loc[:end_minute]
        minutes = avg_sizes.index.to_series()
        rolling_mins = (
            series.rolling(WINDOW_MINUTES).min()
            for series in (avg_sizes, avg_sizes.diff(CHANGE_MINUTES))
        )
        alerts = pd.DataFrame(evaluate_alert_conditions(*rolling_mins))[
            minutes.diff(LOOKBACK_MINUTES) == LOOKBACK_MINUTES
        ]
        states = pd.DataFrame(
            np.where(alerts, "alert", "ok"), alerts.index, alerts.columns
        )
        no_data_index = (
            avg_sizes.index[
                np.diff(avg_sizes.index, append=end_minute + 1) > NO_DATA_MINUTES
            ]
            + NO_DATA_MINUTES
        )
        return (
            pd.concat([states, pd.DataFrame("no_data", no_data_index, alerts.columns)])
            .sort_index()
            .loc[self.judged + 1 :]
        )

    def judge(self, end_minute: int) -> list[tuple[str, int, str, str]]:
        """Advance the state through ``end_minute`` and return due notifications as (monitor, minute, state, kind)."""
        if end_minute <= self.judged:
            return []
        signals = self._signals(end_minute)
        notifications = []
        for i, monitor in enumerate(MONITORS):
            monitor_states = signals[monitor]
            changes = monitor_states[
                monitor_states != monitor_states.shift(fill_value=self.states[i])
            ]
            states = [self.states[i], *changes]
            starts = [self.since[i], *changes.index.tolist()]
            for state, start, stop in zip(
                states, starts, [*starts[1:], end_minute + 1]
            ):
                minutes = range(
                    start, start + 1 if state == "ok" else stop, REMINDER_MINUTES
                )
                unsent = minutes[len(range(start, self.judged + 1, REMINDER_MINUTES)) :]
                notifications += [
                    (
                        monitor,
                        minute,
                        state,
                        "change" if minute == start else "reminder",
                    )
                    for minute in unsent
                ]
            self.states[i], self.since[i] = states[-1], starts[-1]
        self.sums, self.judged = (
            self.sums.loc[end_minute - LOOKBACK_MINUTES + 1 :],
            end_minute,
        )
        return notifications

    def next_due(self) -> int | None:
        """Return the earliest minute at which a notification may be due even if no new points arrive."""
        minutes = self.sums.index.tolist()
        reminders = [
            self.judged + REMINDER_MINUTES - (self.judged - since) % REMINDER_MINUTES
            for state, since in zip(self.states, self.since)
            if state != "ok"
        ]
        candidates = [
            *minutes,
            *(minute + NO_DATA_MINUTES for minute in minutes),
            *reminders,
        ]
        return min(
            (minute for minute in candidates if minute > self.judged), default=None
        )


def _sum_per_minute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["stage", "minute"], use_threads=False)
        sums = grouped.aggregate(
            [("value", "count"), ("value", "sum"), ("arrived", "max")]
        )
        yield from sums.rename_columns(
            ["stage", "minute", *_SUM_COLUMNS, "arrived"]
        ).to_batches()


def _update_stage_state(
    key: tuple[str | None], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a stage's state on new data or a timeout. Rows with a null stage only advance the watermark."""
    new_sums = [batch for batch in batches if len(batch)]
    if key[0] is None:
        return
    # The watermark lags by one micro-batch. Also using the stage's own arrival times keeps a backlog out of the state.
    stage_watermarks = (
        int(batch["seconds"].max()) - _WAIT_SECONDS for batch in new_sums
    )
    stage_state = Watch.resume(state.getOption, new_sums)
    notifications = stage_state.judge(
        max([state.getCurrentWatermarkMs() // 1000, *stage_watermarks]) // 60
    )
    state.update(stage_state.saved())
    if (minute := stage_state.next_due()) is not None:
        # A timeout fires only after the watermark exceeds its timestamp.
        state.setTimeoutTimestamp(minute * 60_000 - 1)
    if notifications:
        yield pd.DataFrame(
            [(*key, *row) for row in notifications], columns=list(_NOTIFICATION_FIELDS)
        )


def stream_queue_notifications(
    points: DataFrame, ticks: DataFrame, as_of: datetime
) -> DataFrame:
    """Stream the notifications of all four monitors from metric points and clock ticks (``arrived`` timestamps).

    Micro-batches must deliver points in arrival order. Points that arrive after ``as_of`` do not advance event
    time beyond it, but are kept in state until event time catches up.
    """
    is_valid_point = queue_monitors.is_on_time_size_point()
    readings = points.select(
        F.when(is_valid_point, F.col("stage")).alias("stage"),
        F.when(is_valid_point, to_epoch_minute("ts")).alias("minute"),
        F.when(is_valid_point, F.col("metric_value")).alias("value"),
        F.least("ingested_at", F.lit(as_of)).alias("arrived"),
    )
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _NOTIFICATION_FIELDS.items()
    )
    return (
        readings.mapInArrow(_sum_per_minute, _PARTIAL_AGG_SCHEMA)
        .unionByName(ticks, allowMissingColumns=True)
        .withColumn("seconds", F.unix_seconds("arrived"))
        .withWatermark("arrived", f"{_WAIT_SECONDS} seconds")
        .groupBy("stage")
        .applyInPandasWithState(
            _update_stage_state,
            output_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "*",
            minute_to_timestamp(F.col("minute")).alias("minute_start"),
            queue_monitors.notify_at(),
        )
        .select("stage", "monitor", "minute_start", "state", "kind", "notify_at")
    )
