"""Window functions over per-stage time series that avoid processing a whole series in one task.

Time is an integer number of ticks (minutes or hours) since the epoch. A series is bucketed into *spans* of a
fixed number of ticks, and every window is partitioned by stage and span.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SPAN_TICKS = 1440


def to_epoch_minute(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 60)


def ceil_to_epoch_minute(timestamp: Column | str) -> Column:
    """Return the first epoch minute that starts at or after ``timestamp``."""
    return to_epoch_minute(F.timestamp_micros(F.unix_micros(timestamp) - 1)) + 1


def minute_to_timestamp(minute: Column) -> Column:
    return F.timestamp_seconds(minute * 60)


def tick_to_span(tick: Column) -> Column:
    return F.floor(tick / SPAN_TICKS)


def with_spans(series: DataFrame, tick_column: str, look_back: int = 0) -> DataFrame:
    """Add ``span``, replicating each row into any later span whose lookback period includes it."""
    tick = F.col(tick_column)
    return series.withColumn(
        "span",
        F.explode(F.sequence(tick_to_span(tick), tick_to_span(tick + look_back))),
    )


def drop_lookback_rows(spans: DataFrame, tick_column: str) -> DataFrame:
    """Drop the lookback copies added by ``with_spans``."""
    return spans.filter(tick_to_span(F.col(tick_column)) == F.col("span"))


def span_window(tick_column: str) -> WindowSpec:
    return Window.partitionBy("stage", "span").orderBy(tick_column)


def with_change_flag(
    spans: DataFrame,
    name: str,
    tick_column: str,
    state_column: str,
    initial: str | bool,
) -> DataFrame:
    """Flag rows whose ``state_column`` differs from the stage's previous row, regardless of the time gap.

    Only the first and last row of each span go into the stage-wide window partition.
    """
    prev_state, next_state = (
        window_fn(state_column).over(span_window(tick_column))
        for window_fn in (F.lag, F.lead)
    )
    inner_span = F.when(prev_state.isNotNull() & next_state.isNotNull(), F.col("span"))
    prev_span_state = F.lag(state_column).over(
        Window.partitionBy("stage", "_inner_span").orderBy(tick_column)
    )
    return spans.withColumns({"_before": prev_state, "_inner_span": inner_span}).select(
        *spans.columns,
        (
            F.col(state_column)
            != F.coalesce("_before", prev_span_state, F.lit(initial))
        ).alias(name)
    )
