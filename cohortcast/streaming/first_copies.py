"""Deduplicate log lines with bounded streaming state, no matter how late a duplicate arrives.

Deduplication has two tiers. Streaming state, expired by a watermark, covers the last few minutes, where nearly all
duplicates occur. The key of every counted line is also persisted to a table sorted by time. Lines older than the
watermark are checked against that table, reading only the hours those late lines fall in.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.delivery import build_key_range_filter
from cohortcast.sources.schemas import STATE_KEYS
from cohortcast.sources.scratch import materialize, materialize_with_metrics
from cohortcast.streaming import increments
from cohortcast.workspace import Workspace

RECENT_SECONDS = 900
DEDUPLICATED_LINES = "counted_lines"

_DEDUP_KEY = ["log_id", "logged_at"]


def _unseen(
    late: DataFrame, stored: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    hour_filter = build_key_range_filter(late, "hour", first_hour, last_hour)
    return late.dropDuplicates(_DEDUP_KEY).join(
        stored.filter(hour_filter), _DEDUP_KEY, "left_anti"
    )


def aggregate_deduplicated_logs(
    workspace: Workspace,
    name: str,
    logs_df: DataFrame,
    compute_updates: Callable[[DataFrame], DataFrame],
    every_seconds: float | None = None,
    dedup_condition: Column | None = None,
) -> DataFrame:
    """Incrementally update the state table or output ``name`` from a log stream and return it.

    ``compute_updates`` receives each deduplicated micro-batch and returns the rows to upsert or append. Lines
    for which ``dedup_condition`` is false pass through without being deduplicated or tracked.
    """
    store = workspace.store
    cutoff_cursor = f"{name}_horizon"
    is_table = name in STATE_KEYS
    flagged_df = logs_df.withColumn(
        "counted", F.lit(True) if dedup_condition is None else dedup_condition
    )
    recent_df = (
        flagged_df.filter("counted")
        .withWatermark("logged_at", f"{RECENT_SECONDS} seconds")
        .dropDuplicates(_DEDUP_KEY)
    )
    # Spark drops rows behind the watermark, so also send every row through a stateless branch.
    combined_df = recent_df.withColumn("checked", F.lit(True)).union(
        flagged_df.withColumn("checked", F.lit(False))
    )

    def process_batch(batch_df: DataFrame, cursors: dict[str, int]) -> None:
        # The stored cutoff is never behind the watermark, so streaming state still covers every line after it.
        cutoff = store.cursor(cutoff_cursor)
        event_micros = F.unix_micros("logged_at")
        is_late = F.col("counted") & (
            F.lit(False) if cutoff is None else event_micros <= cutoff
        )
        selected_df = batch_df.filter(F.col("checked") == (F.col("counted") & ~is_late))
        late_hour = F.when(is_late, F.col("hour"))
        lines_df, metrics = materialize_with_metrics(
            selected_df.withColumn("hour", F.floor(F.unix_seconds("logged_at") / 3600)),
            workspace.spark,
            rows=F.count("*"),
            horizon=F.greatest(
                F.max(F.when(F.col("counted"), event_micros)) - RECENT_SECONDS * 10**6,
                F.lit(cutoff),
            ),
            first_hour=F.min(late_hour),
            last_hour=F.max(late_hour),
        )
        if not metrics["rows"] and increments.has_committed(workspace, name):
            return
        if metrics["first_hour"] is not None:
            stored_keys_df = store.table(DEDUPLICATED_LINES).filter(
                F.col("stream") == name
            )
            late_df = _unseen(
                lines_df.filter(is_late),
                stored_keys_df,
                metrics["first_hour"],
                metrics["last_hour"],
            )
            lines_df = lines_df.filter(~is_late).unionByName(materialize(late_df))
        new_keys_df = lines_df.filter("counted").select(
            F.lit(name).alias("stream"), "hour", *_DEDUP_KEY
        )
        updates = {name: compute_updates(lines_df.select(*logs_df.columns))}
        store.commit(
            upsert={DEDUPLICATED_LINES: new_keys_df.sortWithinPartitions("hour")}
            | (updates if is_table else {}),
            append={} if is_table else updates,
            cursors=cursors | {cutoff_cursor: metrics["horizon"]},
        )

    increments.run(workspace, name, combined_df, process_batch, every_seconds)
    return store.table(name) if is_table else store.output(name)
