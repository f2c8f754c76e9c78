"""Run streaming queries with exactly-once micro-batch commits."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortcast.sources.schemas import STATE_KEYS
from cohortcast.sources.scratch import materialize, scratch_scope
from cohortcast.workspace import Workspace

# Receives a micro-batch and the cursors that mark it as processed, and commits its writes atomically with them.
MicroBatchHandler = Callable[[DataFrame, dict[str, int]], None]


def start(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handle: MicroBatchHandler,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Start processing new or updated rows of ``stream``, resuming from the checkpoint of query ``name``.

    With ``every_seconds`` the query keeps polling for input; otherwise it stops once it has caught up.
    Spark replays the last micro-batch after a crash, and the stored cursor shows whether it was already committed.
    """
    cursor_name = f"{name}_increment"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = workspace.store.cursor(cursor_name)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # Already committed, but the rows must still be consumed to update Spark's streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(workspace.spark):
            handle(batch_df, {cursor_name: batch_id})

    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{workspace.store.state_dir}/checkpoints/{name}"
    ).start()


@contextmanager
def running(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handle: MicroBatchHandler,
    every_seconds: float,
) -> Iterator[StreamingQuery]:
    """Run a query for the duration of a ``with`` block, waiting for any in-flight micro-batch on exit.

    Stopping the query without waiting would leave that micro-batch's handler running in the background.
    """
    batch_lock = threading.Lock()
    stopping = threading.Event()

    def process_unless_stopping(batch_df: DataFrame, cursors: dict[str, int]) -> None:
        with batch_lock:
            if stopping.is_set():
                raise InterruptedError(
                    f"{name} is stopping, and will repeat this increment when it starts again"
                )
            handle(batch_df, cursors)

    query = start(workspace, name, stream, process_unless_stopping, every_seconds)
    try:
        yield query
    finally:
        stopping.set()
        batch_lock.acquire()
        batch_lock.release()
        query.stop()


def run(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handle: MicroBatchHandler,
    every_seconds: float | None = None,
) -> None:
    """Start a query and await termination. A stream that has never had input still creates empty tables."""
    query = start(workspace, name, stream, handle, every_seconds)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_committed(workspace, name):
        handle(
            workspace.spark.createDataFrame([], stream.schema),
            {f"{name}_increment": -1},
        )


def has_committed(workspace: Workspace, name: str) -> bool:
    """Return whether the query ``name`` has ever committed a micro-batch."""
    return workspace.store.cursor(f"{name}_increment") is not None


def merge_with_state(
    workspace: Workspace, table_name: str, updates_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Merge ``updates_df`` with the matching state table rows using ``agg_exprs`` and return the affected rows.

    Stored columns missing from ``updates_df`` are dropped, for the caller to recompute from the new totals.
    """
    key = STATE_KEYS[table_name]
    state_df = workspace.table(table_name)
    updates_df = materialize(updates_df, workspace.spark)
    if state_df is None:
        return updates_df
    matched_df = state_df.select(*updates_df.columns).join(updates_df, key, "left_semi")
    return materialize(matched_df.unionByName(updates_df).groupBy(*key).agg(*agg_exprs))
