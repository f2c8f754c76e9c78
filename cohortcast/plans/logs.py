"""Jobs that load and summarise the service logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import logs
from cohortcast.sources.log_files import BOOKMARK_TYPE, read_log_files
from cohortcast.sources.raw_files import list_files
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace

_NEXT_LINE_ID = "next_log_line_id"
# Start well above log shipper IDs and well below the worker's own log IDs to avoid collisions.
_FIRST_LINE_ID = 2**61


def _find_changed_files(
    listing_df: DataFrame, loaded_df: DataFrame | None
) -> DataFrame:
    """Return the files that are new or modified relative to ``loaded_df``, with their latest bookmarks."""
    if loaded_df is None:
        return listing_df.withColumn("bookmark", F.lit(None).cast(BOOKMARK_TYPE))
    bookmarks_df = loaded_df.groupBy("path").agg(
        F.max_by("bookmark", "state_version").alias("bookmark")
    )
    return listing_df.join(loaded_df, listing_df.columns, "left_anti").join(
        bookmarks_df, "path", "left"
    )


def _load_incremental(
    workspace: Workspace,
    output: str,
    parse: Callable[[DataFrame], DataFrame],
    log_dir: str | None,
    log_group: str,
) -> DataFrame:
    """Append new rows to the ``output`` table and return the full table.

    If ``log_dir`` is set, only files that are new or modified since they were last loaded are read.
    """
    store = workspace.store
    files_table = f"{output}_files"
    if log_dir:
        listing_df = list_files(workspace.spark, log_dir)
        with store.lock:
            changed_df = materialize(
                _find_changed_files(
                    listing_df,
                    store.output(files_table) if store.has(files_table) else None,
                )
            )
            batch = read_log_files(
                changed_df,
                workspace.stage,
                log_group,
                store.cursor(_NEXT_LINE_ID) or _FIRST_LINE_ID,
            )
            processed_df = batch.files.selectExpr(
                "*", f"{store.version}L as state_version"
            )
            store.commit(
                append={
                    output: parse(batch.rows),
                    files_table: processed_df,
                    "unreadable_files": batch.failures,
                },
                cursors={_NEXT_LINE_ID: batch.next_id},
            )
    else:
        store.append(output, parse(workspace.table("service_logs")))
    return store.output(output)


def log_records(
    spark: SparkSession,
    source: Source,
    *,
    log_dir: str | None = None,
    stage: str | None = None,
    log_group: str = "worker",
) -> DataFrame:
    """Load worker and API logs into the typed ``log_records`` table, skipping lines already loaded.

    If ``log_dir`` is set, load its JSON log files instead, tagged with ``stage`` and ``log_group``.
    """
    return _load_incremental(
        Workspace.of(spark, source, stage),
        "log_records",
        logs.records,
        log_dir,
        log_group,
    )


def access_requests(
    spark: SparkSession,
    source: Source,
    *,
    log_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Load API gateway access logs into the typed ``access_requests`` table, skipping lines already loaded.

    If ``log_dir`` is set, load its access log files instead, tagged with ``stage``.
    """
    return _load_incremental(
        Workspace.of(spark, source, stage),
        "access_requests",
        logs.requests,
        log_dir,
        "access",
    )


def platform_error_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each logged platform failure as retryable, invalid token or non-retryable, with its retry delay."""
    return logs.parse_platform_failures(
        Workspace.of(spark, source).table("service_logs")
    )


def posted_batch_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the batches and members posted to each audience per day, according to the logs."""
    return logs.count_daily_posts(Workspace.of(spark, source).table("service_logs"))
