"""Streaming worker jobs that process events and delivery lines as they arrive.

Each job processes all available input and returns, unless ``every_seconds`` is set to keep it running.
``files_per_increment`` limits the number of input files per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.member_fields import field_mask, hashed_fields, schema_codes
from cohortcast.functions.outcomes import fill_null_counts, sum_columns
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.members import SUBSCRIPTION_FILE_KEY, parse_line_members
from cohortcast.plans.events import FeedExpansion, consume_feed, get_unprocessed_events
from cohortcast.sources.scratch import materialize
from cohortcast.streaming import increments
from cohortcast.workspace import Source, Workspace

EVENT_CONSUMER = "event_consumer"


def _build_job_lineage(expansion: FeedExpansion) -> dict[str, DataFrame]:
    """Build the ``enqueued_jobs`` output, which records each job's lineage."""
    return {"enqueued_jobs": expansion.jobs.drop("payload")}


def make_event_handler(workspace: Workspace) -> increments.MicroBatchHandler:
    """Return a feed micro-batch handler. Revisions only increase, so the stored revision identifies replayed events."""

    def process_batch(feed: DataFrame, cursors: dict[str, int]) -> None:
        consume_feed(
            workspace,
            materialize(get_unprocessed_events(workspace, feed), workspace.spark),
            cursors,
            record=_build_job_lineage,
        )

    return process_batch


def event_consumer_stream(
    spark: SparkSession,
    source: Source,
    *,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Update settings, commands and the queue from the feed, and return all jobs enqueued so far."""
    workspace = Workspace.of(spark, source)
    feed = workspace.stream("event_feed", files_per_increment)
    increments.run(
        workspace, EVENT_CONSUMER, feed, make_event_handler(workspace), every_seconds
    )
    jobs = workspace.store.output("enqueued_jobs")
    return jobs.select(
        "event_revision",
        "entry_id",
        "file_name",
        "snapshot_id",
        "settings_id",
        "audience_id",
    )


def member_ingest_stream(
    spark: SparkSession,
    source: Source,
    *,
    batch_size: int = BATCH_SIZE,
    files_per_increment: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append members parsed from incoming delivery lines to ``landed_members`` and return per-file totals."""
    workspace = Workspace.of(spark, source)
    count_columns = ["member_count", "email_count", "maid_count"]

    def process_batch(lines: DataFrame, cursors: dict[str, int]) -> None:
        hashed_members = parse_line_members(lines).select(
            *SUBSCRIPTION_FILE_KEY, "line_no", *hashed_fields()
        )
        staged_members = workspace.store.stage("landed_members", hashed_members)
        line_counts = lines.groupBy(*SUBSCRIPTION_FILE_KEY).agg(
            F.count("*").alias("line_count")
        )
        member_counts = staged_members.frame.groupBy(*SUBSCRIPTION_FILE_KEY).agg(
            *(
                F.count(column).alias(name)
                for column, name in zip(("line_no", "email", "maid"), count_columns)
            ),
            F.bit_or(field_mask()).alias("mask"),
        )
        batch_totals = line_counts.join(
            member_counts, SUBSCRIPTION_FILE_KEY, "left"
        ).select(*line_counts.columns, *fill_null_counts(*count_columns, "mask"))
        merge_exprs = [
            *sum_columns("line_count", *count_columns),
            F.bit_or("mask").alias("mask"),
        ]
        workspace.store.commit(
            upsert={
                "file_totals": increments.merge_with_state(
                    workspace, "file_totals", batch_totals, *merge_exprs
                )
            },
            append={"landed_members": staged_members},
            cursors=cursors,
        )

    lines = workspace.stream("delivery_lines", files_per_increment)
    increments.run(workspace, "member_ingest", lines, process_batch, every_seconds)
    return workspace.table("file_totals").select(
        *SUBSCRIPTION_FILE_KEY,
        "line_count",
        F.expr("line_count - member_count as dropped"),
        *count_columns,
        F.expr(f"(member_count + {batch_size - 1}) div {batch_size} as batch_count"),
        schema_codes("mask"),
    )
