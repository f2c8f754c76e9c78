"""Jobs that consume the event feed or expose its intermediate processing steps."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import events, ingest, settings, telemetry
from cohortcast.operators.accounts import extract_custom_audiences
from cohortcast.operators.commands import (
    COMMAND_FILE_KEY,
    merge_commands,
    get_command_upserts,
)
from cohortcast.operators.jobs import job_payload, with_job_ids
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.plans.journal import commit_with_logs
from cohortcast.plans.queue import JOB_ID_FLOOR, get_last_job_id, to_job_queue_rows
from cohortcast.sources.scratch import cached, materialize, materialize_with_metrics
from cohortcast.sources.state import RowsByTable
from cohortcast.workspace import Source, Workspace

NEXT_REVISION = "next_revision"
# Connections created before this revision have already been backfilled.
NEXT_BACKFILL_REVISION = "next_backfill_revision"


class FeedExpansion(NamedTuple):
    """The result of expanding a range of the feed: events with outcomes, new jobs with ids, and the last revision."""

    events: DataFrame
    jobs: DataFrame
    last_revision: int | None
    job_id_before: int


def _decode_and_route_events(workspace: Workspace, feed: DataFrame) -> DataFrame:
    return events.route_events(
        events.decode_events(feed),
        *workspace.tables("dataset_connections", "stored_profiles"),
    )


def _resolve_events(
    workspace: Workspace, feed: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the events with their resolved audience and outcome, and the highest revision."""
    audiences = extract_custom_audiences(workspace.table("api_objects")).select(
        "audience_id"
    )
    # The input may predate audiences created by this deployment.
    if (created_audiences := workspace.table("created_audiences")) is not None:
        audiences = prepare_for_skew_join(
            audiences.union(created_audiences.select("audience_id")).distinct()
        )
    proposals = settings.propose_audiences(
        _decode_and_route_events(workspace, feed),
        workspace.table("delivery_settings"),
        audiences,
    )
    with cached(proposals):
        event_outcomes = ingest.with_ingest_outcome(
            settings.resolve_audiences(proposals)
        )
        resolved_events, metrics = materialize_with_metrics(
            event_outcomes, last=F.max("revision")
        )
    return resolved_events, metrics["last"]


def expand_feed(workspace: Workspace, feed: DataFrame) -> FeedExpansion:
    """Resolve the events in ``feed`` and expand them into jobs without modifying state."""
    resolved_events, last_revision = _resolve_events(workspace, feed)
    jobs = ingest.expand_jobs(resolved_events, workspace.table("file_listings"))
    last_job_id = get_last_job_id(workspace)
    jobs_with_ids = with_job_ids(jobs, ["event_revision", "entry_id"], last_job_id)
    return FeedExpansion(
        resolved_events,
        jobs_with_ids.withColumn("payload", job_payload()),
        last_revision,
        last_job_id,
    )


def get_next_cursors(
    workspace: Workspace, cursor_name: str, expansion: FeedExpansion
) -> dict[str, int]:
    """Return updates that set the job id floor and advance ``cursor_name`` past the consumed events, never rewinding it."""
    last_revision = expansion.last_revision
    stored_cursor = workspace.store.cursor(cursor_name)
    updates = (
        {}
        if last_revision is None
        or (stored_cursor is not None and stored_cursor > last_revision)
        else {cursor_name: last_revision + 1}
    )
    return updates | {JOB_ID_FLOOR: expansion.job_id_before}


def _build_command_upserts(
    workspace: Workspace, resolved_events: DataFrame, jobs: DataFrame
) -> dict[str, DataFrame]:
    stored_commands = workspace.store.table("delivery_commands")
    return {
        "delivery_commands": get_command_upserts(
            stored_commands, ingest.fresh_commands(resolved_events), workspace.now()
        ),
        "command_files": jobs.select(*COMMAND_FILE_KEY).distinct(),
    }


def build_state_upserts(
    workspace: Workspace, expansion: FeedExpansion
) -> dict[str, DataFrame]:
    """Return the settings, commands, files and jobs to upsert."""
    return {
        "delivery_settings": settings.build_new_settings(
            expansion.events, workspace.now()
        ),
        **_build_command_upserts(workspace, expansion.events, expansion.jobs),
        "job_queue": to_job_queue_rows(expansion.jobs),
    }


def build_side_outputs(expansion: FeedExpansion) -> dict[str, DataFrame]:
    """Return the rejected events and planned audiences to append for downstream processing."""
    return {
        "rejected_events": ingest.rejected_events(expansion.events),
        "audiences_to_create": settings.audiences_to_create(expansion.events),
    }


def consume_feed(
    workspace: Workspace,
    feed: DataFrame,
    cursors: Mapping[str, int] | None = None,
    *,
    record: Callable[[FeedExpansion], RowsByTable] | None = None,
) -> FeedExpansion:
    """Consume ``feed``, atomically committing settings, commands, jobs, a heartbeat and the next revision.

    ``record`` is an optional callback that returns additional rows to append in the same commit.
    """
    with workspace.store.lock:
        expansion = expand_feed(workspace, feed)
        commit_with_logs(
            workspace,
            telemetry.heartbeat(workspace.spark),
            upsert=build_state_upserts(workspace, expansion),
            append=build_side_outputs(expansion)
            | (record(expansion) if record else {}),
            cursors={
                **get_next_cursors(workspace, NEXT_REVISION, expansion),
                **(cursors or {}),
            },
        )
    return expansion


def get_unprocessed_events(workspace: Workspace, feed: DataFrame) -> DataFrame:
    """Return the events not yet processed by the consumer or a backfill."""
    feed = events.from_revision(feed, workspace.store.cursor(NEXT_REVISION))
    if (backfill_cursor := workspace.store.cursor(NEXT_BACKFILL_REVISION)) is None:
        return feed
    return feed.filter(
        (F.col("payload_type") != events.CONNECTION_CREATED)
        | (F.col("revision") >= backfill_cursor)
    )


def event_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the feed into typed columns and write events that fail to decode to ``rejected_events``."""
    workspace = Workspace.of(spark, source)
    decoded = materialize(
        events.decode_events(workspace.table("event_feed")).drop("quick")
    )
    rejected = ingest.rejected_events(
        decoded.withColumnRenamed("reject_reason", "outcome")
    )
    workspace.store.append("rejected_events", rejected)
    return decoded.drop("payload")


def event_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each valid event to the canonical JSON stored in the command table."""
    decoded = events.decode_events(Workspace.of(spark, source).table("event_feed"))
    return decoded.filter("reject_reason is null").select(
        "revision", events.envelope().alias("envelope")
    )


def event_pages(
    spark: SparkSession,
    source: Source,
    *,
    start_revision: int | None = None,
    page_size: int = events.PAGE_SIZE,
) -> DataFrame:
    """Return the pages and cursors produced by polling the feed from ``start_revision``."""
    feed = Workspace.of(spark, source).table("event_feed")
    return events.paginate_feed(events.from_revision(feed, start_revision), page_size)


def quick_settings_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode and validate the quick settings of every connection and subscription delivery."""
    connections, feed = Workspace.of(spark, source).tables(
        "dataset_connections", "event_feed"
    )
    return events.union_quick_settings(
        events.decode_connections(connections), events.decode_events(feed)
    )


def event_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's profile, dataset and settings key, or the reason it is skipped."""
    workspace = Workspace.of(spark, source)
    routed = _decode_and_route_events(workspace, workspace.table("event_feed"))
    return routed.select(
        "revision",
        "outcome",
        "profile_id",
        "dataset_id",
        "settings_id",
        "default_audience_name",
    )


def settings_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each routed event's audience from stored settings, the profile or quick settings, or plan a new one."""
    workspace = Workspace.of(spark, source)
    resolved_events, _ = _resolve_events(workspace, workspace.table("event_feed"))
    routed = resolved_events.filter("settings_id is not null")
    return routed.select(
        "revision", "settings_id", "source", "audience_id", "decided_by", "resolved"
    )


def audience_creation_plan(
    spark: SparkSession, source: Source, *, description: str | None = None
) -> DataFrame:
    """Write the new audiences required by the feed to ``audiences_to_create``, without calling the platform."""
    workspace = Workspace.of(spark, source)
    resolved_events, _ = _resolve_events(workspace, workspace.table("event_feed"))
    plan = settings.audiences_to_create(resolved_events, description)
    workspace.store.append("audiences_to_create", plan)
    return plan


def event_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed into the queue only: enqueue one job per listed file and return the new jobs."""
    workspace = Workspace.of(spark, source)
    jobs = expand_feed(workspace, workspace.table("event_feed")).jobs
    workspace.store.commit(upsert={"job_queue": to_job_queue_rows(jobs)})
    return jobs.select(
        "event_revision", "entry_id", "job_id", "file_name", "snapshot_id", "payload"
    )


def command_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed into the command table only: insert new revisions and reset the status of existing ones."""
    workspace = Workspace.of(spark, source)
    resolved_events, _ = _resolve_events(workspace, workspace.table("event_feed"))
    merged = merge_commands(
        workspace.store.table("delivery_commands"),
        ingest.fresh_commands(resolved_events),
        workspace.now(),
    )
    jobs = ingest.expand_jobs(resolved_events, workspace.table("file_listings"))
    workspace.store.commit(
        upsert=_build_command_upserts(workspace, resolved_events, jobs)
    )
    return merged.select("event_revision", "action").join(
        workspace.table("delivery_commands"), "event_revision"
    )


def event_ingest(
    spark: SparkSession, source: Source, *, start_revision: int | None = None
) -> DataFrame:
    """Consume the feed from ``start_revision``, or resume from the stored cursor, and report on each event.

    Every accepted event produces settings, a command and one job per file. Other events are written to
    ``rejected_events``, and newly required audiences to ``audiences_to_create``.
    """
    workspace = Workspace.of(spark, source)
    feed = workspace.table("event_feed")
    commands = workspace.store.table("delivery_commands")
    feed = (
        get_unprocessed_events(workspace, feed)
        if start_revision is None
        else events.from_revision(feed, start_revision)
    )
    resolved_events, jobs, *_ = consume_feed(workspace, feed)
    return ingest.ingest_report(resolved_events, jobs, commands)
