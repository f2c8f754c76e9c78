"""Consume the event feed backlog in polls of bounded size."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.events import PAGE_SIZE, paginate_feed, from_revision
from cohortcast.operators.ingest import ENQUEUED
from cohortcast.plans.events import (
    NEXT_REVISION,
    FeedExpansion,
    consume_feed,
    get_unprocessed_events,
)
from cohortcast.sources.feed_polls import feed_polls
from cohortcast.sources.scratch import materialize, scratch_folder, scratch_scope
from cohortcast.workspace import Source, Workspace

POLLS_NAME = "feed_polls"
# Number of polls to split the whole feed into when no page size is given.
DEFAULT_POLLS = 4
# Number of poll boundaries computed per scan of the feed's revisions.
POLLS_AHEAD = 1000

_NEXT_PAGE_KEY = "next_page_no"
_POLL_RECORD_COLUMNS = [
    *("page_no", "first_revision", "last_revision", "event_count", "next_revision"),
    *("enqueued_events", "job_count", "new_settings", "queue_size"),
]


def _compute_poll_cursors(feed: DataFrame, page_size: int) -> list[int]:
    """Return the first revision and each upcoming poll's exclusive end, or an empty list for an empty feed."""
    pages = sorted(
        paginate_feed(feed, page_size).filter(F.col("page_no") < POLLS_AHEAD).collect()
    )
    return pages and [pages[0].first_revision, *(page.next_revision for page in pages)]


def _build_poll_record(
    page: DataFrame,
    expansion: FeedExpansion,
    page_no: int,
    job_count: int,
    queue_size: int,
) -> DataFrame:
    # Events already processed by a backfill are not expanded again, but still count towards the page.
    events = (
        page.select("revision").distinct().join(expansion.events, "revision", "left")
    )
    return events.selectExpr(
        *(
            f"{page_no}L",
            "min(revision)",
            "max(revision)",
            "count(*)",
            "max(revision) + 1",
        ),
        *(f"count_if(outcome = '{ENQUEUED}')", f"{job_count}L"),
        *(
            "count_if(decided_by = revision and settings_id is not null)",
            f"{queue_size}L",
        ),
    ).toDF(*_POLL_RECORD_COLUMNS)


def _consume_polls(workspace: Workspace, feed: DataFrame, cursors: list[int]) -> None:
    spark, store, queue_size = (
        workspace.spark,
        workspace.store,
        workspace.queue().count(),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for first_revision, next_revision in batch_df.collect():
            with scratch_scope(spark):
                process_page(
                    materialize(
                        feed.filter(
                            F.col("revision").between(first_revision, next_revision - 1)
                        )
                    ),
                    next_revision,
                )

    def process_page(page: DataFrame, next_revision: int) -> None:
        def build_poll_outputs(expansion: FeedExpansion) -> dict[str, DataFrame]:
            nonlocal queue_size
            queue_size += (job_count := expansion.jobs.count())
            return {
                POLLS_NAME: _build_poll_record(
                    page, expansion, page_no, job_count, queue_size
                )
            }

        page_no = store.cursor(_NEXT_PAGE_KEY) or 0
        updated_cursors = {NEXT_REVISION: next_revision, _NEXT_PAGE_KEY: page_no + 1}
        consume_feed(
            workspace,
            get_unprocessed_events(workspace, page),
            updated_cursors,
            record=build_poll_outputs,
        )

    # The stored revision is the source of truth for read progress, so the stream's own checkpoint is temporary.
    query = (
        feed_polls(spark, cursors)
        .writeStream.foreachBatch(process_batch)
        .start(checkpointLocation=scratch_folder(spark))
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def paged_feed_consumer(
    spark: SparkSession,
    source: Source,
    *,
    start_revision: int | None = None,
    page_size: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Consume the feed in polls of at most ``page_size`` events and return the full poll history.

    Polling starts at the stored revision, or at ``start_revision`` if that is later. A page's settings, commands,
    jobs, rejects, next revision and ``feed_polls`` row are committed atomically, so a restart neither loses nor
    duplicates events. The default page size is a quarter of the feed, with a minimum of 100 events. With
    ``every_seconds`` the job keeps polling after it has caught up.
    """
    workspace = Workspace.of(spark, source)
    if page_size is None:
        revision_count = (
            workspace.table("event_feed").select("revision").distinct().count()
        )
        page_size = max(PAGE_SIZE, -(-revision_count // DEFAULT_POLLS))
    if page_size < 1:
        raise ValueError("a page must hold at least one event")
    while True:
        with scratch_scope(spark):
            # The DataFrame pins the current file listing, so files that arrive later cannot enlarge a page.
            feed = from_revision(workspace.table("event_feed"), start_revision)
            if cursors := _compute_poll_cursors(
                from_revision(feed, workspace.store.cursor(NEXT_REVISION)), page_size
            ):
                _consume_polls(workspace, feed, cursors)
        if len(cursors) <= POLLS_AHEAD:
            if every_seconds is None:
                break
            time.sleep(every_seconds)
    if workspace.store.has(POLLS_NAME):
        return workspace.store.output(POLLS_NAME)
    return spark.createDataFrame(
        [], ", ".join(f"{name} bigint" for name in _POLL_RECORD_COLUMNS)
    )
