import pyarrow.parquet as pq

from cohortcast.sources.feed_polls import FeedPollStreamReader
from cohortcast.streaming import paged_feed
from cohortcast.streaming.paged_feed import paged_feed_consumer
from tests.support import (
    assert_same_table,
    delivery_event,
    event,
    make_listing_entry,
    rows,
    sql_result,
)


def test_offsets_are_revisions_and_polls_are_replayable():
    reader = FeedPollStreamReader([-3, 5, 2**40])
    polls = []
    offset = reader.initialOffset()
    for _ in range(3):
        records, end_offset = reader.read(offset)
        polls.append(list(records))
        assert list(reader.readBetweenOffsets(offset, end_offset)) == polls[-1]
        offset = end_offset
    assert (polls, offset) == ([[(-3, 5)], [(5, 2**40)], []], {"revision": 2**40})


def test_paginates_unordered_file_and_resumes_after_crash(deployment, sample_dir):
    deployment.add_sample(sample_dir, "event_feed")
    feed = pq.read_table(sample_dir / "event_feed.parquet")
    deployment.add_table("event_feed", feed.sort_by([("revision", "descending")]))
    deployment.crash(paged_feed_consumer)
    assert rows(
        deployment.open().store.output("feed_polls"), "page_no", "event_count"
    ) == [(0, 100)]
    polls = deployment.run(paged_feed_consumer).toArrow()
    pages = sql_result(sample_dir, "event_pages")
    assert_same_table(polls, sql_result(sample_dir, "paged_feed_consumer"))
    assert_same_table(polls.select(pages.column_names), pages)
    assert deployment.open().queue().count() == max(polls["queue_size"].to_pylist())


def test_handles_start_revision_duplicates_rejected_events_and_polls_beyond_lookahead(
    deployment, monkeypatch
):
    monkeypatch.setattr(paged_feed, "POLLS_AHEAD", 1)
    assert rows(deployment.run(paged_feed_consumer)) == []
    deployment.add_customer(with_settings=False)
    deployment.add(
        "event_feed", *map(delivery_event, (1, 5, 5, 900)), event(7, "unknown")
    )
    deployment.add(
        "file_listings",
        *(
            make_listing_entry(n, "a", event_revision=rev)
            for n, rev in enumerate((1, 5, 900, 900))
        )
    )
    expected = [(0, 5, 7, 2, 8, 1, 1, 1, 1), (1, 900, 900, 1, 901, 1, 2, 0, 3)]
    for _ in range(2):
        assert (
            rows(deployment.run(paged_feed_consumer, start_revision=2, page_size=2))
            == expected
        )
    assert rows(deployment.open().store.output("rejected_events"), "revision") == [(7,)]
