import json
import re

from cohortcast.plans.events import (
    event_decode,
    event_envelopes,
    event_ingest,
    event_pages,
    settings_resolution,
)
from cohortcast.plans.logs import posted_batch_sizes
from cohortcast.plans.monitors import heartbeat_alarm, queue_minute_series
from cohortcast.plans.reports import delivery_latency, delivery_progress
from cohortcast.plans.worker import (
    historical_backfill,
    worker_end_to_end,
    worker_self_monitoring,
)
from cohortcast.sources.state import StateStore
from cohortcast.streaming.monitors import error_log_alerts
from tests.support import (
    CONNECTION,
    CONNECTION_KEY,
    DATASET,
    SUBSCRIPTION_KEY,
    Deployment,
    at,
    delivery_event,
    device_line,
    make_device_rows,
    event,
    job,
    lines,
    make_listing_entry,
    rows,
    make_snapshot_event,
)


def test_first_valid_proposed_settings_apply_to_all_later_events(deployment):
    deployment.add_customer(with_settings=False)
    audience_ids = ["vanished", "aud-s", "aud-c", "vanished", None]
    deployment.add(
        "event_feed",
        *(
            delivery_event(n, quickSettings={"audience_id": a})
            for n, a in enumerate(audience_ids)
        ),
    )
    assert rows(deployment.run(settings_resolution).drop("settings_id")) == [
        (0, "quick", "vanished", None, False),
        *((revision, "quick", "aud-s", 1, True) for revision in range(1, 5)),
    ]


def test_event_envelope_round_trip(spark, sample_dir, tmp_path):
    replay = Deployment(spark, tmp_path)
    decoded_df = (
        event_decode(spark, str(sample_dir))
        .filter("reject_reason is null")
        .drop("event_time")
    )
    envelopes = [
        json.loads(text)
        for (text,) in rows(event_envelopes(spark, str(sample_dir)), "envelope")
    ]
    replay.add(
        "event_feed",
        *(
            event(e["metadata"]["revision"], e["payload_type"], **e["payload"])
            for e in envelopes
        ),
    )
    assert rows(replay.run(event_decode).drop("event_time")) == rows(decoded_df)


def test_pagination_starts_at_revision_and_ignores_gaps_and_duplicates(deployment):
    deployment.add(
        "event_feed",
        *(event(revision, "any") for revision in (1, 5, 5, 6, 90, 91, 400)),
    )
    pages_df = deployment.run(event_pages, start_revision=5, page_size=2)
    assert rows(pages_df) == [
        (0, 5, 6, 2, 7),
        (1, 90, 91, 2, 92),
        (2, 400, 400, 1, 401),
    ]


def test_ingest_persists_results_and_resumes_from_cursor(deployment):
    deployment.add_customer(
        with_settings=False, quick_settings={"audience_id": "aud-c"}
    )
    deployment.add(
        "event_feed",
        delivery_event(1, quickSettings={"audience_name": "Hikers"}),
        event(2, "connection-created", connection_id=CONNECTION.upper()),
        event(3, "connection-deleted"),
    )
    deployment.add(
        "file_listings",
        *(
            make_listing_entry(n, file, event_revision=1)
            for n, file in enumerate("bab")
        ),
    )
    first_run_df = deployment.run(event_ingest)
    assert rows(first_run_df, "outcome", "job_count", "file_count") == [
        ("enqueued", 3, 2),
        ("history_off", 0, 0),
        ("unsupported_type", 0, 0),
    ]

    deployment.add(
        "event_feed",
        delivery_event(4, quickSettings={"audience_id": "aud-s"}),
        make_snapshot_event(5, 70),
    )
    deployment.add("file_listings", make_listing_entry(9, "p", event_revision=5))
    assert rows(deployment.run(event_ingest), "revision", "command_action") == [
        (4, "insert"),
        (5, "insert"),
    ]

    workspace = deployment.open()
    assert workspace.store.cursor("next_revision") == 6
    assert dict(
        rows(workspace.table("delivery_settings"), "settings_id", "audience_id")
    ) == {
        SUBSCRIPTION_KEY: f"planned:{SUBSCRIPTION_KEY}",
        CONNECTION_KEY: "aud-c",
    }
    assert rows(
        workspace.store.output("audiences_to_create"), "revision", "audience_name"
    ) == [(1, "Hikers")]
    assert rows(workspace.store.output("rejected_events"), "revision", "reason") == [
        (3, "unsupported_type")
    ]
    assert deployment.statuses() == {
        1: {"a": "pending", "b": "pending"},
        4: {},
        5: {"p": "pending"},
    }
    assert rows(workspace.table("job_queue"))[2:] == [
        (3, '{"event_revision":1,"file":"b"}'),
        (4, '{"event_revision":5,"file":"p","snapshot_id":70}'),
    ]


def test_second_worker_run_delivers_only_new_events_with_new_job_ids(deployment):
    deployment.add_customer()
    for revision in (1, 2):
        deployment.add("event_feed", delivery_event(revision))
        deployment.add(
            "file_listings", make_listing_entry(revision, "a", event_revision=revision)
        )
        deployment.add("delivery_lines", *lines(revision, "a", device_line("x")))
        assert rows(deployment.run(worker_end_to_end)) == [
            (revision, SUBSCRIPTION_KEY, 1, 1, 0, 1, 1, 0, 1)
        ]
    store = deployment.open().store
    assert rows(store.output("payloads"), "event_revision", "job_id") == [
        (1, 1),
        (2, 2),
    ]
    assert rows(
        store.output("queue_metrics").filter("metric_name = 'QueueSize'"),
        "metric_value",
    ) == [(1,), (1,)]
    assert deployment.statuses() == {1: {"a": "delivered"}, 2: {"a": "delivered"}}


def test_backfill_delivers_files_predating_connection_exactly_once(deployment):
    deployment.add_customer(
        with_settings=False, quick_settings={"historical_data_enabled": True}
    )
    deployment.add(
        "event_feed",
        event(1, "connection-created", at(hours=1), connection_id=CONNECTION),
    )
    deployment.add(
        "file_listings",
        make_listing_entry(1, "old", dataset_id=DATASET, snapshot_id=70),
        make_listing_entry(2, "unplaced", dataset_id=DATASET),
        make_listing_entry(3, "new", at(hours=1), dataset_id=DATASET, snapshot_id=71),
    )
    deployment.add(
        "dataset_rows",
        *make_device_rows(70, "old", "a", "b"),
        *make_device_rows(71, "new", "c"),
    )
    assert rows(deployment.run(historical_backfill), "file_name", "member_count") == [
        ("old", 2)
    ]
    assert rows(deployment.run(historical_backfill)) == []
    assert rows(deployment.run(worker_end_to_end)) == []
    assert deployment.statuses() == {1: {"old": "delivered", "unplaced": "failed"}}
    assert rows(deployment.open().store.output("payloads"), "audience_id") == [
        (f"planned:{CONNECTION_KEY}",)
    ]


def test_worker_does_not_collect_files_per_command_and_replay_resets_statuses(
    deployment, monkeypatch
):
    plans, original_stage = {}, StateStore.stage

    def stage_spy(store, name, df, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_stage(store, name, df, *args, **kwargs)

    monkeypatch.setattr(StateStore, "stage", stage_spy)
    deployment.add_customer()
    deployment.add("event_feed", delivery_event(1))
    deployment.add("file_listings", make_listing_entry(1, "a", event_revision=1))
    deployment.run(worker_end_to_end)
    # collect_list/collect_set is only used to aggregate the members of a single batch.
    assert [
        name for name, plan in plans.items() if re.search("collect_(set|list)", plan)
    ] == ["payloads"]
    assert rows(
        deployment.run(delivery_progress), "pending_files", "delivered_files", "state"
    ) == [(0, 1, "complete")]

    deployment.add("file_listings", make_listing_entry(2, "b", event_revision=1))
    deployment.run(event_ingest, start_revision=1)
    assert deployment.statuses() == {1: {"a": "pending", "b": "pending"}}


def test_monitors_report_worker_activity(deployment):
    deployment.add_customer()
    deployment.add("event_feed", delivery_event(1))
    deployment.add("file_listings", make_listing_entry(1, "a", event_revision=1))
    deployment.add("delivery_lines", *lines(1, "a", *map(device_line, "xyz")))
    deployment.add("job_queue", job(1, 99, "lost"), {"job_id": 2, "payload": "{"})
    report_df = deployment.run(
        worker_self_monitoring,
        ingest_time=at(),
        delivery_time=at(minutes=2),
        batch_size=2,
    )
    assert rows(report_df) == [
        *[("failure_alerts", "99/lost", 1), ("latency_seconds", "1/a", 120)],
        *[("member_count", "aud-s", 3), ("post_count", "aud-s", 2)],
        *[("queue_size", "00:00", 3), ("queue_size", "00:02", 0)],
    ]
    assert rows(deployment.run(queue_minute_series), "stage", "queue_size") == [
        ("prod", 0),
        ("prod", 3),
    ]
    assert rows(deployment.run(delivery_latency), "file_name", "latency_seconds") == [
        ("a", 120)
    ]
    assert rows(
        deployment.run(posted_batch_sizes),
        "audience_id",
        "post_count",
        "smallest_batch",
    ) == [("aud-s", 2, 1)]
    assert rows(deployment.run(error_log_alerts), "message") == [
        ("delivery failed. revision=99 file=lost",)
    ]

    event_ingest(deployment.spark, deployment.open(run_time=at(minutes=30)))
    assert rows(deployment.run(heartbeat_alarm), "heartbeats", "state") == [(2, "ok")]
    log_ids = rows(deployment.open().table("service_logs"), "log_id")
    assert len(log_ids) == len(set(log_ids)) == 6
