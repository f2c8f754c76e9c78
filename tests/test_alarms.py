"""Test that alarms report missing data, recoveries and corrections exactly once, regardless of input batching."""

import random
import threading
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

import pandas as pd

from cohortcast.operators.logs import HEARTBEAT
from cohortcast.operators.outage_watch import Watch
from cohortcast.plans import monitors
from cohortcast.streaming.alarms import log_alarm_changelog, queue_outage_watch
from tests.support import (
    START,
    assert_same_table,
    at,
    log,
    make_metric_point,
    request,
    rows,
    sql_result,
)


def make_heartbeat(log_id: int, minute: float) -> dict:
    return log(log_id, at(minutes=minute), message=HEARTBEAT)


def with_ingestion_time(record: dict, minute: float) -> dict:
    return record | {"ingested_at": at(minutes=minute)}


def collect_timeline(df, time_col: str, *columns: str) -> list[tuple]:
    records = df.toArrow().sort_by(time_col).to_pylist()
    return [
        (
            (row[time_col] - START) // timedelta(minutes=1),
            *(row[name] for name in columns),
        )
        for row in records
    ]


def ingest_in_order(deployment, table: str, records: list[dict], files: int) -> None:
    """Write records in ingestion order, splitting files only between records with the same ingestion time."""
    records = sorted(records, key=itemgetter("ingested_at"))
    tie_indices = [
        n
        for n in range(1, len(records))
        if records[n]["ingested_at"] == records[n - 1]["ingested_at"]
    ]
    for start, stop in pairwise(
        [
            0,
            *(tie_indices[len(tie_indices) * n // files] for n in range(1, files)),
            None,
        ]
    ):
        deployment.add(table, *records[start:stop])


def test_stage_outage_triggers_notification_and_reminders_without_new_data(deployment):
    def run_until(minute: float) -> list[tuple]:
        result_df = deployment.run(queue_outage_watch, as_of=at(minutes=minute)).where(
            "monitor = 'growing'"
        )
        return collect_timeline(result_df, "minute_start", "state", "kind")

    deployment.add(
        "metric_points",
        *(make_metric_point(m, m) for m in range(70)),
        *(make_metric_point(m, 0) for m in range(300, 365)),
    )
    alert = (64, "alert", "change")
    outage_events = [(124, "alert", "reminder"), (129, "no_data", "change")]
    assert run_until(129 + 15.99) == [alert, outage_events[0]]
    assert run_until(129 + 16) == [alert, *outage_events]
    reminders = [(minute, "no_data", "reminder") for minute in (189, 249, 309)]
    assert run_until(400) == [alert, *outage_events, *reminders, (364, "ok", "change")]


def test_outage_watch_matches_sql_across_micro_batches_crash_and_later_as_of(
    deployment,
):
    rng, points = random.Random(8), []
    for stage in ("a", "b", "c"):
        minute, size = rng.randrange(500), 5
        while minute < 4000:
            trend = rng.choice((-1, 0, 1))
            for _ in range(rng.choice((1, 64, 65, 66, 200))):
                minute, size = minute + 1, max(size + trend, 0)
                points += [
                    make_metric_point(minute, size, stage, rng.choice((-600, 0, 900))),
                    make_metric_point(minute, 99, stage, 901),
                ]
            minute += rng.choice((0, 0, 0, 1, 59, 60, 61, 1500))
    ingest_in_order(deployment, "metric_points", points, files=4)
    deployment.crash(
        queue_outage_watch,
        after_commits=2,
        files_per_increment=1,
        as_of=at(minutes=3000),
    )
    deployment.run(queue_outage_watch, files_per_increment=1, as_of=at(minutes=3000))
    expected = sql_result(deployment.data_dir, "queue_outage_watch")
    assert_same_table(deployment.run(queue_outage_watch).toArrow(), expected)


def test_watch_state_is_bounded_and_timers_fire_for_every_due_notification():
    aggregates = pd.DataFrame(
        {"minute": range(1000), "point_count": 1, "size_sum": 3.0}
    )
    batch_watch = Watch.resume(None, [aggregates])
    incremental_watch = Watch.resume(None, [aggregates])
    notifications = incremental_watch.judge(999)
    assert len(incremental_watch.saved()[0]) == 64
    while (minute := incremental_watch.next_due()) <= 1300:
        incremental_watch = Watch.resume(incremental_watch.saved(), [])
        new_notifications = incremental_watch.judge(minute)
        assert all(row[1] == minute for row in new_notifications)
        notifications += new_notifications
    assert (
        sorted(notifications) == sorted(batch_watch.judge(1300))
        and incremental_watch.saved()[0] == []
    )


def test_log_alarms_emit_outages_recoveries_and_corrections(deployment):
    deployment.add(
        "service_logs",
        *(
            make_heartbeat(1, 10),
            with_ingestion_time(make_heartbeat(2, 20), 70.5),
            with_ingestion_time(make_heartbeat(1, 10), 65),
            make_heartbeat(3, 200),
            make_heartbeat(4, 210),
        ),
        *(
            request(5, 30, 500),
            with_ingestion_time(request(6, 100, 503), 130),
            with_ingestion_time(request(7, 150, 500), 400),
        ),
    )
    changelog_df = deployment.run(log_alarm_changelog, as_of=at(minutes=299))
    assert collect_timeline(
        changelog_df, "sent_at", "state", "previous_state", "observed", "kind"
    ) == [
        (31, "alert", "ok", 1, "change"),
        (60, "alarm", "insufficient_data", 1, "change"),
        (71, "ok", "alarm", 2, "correction"),
        (91, "ok", "alert", 0, "change"),
        (120, "insufficient_data", "ok", 0, "change"),
        (130, "alert", "ok", 1, "correction"),
        (161, "ok", "alert", 0, "change"),
        (240, "ok", "insufficient_data", 2, "change"),
    ]
    assert rows(deployment.open().table("alarm_evidence"), "log_id") == [(3,), (4,)]

    # Late record: its ingestion time falls in a period that has already been evaluated.
    deployment.add("service_logs", request(8, 280, 500))
    new_changes_df = deployment.run(
        log_alarm_changelog, as_of=at(minutes=330)
    ).exceptAll(changelog_df)
    assert sorted(collect_timeline(new_changes_df, "sent_at", "state", "kind")) == [
        (300, "alert", "correction"),
        (300, "insufficient_data", "change"),
    ]
    assert rows(deployment.open().table("alarm_states"), "monitor", "state") == [
        ("api_errors", "alert"),
        ("heartbeat", "insufficient_data"),
    ]


def test_changelog_matches_sql_across_micro_batches_crash_and_later_as_of(deployment):
    rng, lines = random.Random(9), []
    for log_id in range(600):
        minute = rng.randrange(6000) + rng.choice((0, 0.5))
        line = (
            make_heartbeat(log_id, minute)
            if log_id % 3
            else request(log_id, minute, rng.choice((200, 500, 599)))
        )
        line = with_ingestion_time(
            line | {"stage": rng.choice("ab")},
            minute // 1 + rng.choice((0, 1, 30, 60, 61, 62, 200)),
        )
        lines += [line] * rng.choice((1, 1, 2))
    ingest_in_order(deployment, "service_logs", lines, files=4)
    deployment.crash(log_alarm_changelog, files_per_increment=1, as_of=at(minutes=4000))
    deployment.run(log_alarm_changelog, files_per_increment=1, as_of=at(minutes=4000))
    expected = sql_result(deployment.data_dir, "log_alarm_changelog")
    assert expected["kind"].to_pylist().count("correction") > 20
    assert_same_table(deployment.run(log_alarm_changelog).toArrow(), expected)


def test_long_running_alarm_advances_with_wall_clock(spark, deployment):
    deployment.add("service_logs", make_heartbeat(1, 1), make_heartbeat(2, 2))
    workspace = deployment.open()
    stop_event = threading.Event()
    clock_times = [at(hours=2), at(hours=1)]
    workspace.now = lambda: (clock_times.pop(), clock_times or stop_event.set())[0]
    changelog_df = log_alarm_changelog(
        spark, workspace, every_seconds=0.01, stop=stop_event
    )
    assert collect_timeline(changelog_df, "sent_at", "state") == [
        (60, "ok"),
        (120, "insufficient_data"),
    ]


def test_scheduled_runs_retract_notifications_invalidated_by_late_logs(deployment):
    def ingest_and_run(*records: dict, **options) -> list[tuple]:
        deployment.add("service_logs", *records)
        deployment.run(monitors.heartbeat_alarm, **options)
        store = deployment.open().store
        latest_run_df = store.output("heartbeat_notifications").where(
            f"run_no = {store.version}"
        )
        return collect_timeline(latest_run_df, "hour_start", "state", "retracts")

    assert ingest_and_run(
        make_heartbeat(1, 1), make_heartbeat(2, 2), make_heartbeat(3, 61)
    ) == [(0, "ok", None), (60, "alarm", None)]
    assert ingest_and_run(make_heartbeat(4, 62)) == [(60, "ok", "alarm")]
    assert ingest_and_run(make_heartbeat(5, 121), as_of=at(hours=9)) == [
        (120, "alarm", None),
        (180, "insufficient_data", None),
    ]
    assert ingest_and_run(make_heartbeat(6, 122), as_of=at(hours=9)) == [
        (120, "ok", "alarm"),
        (180, "insufficient_data", None),
    ]
    assert ingest_and_run(as_of=at(hours=9)) == []


def test_scheduled_queue_monitor_reports_no_data_and_retracts_on_late_metrics(
    deployment,
):
    deployment.add("metric_points", make_metric_point(0, 0))
    no_data_df = deployment.run(
        monitors.queue_monitor_notifications, as_of=at(minutes=136)
    )
    notifications = collect_timeline(no_data_df, "minute_start", "state", "kind")
    assert notifications == [(60, "no_data", "change"), (120, "no_data", "reminder")]
    deployment.add("metric_points", make_metric_point(50, 0), make_metric_point(100, 0))
    assert deployment.run(
        monitors.queue_monitor_notifications, as_of=at(minutes=136)
    ).isEmpty()
    corrections_df = (
        deployment.open().store.output("queue_notifications").where("run_no = 2")
    )
    assert collect_timeline(corrections_df, "minute_start", "state", "retracts") == [
        (60, "ok", "no_data"),
        (120, "ok", "no_data"),
    ]
