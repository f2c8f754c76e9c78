import random
from datetime import timedelta

import pytest

from cohortcast.plans import monitors
from cohortcast.plans.logs import access_requests, platform_error_classes
from tests.support import START, at, log, make_metric_point, request, rows


def rows_by_minute(table, *columns: str) -> list[tuple]:
    minutes = [
        (start - START) // timedelta(minutes=1) for start in table.column(1).to_pylist()
    ]
    return sorted(zip(minutes, *(table[name].to_pylist() for name in columns)))


def test_minute_series_excludes_late_and_non_finite_points(deployment):
    points = [
        make_metric_point(0, 1),
        make_metric_point(0, 1),
        make_metric_point(0, 4, delay=900),
        make_metric_point(0, 99, delay=900.000001),
        make_metric_point(5, 7),
    ]
    deployment.add(
        "metric_points",
        *points,
        make_metric_point(0, None),
        make_metric_point(0, float("nan")),
        make_metric_point(1, float("-inf")),
    )
    series = deployment.check(monitors.queue_minute_series)
    assert rows_by_minute(series, "point_count", "queue_size", "change_5m") == [
        (0, 3, 2, None),
        (5, 1, 7, 5),
    ]


def test_alert_reminder_no_data_and_recovery_across_midnight(deployment):
    deployment.add(
        "metric_points",
        *(make_metric_point(m, m) for m in range(1350, 1500)),
        *(make_metric_point(m, 0) for m in range(1600, 1700)),
    )
    assert rows_by_minute(
        deployment.check(monitors.queue_monitor_notifications), "state", "kind"
    ) == [
        (1414, "alert", "change"),
        (1474, "alert", "reminder"),
        (1534, "alert", "reminder"),
        (1559, "no_data", "change"),
        (1619, "no_data", "reminder"),
        (1664, "ok", "change"),
    ]
    episodes = deployment.check(monitors.queue_alert_episodes)
    assert rows_by_minute(episodes, "minute_count", "peak_size", "top_target") == [
        (1414, 86, 1499, None)
    ]


@pytest.mark.parametrize(
    "job",
    [
        monitors.queue_out_of_control,
        monitors.queue_monitor_notifications,
        monitors.queue_alert_episodes,
    ],
)
def test_queue_monitors_handle_random_multi_day_series(deployment, job):
    rng, points = random.Random(6), []
    for stage in ("a", "b"):
        minute, size = -3000, 5
        while minute < 9000:
            trend = rng.choice((-1, 0, 1))
            for _ in range(rng.choice((1, 64, 65, 66, 200))):
                minute, size = minute + 1, max(size + trend, 0)
                points.append(make_metric_point(minute, size, stage))
            minute += rng.choice((0, 0, 0, 1, 59, 60, 61, 1500))
    deployment.add("metric_points", *points)
    assert deployment.check(job).num_rows > 10


def test_api_alarm_compares_with_previous_state_regardless_of_age(deployment):
    statuses = {
        1400: 500,
        1459: 200,
        1460: 499,
        9000: 200,
        9001: 599,
        20_000: 503,
        30_000: 600,
    }
    deployment.add(
        "service_logs",
        *(request(minute, minute, status) for minute, status in statuses.items()),
    )
    alarm = deployment.check(monitors.api_error_alarm)
    assert [minute for minute, notify in rows_by_minute(alarm, "notify") if notify] == [
        1400,
        1460,
        9001,
        30_000,
    ]


def test_heartbeat_alarm_reports_missing_hours_and_writes_state_changes(deployment):
    heartbeat = "event consumer heartbeat"
    escaped = log(2, at(minutes=2)) | {
        "line": '{"message": "event consumer he\\u0061rtbeat"}'
    }
    late = log(3, at(hours=3000), message=f"[poll] {heartbeat}")
    deployment.add(
        "service_logs",
        log(1, START, message=heartbeat),
        escaped,
        late,
        late,
        log(4, at(hours=1), level=heartbeat),
    )
    assert deployment.check(monitors.heartbeat_alarm).num_rows == 3001
    deployment.run(monitors.heartbeat_alarm)
    changes = deployment.open().store.output("heartbeat_notifications").toArrow()
    assert rows_by_minute(changes, "state") == [
        (0, "ok"),
        (60, "insufficient_data"),
        (180_000, "alarm"),
    ]


def test_invalid_or_malformed_request_times_parse_to_null(deployment):
    times = [
        "31/Feb/2025:00:00:00 +0000",
        "3/Mar/2025:00:00:00 +0000",
        "03/MAR/2025:00:00:00 +0000",
        "-",
        5,
    ]
    deployment.add(
        "service_logs",
        *(
            log(n, START, "access", requestTime=t, status=200)
            for n, t in enumerate(times)
        ),
    )
    assert rows(deployment.run(access_requests), "request_time", "status") == [
        (None, None)
    ] * len(times)


def test_platform_errors_are_retried_at_most_five_times(deployment):
    failures = [
        (0, "4"),
        (4, '"368"'),
        (5, "4"),
        (0, "190"),
        (0, "100"),
        (0, "4.5"),
        (0, "4} cut"),
    ]
    messages = [
        f'platform request failed. retries={n} body={{"error":\n{{"code": {code}}}}}'
        for n, code in failures
    ]
    deployment.add(
        "service_logs",
        *(log(n, START, message=message) for n, message in enumerate(messages)),
    )
    assert [row[3:] for row in rows(deployment.run(platform_error_classes))] == [
        *(
            (4, "retryable", 10),
            (368, "retryable", 160),
            (4, "retryable", None),
            (190, "invalid_token", None),
        ),
        *((100, "final", None), (None, "final", None), (None, "final", None)),
    ]
