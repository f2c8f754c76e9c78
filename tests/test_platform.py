"""Platform API calls, using mock responses and a fake token. These tests make no network requests."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qs

from cohortcast.operators.platform import HttpTransport
from cohortcast.plans.events import event_ingest
from cohortcast.plans.platform import planned_audience_creation, platform_upload
from tests.support import (
    make_command,
    delivery_event,
    device_line,
    job,
    lines,
    rows,
    settings,
)


def test_transient_errors_are_retried_and_permanent_errors_fail_only_their_file(
    deployment,
):
    errors_by_file = {
        "fine": [],
        "busy": [17, 4],
        "down": [2] * 9,
        "expired": [190],
        "refused": [1, 100],
        "garbled": ["<html>"],
    }

    def transport(path, token, form):
        assert (path, token) == ("aud-s/users", b"\xab")
        pending_errors = errors_by_file.get(json.loads(form["payload"])["data"][0][0])
        if pending_errors:
            error = pending_errors.pop(0)
            return False, (
                error
                if isinstance(error, str)
                else json.dumps({"error": {"code": error}})
            )
        return True, "{}"

    deployment.add_customer()
    deployment.add("delivery_settings", settings("waiting", "planned:waiting"))
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), dict.fromkeys(errors_by_file, "pending")),
        make_command(delivery_event(2), {"later": "pending"})
        | {"settings_id": "waiting"},
    )
    deployment.add(
        "job_queue",
        *(job(n, 1, file) for n, file in enumerate(errors_by_file)),
        job(99, 2, "later")
    )
    for file in errors_by_file:
        deployment.add(
            "delivery_lines", *lines(1, file, device_line("first"), device_line(file))
        )

    results = deployment.run(platform_upload, transport=transport, batch_size=1)
    assert rows(results, "job_id", "outcome", "batch_count") == [
        *((0, "ok", 2), (1, "ok", 2), (2, "upload_retryable", 1)),
        *(
            (3, "upload_invalid_token", 1),
            (4, "upload_final", 1),
            (5, "upload_final", 1),
        ),
    ]
    workspace = deployment.open()
    receipts = rows(
        workspace.store.output("upload_receipts").filter("batch_no = 1"),
        "job_id",
        "attempts",
        "error_code",
    )
    assert receipts == [
        (0, 1, None),
        (1, 3, None),
        (2, 6, 2),
        (3, 1, 190),
        (4, 2, 100),
        (5, 1, None),
    ]
    assert deployment.statuses()[1] == dict.fromkeys(errors_by_file, "failed") | {
        "fine": "delivered",
        "busy": "delivered",
    }
    assert rows(workspace.table("job_queue"), "job_id") == [(99,)]


def test_planned_audience_is_created_once_and_accepts_deliveries(deployment):
    def success_transport(path, token, form):
        assert (path, form["name"], form["subtype"]) == (
            "act_7/customaudiences",
            "Hikers",
            "CUSTOM",
        )
        return True, '{"id": "555"}'

    def create_audiences(transport) -> list[tuple]:
        return rows(
            deployment.run(planned_audience_creation, transport=transport),
            "audience_id",
            "refusal",
        )

    deployment.add_customer(with_settings=False)
    deployment.add(
        "event_feed", delivery_event(1, quickSettings={"audience_name": "Hikers"})
    )
    deployment.run(event_ingest)
    assert create_audiences(lambda *request: (False, '{"error": {"code": 190}}')) == [
        (None, "invalid_token")
    ]
    assert create_audiences(success_transport) == [("555", None)]
    assert create_audiences(success_transport) == []

    deployment.add("event_feed", delivery_event(2))
    assert rows(deployment.run(event_ingest), "outcome") == [("enqueued",)]
    assert rows(deployment.open().table("delivery_settings"), "audience_id") == [
        ("555",)
    ]


def test_http_transport_posts_form_and_returns_error_body(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            return io.BytesIO(b"{}")
        raise urllib.error.HTTPError(
            request.full_url, 400, "refused", {}, io.BytesIO(b'{"error":{"code":4}}')
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://ads.example/v1", bytes.hex)
    assert transport("12/users", b"\xab", {"payload": '{"a":"&é"}'}) == (True, "{}")
    assert transport("12/users", b"\xab", {}) == (False, '{"error":{"code":4}}')
    assert (requests[0].full_url, requests[0].headers["Authorization"]) == (
        "https://ads.example/v1/12/users",
        "Bearer ab",
    )
    assert parse_qs(requests[0].data.decode()) == {"payload": ['{"a":"&é"}']}


def test_transport_exception_fails_one_file_and_skips_its_remaining_batches(deployment):
    def transport(path, token, form):
        if "poison" in form["payload"]:
            raise KeyError("a made-up token")
        return True, "{}"

    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {"bad": "pending", "good": "pending"}),
    )
    deployment.add("job_queue", job(1, 1, "bad"), job(2, 1, "good"))
    deployment.add(
        "delivery_lines", *lines(1, "bad", *map(device_line, ("a", "poison", "b", "c")))
    )
    deployment.add("delivery_lines", *lines(1, "good", device_line("a")))
    deployment.run(platform_upload, transport=transport, batch_size=1)
    assert deployment.statuses() == {1: {"bad": "failed", "good": "delivered"}}
    assert rows(
        deployment.open().store.output("upload_receipts"),
        "job_id",
        "batch_no",
        "attempts",
        "response",
    ) == [
        *[
            (1, 0, 1, "{}"),
            (1, 1, 1, "KeyError"),
            (1, 2, 0, "KeyError"),
            (1, 3, 0, "KeyError"),
        ],
        (2, 0, 1, "{}"),
    ]
