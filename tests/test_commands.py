import json

from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.operators.commands import decode_commands
from cohortcast.plans.commands import (
    command_decode,
    file_status_replay,
    invalid_token_overwrite,
    settings_upsert,
)
from cohortcast.plans.events import command_upsert
from cohortcast.plans.retries import retry_with_snapshot_ids
from tests.support import (
    CONNECTION,
    CONNECTION_KEY,
    DATASET,
    START,
    SUBSCRIPTION_KEY,
    at,
    make_command,
    delivery_event,
    event,
    job,
    make_listing_entry,
    log,
    rows,
    make_snapshot_event,
)


def test_decode_accepts_three_status_types_and_rejects_malformed_statuses(deployment):
    valid = [
        {"type": "processing_files", "files": {}},
        {"type": "invalid_token", "details": ""},
        {
            "type": "audience_creation_failed",
            "details": "x",
            "stack_trace": None,
            "files": 1,
        },
    ]
    invalid = [
        {"type": "processing_files", "files": files}
        for files in (None, [], {"a": None}, {"a": "Pending"})
    ]
    invalid += [
        {"type": "invalid_token"},
        {"type": "invalid_token", "details": "x", "stack_trace": 1},
        {"type": "x"},
        [],
    ]
    statuses = enumerate(valid + invalid)
    deployment.add(
        "delivery_commands",
        *(
            make_command(delivery_event(n), {}) | {"status": json.dumps(s)}
            for n, s in statuses
        ),
    )
    reasons = [
        reason
        for _, reason in rows(
            deployment.run(command_decode), "event_revision", "reject_reason"
        )
    ]
    assert reasons == [None] * len(valid) + ["bad_status"] * len(invalid)
    assert deployment.open().store.output("rejected_commands").count() == len(invalid)


def test_decode_preserves_all_files_when_status_exceeds_variant_size_limit(spark):
    entry = """concat('"', n, repeat('x', 9000), '":"pending"')"""
    files = F.expr(
        f"array_join(transform(sequence(1, 16000 + int(id)), n -> {entry}), ',')"
    )
    status = F.concat(
        F.lit('{"files":{"a":"odd",'),
        files,
        F.lit(',"a":"failed"},"type":"processing_files"}'),
    )
    commands_df = spark.range(1).withColumn(
        "payload", F.lit(make_command(delivery_event(1), {})["payload"])
    )
    decoded_df = decode_commands(evaluate_once(commands_df, "status", status))
    result_df = decoded_df.selectExpr(
        "octet_length(status) > 128 * 1024 * 1024",
        "reject_reason",
        "size(files)",
        "files.a",
    )
    assert rows(result_df) == [(True, None, 16001, "failed")]


def test_replay_applies_latest_logged_status_to_large_command(deployment):
    special_name = 'a "b".c,\\ file=é\n😀'
    files = dict.fromkeys(
        [special_name, *(f"part-{n:06}.json" for n in range(150_000))], "pending"
    )
    deployment.add("delivery_commands", make_command(delivery_event(7), files))
    deployment.add(
        "service_logs",
        log(3, START, message=f"delivery success. revision=7 file={special_name}"),
        log(
            2,
            at(seconds=1),
            message=f"delivery failed. revision=007 file={special_name}",
        ),
        log(
            1,
            at(seconds=1),
            message=f"delivery success. revision=7 file={special_name}",
        ),
        log(4, START, message="delivery success. revision=7 file=unknown"),
        log(
            5,
            START,
            stage="dev",
            message="delivery success. revision=7 file=part-000001.json",
        ),
    )
    assert rows(deployment.run(file_status_replay), "changed_files") == [(1,)]
    assert deployment.statuses() == {7: files | {special_name: "failed"}}


def test_command_upsert_is_idempotent(deployment):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(1), {"old": "failed"}) | {"payload": "{cut"},
    )
    deployment.add("event_feed", delivery_event(1), make_snapshot_event(2, 70))
    assert rows(deployment.run(command_upsert), "event_revision", "action") == [
        (1, "updated"),
        (2, "inserted"),
    ]
    updated, inserted = merged = rows(deployment.open().table("delivery_commands"))
    assert (updated[1], updated[3]) == (
        "{cut",
        '{"files":{},"type":"processing_files"}',
    )
    assert json.loads(inserted[1])["payload"] == {
        "connection_id": CONNECTION,
        "snapshot_id": 70,
    }
    deployment.run(command_upsert)
    assert rows(deployment.open().table("delivery_commands")) == merged


def test_invalid_token_overwrites_only_unfinished_commands(deployment):
    deployment.add_customer()
    unfinished = {"a": "pending", "b": "delivered"}
    finished = {"a": "failed"}
    deployment.add(
        "delivery_commands",
        make_command(make_snapshot_event(1, 70), unfinished),
        make_command(delivery_event(2), finished),
    )
    assert rows(
        deployment.run(invalid_token_overwrite), "event_revision", "dropped_files"
    ) == [(1, 2), (2, 0)]
    assert deployment.statuses() == {1: None, 2: finished}


def test_settings_upsert_stores_logged_audience_assignments(deployment):
    deployment.add_customer()
    assignments = enumerate(
        [
            (SUBSCRIPTION_KEY, "first"),
            (SUBSCRIPTION_KEY, "last"),
            ("new", "x"),
            ("not one", "x"),
        ]
    )
    messages = (
        log(n, START, message=f"settings stored. id={key} audience={audience_id}")
        for n, (key, audience_id) in assignments
    )
    deployment.add("service_logs", *messages)
    deployment.run(settings_upsert)
    stored = dict(
        rows(deployment.open().table("delivery_settings"), "settings_id", "audience_id")
    )
    assert stored == {SUBSCRIPTION_KEY: "last", CONNECTION_KEY: "aud-c", "new": "x"}


def test_backfill_job_uses_latest_snapshot_listed_before_command_creation(deployment):
    deployment.add_customer()
    command = make_command(event(1, "connection-created", connection_id=CONNECTION), {})
    deployment.add("delivery_commands", command | {"created_at": at(hours=2)})
    deployment.add("job_queue", job(1, 1, "a"), job(2, 1, "never listed"))
    listings = enumerate([(0, 99), (1, 71), (1, 72), (1.5, None), (2, 73)])
    entries = (
        make_listing_entry(n, "a", at(hours=hour), dataset_id=DATASET, snapshot_id=s)
        for n, (hour, s) in listings
    )
    deployment.add("file_listings", *entries)
    assert rows(deployment.run(retry_with_snapshot_ids), "job_id", "snapshot_id") == [
        (1, 72),
        (2, None),
    ]
