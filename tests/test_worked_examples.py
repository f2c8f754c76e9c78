"""Check job outputs against hand-computed results for a small deployment. All personal data is synthetic."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from cohortcast.cli import jobs
from cohortcast.workspace import TRIAL_RUN_TIME
from tests.support import (
    CONNECTION,
    CONNECTION_KEY,
    DATASET,
    PROFILE,
    START,
    SUBSCRIPTION,
    Deployment,
    at,
    make_command,
    delivery_event,
    device_line,
    make_device_rows,
    event,
    job,
    lines,
    make_listing_entry,
    log,
    rows,
    settings,
    sha,
    make_snapshot_event,
    make_stored_profile,
    uid,
)

HALF, UNSTORED, EXPIRED, GONE, NEW_SUBSCRIPTION = map(uid, range(11, 16))
NEW_SUBSCRIPTION_KEY = f"profile_{PROFILE}:subscription_{NEW_SUBSCRIPTION}"
ANN, BOB = sha("ann"), sha("bob")
PHONE = uid(21)
TABLET = uid(22)
NO_DEVICE = "00000000-0000-0000-0000-000000000000"
DELIVERY = "PerformDelivery"
SNAPSHOT = "snapshot-appended"
BOTH_SCOPES = ["ads_management", "business_management"]
DAY = START.date()


def person(email: str, **fields) -> str:
    return json.dumps({"data": {"sha256_hashed_email": {"value": email}, **fields}})


def make_api_object(object_id: str, kind: str, **fields) -> dict:
    return {"object_id": object_id, "kind": kind, **fields}


def make_metric_point(minute: int, queue_size: float) -> dict:
    ts = at(minutes=minute)
    return {
        "stage": "prod",
        "metric_name": "QueueSize",
        "ts": ts,
        "ingested_at": ts,
        "metric_value": queue_size,
    }


def build(deployment: Deployment) -> None:
    deployment.add_customer(quick_settings={"audience_id": "aud-lost"})
    deployment.add("delivery_settings", settings("spare", "aud-orphan"))
    deployment.add(
        "stored_profiles",
        make_stored_profile(
            profile_id=HALF,
            audience_name="half",
            ad_account_id="act_404",
            token_encrypted=b"\xcd",
        ),
        make_stored_profile(profile_id=EXPIRED, token_encrypted=b"\xee"),
    )
    user = {"id": "u", "name": "U"}
    terms = '{"custom_audience_tos": 1}'
    deployment.add(
        "api_objects",
        make_api_object(
            "9",
            "ad_account",
            name="Nine",
            business={"id": "8"},
            user_ids=["u", "u"],
            user_tos_accepted=terms,
        ),
        make_api_object("700000000000001", "ad_account", user_ids=["u"]),
        make_api_object(
            "aud-9", "custom_audience", account_id="9", description="", time_created=60
        ),
        make_api_object("aud-orphan", "custom_audience", account_id="404"),
        make_api_object(
            "ab",
            "token",
            is_valid=True,
            scopes=BOTH_SCOPES,
            token_user=user,
            issued_at=60,
        ),
        make_api_object(
            "cd", "token", is_valid=True, scopes=["email"], token_user=user
        ),
        make_api_object(
            "ee", "token", is_valid=False, scopes=BOTH_SCOPES, token_user=user
        ),
        make_api_object(
            PROFILE,
            "profile",
            company_id=1,
            status="enabled",
            list_position=5,
            name="Main",
        ),
        make_api_object(
            EXPIRED,
            "profile",
            company_id=1,
            status="enabled",
            list_position=2,
            name="Old",
        ),
        make_api_object(HALF, "profile", company_id=2, status="disabled"),
        make_api_object(UNSTORED, "profile", company_id=1, status="paused"),
        make_api_object(
            "r1", "create_request", company_id=1, token_id="cd", account_id="act_7"
        ),
        make_api_object(
            "r2", "create_request", company_id=1, token_id="ab", account_id="act_404"
        ),
        make_api_object("r3", "enable_request", company_id=1, profile_id=PROFILE),
        make_api_object("r4", "enable_request", company_id=1),
        make_api_object("r5", "enable_request", company_id=1, profile_id=UNSTORED),
        make_api_object("r6", "archive_request", company_id=2, profile_id=HALF),
    )
    deployment.add(
        "delivery_commands",
        make_command(
            delivery_event(1), {"a": "delivered", "b": "failed", "lost": "pending"}
        ),
        make_command(delivery_event(2), {"a": "pending"}),
        make_command(make_snapshot_event(3, 70), {"p": "failed"}),
        # Exercise validation order: each invalid command would also fail every later check.
        make_command(
            event(4, SNAPSHOT, connection_id=GONE, snapshot_id=1), {"x": "odd"}
        )
        | {"settings_id": "none"},
        make_command(event(5, SNAPSHOT, connection_id=GONE, snapshot_id=1), {})
        | {"settings_id": "none"},
        make_command(delivery_event(6, profileId=GONE), {}) | {"settings_id": "none"},
        make_command(delivery_event(7, profileId=GONE), {}),
        make_command(delivery_event(8, profileId=HALF), {}),
        make_command(delivery_event(9, profileId=EXPIRED), {"held": "pending"}),
    )
    deployment.add(
        "job_queue",
        {
            "job_id": 10,
            "payload": '{"event_revision": 2, "file": "a", "snapshot_id": "soon"}',
        },
        job(11, 404, "x"),
        *(job(8 + revision, revision, "x") for revision in range(4, 9)),
        {
            "job_id": 17,
            "payload": '{"event_revision": "3", "file": "p", "type": "file"}',
        },
        *(job(18, 2, "a"), job(19, 2, "a"), job(30, 1, "a", 5)),
    )
    deployment.add(
        "delivery_lines",
        *lines(
            1,
            "a",
            person(ANN, apple_idfa={"value": PHONE}),
            "{",
            "[]",
            person(ANN, apple_idfa={"value": PHONE}),
        ),
        *lines(1, "b", person(BOB.upper())),
        *lines(
            2, "a", person(BOB.upper()), person("not a hash"), device_line(NO_DEVICE)
        ),
    )
    deployment.add(
        "dataset_rows",
        *make_device_rows(70, "p", PHONE, None, TABLET),
        *make_device_rows(71, "q", "x"),
    )
    deployment.add(
        "event_feed",
        delivery_event(20, subscriptionId=NEW_SUBSCRIPTION),
        delivery_event(21, quickSettings={"audience_id": 5}),
        make_snapshot_event(22, 71),
        event(23, "connection-created", connection_id=GONE),
    )
    dataset_files = [
        ("old", 69, at(hours=-1)),
        ("p", 70, START),
        ("q", 71, at(hours=1)),
        ("q", 71, at(hours=2)),
    ]
    deployment.add(
        "file_listings",
        *(
            make_listing_entry(3, "z", event_revision=20),
            make_listing_entry(4, "y", event_revision=20),
            make_listing_entry(1, "q", event_revision=22),
        ),
        make_listing_entry(2, "never", event_revision=21),
        *(
            make_listing_entry(
                5 + n, file, ts, dataset_id=DATASET, snapshot_id=snapshot_id
            )
            for n, (file, snapshot_id, ts) in enumerate(dataset_files)
        ),
    )
    posts = [(1, 10_000), (2, 7), (2, 7), (3, "many")]
    deployment.add(
        "service_logs",
        *(
            log(log_id, START, message=f"posting {count} members to audience A")
            for log_id, count in posts
        ),
    )
    deployment.add(
        "metric_points",
        make_metric_point(0, 200),
        make_metric_point(10, 180),
        make_metric_point(20, 160),
        make_metric_point(60, 5),
    )


# Maps each job name to the columns to compare, followed by all expected rows.
EXPECTED = {
    "identity_clusters": (
        "identifier cluster_id cluster_size",
        (f"email:{ANN}", f"email:{ANN}", 2),
        (f"maid:{PHONE}", f"email:{ANN}", 2),
        (f"email:{BOB}", f"email:{BOB}", 1),
        (f"maid:{TABLET}", f"maid:{TABLET}", 1),
    ),
    "member_identifiers": (
        "event_revision file_name line_no email email_source maid maid_source",
        *(
            (1, "a", line_no, ANN, "sha256_hashed_email", PHONE, "apple_idfa")
            for line_no in (0, 3)
        ),
        (1, "a", 2, None, None, None, None),
        (1, "b", 0, BOB.upper(), "sha256_hashed_email", None, None),
        (2, "a", 0, BOB.upper(), "sha256_hashed_email", None, None),
        (2, "a", 1, "not a hash", "sha256_hashed_email", None, None),
        (2, "a", 2, None, None, NO_DEVICE, "apple_idfa"),
    ),
    "job_checks": (
        "job_id outcome payload_type audience_id",
        (10, "bad_job", None, None),
        (11, "no_command", None, None),
        (12, "bad_command", None, None),
        (13, "no_connection", SNAPSHOT, None),
        (14, "no_settings", DELIVERY, None),
        (15, "no_profile", DELIVERY, None),
        (16, "bad_profile", DELIVERY, None),
        (17, "no_snapshot_id", SNAPSHOT, None),
        *((job_id, "ok", DELIVERY, "aud-s") for job_id in (18, 19, 30)),
    ),
    "job_decode": (
        "job_id accepted event_revision file_name snapshot_id is_retry",
        (10, False, None, None, None, None),
        (11, True, 404, "x", None, False),
        *((8 + revision, True, revision, "x", None, False) for revision in range(4, 9)),
        (17, True, 3, "p", None, True),
        *((job_id, True, 2, "a", None, False) for job_id in (18, 19)),
        (30, True, 1, "a", 5, False),
    ),
    "queue_head": (
        "job_id queue_position",
        *((9 + position, position) for position in range(1, 11)),
    ),
    "event_targets": (
        "revision outcome dataset_id settings_id default_audience_name",
        (
            20,
            "routed",
            None,
            NEW_SUBSCRIPTION_KEY,
            f"Subscription {NEW_SUBSCRIPTION} Audience",
        ),
        (21, "bad_quick_settings", None, None, None),
        (22, "routed", DATASET, CONNECTION_KEY, f"Connection {CONNECTION} Audience"),
        (23, "no_connection", None, None, None),
    ),
    "event_jobs": (
        "job_id payload",
        (31, '{"event_revision":20,"file":"z"}'),
        (32, '{"event_revision":20,"file":"y"}'),
        (33, '{"event_revision":22,"file":"q","snapshot_id":71}'),
    ),
    "quick_settings_decode": (
        "source source_id state audience_id historical_data_enabled",
        ("connection", CONNECTION, "ok", "aud-lost", False),
        ("event", "20", "absent", None, False),
        ("event", "21", "malformed", None, False),
    ),
    "audience_creation_plan": (
        "settings_id revision ad_account_id audience_name event_count",
        (
            NEW_SUBSCRIPTION_KEY,
            20,
            "act_7",
            f"Subscription {NEW_SUBSCRIPTION} Audience",
            1,
        ),
    ),
    "retry_failed_files": (
        "event_revision file_name outcome status member_count",
        (1, "b", "ok", "delivered", 1),
        (3, "p", "no_snapshot_id", "failed", 0),
    ),
    "failed_file_recovery": (
        "event_revision file_name outcome status member_count",
        (1, "b", "ok", "delivered", 1),
        (3, "p", "ok", "delivered", 3),
    ),
    "batch_schemas": (
        "event_revision file_name schema_codes member_count empty_members first_line_no last_line_no",
        (1, "a", "EMAIL,MADID", 3, 1, 0, 3),
        (1, "b", "EMAIL", 1, 0, 0, 0),
        (2, "a", "EMAIL,MADID", 3, 0, 0, 2),
    ),
    "dataset_batch_rows": (
        "file_name batch_position schema_codes row_values",
        *(
            ("p", 0, "MADID", PHONE),
            ("p", 1, "MADID", ""),
            ("p", 2, "MADID", TABLET),
            ("q", 0, "MADID", "x"),
        ),
    ),
    "enabled_profiles_display": (
        "display_no name account_number status_label",
        (1, "Old", "7", "Disabled"),
        (2, "Main", "7", "Enabled"),
    ),
    "profile_violations": (
        "profile_id violation",
        *(
            (HALF, "half_audience"),
            (HALF, "company_mismatch"),
            (UNSTORED, "bad_status"),
            (UNSTORED, "not_stored"),
        ),
    ),
    "profile_lookup": (
        "company_id profile_id outcome name token_valid token_user_id",
        (1, PROFILE, "found", "Main", True, "u"),
        (1, EXPIRED, "found", "Old", False, None),
        (1, HALF, "no_such_profile", None, None, None),
        (2, HALF, "bad_profile", None, None, None),
        (1, UNSTORED, "bad_status", None, None, None),
    ),
    "request_error_messages": (
        "request_id http_status message",
        (
            "r1",
            400,
            "user access token missing required permissions: ads_management, business_management",
        ),
        (
            "r2",
            400,
            "invalid ad account act_404. ad account does not exist or cannot be accessed by user",
        ),
        (
            "r3",
            400,
            f"invalid profile {PROFILE}: profiles with status enabled cannot be activated",
        ),
        ("r4", 404, "could not find profile with id "),
    ),
    "profile_ad_accounts": (
        "profile_id finding",
        (PROFILE, "ineligible"),
        (EXPIRED, "ineligible"),
        (HALF, "vanished"),
    ),
    "custom_audience_accounts": (
        "audience_id description created_at ad_account_id supports_custom_audiences",
        ("aud-s", None, None, "act_7", False),
        ("aud-c", None, None, "act_7", False),
        ("aud-9", None, datetime.fromtimestamp(60, UTC), "act_9", True),
    ),
    "token_metadata": (
        "token_id is_valid issued_at missing_scopes account_count eligible_count",
        ("ab", True, datetime.fromtimestamp(60, UTC), "", 2, 1),
        ("cd", True, TRIAL_RUN_TIME, "ads_management,business_management", 0, 0),
        ("ee", False, None, None, 0, 0),
    ),
    "token_ad_accounts": (
        "token_id ad_account_id business_name supports_custom_audiences",
        ("ab", "act_7", "Shop", False),
        ("ab", "act_9", None, True),
    ),
    "dangling_audience_references": (
        "source source_id audience_id reason",
        ("settings", "spare", "aud-orphan", "no_ad_account"),
        ("connection", CONNECTION, "aud-lost", "no_audience"),
    ),
    "posted_batch_sizes": (
        "day post_count member_count full_batches smallest_batch",
        (DAY, 2, 10_007, 1, 7),
    ),
    "queue_drain_forecast": (
        "hour_start minute_count slope_per_minute forecast_size minutes_to_empty",
        (START, 3, -2.0, 80.0, 40.0),
    ),
    "delivery_progress": (
        "event_revision pending_files delivered_files failed_files queued_jobs state",
        *(
            (1, 1, 1, 1, 1, "running"),
            (2, 1, 0, 0, 2, "running"),
            (3, 0, 0, 1, 1, "failed"),
        ),
        *((revision, 0, 0, 0, 1, "empty") for revision in range(5, 9)),
        (9, 1, 0, 0, 0, "stalled"),
    ),
    "queue_status_reconciliation": (
        "event_revision file_name finding job_count",
        *(
            (1, "a", "redelivery", 1),
            (1, "b", "failed_not_retried", 0),
            (2, "a", "duplicate_jobs", 2),
        ),
        *((1, "lost", "lost_job", 0), (9, "held", "lost_job", 0)),
        *((revision, "x", "orphan_job", 1) for revision in (4, 5, 6, 7, 8, 404)),
    ),
    "queue_backlog": (
        "payload_type target_id job_count retry_jobs command_count first_position last_position",
        (DELIVERY, SUBSCRIPTION, 6, 0, 5, 5, 11),
        (SNAPSHOT, CONNECTION, 1, 1, 1, 8, 8),
        (SNAPSHOT, GONE, 1, 0, 1, 4, 4),
    ),
    "connection_delivery_gaps": (
        "snapshot_id file_name file_time state row_count",
        (70, "p", START, "failed", 3),
        (71, "q", at(hours=1), "untracked", 1),
    ),
    "expired_token_impact": (
        "profile_id connection_count pending_files failed_files blocked_since replacement_profile_id",
        (EXPIRED, 0, 1, 0, START, PROFILE),
    ),
    "company_delivery_report": (
        "level company_id payload_type day command_count pending_files failure_rate",
        ("day", 1, DELIVERY, DAY, 3, 3, 1 / 2),
        ("day", 1, SNAPSHOT, DAY, 1, 0, 1.0),
        ("company", 1, None, None, 4, 3, 2 / 3),
        ("total", None, None, None, 4, 3, 2 / 3),
    ),
    "audience_members": (
        "audience_id event_revision file_name snapshot_id source_no email maid",
        *(("aud-s", 1, "a", None, line_no, ANN, PHONE) for line_no in (0, 3)),
        ("aud-s", 1, "a", None, 2, None, None),
        ("aud-s", 1, "b", None, 0, BOB.upper(), None),
        ("aud-s", 2, "a", None, 0, BOB.upper(), None),
        ("aud-s", 2, "a", None, 1, "not a hash", None),
        ("aud-s", 2, "a", None, 2, None, NO_DEVICE),
        *(
            ("aud-c", 3, "p", 70, row_no, None, device_id)
            for row_no, device_id in enumerate((PHONE, None, TABLET))
        ),
    ),
    "audience_field_coverage": (
        "audience_id field_code member_count filled_count",
        *(
            ("aud-s", "EMAIL", 7, 5),
            ("aud-s", "MADID", 7, 3),
            ("aud-c", "EMAIL", 3, 0),
            ("aud-c", "MADID", 3, 2),
        ),
        *(
            (audience_id, field_code, member_count, 0)
            for audience_id, member_count in (("aud-s", 7), ("aud-c", 3))
            for field_code in "DOBD DOBM DOBY COUNTRY FN FI GEN LN".split()
        ),
    ),
    "audience_reach": (
        "audience_id member_count empty_members distinct_members distinct_emails distinct_maids delivered_emails",
        ("aud-s", 7, 1, 4, 2, 1, 1),
        ("aud-c", 3, 1, 2, 0, 2, 0),
    ),
    "audience_new_members": (
        "audience_id event_revision member_count distinct_members new_members audience_size",
        *(("aud-s", 1, 3, 2, 2, 2), ("aud-s", 2, 3, 3, 2, 4), ("aud-c", 3, 2, 2, 2, 2)),
    ),
    "audience_identity_reach": (
        "audience_id member_count unidentified_members identity_count exclusive_identities",
        ("aud-s", 7, 3, 2, 1),
        ("aud-c", 3, 1, 2, 1),
    ),
    "identifier_quality": (
        "source_id field missing_count placeholder_count usable_count malformed_count distinct_usable",
        *((1, "email", 1, 0, 3, 0, 2), (1, "maid", 2, 0, 2, 0, 1)),
        *((2, "email", 1, 0, 1, 1, 1), (2, "maid", 2, 1, 0, 0, 0)),
        *((DATASET, "email", 4, 0, 0, 0, 0), (DATASET, "maid", 1, 0, 2, 1, 2)),
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    deployment = Deployment(spark, tmp_path_factory.mktemp("worked"))
    build(deployment)
    return str(deployment.data_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job_fn: job_fn(spark, data_dir).toArrow(), jobs()[name]
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    columns, *expected = EXPECTED[name]
    actual = zip(*results[name].result().select(columns.split()).to_pydict().values())
    assert Counter(actual) == Counter(expected)


def test_birth_and_name_fields_are_normalized_and_hashed(deployment):
    def make_hashed_row(line_no: int, *values: str | None) -> tuple:
        return (
            1,
            "a",
            line_no,
            *(value if value is None else sha(value) for value in values),
        )

    name_fields = {
        "person_name": {"given_name": "Émile", "family_name": "O'Hara"},
        "iso_3166_1_country": "FR",
    }
    people = [
        person(
            ANN,
            birthdate="1990-01-01T00:30:00+01:00",
            birth_year=1970,
            hl7_gender={"gender": "male"},
            **name_fields,
        ),
        person(
            ANN,
            birthdate="soon",
            birth_year=1970,
            hl7_gender={"gender": "Male"},
            person_name={"given_name": ""},
        ),
        person(
            ANN,
            birthdate="2001-02-03T04:05:06Z",
            hl7_gender={"gender": "female"},
            iso_3166_1_country=250,
        ),
    ]
    deployment.add("delivery_lines", *lines(1, "a", *people, "{"))
    assert rows(deployment.run(jobs()["member_birth_fields"])) == [
        make_hashed_row(0, "31", "12", "1989"),
        make_hashed_row(1, None, None, "1970"),
        make_hashed_row(2, "03", "02", "2001"),
    ]
    assert rows(deployment.run(jobs()["member_name_fields"])) == [
        make_hashed_row(0, "fr", "émile", "é", "m", "o'hara"),
        make_hashed_row(1, None, "", None, None, None),
        make_hashed_row(2, None, None, None, "f", None),
    ]


def test_jobs_apply_caller_supplied_filters(spark, data_dir):
    def collect_column(job_name: str, column: str, **options) -> list:
        return sorted(
            row[column]
            for row in jobs()[job_name](spark, data_dir, **options).collect()
        )

    keys_df = spark.createDataFrame(
        [(1, PROFILE), (2, PROFILE), (None, PROFILE)],
        "company_id long, profile_id string",
    )
    assert collect_column("profile_lookup", "outcome", pairs=keys_df) == [
        "found",
        "no_such_profile",
    ]
    assert collect_column("profile_listing", "name", company_id=1) == ["Main", "Old"]
    assert collect_column("profile_listing", "name", company_id=2) == []
    assert collect_column(
        "profile_search", "profile_id", company_ids=[], profile_ids=[EXPIRED, HALF]
    ) == [EXPIRED]
    assert (
        collect_column(
            "profile_search", "profile_id", company_ids=[2], profile_ids=[EXPIRED]
        )
        == []
    )
    assert collect_column(
        "token_ad_accounts", "ad_account_id", token_ids=["ab"], excluded=["7", "9"]
    ) == ["act_700000000000001"]
    assert collect_column("token_ad_accounts", "ad_account_id", token_ids=["cd"]) == []
