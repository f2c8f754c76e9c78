"""Batch request processing matches a sequential reference implementation. Profiles and tokens are synthetic."""

import random

from cohortcast.plans.profiles import profile_create, profile_lifecycle, profile_listing
from tests.support import rows, make_stored_profile

KNOWN_STATUSES = ("archived", "disabled", "enabled")
SCOPES = ["ads_management", "business_management"]


def reference_handle_request(
    request: dict, profiles: dict[str, dict], revoked: list[tuple]
) -> tuple[str, int]:
    """Apply one request to the in-memory state and return its outcome and the number of profiles changed."""
    kind = request["kind"]
    company = request["company_id"]
    if kind == "create_request":
        if request["token_id"] == "ee":
            return "invalid_token", 0
        if company is not None:
            profiles[request["object_id"]] = {
                "company": company,
                "status": "disabled",
                "token": request["token_id"],
            }
        return "ok", int(company is not None)
    if kind == "disconnect_request":
        visible = [
            p
            for p in profiles.values()
            if p["company"] == company and p["token"] and p["status"] in KNOWN_STATUSES
        ]
        revoked += {
            (request["object_id"], company, f"user-{p['token']}")
            for p in visible
            if p["token"] != "ee"
        }
        changed_count = sum(profile["status"] != "archived" for profile in visible)
        for profile in visible:
            profile["status"] = "archived"
        return "ok", changed_count
    profile = profiles.get(request["profile_id"])
    if not profile or profile["company"] != company:
        return "no_such_profile", 0
    status = profile["status"]
    token = profile["token"]
    if kind == "archive_request":
        profile["status"] = "archived"
        return "archived" if token else "archived_not_stored", int(status != "archived")
    if status != "disabled":
        return "wrong_status" if status in KNOWN_STATUSES else "bad_status", 0
    if token in (None, "ee"):
        return "invalid_token" if token else "not_stored", 0
    profile["status"] = "enabled"
    return "ok", 1


def add_platform(deployment) -> None:
    tokens = [
        {
            "object_id": token,
            "kind": "token",
            "is_valid": True,
            "scopes": SCOPES,
            "token_user": {"id": f"user-{token}"},
        }
        for token in ("aa", "bb")
    ]
    account = {
        "object_id": "7",
        "kind": "ad_account",
        "business": {"id": "8"},
        "user_ids": ["user-aa", "user-bb"],
    }
    deployment.add("api_objects", account, *tokens)


def test_random_requests_match_reference_across_two_runs(deployment):
    rng = random.Random(3)
    statuses = [*KNOWN_STATUSES, "disabled", "disabled", "paused", None]
    tokens = ["aa", "aa", "bb", "ee", None]
    profiles = {}
    api_profiles = []
    stored_profiles = []
    for i in range(120):
        key = f"p{i}"
        company = i % 40
        status = rng.choice(statuses)
        token = rng.choice(tokens)
        profiles[key] = {"company": company, "status": status, "token": token}
        api_profiles.append(
            {
                "object_id": key,
                "kind": "profile",
                "company_id": company,
                "status": status,
            }
        )
        if token:
            stored_profiles.append(
                make_stored_profile(
                    profile_id=key,
                    company_id=company,
                    token_encrypted=bytes.fromhex(token),
                )
            )
    add_platform(deployment)
    deployment.add("api_objects", *api_profiles)
    deployment.add("stored_profiles", *stored_profiles)

    expected, revoked = [], []
    for run in range(2):
        requests = []
        for i in range(300):
            profile_index = rng.randrange(125)
            requests.append(
                {
                    "object_id": f"r{run}-{i}",
                    "kind": rng.choices(
                        ["create", "enable", "archive", "disconnect"], [2, 6, 2, 1]
                    )[0]
                    + "_request",
                    "time_created": rng.choice([None, *range(30)]),
                    "company_id": rng.choices(
                        [profile_index % 40, 3, None], [10, 1, 1]
                    )[0],
                    "profile_id": f"p{profile_index}",
                    "account_id": "act_7",
                    "token_id": rng.choice(["aa", "bb", "ee"]),
                }
            )
        deployment.add("api_objects", *requests)
        requests.sort(
            key=lambda r: (r["time_created"] is None, r["time_created"], r["object_id"])
        )
        expected += [
            (
                r["object_id"],
                r["kind"],
                r["company_id"],
                *reference_handle_request(r, profiles, revoked),
            )
            for r in requests
        ]
        assert rows(deployment.run(profile_lifecycle)) == sorted(expected)
    assert rows(deployment.open().store.output("revocations")) == sorted(revoked)
    visible = [
        (p["company"], p["status"])
        for p in profiles.values()
        if p["token"] and p["status"] in KNOWN_STATUSES
    ]
    assert rows(deployment.run(profile_listing), "company_id", "status") == sorted(
        visible
    )


def test_accepted_request_without_company_is_quarantined(deployment):
    add_platform(deployment)
    deployment.add(
        "api_objects",
        {
            "object_id": "r",
            "kind": "create_request",
            "token_id": "aa",
            "account_id": "act_7",
        },
    )
    assert rows(deployment.run(profile_create), "outcome") == [("ok",)]
    assert rows(deployment.open().table("stored_profiles")) == []
    assert rows(deployment.open().store.output("refused_requests")) == [
        ("r", "no_company", None, None)
    ]
