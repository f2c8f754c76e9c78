"""Profile management and ad account selection. All token IDs are synthetic."""

import uuid

from cohortcast.plans import profiles
from cohortcast.plans.accounts import ad_account_eligibility, ad_account_picker
from tests.support import PROFILE, rows


def token(token_id: str, *scopes: str) -> dict:
    return {
        "object_id": token_id,
        "kind": "token",
        "is_valid": True,
        "scopes": scopes,
        "token_user": {"id": "u"},
    }


def request(request_id: str, kind: str, **fields) -> dict:
    return {
        "object_id": request_id,
        "kind": f"{kind}_request",
        "company_id": 1,
        "time_created": 1_700_000_000,
    } | fields


def test_profile_lifecycle_from_creation_to_disconnection(deployment):
    def list_profiles() -> list[tuple]:
        return rows(
            deployment.run(profiles.profile_listing),
            "profile_id",
            "status",
            "token_valid",
        )

    deployment.add_customer()
    deployment.add(
        "api_objects",
        token("cd", "business_management", "ads_management"),
        token("ef", "email"),
        request("r1", "create", token_id="cd", account_id="act_7", name="Spring"),
        request("r2", "create", token_id="ef", account_id="act_7"),
    )
    assert rows(deployment.run(profiles.profile_create), "request_id", "outcome") == [
        ("r1", "ok"),
        ("r2", "missing_scopes"),
    ]
    assert rows(
        deployment.open().store.output("refused_requests"), "http_status", "message"
    ) == [
        (
            400,
            "user access token missing required permissions: ads_management, business_management",
        )
    ]
    deployment.run(profiles.profile_create)
    (profile,) = (
        deployment.open()
        .table("stored_profiles")
        .filter(f"profile_id != '{PROFILE}'")
        .collect()
    )
    assert uuid.UUID(profile.profile_id).version == 8
    assert (profile.token_encrypted, profile.audience_id, profile.updated_at) == (
        b"\xcd",
        None,
        profile.created_at,
    )
    assert list_profiles() == [(profile.profile_id, "disabled", True)]

    deployment.add(
        "api_objects", request("r3", "enable", profile_id=profile.profile_id)
    )
    deployment.run(profiles.profile_enable)
    assert list_profiles() == [(profile.profile_id, "enabled", True)]

    deployment.add("api_objects", request("r4", "disconnect"))
    deployment.run(profiles.company_disconnect)
    assert list_profiles() == [(profile.profile_id, "archived", True)]
    assert rows(deployment.open().store.output("users_to_revoke")) == [(1, "u", 1)]


def test_only_owning_company_can_archive_profile(deployment):
    deployment.add(
        "api_objects",
        *(
            {
                "object_id": profile_id,
                "kind": "profile",
                "company_id": company,
                "status": "?",
            }
            for profile_id, company in zip("pq", (1, 2))
        ),
        *(
            request(f"r{profile_id}", "archive", profile_id=profile_id)
            for profile_id in "pq"
        ),
    )
    assert rows(deployment.run(profiles.profile_archive), "outcome") == [
        ("archived_not_stored",),
        ("no_such_profile",),
    ]
    assert rows(
        deployment.open().table("marketplace_profiles"), "profile_id", "status"
    ) == [("p", "archived"), ("q", "?")]


def test_profile_search_ignores_empty_filter_lists(deployment):
    deployment.add_customer()
    deployment.add(
        "api_objects",
        request("r1", "enable", profile_id="other"),
        request("r2", "disconnect", company_id=None),
    )
    assert rows(deployment.run(profiles.profile_search), "search") == [
        ("by_company",),
        ("neither",),
    ]


def test_account_picker_sorts_names_in_collation_order(deployment):
    names = ["zulu", " b", "a c", "ab", "Ab", "áb", "b", "b", None]
    accounts = [
        {
            "object_id": str(n),
            "kind": "ad_account",
            "name": name,
            "user_ids": ["u", "u", None],
        }
        for n, name in enumerate(names)
    ]
    accounts[0] |= {"business": {}, "user_tos_accepted": '{"custom_audience_tos": 1}'}
    deployment.add(
        "api_objects", *reversed(accounts), accounts[1] | {"object_id": "hidden"}
    )
    picker_df = deployment.run(ad_account_picker, excluded=["hidden"])
    assert rows(picker_df, "list_no", "ad_account_id") == [
        (n + 1, f"act_{n}") for n in range(len(names))
    ]


def test_only_numeric_one_counts_as_tos_acceptance(deployment):
    expected = {
        "1": True,
        "1.0": True,
        '"1"': False,
        "true": False,
        "0": False,
        "1,": False,
    }
    deployment.add(
        "api_objects",
        *(
            {
                "object_id": v,
                "kind": "ad_account",
                "name": v,
                "user_tos_accepted": f'{{"custom_audience_tos":{v}}}',
            }
            for v in expected
        ),
    )
    assert (
        dict(rows(deployment.run(ad_account_eligibility), "name", "accepted_tos"))
        == expected
    )
