"""Bulk validation of customer requests to create, enable and archive profiles against the input tables as is."""

from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.identifiers import strip_ad_account_prefix, deterministic_uuid
from cohortcast.functions.instants import epoch_to_timestamp
from cohortcast.functions.outcomes import first_match
from cohortcast.operators.accounts import (
    explode_account_users,
    extract_ad_accounts,
    filter_by_kind,
    get_valid_tokens,
)
from cohortcast.operators.profiles import (
    ARCHIVED,
    DISABLED,
    ENABLED,
    has_incomplete_audience,
    has_known_status,
)
from cohortcast.operators.skew import prepare_for_skew_join

# Customer-facing HTTP status and message template for each rejection reason.
_REJECTION_RESPONSES = {
    "no_such_profile": (404, "could not find profile with id %1$s"),
    "not_stored": (404, "could not find profile with id %1$s"),
    "wrong_status": (
        400,
        "invalid profile %1$s: profiles with status %2$s cannot be activated",
    ),
    "invalid_token": (400, "user access token has expired or been invalidated"),
    "missing_scopes": (400, "user access token missing required permissions: %3$s"),
    "unknown_ad_account": (
        400,
        "invalid ad account %4$s ad account does not exist or cannot be accessed by user",
    ),
    "no_business": (
        400,
        "invalid ad account %4$s ad account does not support custom audiences as it is not associated with a business",
    ),
}

NEW_PROFILE_COLUMNS = [
    "ad_account_id",
    "ad_account_name",
    "business_id",
    "business_name",
    "user_id",
    "user_name",
    "created_at",
    "token_issued_at",
]


def validate_create_requests(api_objects: DataFrame) -> DataFrame:
    """Return each create request with its ``outcome``. ``NEW_PROFILE_COLUMNS`` are null unless it is ``ok``."""
    requests = filter_by_kind(api_objects, "create_request").select(
        F.col("object_id").alias("request_id"),
        *("company_id", "name", "description", "token_id", "account_id"),
        strip_ad_account_prefix(F.col("account_id")).alias("account_number"),
        epoch_to_timestamp("time_created").alias("created_at"),
    )
    account_users = explode_account_users(
        extract_ad_accounts(api_objects)
    ).withColumnRenamed("name", "ad_account_name")
    outcome = first_match(
        {
            "invalid_token": F.col("missing_scopes").isNull(),
            "missing_scopes": F.size("missing_scopes") > 0,
            "unknown_ad_account": F.col("ad_account_id").isNull(),
            "no_business": ~F.col("has_business"),
        },
        otherwise="ok",
    )
    profile_exprs = (
        f"if(outcome = 'ok', {name}, null) as {name}" for name in NEW_PROFILE_COLUMNS
    )
    return (
        requests.join(
            get_valid_tokens(api_objects).select("token_id", "token.*"),
            "token_id",
            "left",
        )
        .join(account_users, ["account_number", "user_id"], "left")
        .withColumns(
            {
                "outcome": outcome,
                "token_issued_at": F.coalesce("issued_at", "created_at"),
            }
        )
        .selectExpr(
            *("request_id", "company_id", "outcome", *profile_exprs),
            *("name", "description", "token_id", "account_id", "missing_scopes"),
        )
    )


def build_new_profiles(requests: DataFrame, now: datetime) -> DataFrame:
    """Build a disabled profile, with its stored and marketplace columns, for each accepted create request.

    The profile id is derived from the request id, so reprocessing a request is idempotent. Ids and names
    omitted by the platform are stored as empty strings. Requests without a company are skipped.
    """
    created_at = F.coalesce("created_at", F.lit(now))
    token = F.col("token_id")
    is_hex = token.rlike(r"\A(?:[0-9a-f]{2})*+\z")
    columns = {
        "profile_id": deterministic_uuid(F.col("request_id")),
        "audience_id": F.lit(None).cast("string"),
        "audience_name": F.lit(None).cast("string"),
        "token_encrypted": F.when(is_hex, F.unhex(token)).otherwise(
            token.cast("binary")
        ),
        "token_issued_at": F.coalesce("token_issued_at", created_at),
        "created_at": created_at,
        "updated_at": created_at,
        "status": F.lit(DISABLED),
        "list_position": F.lit(None).cast("bigint"),
    }
    text_columns = ("ad_account_name", "business_id", "business_name", "user_name")
    return (
        requests.filter("outcome = 'ok' and company_id is not null")
        .withColumns(columns)
        .fillna("", text_columns)
    )


def _get_profile_requests(
    api_objects: DataFrame, kind: str, marketplace: DataFrame
) -> DataFrame:
    """Return requests of ``kind``, with the profile's ``status`` if it is ``listed`` under the requesting company."""
    requests = filter_by_kind(api_objects, kind).selectExpr(
        "object_id as request_id", "profile_id", "company_id"
    )
    listed_profiles = marketplace.selectExpr(
        "profile_id", "company_id", "status", "true as listed"
    )
    return requests.join(listed_profiles, ["profile_id", "company_id"], "left")


def validate_enable_requests(
    api_objects: DataFrame, marketplace: DataFrame, stored_profiles: DataFrame
) -> DataFrame:
    """Return each enable request with its ``outcome`` and the profile's old and new status.

    ``stored_profiles`` must come from ``with_token_status``.
    """
    account_users = explode_account_users(extract_ad_accounts(api_objects)).selectExpr(
        "account_number", "user_id as token_user_id", "true as reachable"
    )
    profiles = (
        stored_profiles.withColumn(
            "account_number", strip_ad_account_prefix(F.col("ad_account_id"))
        )
        .join(account_users, ["account_number", "token_user_id"], "left")
        .select(
            "profile_id",
            "ad_account_id",
            "token_valid",
            "reachable",
            has_incomplete_audience().alias("broken"),
        )
    )
    outcome = first_match(
        {
            "no_such_profile": F.col("listed").isNull(),
            "bad_status": ~has_known_status(),
            "wrong_status": F.col("status") != DISABLED,
            "not_stored": F.col("broken").isNull(),
            "bad_profile": F.col("broken"),
            "invalid_token": ~F.col("token_valid"),
            "unknown_ad_account": F.col("reachable").isNull(),
        },
        otherwise="ok",
    )
    return (
        _get_profile_requests(api_objects, "enable_request", marketplace)
        .join(profiles, "profile_id", "left")
        .select(
            "request_id",
            "profile_id",
            outcome.alias("outcome"),
            F.col("status").alias("old_status"),
            "ad_account_id",
        )
        .withColumn(
            "new_status",
            F.when(F.col("outcome") == "ok", ENABLED).otherwise(F.col("old_status")),
        )
    )


def validate_archive_requests(
    api_objects: DataFrame, marketplace: DataFrame, stored_profiles: DataFrame
) -> DataFrame:
    """Return each archive request with its ``outcome`` and old and new status. Any listed profile can be archived."""
    outcome = first_match(
        {
            "no_such_profile": F.col("listed").isNull(),
            "archived_not_stored": F.col("stored").isNull(),
        },
        "archived",
    )
    return (
        _get_profile_requests(api_objects, "archive_request", marketplace)
        .join(
            stored_profiles.selectExpr("profile_id", "true as stored"),
            "profile_id",
            "left",
        )
        .select(
            "request_id",
            "profile_id",
            outcome.alias("outcome"),
            F.col("status").alias("old_status"),
            F.when(F.col("listed"), ARCHIVED).alias("new_status"),
        )
    )


def with_status(marketplace: DataFrame, profiles: DataFrame, status: str) -> DataFrame:
    """Return the marketplace profiles that match ``profiles.profile_id``, with their status set to ``status``."""
    return marketplace.join(
        profiles.select("profile_id").distinct(), "profile_id"
    ).withColumn("status", F.lit(status))


def plan_disconnect_actions(
    api_objects: DataFrame, listed_profiles: DataFrame
) -> DataFrame:
    """Return the profiles to archive and the users to revoke for each company with a disconnect request."""
    companies = (
        filter_by_kind(api_objects, "disconnect_request")
        .select("company_id")
        .distinct()
    )
    actions = "stack(2, 'archive_profile', profile_id, 'revoke_user', token_user_id) as (action, target_id)"
    return (
        listed_profiles.join(
            prepare_for_skew_join(companies), "company_id", "left_semi"
        )
        .selectExpr("company_id", actions)
        .filter("target_id is not null")
        .groupBy("company_id", "action", "target_id")
        .agg(F.count("*").alias("profile_count"))
    )


def get_create_rejections(requests: DataFrame) -> DataFrame:
    """Return rejected create requests with their HTTP status and message, plus those skipped as ``no_company``."""
    requests = requests.withColumn(
        "outcome",
        F.expr("if(outcome = 'ok' and company_id is null, 'no_company', outcome)"),
    )
    account = F.concat_ws("", "account_id", F.lit("."))
    return _build_rejections(
        requests, F.lit(""), F.lit(""), F.array_join("missing_scopes", ", "), account
    )


def get_enable_rejections(requests: DataFrame) -> DataFrame:
    """Return rejected enable requests. HTTP status and message are null for errors not caused by the customer."""
    profile = F.coalesce("profile_id", F.lit(""))
    account = F.concat("ad_account_id", F.lit(":"))
    return _build_rejections(requests, profile, F.col("old_status"), F.lit(""), account)


def _build_rejections(
    requests: DataFrame,
    profile: Column,
    status: Column,
    scopes: Column,
    account: Column,
) -> DataFrame:
    responses = F.create_map(
        *chain.from_iterable(
            (
                F.lit(outcome),
                F.struct(F.lit(code).alias("code"), F.lit(template).alias("text")),
            )
            for outcome, (code, template) in _REJECTION_RESPONSES.items()
        )
    )
    response = F.try_element_at(responses, "outcome")
    message = F.printf(response["text"], profile, status, scopes, account)
    rejected = requests.filter("outcome != 'ok'")
    return rejected.select(
        "request_id",
        "outcome",
        response["code"].alias("http_status"),
        message.alias("message"),
    )
