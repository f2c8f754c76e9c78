"""Transformations for ad platform entities: ad accounts, custom audiences and access tokens."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.identifiers import ad_account_id, strip_ad_account_prefix
from cohortcast.functions.instants import epoch_to_timestamp
from cohortcast.functions.outcomes import first_match, is_true
from cohortcast.functions.strict_json import parse_json
from cohortcast.operators.skew import (
    join_many_to_many,
    prepare_for_skew_join,
    with_row_number,
)

# Token scopes required for deliveries, in sorted order. ADS_SCOPE also allows listing ad accounts.
ADS_SCOPE = "ads_management"
REQUIRED_SCOPES = [ADS_SCOPE, "business_management"]
# Ad accounts that are never offered for selection.
EXCLUDED_ACCOUNTS = ("700000000000001",)


def filter_by_kind(api_objects: DataFrame, *kinds: str) -> DataFrame:
    return api_objects.filter(F.col("kind").isin(*kinds))


def extract_ad_accounts(
    api_objects: DataFrame, excluded_ids: Sequence[str] = EXCLUDED_ACCOUNTS
) -> DataFrame:
    """Extract ad accounts. Custom audience support requires a business and accepted terms of service."""
    parsed, tos = parse_json(
        filter_by_kind(api_objects, "ad_account"), "user_tos_accepted"
    )
    tos_value = tos["custom_audience_tos"]
    accepted_tos = is_true((tos_value.integer() == 1) & tos_value.string().isNull())
    has_business = F.col("business").isNotNull()
    return parsed.withColumn("accepted_tos", accepted_tos).select(
        F.col("object_id").alias("account_number"),
        ad_account_id(F.col("object_id")).alias("ad_account_id"),
        "name",
        F.col("business.id").alias("business_id"),
        F.col("business.name").alias("business_name"),
        has_business.alias("has_business"),
        "accepted_tos",
        (has_business & F.col("accepted_tos")).alias("supports_custom_audiences"),
        F.col("object_id").isin(list(excluded_ids)).alias("excluded"),
        "user_ids",
    )


def explode_account_users(accounts: DataFrame) -> DataFrame:
    """Return one row per ad account and ``user_id`` with access to it."""
    user_id = F.explode(F.array_distinct("user_ids")).alias("user_id")
    return accounts.select("*", user_id).drop("user_ids").filter("user_id is not null")


def rank_selectable_accounts(accounts: DataFrame) -> DataFrame:
    """Rank each user's selectable accounts: eligible accounts first, then by name using Unicode collation."""
    columns = ["user_id", "ad_account_id", "name", "supports_custom_audiences"]
    order_by = [
        F.desc("supports_custom_audiences"),
        F.collate("name", "UNICODE").asc_nulls_last(),
        "ad_account_id",
    ]
    selectable_accounts = explode_account_users(accounts.filter("not excluded")).select(
        *columns
    )
    return with_row_number(selectable_accounts, "list_no", order_by, ["user_id"])


def check_profile_accounts(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each stored profile to its ad account by id, including excluded accounts, and classify any change."""
    stored_profiles = profiles.select(
        "profile_id",
        "company_id",
        "ad_account_id",
        strip_ad_account_prefix(F.col("ad_account_id")).alias("account_number"),
        F.struct("ad_account_name", "business_id").alias("stored"),
    )
    finding = first_match(
        {
            "vanished": F.col("supports_custom_audiences").isNull(),
            "ineligible": ~F.col("supports_custom_audiences"),
            "moved": ~F.col("business_id").eqNullSafe(F.col("stored.business_id")),
            "renamed": ~F.col("name").eqNullSafe(F.col("stored.ad_account_name")),
        },
        otherwise="unchanged",
    )
    return stored_profiles.join(
        accounts.drop("ad_account_id"), "account_number", "left"
    ).select(
        "profile_id",
        "company_id",
        "ad_account_id",
        finding.alias("finding"),
        F.col("name").alias("ad_account_name"),
        "business_id",
        "business_name",
    )


def extract_custom_audiences(api_objects: DataFrame, how: str = "inner") -> DataFrame:
    """Return custom audiences joined to their ad accounts. Use ``how="left"`` to keep orphaned audiences."""
    audiences = filter_by_kind(api_objects, "custom_audience").select(
        F.col("object_id").alias("audience_id"),
        "name",
        F.nullif("description", F.lit("")).alias("description"),
        epoch_to_timestamp("time_created").alias("created_at"),
        F.col("account_id").alias("account_number"),
    )
    accounts = extract_ad_accounts(api_objects).selectExpr(
        "account_number",
        "ad_account_id",
        "name as ad_account_name",
        "business_id",
        "supports_custom_audiences",
    )
    return audiences.join(accounts, "account_number", how).drop("account_number")


def get_valid_tokens(api_objects: DataFrame) -> DataFrame:
    """Return the tokens that the platform reports as valid, with their user and missing scopes."""
    return (
        filter_by_kind(api_objects, "token")
        .filter("is_valid")
        .select(
            F.col("object_id").alias("token_id"),
            F.struct(
                F.col("token_user.id").alias("user_id"),
                F.col("token_user.name").alias("user_name"),
                epoch_to_timestamp("issued_at").alias("issued_at"),
                _missing_scopes().alias("missing_scopes"),
            ).alias("token"),
        )
    )


def get_accessible_accounts(api_objects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each valid token that can list ad accounts to its user's selectable accounts, one row per pair."""
    tokens = filter_by_kind(api_objects, "token").filter(
        F.col("is_valid") & F.array_contains("scopes", ADS_SCOPE)
    )
    token_users = tokens.selectExpr("object_id as token_id", "token_user.id as user_id")
    account_users = explode_account_users(accounts.filter("not excluded"))
    return join_many_to_many(
        token_users, account_users, "user_id", ["token_id"], ["ad_account_id"]
    ).select(
        *(
            "token_id",
            "user_id",
            "ad_account_id",
            "name",
            "business_id",
            "business_name",
        ),
        *("accepted_tos", "supports_custom_audiences"),
    )


def _missing_scopes() -> Column:
    return F.array_except(F.lit(REQUIRED_SCOPES), F.coalesce("scopes", F.array()))


def describe_tokens(
    api_objects: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Return every token with its validity, its scopes and the number of selectable accounts it can access."""
    account_counts = (
        explode_account_users(accounts.filter("not excluded"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if("supports_custom_audiences").alias("eligible_count"),
        )
    )
    is_valid = is_true("is_valid")
    token_columns = {
        "user_id": F.col("token_user.id"),
        "issued_at": F.coalesce(epoch_to_timestamp("issued_at"), F.lit(now)),
        "scopes": F.concat_ws(",", "scopes"),
        "missing_scopes": F.concat_ws(",", _missing_scopes()),
    }
    tokens = filter_by_kind(api_objects, "token").select(
        F.col("object_id").alias("token_id"),
        is_valid.alias("is_valid"),
        *(F.when(is_valid, value).alias(name) for name, value in token_columns.items()),
        F.array_contains("scopes", ADS_SCOPE).alias("may_list"),
    )
    count_exprs = (
        f"coalesce(if(may_list, {name}, 0), 0) as {name}"
        for name in ("account_count", "eligible_count")
    )
    return tokens.join(
        prepare_for_skew_join(account_counts), "user_id", "left"
    ).selectExpr("token_id", "is_valid", *token_columns, *count_exprs)
