"""Jobs that report on the ad platform's accounts, audiences and tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import accounts
from cohortcast.operators.accounts import EXCLUDED_ACCOUNTS
from cohortcast.operators.events import decode_connections
from cohortcast.operators.settings import find_dangling_references
from cohortcast.workspace import Source, Workspace


def ad_account_eligibility(
    spark: SparkSession, source: Source, *, excluded: Sequence[str] = EXCLUDED_ACCOUNTS
) -> DataFrame:
    """Report which ad accounts support custom audiences and which are excluded from selection."""
    ad_accounts = accounts.extract_ad_accounts(
        Workspace.of(spark, source).table("api_objects"), excluded
    )
    return ad_accounts.drop("account_number", "has_business", "user_ids")


def ad_account_picker(
    spark: SparkSession, source: Source, *, excluded: Sequence[str] = EXCLUDED_ACCOUNTS
) -> DataFrame:
    """Rank each user's selectable ad accounts in display order."""
    return accounts.rank_selectable_accounts(
        accounts.extract_ad_accounts(
            Workspace.of(spark, source).table("api_objects"), excluded
        )
    )


def profile_ad_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each stored profile's ad account as vanished, ineligible, moved, renamed or unchanged."""
    profiles, api_objects = Workspace.of(spark, source).tables(
        "stored_profiles", "api_objects"
    )
    return accounts.check_profile_accounts(
        profiles, accounts.extract_ad_accounts(api_objects)
    )


def custom_audience_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each custom audience joined to its ad account. Only these audiences are treated as existing."""
    return accounts.extract_custom_audiences(
        Workspace.of(spark, source).table("api_objects")
    )


def token_metadata(
    spark: SparkSession, source: Source, *, excluded: Sequence[str] = EXCLUDED_ACCOUNTS
) -> DataFrame:
    """Report each token's validity, granted and missing permissions, and number of accessible ad accounts."""
    workspace = Workspace.of(spark, source)
    api_objects = workspace.table("api_objects")
    return accounts.describe_tokens(
        api_objects,
        accounts.extract_ad_accounts(api_objects, excluded),
        workspace.now(),
    )


def token_ad_accounts(
    spark: SparkSession,
    source: Source,
    *,
    excluded: Sequence[str] = EXCLUDED_ACCOUNTS,
    token_ids: Sequence[str] | None = None,
) -> DataFrame:
    """List the ad accounts each valid token can access and whether they support custom audiences.

    Pass ``token_ids`` to restrict the result to those tokens.
    """
    api_objects = Workspace.of(spark, source).table("api_objects")
    accessible = accounts.get_accessible_accounts(
        api_objects, accounts.extract_ad_accounts(api_objects, excluded)
    )
    return (
        accessible
        if token_ids is None
        else accessible.filter(accessible["token_id"].isin(list(token_ids)))
    )


def dangling_audience_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find settings, profiles and connections that reference an audience that no longer exists."""
    settings, profiles, connections, api_objects = Workspace.of(spark, source).tables(
        "delivery_settings", "stored_profiles", "dataset_connections", "api_objects"
    )
    audiences = accounts.extract_custom_audiences(api_objects, how="left")
    return find_dangling_references(
        settings, profiles, decode_connections(connections), audiences
    )
