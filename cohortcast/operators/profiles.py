"""Profile operators. A profile links a company to one ad account and is recorded in both the marketplace and the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.identifiers import strip_ad_account_prefix, lower_hex
from cohortcast.functions.outcomes import first_match, is_true
from cohortcast.operators.accounts import filter_by_kind, get_valid_tokens
from cohortcast.operators.skew import prepare_for_skew_join, with_row_number

ARCHIVED, DISABLED, ENABLED = PROFILE_STATUSES = ("archived", "disabled", "enabled")

# Profile columns that are shown to customers unchanged.
_DISPLAY_COLUMNS = [
    "name",
    "description",
    "status",
    "ad_account_id",
    "ad_account_name",
    "business_id",
    "business_name",
    "created_at",
]


def has_incomplete_audience() -> Column:
    """Check whether a stored profile violates the rule that audience id and name are set together."""
    return F.col("audience_id").isNull() != F.col("audience_name").isNull()


def has_known_status() -> Column:
    return is_true(F.col("status").isin(*PROFILE_STATUSES))


def marketplace_profiles(api_objects: DataFrame) -> DataFrame:
    """Return the marketplace record of each profile."""
    return filter_by_kind(api_objects, "profile").selectExpr(
        "object_id as profile_id",
        "company_id",
        "name",
        "description",
        "status",
        "list_position",
    )


def with_token_status(stored: DataFrame, api_objects: DataFrame) -> DataFrame:
    """Add ``token_valid`` and ``token_user_id`` to stored profiles. Tokens are matched without being decrypted."""
    return (
        stored.withColumn("token_id", lower_hex(F.hex("token_encrypted")))
        .join(get_valid_tokens(api_objects), "token_id", "left")
        .selectExpr(
            *stored.columns,
            "token is not null as token_valid",
            "token.user_id as token_user_id",
        )
    )


def get_listed_profiles(marketplace: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the valid profiles that match in both sources. ``stored`` comes from ``with_token_status``.

    Customers see the creation time as ``updated_at``, and an account counts as eligible for as long
    as its profile exists.
    """
    joined = marketplace.filter(has_known_status()).join(
        stored.filter(~has_incomplete_audience()), ["profile_id", "company_id"]
    )
    return joined.selectExpr(
        "profile_id",
        "company_id",
        "list_position",
        *_DISPLAY_COLUMNS,
        "created_at as updated_at",
        "true as supports_custom_audiences",
        "true as accepted_tos",
        "token_valid",
        "token_user_id",
    )


def lookup_profiles(
    lookup_keys: DataFrame, marketplace: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the profile, or the failure reason, for each distinct non-null (``company_id``, ``profile_id``) pair.

    ``stored`` comes from ``with_token_status``. Unlike ``get_listed_profiles``, this also finds a profile that is
    stored under another company.
    """
    key_columns = ["company_id", "profile_id"]
    flagged_stored = stored.withColumn(
        "broken", has_incomplete_audience()
    ).withColumnRenamed("company_id", "stored_company_id")
    outcome = first_match(
        {
            "no_such_profile": F.col("listed").isNull(),
            "bad_status": ~has_known_status(),
            "not_stored": F.col("broken").isNull(),
            "bad_profile": F.col("broken"),
        },
        otherwise="found",
    )
    output_columns = [
        "stored_company_id",
        *_DISPLAY_COLUMNS,
        "updated_at",
        "token_valid",
        "token_user_id",
    ]
    return (
        lookup_keys.select(*key_columns)
        .dropna()
        .distinct()
        .join(marketplace.withColumn("listed", F.lit(True)), key_columns, "left")
        .join(flagged_stored, "profile_id", "left")
        .withColumns({"outcome": outcome, "updated_at": F.col("created_at")})
        .selectExpr(
            *key_columns,
            "outcome",
            *(
                f"if(outcome = 'found', {name}, null) as {name}"
                for name in output_columns
            ),
        )
    )


def number_per_company(listed: DataFrame, output_column: str) -> DataFrame:
    """Replace ``list_position`` with a consecutive, 1-based row number within each company."""
    numbered = with_row_number(
        listed,
        output_column,
        [F.asc_nulls_last("list_position"), "profile_id"],
        ["company_id"],
    )
    return numbered.select(
        *(
            output_column if column == "list_position" else column
            for column in listed.columns
        )
    )


def get_enabled_profiles(listed: DataFrame) -> DataFrame:
    """Return the enabled profiles for the settings page, labelled by whether their token is still valid."""
    enabled = listed.filter(F.col("status") == ENABLED).select(
        "profile_id",
        "company_id",
        "list_position",
        "name",
        "ad_account_name",
        strip_ad_account_prefix(F.col("ad_account_id")).alias("account_number"),
        F.when(F.col("token_valid"), "Enabled")
        .otherwise("Disabled")
        .alias("status_label"),
        "updated_at",
    )
    return number_per_company(enabled, "display_no")


def build_search_condition(values: DataFrame) -> DataFrame | None:
    """Build a search condition from a single column, such as ``company_id``. Return None if it has no non-null values."""
    values = values.dropna()
    return None if values.isEmpty() else prepare_for_skew_join(values.distinct())


def search_profiles(stored: DataFrame, *conditions: DataFrame | None) -> DataFrame:
    """Return the valid profiles that match every condition. A condition may have as many rows as the table."""
    matched = stored.filter(~has_incomplete_audience())
    for values in conditions:
        if values is not None:
            matched = matched.join(values, values.columns, "left_semi")
    return matched.select(*stored.columns)


def find_violations(marketplace: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per profile and violated rule, including every reason ``get_listed_profiles`` drops a profile."""
    flagged_marketplace = marketplace.select(
        "profile_id",
        F.col("company_id").alias("listed_company"),
        has_known_status().alias("known"),
    )
    flagged_stored = stored.select(
        "profile_id", "company_id", has_incomplete_audience().alias("half")
    )
    is_listed = F.col("known").isNotNull()
    is_stored = F.col("half").isNotNull()
    rules = {
        "half_audience": F.col("half"),
        "bad_status": ~F.col("known"),
        "not_stored": ~is_stored,
        "not_listed": ~is_listed,
        "company_mismatch": is_listed
        & is_stored
        & ~F.col("company_id").eqNullSafe(F.col("listed_company")),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    company_id = F.coalesce("company_id", "listed_company").alias("company_id")
    joined = flagged_stored.join(flagged_marketplace, "profile_id", "full")
    return joined.select(
        "profile_id", F.explode(violations).alias("violation"), company_id
    )
