"""Jobs that list, audit and update customer profiles."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import lifecycle, profiles, requests
from cohortcast.operators.accounts import filter_by_kind
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace

_STATUS_CHANGE_COLUMNS = [
    "request_id",
    "profile_id",
    "outcome",
    "old_status",
    "new_status",
]


def _load_marketplace_profiles(workspace: Workspace) -> DataFrame:
    return workspace.table("marketplace_profiles")


def _load_stored_profiles(workspace: Workspace) -> DataFrame:
    return profiles.with_token_status(
        *workspace.tables("stored_profiles", "api_objects")
    )


def _load_listed_profiles(workspace: Workspace) -> DataFrame:
    return profiles.get_listed_profiles(
        _load_marketplace_profiles(workspace), _load_stored_profiles(workspace)
    )


def _load_validated_enable_requests(workspace: Workspace) -> DataFrame:
    return requests.validate_enable_requests(
        workspace.table("api_objects"),
        _load_marketplace_profiles(workspace),
        _load_stored_profiles(workspace),
    )


def _get_profiles_to_insert(
    workspace: Workspace, validated_requests: DataFrame
) -> DataFrame:
    """Build profiles for accepted create requests, excluding those stored by an earlier run."""
    new_profiles = requests.build_new_profiles(validated_requests, workspace.now())
    return materialize(
        new_profiles.join(workspace.table("stored_profiles"), "profile_id", "left_anti")
    )


def profile_listing(
    spark: SparkSession, source: Source, *, company_id: int | None = None
) -> DataFrame:
    """Return the numbered profile list for ``company_id``, or for all companies, with each profile's token status."""
    listed_profiles = _load_listed_profiles(Workspace.of(spark, source))
    filtered_profiles = (
        listed_profiles
        if company_id is None
        else listed_profiles.filter(F.col("company_id") == company_id)
    )
    return profiles.number_per_company(filtered_profiles, "list_no")


def profile_lookup(
    spark: SparkSession, source: Source, *, pairs: DataFrame | None = None
) -> DataFrame:
    """Look up profiles by ``company_id`` and ``profile_id``, returning the full profile or the reason none was found.

    ``pairs`` defaults to every stored profile and every profile referenced by a request.
    """
    workspace = Workspace.of(spark, source)
    if pairs is None:
        stored_profiles, api_objects = workspace.tables(
            "stored_profiles", "api_objects"
        )
        status_requests = filter_by_kind(
            api_objects, lifecycle.ENABLE, lifecycle.ARCHIVE
        )
        pairs = stored_profiles.select("company_id", "profile_id").union(
            status_requests.select("company_id", "profile_id")
        )
    return profiles.lookup_profiles(
        pairs, _load_marketplace_profiles(workspace), _load_stored_profiles(workspace)
    )


def enabled_profiles_display(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's enabled profiles, labelled by token validity."""
    return profiles.get_enabled_profiles(
        _load_listed_profiles(Workspace.of(spark, source))
    )


def profile_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report invariant violations in stored and marketplace profiles that the profile list would silently drop."""
    workspace = Workspace.of(spark, source)
    return profiles.find_violations(
        _load_marketplace_profiles(workspace), workspace.table("stored_profiles")
    )


def profile_search(
    spark: SparkSession,
    source: Source,
    *,
    company_ids: Sequence[int] | None = None,
    profile_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return stored profiles matching both ``company_ids`` and ``profile_ids``. An empty list applies no filter.

    If neither is given, run four searches using the ids in open requests: by company, by id, by both and unfiltered.
    """
    stored_profiles, api_objects = Workspace.of(spark, source).tables(
        "stored_profiles", "api_objects"
    )
    if company_ids is None and profile_ids is None:
        company_condition = profiles.build_search_condition(
            filter_by_kind(api_objects, lifecycle.DISCONNECT).select("company_id")
        )
        id_condition = profiles.build_search_condition(
            filter_by_kind(api_objects, lifecycle.ENABLE, lifecycle.ARCHIVE).select(
                "profile_id"
            )
        )
        searches = {
            "by_company": [company_condition],
            "by_id": [id_condition],
            "both": [company_condition, id_condition],
            "neither": [],
        }
    else:
        for column, values in (
            ("company_id", company_ids),
            ("profile_id", profile_ids),
        ):
            stored_profiles = (
                stored_profiles.filter(F.col(column).isin(list(values)))
                if values
                else stored_profiles
            )
        searches = {"given": []}
    results = (
        profiles.search_profiles(stored_profiles, *conditions).select(
            F.lit(name).alias("search"),
            "profile_id",
            "company_id",
            "ad_account_id",
            "user_id",
        )
        for name, conditions in searches.items()
    )
    return reduce(DataFrame.union, results)


def profile_create(spark: SparkSession, source: Source) -> DataFrame:
    """Validate create requests, insert profiles for the accepted ones and write rejections to ``refused_requests``."""
    workspace = Workspace.of(spark, source)
    validated_requests = materialize(
        requests.validate_create_requests(workspace.table("api_objects"))
    )
    new_profiles = _get_profiles_to_insert(workspace, validated_requests)
    tables = {
        "stored_profiles": workspace.table("stored_profiles"),
        "marketplace_profiles": _load_marketplace_profiles(workspace),
    }
    workspace.store.commit(
        upsert={
            name: new_profiles.select(*table.columns) for name, table in tables.items()
        },
        append={"refused_requests": requests.get_create_rejections(validated_requests)},
    )
    return validated_requests.select(
        "request_id", "company_id", "outcome", *requests.NEW_PROFILE_COLUMNS
    )


def profile_enable(spark: SparkSession, source: Source) -> DataFrame:
    """Validate enable requests, apply the accepted ones and write rejections to ``refused_requests``."""
    workspace = Workspace.of(spark, source)
    validated_requests = materialize(_load_validated_enable_requests(workspace))
    enabled_profiles = requests.with_status(
        _load_marketplace_profiles(workspace),
        validated_requests.filter("outcome = 'ok'"),
        profiles.ENABLED,
    )
    workspace.store.commit(
        upsert={"marketplace_profiles": enabled_profiles},
        append={"refused_requests": requests.get_enable_rejections(validated_requests)},
    )
    return validated_requests.select(*_STATUS_CHANGE_COLUMNS)


def profile_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Apply archive requests. Stored profiles are never deleted."""
    workspace = Workspace.of(spark, source)
    api_objects, stored_profiles = workspace.tables("api_objects", "stored_profiles")
    marketplace_profiles = _load_marketplace_profiles(workspace)
    validated_requests = materialize(
        requests.validate_archive_requests(
            api_objects, marketplace_profiles, stored_profiles
        )
    )
    archived_profiles = requests.with_status(
        marketplace_profiles,
        validated_requests.filter("new_status is not null"),
        profiles.ARCHIVED,
    )
    workspace.store.commit(upsert={"marketplace_profiles": archived_profiles})
    return validated_requests


def company_disconnect(spark: SparkSession, source: Source) -> DataFrame:
    """Archive all profiles of companies with a disconnect request, and write their ``users_to_revoke``."""
    workspace = Workspace.of(spark, source)
    actions = materialize(
        requests.plan_disconnect_actions(
            workspace.table("api_objects"), _load_listed_profiles(workspace)
        )
    )
    profiles_to_archive = actions.filter("action = 'archive_profile'").selectExpr(
        "target_id as profile_id"
    )
    users_to_revoke = actions.filter("action = 'revoke_user'").selectExpr(
        "company_id", "target_id as user_id", "profile_count"
    )
    workspace.store.commit(
        upsert={
            "marketplace_profiles": requests.with_status(
                _load_marketplace_profiles(workspace),
                profiles_to_archive,
                profiles.ARCHIVED,
            )
        },
        append={"users_to_revoke": users_to_revoke},
    )
    return actions


def profile_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Apply all create, enable, archive and disconnect requests in chronological order, each exactly once.

    Profiles, ``revocations``, ``refused_requests`` and ``handled_requests`` are committed atomically, and the next
    run processes only new requests. Returns the outcome of every request handled so far.
    """
    workspace = Workspace.of(spark, source)
    store = workspace.store
    pending_objects = api_objects = workspace.table("api_objects")
    if store.has("handled_requests"):
        handled_ids = store.output("handled_requests").selectExpr(
            "request_id as object_id"
        )
        pending_objects = api_objects.join(handled_ids, "object_id", "left_anti")
    ordered_requests = lifecycle.sequence_requests(pending_objects)
    create_requests = materialize(
        requests.validate_create_requests(api_objects).join(
            ordered_requests, "request_id", "left_semi"
        )
    )
    new_profiles = _get_profiles_to_insert(workspace, create_requests)
    result = lifecycle.apply_requests(
        ordered_requests,
        create_requests,
        new_profiles,
        api_objects,
        _load_marketplace_profiles(workspace),
        _load_stored_profiles(workspace),
    )
    store.commit(
        upsert={
            "stored_profiles": new_profiles.select(
                *workspace.table("stored_profiles").columns
            ),
            "marketplace_profiles": result.changed_profiles,
        },
        append={
            "handled_requests": result.outcomes,
            "revocations": result.revocations,
            "refused_requests": result.refusals,
        },
    )
    return store.output("handled_requests")


def request_error_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the HTTP status and error message for each create or enable request rejected with a client error."""
    workspace = Workspace.of(spark, source)
    create_rejections = requests.get_create_rejections(
        requests.validate_create_requests(workspace.table("api_objects"))
    )
    return create_rejections.union(
        requests.get_enable_rejections(_load_validated_enable_requests(workspace))
    ).filter("http_status is not null")
