"""Apply customer requests in time order without processing them sequentially.

Profile state transitions are one-way: a profile is enabled at most once, and archived is a terminal state. Its
lifecycle is therefore defined by two sequence numbers, those of its first valid enable request and of the first
request that archives it. Each request is validated by comparing its own sequence number (``moment``) with these.
Both are aggregates, so a company with millions of profiles or requests is never processed serially in one task.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import is_true, fill_null_counts
from cohortcast.operators import requests
from cohortcast.operators.accounts import filter_by_kind
from cohortcast.operators.profiles import (
    ARCHIVED,
    DISABLED,
    ENABLED,
    has_incomplete_audience,
    has_known_status,
)
from cohortcast.operators.skew import (
    join_many_to_many,
    prepare_for_skew_join,
    with_global_row_number,
    with_running_max,
)
from cohortcast.sources.scratch import materialize

CREATE, ENABLE, ARCHIVE, DISCONNECT = KINDS = tuple(
    f"{action}_request" for action in ("create", "enable", "archive", "disconnect")
)
_PROFILE_KEY = ["profile_id", "company_id"]


class LifecycleResult(NamedTuple):
    """The DataFrames produced by applying the requests."""

    outcomes: DataFrame
    changed_profiles: DataFrame
    revocations: DataFrame
    refusals: DataFrame


def sequence_requests(api_objects: DataFrame) -> DataFrame:
    """Select the requests and add ``moment``, a 1-based sequence number ordered by time (nulls last), then id."""
    request_rows = filter_by_kind(api_objects, *KINDS).selectExpr(
        "object_id as request_id",
        "kind",
        *_PROFILE_KEY,
        "time_created is null as untimed",
        "time_created",
    )
    return with_global_row_number(
        request_rows, "moment", ["untimed", "time_created", "request_id"]
    ).drop("untimed", "time_created")


def _get_first_sequence_no(
    df: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    return prepare_for_skew_join(
        df.groupBy(*key_cols).agg(F.min("moment").alias(output_col))
    )


def _before(earlier: str, later: str) -> Column:
    """Check whether one sequence number precedes another. Null means the event never happens."""
    return F.col(earlier).isNotNull() & ~is_true(F.col(later) <= F.col(earlier))


def _build_existing_profile_timelines(
    sequenced: DataFrame,
    enables: DataFrame,
    disconnects: DataFrame,
    marketplace: DataFrame,
    stored_profiles: DataFrame,
) -> DataFrame:
    """Compute when each existing profile is enabled, archived and first shown in its company's profile list."""
    valid_profiles = stored_profiles.filter(~has_incomplete_audience()).selectExpr(
        *_PROFILE_KEY, "token_user_id", "true as sound"
    )
    is_listed = is_true("sound") & has_known_status()
    return (
        marketplace.join(valid_profiles, _PROFILE_KEY, "left")
        .join(
            _get_first_sequence_no(
                sequenced.filter(F.col("kind") == ARCHIVE), _PROFILE_KEY, "asked_at"
            ),
            _PROFILE_KEY,
            "left",
        )
        .join(
            _get_first_sequence_no(
                enables.filter("outcome = 'ok'"), _PROFILE_KEY, "enabled_at"
            ),
            _PROFILE_KEY,
            "left",
        )
        .join(
            _get_first_sequence_no(disconnects, ["company_id"], "cut_at"),
            "company_id",
            "left",
        )
        .withColumn(
            "archived_at", F.least("asked_at", F.when(is_listed, F.col("cut_at")))
        )
        .select(
            *marketplace.columns,
            F.when(_before("enabled_at", "archived_at"), F.col("enabled_at")).alias(
                "enabled_at"
            ),
            "archived_at",
            # Archiving replaces an unknown status with a known one, so the profile is listed from then on.
            F.when(is_listed, 0)
            .when(F.col("sound"), F.col("asked_at"))
            .alias("listed_at"),
            "token_user_id",
        )
    )


def _build_new_profile_timelines(
    created_profiles: DataFrame, disconnects: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute when each new profile is stored, listed and archived. Only its company's next disconnect archives it."""
    profiles = created_profiles.selectExpr(
        *columns, "moment", "user_id as token_user_id"
    )
    disconnect_events = disconnects.selectExpr("company_id", "moment", "-moment as cut")
    timeline = profiles.unionByName(disconnect_events, allowMissingColumns=True)
    with_next_disconnect = with_running_max(
        timeline, "next_cut", F.col("cut"), [F.desc("moment")], ["company_id"]
    )
    return with_next_disconnect.filter("cut is null").selectExpr(
        *columns,
        "moment as stored_at",
        "-next_cut as archived_at",
        "moment as listed_at",
        "token_user_id",
    )


def apply_requests(
    sequenced: DataFrame,
    creates: DataFrame,
    created_profiles: DataFrame,
    api_objects: DataFrame,
    marketplace: DataFrame,
    stored_profiles: DataFrame,
) -> LifecycleResult:
    """Apply the requests from ``sequence_requests``.

    ``creates`` holds the validated create requests and ``created_profiles`` their profiles. Both are computed
    beforehand because no other request affects them. ``stored_profiles`` comes from ``with_token_status``.
    """
    sequence_nos = sequenced.select("request_id", "company_id", "moment")
    disconnects = (
        sequenced.filter(F.col("kind") == DISCONNECT)
        .select(*sequence_nos.columns)
        .dropna()
    )
    enables = materialize(
        requests.validate_enable_requests(
            api_objects, marketplace, stored_profiles
        ).join(sequence_nos, "request_id")
    )
    new_timelines = _build_new_profile_timelines(
        created_profiles.join(sequence_nos.drop("company_id"), "request_id"),
        disconnects,
        marketplace.columns,
    )
    existing_timelines = _build_existing_profile_timelines(
        sequenced, enables, disconnects, marketplace, stored_profiles
    )
    timelines = materialize(
        existing_timelines.unionByName(new_timelines, allowMissingColumns=True)
    )

    status_at_request = F.when(_before("archived_at", "moment"), ARCHIVED).when(
        _before("enabled_at", "moment"), ENABLED
    )
    enables = enables.join(
        timelines.select(*_PROFILE_KEY, "enabled_at", "archived_at"),
        _PROFILE_KEY,
        "left",
    ).withColumns(
        {
            "outcome": F.when(status_at_request.isNotNull(), "wrong_status").otherwise(
                F.col("outcome")
            ),
            "old_status": F.coalesce(status_at_request, "old_status"),
        }
    )
    archives = requests.validate_archive_requests(
        api_objects, marketplace, stored_profiles
    )
    validated = reduce(
        DataFrame.union,
        (df.select("request_id", "outcome") for df in (creates, enables, archives)),
    )

    newly_archived_at = F.when(
        ~F.col("status").eqNullSafe(ARCHIVED), F.col("archived_at")
    )
    transitions = F.array_compact(F.array("stored_at", "enabled_at", newly_archived_at))
    change_counts = (
        timelines.select(F.explode(transitions).alias("moment"))
        .groupBy("moment")
        .count()
    )
    outcomes = (
        sequenced.join(validated, "request_id", "left")
        .join(
            change_counts.withColumnRenamed("count", "changed_profiles"),
            "moment",
            "left",
        )
        .fillna("ok", "outcome")
        .select(
            "request_id",
            "kind",
            "company_id",
            "outcome",
            *fill_null_counts("changed_profiles"),
        )
    )
    final_status = F.when(F.col("archived_at").isNotNull(), ARCHIVED).when(
        F.col("enabled_at").isNotNull(), ENABLED
    )
    changed_profiles = timelines.filter(F.size(transitions) > 0).withColumn(
        "status", final_status.otherwise(DISABLED)
    )

    token_holders = timelines.selectExpr(
        "company_id", "token_user_id as user_id", "listed_at as moment"
    ).dropna()
    users = _get_first_sequence_no(token_holders, ["company_id", "user_id"], "since")
    revocations = join_many_to_many(
        disconnects, users, "company_id", ["request_id"], ["user_id"]
    ).filter("since < moment")
    return LifecycleResult(
        outcomes,
        changed_profiles.select(*marketplace.columns),
        revocations.select("request_id", "company_id", "user_id"),
        requests.get_create_rejections(creates).union(
            requests.get_enable_rejections(enables)
        ),
    )
