"""Delivery settings, which map each subscription or connection to its target audience."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import first_match, is_true, fill_null_counts
from cohortcast.operators.skew import join_optional, with_group_aggregates

# Until the platform creates an audience, settings and batches use this prefix plus the settings id as a placeholder.
PLANNED_PREFIX = "planned:"
# Maximum audience description length accepted by the platform.
DESCRIPTION_LENGTH = 100


def planned_audience_id() -> Column:
    """Build a placeholder audience id. Like platform ids, it has no whitespace, so it is safe in log messages."""
    return F.concat(
        F.lit(PLANNED_PREFIX),
        F.replace(F.url_encode("settings_id"), F.lit("%3A"), F.lit(":")),
    )


def propose_audiences(
    events: DataFrame, settings: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Add ``source``, ``audience_id`` and ``resolved`` to each event from ``route_events`` independently.

    The order of precedence is stored settings, the profile's audience, the quick settings' audience,
    then a new audience (null ``audience_id``). An event is unresolved if its audience is not in
    ``audiences``. The added columns are only meaningful for routed events.
    """
    stored_settings = settings.selectExpr("settings_id", "audience_id as stored_id")
    existing_audiences = audiences.select("audience_id", F.lit(True).alias("exists"))
    candidates = {
        "stored": F.col("stored_id"),
        "profile": F.col("profile.audience_id"),
        "quick": F.col("quick.audience_id"),
    }
    proposal_columns = {
        "source": first_match(
            {name: column.isNotNull() for name, column in candidates.items()},
            otherwise="create",
        ),
        "audience_id": F.when(
            ~is_true(candidates["stored"] == planned_audience_id()),
            F.coalesce(*candidates.values()),
        ),
        "_key": F.coalesce("settings_id", F.col("revision").cast("string")),
    }
    proposals = join_optional(
        events, stored_settings, "settings_id", "revision"
    ).withColumns(proposal_columns)
    return (
        join_optional(proposals, existing_audiences, "audience_id", "revision")
        .withColumn("resolved", F.col("audience_id").isNull() | is_true("exists"))
        .drop("stored_id", "exists")
    )


def resolve_audiences(proposals: DataFrame) -> DataFrame:
    """Apply the first eligible proposal for each settings key to all its later events, and add ``decided_by``.

    The result matches processing the events sequentially. ``proposals`` is read twice.
    """
    eligible = F.when(
        F.col("resolved") & (F.col("source") != "stored"),
        F.struct("revision", "source", "audience_id"),
    )
    is_decided = is_true(F.col("first.revision") <= F.col("revision"))
    resolved_columns = {
        "source": F.when(is_decided, F.col("first.source")).otherwise(F.col("source")),
        "audience_id": F.when(is_decided, F.col("first.audience_id")).otherwise(
            F.col("audience_id")
        ),
        "decided_by": F.when(is_decided, F.col("first.revision")),
        "resolved": is_decided | F.col("resolved"),
    }
    with_first_proposal = with_group_aggregates(
        proposals, ["_key"], "revision", first=(F.min, eligible)
    )
    return with_first_proposal.withColumns(resolved_columns).drop("first", "_key")


def build_new_settings(resolved_events: DataFrame, now: datetime) -> DataFrame:
    """Build the new settings rows for the resolved events."""
    return resolved_events.filter(
        "decided_by = revision and settings_id is not null"
    ).select(
        "settings_id",
        F.coalesce("audience_id", planned_audience_id()).alias("audience_id"),
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )


def audiences_to_create(
    resolved_events: DataFrame, description: str | None = None
) -> DataFrame:
    """Return one row per settings key that needs a new audience, named from the earliest event that requires it."""
    name = F.coalesce("quick.audience_name", "default_audience_name").alias(
        "audience_name"
    )
    first_event = F.min_by(
        F.struct("revision", "profile_id", "profile.ad_account_id", name), "revision"
    )
    truncated_description = F.lit((description or "")[:DESCRIPTION_LENGTH])
    return (
        resolved_events.filter("source = 'create' and settings_id is not null")
        .groupBy("settings_id")
        .agg(first_event.alias("deciding"), F.count("*").alias("event_count"))
        .select(
            "settings_id",
            "deciding.*",
            truncated_description.alias("description"),
            "event_count",
        )
    )


def get_pending_audience_plans(plans: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the earliest plan for each audience not yet created, given all past ``audiences_to_create`` output."""
    pending_settings = settings.filter(F.col("audience_id") == planned_audience_id())
    earliest_plans = plans.groupBy("settings_id").agg(
        F.min_by(F.struct(*plans.columns), "revision").alias("plan")
    )
    return earliest_plans.join(pending_settings, "settings_id", "left_semi").select(
        "plan.*"
    )


def merge_assignments(settings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Upsert logged assignments into settings, using the latest audience and preserving any existing ``created_at``."""
    assignment_summary = assignments.groupBy("settings_id").agg(
        F.max(F.struct("logged_at", "log_id", "audience_id")).alias("last"),
        F.min("logged_at").alias("first_at"),
        F.count("*").alias("assignment_count"),
    )
    action = first_match(
        {"kept": F.col("last").isNull(), "inserted": F.col("created_at").isNull()},
        "updated",
    )
    return settings.join(assignment_summary, "settings_id", "full").select(
        "settings_id",
        action.alias("action"),
        F.coalesce("last.audience_id", "audience_id").alias("audience_id"),
        F.coalesce("created_at", "first_at").alias("created_at"),
        F.coalesce("last.logged_at", "updated_at").alias("updated_at"),
        *fill_null_counts("assignment_count"),
    )


def find_dangling_references(
    settings: DataFrame,
    profiles: DataFrame,
    connections: DataFrame,
    audiences: DataFrame,
) -> DataFrame:
    """Find settings, profiles and decoded connections whose audience is unknown or no longer has an ad account."""
    references = (
        settings.selectExpr(
            "'settings' as source", "settings_id as source_id", "audience_id"
        )
        .union(profiles.selectExpr("'profile'", "profile_id", "audience_id"))
        .union(
            connections.selectExpr("'connection'", "connection_id", "quick.audience_id")
        )
        .filter("audience_id is not null")
    )
    known_audiences = audiences.select(
        "audience_id", F.col("ad_account_id").isNotNull().alias("has_account")
    )
    reason = first_match(
        {
            "no_audience": F.col("has_account").isNull(),
            "no_ad_account": ~F.col("has_account"),
        }
    )
    return (
        references.join(known_audiences, "audience_id", "left")
        .select("source", "source_id", "audience_id", reason.alias("reason"))
        .filter("reason is not null")
    )
