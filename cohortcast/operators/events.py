"""Decode events from the marketplace feed and route them to a profile and a settings key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.canonical_json import canonical_json, json_object
from cohortcast.functions.identifiers import normalize_uuid
from cohortcast.functions.instants import format_iso_timestamp
from cohortcast.functions.outcomes import first_match, is_true
from cohortcast.functions.strict_json import Json, parse_json
from cohortcast.operators.profiles import has_incomplete_audience
from cohortcast.operators.skew import join_optional, with_global_row_number

# The payload types that the worker handles.
SUBSCRIPTION_DELIVERY = "PerformDelivery"
SNAPSHOT_APPENDED = "snapshot-appended"
CONNECTION_CREATED = "connection-created"

# Required fields for each payload type: typed column -> JSON key.
REQUIRED_FIELDS = {
    SUBSCRIPTION_DELIVERY: {
        "profile_id": "profileId",
        "subscription_id": "subscriptionId",
        "transaction_batch_id": "transactionBatchId",
    },
    SNAPSHOT_APPENDED: {"connection_id": "connection_id", "snapshot_id": "snapshot_id"},
    CONNECTION_CREATED: {"connection_id": "connection_id"},
}
_JSON_KEYS = {
    column: key for fields in REQUIRED_FIELDS.values() for column, key in fields.items()
}

PAGE_SIZE = 100


def _if_required(column: str, value: Column) -> Column:
    payload_types = [
        payload_type
        for payload_type, fields in REQUIRED_FIELDS.items()
        if column in fields
    ]
    return F.when(F.col("payload_type").isin(payload_types), value)


def with_event_ids(df: DataFrame, payload: Json) -> DataFrame:
    """Add the struct ``ids`` with the fields that ``payload_type`` requires; null unless all are valid."""
    id_cols = []
    for column, key in _JSON_KEYS.items():
        value = (
            payload[key].integer()
            if column == "snapshot_id"
            else normalize_uuid(payload[key].string())
        )
        id_cols.append(_if_required(column, value).alias(column))
    has_required_ids = " or ".join(
        " and ".join(
            [
                f"payload_type = '{payload_type}'",
                *(f"_found.{column} is not null" for column in fields),
            ]
        )
        for payload_type, fields in REQUIRED_FIELDS.items()
    )
    extracted = evaluate_once(df, "_found", F.struct(*id_cols))
    return evaluate_once(
        extracted, "ids", F.when(F.expr(has_required_ids), F.col("_found"))
    )


def quick_settings(value: Json, is_absent: Column) -> Column:
    """Decode quick settings into a struct of ``state`` (absent, ok or malformed) and, if ok, the three known fields."""
    fields = {
        "audience_id": value["audience_id"].string(),
        "audience_name": value["audience_name"].string(),
        "historical_data_enabled": value["historical_data_enabled"].boolean(),
    }
    is_valid = value.is_object()
    for key, field in fields.items():
        is_valid &= field.isNotNull() | value[key].is_absent()
    state = F.when(is_absent, "absent").otherwise("malformed")
    decoded = F.struct(
        F.lit("ok").alias("state"), *(field.alias(key) for key, field in fields.items())
    )
    return F.when(is_valid, decoded).otherwise(
        F.struct(state.alias("state"), *(F.lit(None).alias(key) for key in fields))
    )


def decode_connections(connections: DataFrame) -> DataFrame:
    """Return connections with their quick settings decoded into ``quick``."""
    parsed, settings_json = parse_json(connections, "quick_settings")
    is_absent = F.col("quick_settings").isNull() | (
        settings_json.is_valid() & settings_json.is_absent()
    )
    return parsed.select(
        "connection_id",
        "profile_id",
        "dataset_id",
        quick_settings(settings_json, is_absent).alias("quick"),
    )


def decode_events(feed: DataFrame) -> DataFrame:
    """Return one row per revision with its typed IDs and inline ``quick`` settings, or with a ``reject_reason``."""
    parsed, payload = parse_json(feed.distinct(), "payload")
    reject_reason = first_match(
        {
            "unsupported_type": ~F.col("payload_type").isin(*REQUIRED_FIELDS),
            "bad_payload": F.col("ids").isNull(),
        }
    )
    settings_json = payload["quickSettings"]
    settings = F.when(
        F.col("ids.subscription_id").isNotNull(),
        quick_settings(settings_json, settings_json.is_absent()),
    )
    return with_event_ids(parsed, payload).select(
        *feed.columns,
        reject_reason.alias("reject_reason"),
        "ids.*",
        settings.alias("quick"),
    )


def envelope() -> Column:
    """Serialize a decoded event to the canonical JSON stored in the command table."""
    has_inline_settings = (F.col("payload_type") == SUBSCRIPTION_DELIVERY) & (
        F.col("quick.state") == "ok"
    )
    return canonical_json(
        metadata=json_object(
            revision=F.col("revision"), timestamp=format_iso_timestamp("event_time")
        ),
        payload=json_object(
            quickSettings=F.when(
                has_inline_settings, F.col("quick").dropFields("state")
            ),
            **{
                key: _if_required(column, F.col(column))
                for column, key in _JSON_KEYS.items()
            },
        ),
        payload_type=F.col("payload_type"),
    )


def union_quick_settings(connections: DataFrame, events: DataFrame) -> DataFrame:
    """Union the quick settings of decoded connections and decoded subscription deliveries."""
    connection_settings = connections.selectExpr(
        "'connection' as source", "connection_id as source_id", "quick"
    )
    event_settings = events.filter("subscription_id is not null").selectExpr(
        "'event'", "string(revision)", "quick"
    )
    return connection_settings.union(event_settings).select(
        "source",
        "source_id",
        "quick.state",
        "quick.audience_id",
        "quick.audience_name",
        is_true("quick.historical_data_enabled").alias("historical_data_enabled"),
    )


def route_events(
    events: DataFrame, connections: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each decoded event's ``outcome`` and, for ``routed`` events, the profile and settings key.

    A subscription delivery specifies its own profile and quick settings; dataset events inherit them,
    along with the dataset, from their connection.
    """
    connection_lookup = decode_connections(connections).selectExpr(
        "connection_id", "struct(profile_id, dataset_id, quick) as connection"
    )
    profile_lookup = profiles.select(
        "profile_id",
        F.struct(
            "audience_id", "ad_account_id", has_incomplete_audience().alias("broken")
        ).alias("profile"),
    )
    outcome = first_match(
        {
            "no_connection": F.col("connection_id").isNotNull()
            & F.col("connection").isNull(),
            "bad_quick_settings": F.col("quick.state") == "malformed",
            "no_profile": F.col("profile").isNull(),
            "bad_profile": F.col("profile.broken"),
        },
        otherwise="routed",
    )
    checked_events = (
        join_optional(events, connection_lookup, "connection_id", "revision")
        .withColumns(
            {
                name: F.coalesce(f"connection.{name}", name)
                for name in ("profile_id", "quick")
            }
        )
        .join(profile_lookup, "profile_id", "left")
        .withColumn("outcome", F.coalesce("reject_reason", outcome))
    )
    target_type = F.when(
        F.col("payload_type") == SUBSCRIPTION_DELIVERY, "subscription"
    ).otherwise("connection")
    name_prefix = F.when(
        F.col("payload_type") == SUBSCRIPTION_DELIVERY, "Subscription"
    ).otherwise("Connection")
    target_id = F.coalesce("subscription_id", "connection_id")
    routing_cols = {
        "profile_id": F.col("profile_id"),
        "dataset_id": F.col("connection.dataset_id"),
        "settings_id": F.format_string(
            "profile_%s:%s_%s", "profile_id", target_type, target_id
        ),
        "default_audience_name": F.format_string(
            "%s %s Audience", name_prefix, target_id
        ),
    }
    is_routed = F.col("outcome") == "routed"
    return checked_events.withColumns(
        {name: F.when(is_routed, value) for name, value in routing_cols.items()}
    ).drop("connection")


def paginate_feed(feed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split the feed into the pages that polling returns, each with the revision at which the next poll starts."""
    numbered = with_global_row_number(
        feed.select("revision").distinct(), "number", ["revision"]
    )
    return numbered.groupBy(
        F.expr(f"(number - 1) div {page_size}").alias("page_no")
    ).agg(
        F.min("revision").alias("first_revision"),
        F.max("revision").alias("last_revision"),
        F.count("*").alias("event_count"),
        (F.max("revision") + 1).alias("next_revision"),
    )


def from_revision(feed: DataFrame, revision: int | None) -> DataFrame:
    """Return the events at or after ``revision``, or the whole feed if it is None."""
    return feed if revision is None else feed.filter(F.col("revision") >= revision)
