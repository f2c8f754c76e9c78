"""Explicit schemas for the input and state tables. Schema inference is never used."""

from cohortcast.functions.member_fields import FIELDS

# The fields of a person record, in the order they appear in dataset files.
RECORD_FIELDS = {
    "birthdate": "timestamp",
    "birth_year": "bigint",
    "iso_3166_1_country": "string",
    "hl7_gender": "struct<gender: string>",
    "person_name": "struct<given_name: string, family_name: string, full_name: string>",
    "unique_id": "struct<type: string, value: string>",
    "hashed_email": "struct<type: string, value: string>",
    "sha256_hashed_email": "struct<value: string>",
    "mobile_id_unique_identifier": "struct<value: string>",
    "android_advertising_id": "struct<value: string>",
    "apple_idfa": "struct<value: string>",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)
# Lineage columns that identify the source of a dataset record.
RECORD_ORIGIN = {
    "dataset_id": "bigint",
    "snapshot_id": "bigint",
    "file_name": "string",
    "row_no": "bigint",
}

SCHEMAS = {
    "delivery_lines": "event_revision bigint, file_name string, line_no bigint, line string",
    "dataset_rows": f"dataset_id bigint, snapshot_id bigint, file_name string, row_no bigint, {RECORD_SCHEMA}",
    "event_feed": "revision bigint, event_time timestamp, payload_type string, payload string",
    "file_listings": """
        entry_id bigint, event_revision bigint, dataset_id bigint, snapshot_id bigint, file_name string,
        file_time timestamp, size_bytes bigint, company_id bigint, subscription_id string,
        transaction_batch_id string""",
    "dataset_connections": "connection_id string, profile_id string, dataset_id bigint, quick_settings string",
    "delivery_commands": """
        event_revision bigint, payload string, settings_id string, status string, created_at timestamp,
        updated_at timestamp""",
    "job_queue": "job_id bigint, payload string",
    "delivery_settings": "settings_id string, audience_id string, created_at timestamp, updated_at timestamp",
    "stored_profiles": """
        profile_id string, ad_account_id string, ad_account_name string, audience_id string,
        audience_name string, business_id string, business_name string, company_id bigint,
        created_at timestamp, token_encrypted binary, token_issued_at timestamp, user_id string,
        user_name string, updated_at timestamp""",
    "api_objects": """
        object_id string, kind string, name string, description string, time_created bigint,
        company_id bigint, status string, list_position bigint, account_id string,
        business struct<id: string, name: string>, user_tos_accepted string, user_ids array<string>,
        is_valid boolean, issued_at bigint, scopes array<string>,
        token_user struct<id: string, name: string>, token_id string, profile_id string""",
    "service_logs": """
        log_id bigint, stage string, log_group string, logged_at timestamp, ingested_at timestamp,
        line string""",
    "metric_points": """
        stage string, metric_name string, ts timestamp, metric_value double, unit string,
        subscription_id string, connection_id string, ingested_at timestamp""",
}

# Primary keys of the state tables that jobs maintain. Tables without a key are append-only.
STATE_KEYS = {
    "delivery_commands": ["event_revision"],
    "command_files": [],
    "job_queue": ["job_id"],
    "job_results": [],
    "counted_jobs": ["job_id"],
    "queued_revisions": ["event_revision"],
    "delivery_settings": ["settings_id"],
    "stored_profiles": ["profile_id"],
    "marketplace_profiles": ["profile_id"],
    "created_audiences": ["settings_id"],
    "reach_sketches": ["audience_id", "event_revision"],
    "failure_model": ["node"],
    "file_totals": ["event_revision", "file_name"],
    "file_statuses": ["event_revision", "file_name"],
    "queue_sizes": ["metric_name", "dimensions"],
    "heartbeat_hours": ["stage", "hour_start"],
    "api_error_windows": ["stage", "window_start"],
    "queue_minutes": ["stage", "minute"],
    "queue_monitor_states": ["stage", "minute_start"],
    "alarm_evidence": [],
    "alarm_states": ["stage", "monitor"],
    "counted_lines": [],
}

# Deduplication keys for the outputs to which a rerun must append only new rows.
OUTPUT_KEYS = {
    "rejected_events": ["revision", "reason"],
    "audiences_to_create": ["settings_id"],
    "refused_requests": ["request_id"],
    "users_to_revoke": ["company_id", "user_id"],
    "new_members": ["audience_id", *FIELDS],
    "unreadable_files": ["file"],
    "log_records": ["log_id"],
    "access_requests": ["log_id"],
}
