"""Jobs that read and repair the command and settings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators.commands import (
    COMMAND_COLUMNS,
    FILE_COUNT_COLUMNS,
    PROCESSING_FILES,
    build_invalid_token_statuses,
    with_statuses,
)
from cohortcast.operators.logs import (
    parse_delivery_reports,
    get_latest_reports,
    parse_settings_assignments,
)
from cohortcast.operators.profiles import with_token_status
from cohortcast.operators.settings import merge_assignments
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace


def command_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the command table into typed columns. Invalid commands are also written to ``rejected_commands``."""
    workspace = Workspace.of(spark, source)
    commands = workspace.commands()
    decoded = commands.decoded()
    rejected = decoded.filter("reject_reason is not null").selectExpr(
        *COMMAND_COLUMNS, "reject_reason as reason"
    )
    workspace.store.replace("rejected_commands", rejected)
    file_count = f"if(status_type = '{PROCESSING_FILES}', {' + '.join(FILE_COUNT_COLUMNS)}, null) as file_count"
    return commands.with_file_counts(decoded).selectExpr(
        *("event_revision", "reject_reason", "payload_type"),
        *("profile_id", "subscription_id", "connection_id", "snapshot_id"),
        *("status_type", file_count, "details", "stack_trace"),
    )


def command_file_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per file of each valid command, with the file's status."""
    return Workspace.of(spark, source).commands().files("payload_type", "settings_id")


def file_status_replay(
    spark: SparkSession, source: Source, *, stage: str | None = None
) -> DataFrame:
    """Rebuild the commands' file statuses from the worker log, e.g. after restoring an old backup."""
    workspace = Workspace.of(spark, source, stage)
    commands = workspace.commands()
    reports = parse_delivery_reports(workspace.table("service_logs"), workspace.stage)
    statuses = materialize(commands.statuses_after(get_latest_reports(reports)))
    changed_commands = with_statuses(
        commands.heads, statuses.filter("changed_files > 0")
    )
    workspace.store.commit(upsert={"delivery_commands": changed_commands})
    return statuses


def invalid_token_overwrite(spark: SparkSession, source: Source) -> DataFrame:
    """Set a command-level failure status on unfinished commands whose profile's token is no longer valid."""
    workspace = Workspace.of(spark, source)
    commands = workspace.commands()
    invalid_profiles = with_token_status(
        *workspace.tables("stored_profiles", "api_objects")
    ).filter("not token_valid")
    failures = materialize(
        build_invalid_token_statuses(
            commands, workspace.table("dataset_connections"), invalid_profiles
        )
    )
    workspace.store.commit(
        upsert={"delivery_commands": with_statuses(commands.heads, failures)}
    )
    is_overwritten = F.col("dropped_files").isNotNull().alias("overwritten")
    updated = workspace.table("delivery_commands").join(
        failures.drop("status"), "event_revision", "left"
    )
    return updated.select(
        "event_revision",
        is_overwritten,
        "status",
        *fill_null_counts("dropped_files"),
        "updated_at",
    )


def settings_upsert(
    spark: SparkSession, source: Source, *, stage: str | None = None
) -> DataFrame:
    """Upsert audience assignments from the worker log into the settings table."""
    workspace = Workspace.of(spark, source, stage)
    settings, logs = workspace.tables("delivery_settings", "service_logs")
    merged = materialize(
        merge_assignments(settings, parse_settings_assignments(logs, workspace.stage))
    )
    workspace.store.commit(
        upsert={
            "delivery_settings": merged.filter("action != 'kept'").select(
                *settings.columns
            )
        }
    )
    return merged
