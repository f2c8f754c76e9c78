"""Operational reports on delivery progress. Input jobs must already be decoded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.instants import utc_date
from cohortcast.functions.outcomes import first_match, fill_null_counts, sum_columns
from cohortcast.operators.commands import (
    COMMAND_FILE_KEY,
    DELIVERED,
    FAILED,
    FAILURE_TYPES,
    FILE_COUNT_COLUMNS,
    PENDING,
    CommandTable,
    with_connection,
)
from cohortcast.operators.skew import with_group_aggregates, with_global_row_number

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def compute_command_progress(commands: CommandTable, jobs: DataFrame) -> DataFrame:
    """Compute the file counts, queued job count and overall ``state`` of each command."""
    job_counts = (
        jobs.filter("accepted")
        .groupBy("event_revision")
        .agg(F.count("*").alias("queued_jobs"))
    )
    pending, delivered, failed = map(F.col, FILE_COUNT_COLUMNS)
    state = first_match(
        {
            **{failure: F.col("status_type") == failure for failure in FAILURE_TYPES},
            "empty": pending + delivered + failed == 0,
            "running": (pending > 0) & F.col("queued_jobs").isNotNull(),
            "stalled": pending > 0,
            "complete": failed == 0,
            "failed": delivered == 0,
        },
        otherwise="mixed",
    )
    return (
        commands.with_file_counts()
        .join(job_counts, "event_revision", "left")
        .select(
            "event_revision",
            "payload_type",
            "settings_id",
            *FILE_COUNT_COLUMNS,
            *fill_null_counts("queued_jobs"),
            state.alias("state"),
        )
    )


def reconcile_file_statuses(commands: CommandTable, jobs: DataFrame) -> DataFrame:
    """Return the files whose status is inconsistent with the queue, each with a ``finding``."""
    job_counts = (
        jobs.filter("accepted")
        .groupBy(*COMMAND_FILE_KEY)
        .agg(F.count("*").alias("job_count"), F.min("job_id").alias("first_job_id"))
    )
    status = F.col("status")
    has_job = F.col("job_count").isNotNull()
    finding = first_match(
        {
            "orphan_job": status.isNull(),
            "lost_job": (status == PENDING) & ~has_job,
            "redelivery": (status == DELIVERED) & has_job,
            "duplicate_jobs": F.col("job_count") > 1,
            "failed_not_retried": (status == FAILED) & ~has_job,
        }
    )
    return (
        commands.files()
        .join(job_counts, COMMAND_FILE_KEY, "full")
        .select(
            *COMMAND_FILE_KEY,
            finding.alias("finding"),
            status,
            *fill_null_counts("job_count"),
            "first_job_id",
        )
        .filter("finding is not null")
    )


def backlog(commands: CommandTable, jobs: DataFrame) -> DataFrame:
    """Return queued job counts and queue positions per payload type and subscription or connection."""
    per_revision = (
        with_global_row_number(
            jobs.select("job_id", "event_revision", "is_retry"), "position", ["job_id"]
        )
        .groupBy("event_revision")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if("is_retry").alias("retry_jobs"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    return (
        commands.accepted()
        .join(per_revision, "event_revision")
        .groupBy(
            "payload_type",
            F.coalesce("subscription_id", "connection_id").alias("target_id"),
        )
        .agg(
            *sum_columns("job_count", "retry_jobs"),
            F.count("*").alias("command_count"),
            F.min("first").alias("first_position"),
            F.max("last").alias("last_position"),
            F.min("created_at").alias("oldest_command_at"),
        )
    )


def compute_invalid_token_impact(
    commands: CommandTable, connections: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Report the deliveries blocked by each profile without a valid token, and its newest valid replacement profile."""
    replacement_sort_key = F.when(
        F.col("token_valid"), F.struct(-F.unix_micros("created_at"), "profile_id")
    )
    account_key = ["company_id", "ad_account_id"]
    with_replacement = with_group_aggregates(
        profiles, account_key, "profile_id", stand_in=(F.min, replacement_sort_key)
    )
    invalid_token_profiles = with_replacement.filter("not token_valid")
    connection_counts = connections.groupBy("profile_id").agg(
        F.count("*").alias("connection_count")
    )
    blocked_files = (
        with_connection(
            commands.with_file_counts().filter("pending_files + failed_files > 0"),
            connections,
        )
        .groupBy("profile_id")
        .agg(
            *sum_columns("pending_files", "failed_files"),
            F.min("created_at").alias("blocked_since"),
        )
    )
    return (
        invalid_token_profiles.join(connection_counts, "profile_id", "left")
        .join(blocked_files, "profile_id", "left")
        .select(
            *("profile_id", "company_id", "user_id"),
            *fill_null_counts("connection_count", "pending_files", "failed_files"),
            "blocked_since",
            F.col("stand_in.profile_id").alias("replacement_profile_id"),
        )
    )


def build_company_report(
    commands: CommandTable, connections: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate file counts at three levels: per company, payload type and day; per company; and in total."""
    count_columns = ["command_count", *FILE_COUNT_COLUMNS]
    group_keys = ["company_id", "payload_type", "day"]
    with_files = commands.with_file_counts().filter(
        f"{' + '.join(FILE_COUNT_COLUMNS)} > 0"
    )
    level = first_match(
        {"total": F.grouping("company_id") == 1, "company": F.grouping("day") == 1},
        "day",
    )
    aggregated = (
        with_connection(with_files, connections)
        .join(profiles.select("profile_id", "company_id"), "profile_id", "left")
        .withColumns({"day": utc_date("created_at"), "command_count": F.lit(1)})
        .groupingSets([group_keys, ["company_id"], []], *group_keys)
        .agg(level.alias("level"), *sum_columns(*count_columns))
    )
    # Grouping sets return no rows for empty input, but the report still needs a total row with zero counts.
    empty_total = profiles.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    failure_rate = F.try_divide(
        "failed_files", F.col("delivered_files") + F.col("failed_files")
    )
    return (
        aggregated.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *group_keys)
        .agg(*sum_columns(*count_columns))
        .withColumn("failure_rate", failure_rate)
    )


def compute_file_latencies(commands: CommandTable, reports: DataFrame) -> DataFrame:
    """Compute each file's latency from command creation to first logged success, and count the earlier failures."""
    sort_key = F.struct("logged_at", "log_id")
    successes = (
        with_group_aggregates(
            reports,
            COMMAND_FILE_KEY,
            "log_id",
            success=(F.min, F.when(~F.col("failed"), sort_key)),
        )
        .filter("success is not null")
        .groupBy(*COMMAND_FILE_KEY)
        .agg(
            F.min("success.logged_at").alias("delivered_at"),
            F.count_if(sort_key < F.col("success")).alias("failures_before"),
        )
    )
    latency_micros = F.greatest(
        F.unix_micros("delivered_at") - F.unix_micros("created_at"), F.lit(0)
    )
    return (
        commands.files("payload_type", "created_at")
        .join(successes, COMMAND_FILE_KEY)
        .select(
            *COMMAND_FILE_KEY,
            "payload_type",
            "delivered_at",
            "failures_before",
            (latency_micros / 1e6).alias("latency_seconds"),
        )
    )


def compute_latency_quantiles(latencies: DataFrame) -> DataFrame:
    """Estimate median and tail latency per payload type and day, using a mergeable sketch with a 0.1% rank error."""
    estimates = F.percentile_approx(
        "latency_seconds", list(_QUANTILES.values()), accuracy=1000
    )
    return latencies.groupBy("payload_type", utc_date("delivered_at").alias("day")).agg(
        F.count("*").alias("file_count"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("latency_seconds").alias("max_seconds"),
    )
