"""The job queue: one job per file to deliver, its preconditions and its retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.canonical_json import canonical_json
from cohortcast.functions.outcomes import first_match
from cohortcast.functions.strict_json import parse_json
from cohortcast.operators.commands import decode_commands, with_connection
from cohortcast.operators.events import SUBSCRIPTION_DELIVERY
from cohortcast.operators.profiles import has_incomplete_audience
from cohortcast.operators.skew import with_global_row_number, with_running_max

OK = "ok"
_RETRY_TYPE = "file"


def job_payload() -> Column:
    """Build the queue payload from the ``event_revision``, ``file_name`` and ``snapshot_id`` columns."""
    return canonical_json(
        event_revision=F.col("event_revision"),
        file=F.col("file_name"),
        snapshot_id=F.col("snapshot_id"),
    )


def retry_payload() -> Column:
    """Build the queue payload for a manual retry. The revision is a string, and there is no snapshot id."""
    revision = F.col("event_revision").cast("string")
    return canonical_json(
        event_revision=revision, file=F.col("file_name"), type=F.lit(_RETRY_TYPE)
    )


def with_job_ids(jobs: DataFrame, order_by: list[str], last_job_id: int) -> DataFrame:
    """Add a consecutive ``job_id``, ordered by ``order_by`` and starting at ``last_job_id + 1``."""
    return with_global_row_number(jobs, "job_id", order_by, last_job_id + 1)


def decode_jobs(queue: DataFrame) -> DataFrame:
    """Parse each job's revision, file, snapshot id and retry flag. All are null unless the job is ``accepted``."""
    parsed, payload = parse_json(queue, "payload")
    job_struct = F.struct(
        payload["event_revision"].integer().alias("event_revision"),
        payload["file"].string().alias("file_name"),
        payload["snapshot_id"].integer().alias("snapshot_id"),
        payload["type"].string().eqNullSafe(_RETRY_TYPE).alias("is_retry"),
        payload["snapshot_id"].is_absent().alias("no_snapshot"),
    )
    accepted = (
        "job.event_revision is not null and job.file_name is not null"
        " and (job.no_snapshot or job.snapshot_id is not null)"
    )
    fields = ("event_revision", "file_name", "snapshot_id", "is_retry")
    return evaluate_once(parsed, "job", job_struct).selectExpr(
        "job_id",
        f"{accepted} as accepted",
        *(f"if({accepted}, job.{name}, null) as {name}" for name in fields),
    )


def validate_jobs(
    queue: DataFrame,
    commands: DataFrame,
    connections: DataFrame,
    settings: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return one row per job with its first failed precondition as ``outcome``, or ``ok`` and its audience.

    Every precondition except the snapshot id depends only on the command, so those are checked once per command
    and the queue is joined only once.
    """
    is_dataset = F.col("payload_type") != SUBSCRIPTION_DELIVERY
    failure_reason = first_match(
        {
            "bad_command": F.col("reject_reason").isNotNull(),
            "no_connection": is_dataset & F.col("dataset_id").isNull(),
            "no_settings": F.col("audience_id").isNull(),
            "no_profile": F.col("broken").isNull(),
            "bad_profile": F.col("broken"),
        }
    )
    validated_commands = (
        with_connection(decode_commands(commands), connections)
        .join(settings.select("settings_id", "audience_id"), "settings_id", "left")
        .join(
            profiles.select("profile_id", has_incomplete_audience().alias("broken")),
            "profile_id",
            "left",
        )
        .select(
            "event_revision",
            "payload_type",
            "settings_id",
            "profile_id",
            "audience_id",
            "dataset_id",
            F.col("snapshot_id").alias("event_snapshot_id"),
            F.col("created_at").alias("commanded_at"),
            failure_reason.alias("obstacle"),
        )
    )
    outcome = F.coalesce(
        first_match(
            {
                "bad_job": ~F.col("accepted"),
                "no_command": F.col("commanded_at").isNull(),
            }
        ),
        "obstacle",
        first_match(
            {"no_snapshot_id": is_dataset & F.col("snapshot_id").isNull()}, otherwise=OK
        ),
    )
    return (
        decode_jobs(queue)
        .join(validated_commands, "event_revision", "left")
        .withColumn("outcome", outcome)
        .withColumn("audience_id", F.when(F.col("outcome") == OK, F.col("audience_id")))
        .drop("accepted", "is_retry", "obstacle")
    )


def recover_snapshot_ids(validated_jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """Recover the snapshot id and rebuild ``payload`` for jobs missing only that id. Both are null if not found.

    A snapshot event provides the id directly. A connection's backfill uses the latest snapshot that listed the
    file before the command was created.
    """
    file_key = ["dataset_id", "file_name"]
    jobs = validated_jobs.filter("outcome = 'no_snapshot_id'").withColumn(
        "moment", F.col("commanded_at")
    )
    catalogue = listings.dropna(subset=["dataset_id", "snapshot_id"]).selectExpr(
        *file_key, "file_time as moment", "struct(file_time, snapshot_id) as listed"
    )
    # As-of join: union jobs and listings into one timeline per file. On equal timestamps, jobs sort first.
    timeline = jobs.unionByName(catalogue, allowMissingColumns=True)
    return (
        with_running_max(
            timeline,
            "newest",
            F.col("listed"),
            ["moment", F.asc_nulls_last("job_id")],
            file_key,
        )
        .filter("job_id is not null")
        .withColumn(
            "snapshot_id", F.coalesce("event_snapshot_id", "newest.snapshot_id")
        )
        .withColumn("payload", F.when(F.col("snapshot_id").isNotNull(), job_payload()))
        .select("job_id", "event_revision", "file_name", "snapshot_id", "payload")
    )
