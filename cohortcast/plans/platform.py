"""Jobs that write to the ad platform through a caller-provided transport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import is_true
from cohortcast.operators import delivery
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.platform import Transport, create_audiences, post_batches
from cohortcast.operators.settings import PLANNED_PREFIX, get_pending_audience_plans
from cohortcast.plans.delivery import (
    ALL_FILE_KINDS,
    load_validated_queue,
    finish_jobs,
    load_delivery_inputs,
)
from cohortcast.workspace import Source, Workspace


def _with_encrypted_token(workspace: Workspace, df: DataFrame, how: str) -> DataFrame:
    return df.join(
        workspace.table("stored_profiles").select("profile_id", "token_encrypted"),
        "profile_id",
        how,
    )


def platform_upload(
    spark: SparkSession,
    source: Source,
    *,
    transport: Transport,
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Process the queue by posting batches to the platform instead of writing them to storage.

    Transient errors are retried. A batch that is ultimately rejected, or whose transport raises, fails only its
    own job and file. Every batch is recorded in ``upload_receipts``. Jobs whose audience is only
    planned stay queued until it is created. Returns each job's result, counting only accepted batches.
    """
    workspace = Workspace.of(spark, source)
    ready_jobs = load_validated_queue(workspace).filter(
        ~is_true(F.col("audience_id").startswith(PLANNED_PREFIX))
    )
    validated_jobs, lines, rows = load_delivery_inputs(
        workspace, _with_encrypted_token(workspace, ready_jobs, "left"), ALL_FILE_KINDS
    )
    payloads = delivery.build_job_payloads(
        validated_jobs, lines, rows, "token_encrypted", batch_size=batch_size
    )
    receipts = workspace.store.stage(
        "upload_receipts", post_batches(payloads, transport)
    )
    first_failure = F.concat(F.lit("upload_"), F.min_by("refusal", "batch_no")).alias(
        "failure"
    )
    job_failures = (
        receipts.frame.filter("refusal is not null")
        .groupBy("job_id")
        .agg(first_failure)
    )
    accepted_batches = receipts.frame.filter("refusal is null")
    validated_jobs = delivery.mark_jobs_failed(validated_jobs, job_failures, ["job_id"])
    return finish_jobs(
        workspace, validated_jobs, accepted_batches, {"upload_receipts": receipts}
    )


def planned_audience_creation(
    spark: SparkSession, source: Source, *, transport: Transport
) -> DataFrame:
    """Create the audiences planned by the event consumer and update their settings with the new audience ids.

    Every request is recorded in ``creation_receipts``, which is returned. An audience that the platform
    rejects stays planned and is retried on the next run.
    """
    workspace = Workspace.of(spark, source)
    store = workspace.store
    settings = workspace.table("delivery_settings")
    pending_plans = get_pending_audience_plans(
        store.output("audiences_to_create"), settings
    )
    receipts = store.stage(
        "creation_receipts",
        create_audiences(
            _with_encrypted_token(workspace, pending_plans, "inner"), transport
        ),
    )
    created_audiences = receipts.frame.filter("audience_id is not null").select(
        "settings_id", "audience_id"
    )
    now = F.lit(workspace.now())
    updated_settings = (
        settings.drop("audience_id")
        .join(created_audiences, "settings_id")
        .withColumn("updated_at", now)
    )
    upserts = {
        "delivery_settings": updated_settings.select(*settings.columns),
        "created_audiences": created_audiences,
    }
    return store.commit(upsert=upserts, append={"creation_receipts": receipts})[
        "creation_receipts"
    ]
