"""Delivery jobs that depend on storage layout: writing payload files, and reading partitioned and bucketed tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import delivery
from cohortcast.operators.batches import BATCH_SIZE, describe_payloads
from cohortcast.operators.jobs import OK
from cohortcast.plans.delivery import (
    ALL_FILE_KINDS,
    load_validated_queue,
    finish_jobs,
    load_delivery_inputs,
    process_jobs,
)
from cohortcast.plans.queue import validate_queue, load_current_queue
from cohortcast.sources import layouts
from cohortcast.sources.payload_files import publish_payloads, published_payloads
from cohortcast.sources.scratch import materialize, scratch_folder
from cohortcast.workspace import Source, Workspace


def raw_file_delivery(
    spark: SparkSession,
    source: Source,
    *,
    payload_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Process the queue from the sellers' raw files, write one payload file per batch, and report on each job.

    Input is read from the workspace's ``subscription_dir`` and ``dataset_dir``, or from its tables if those are unset.
    A missing or unreadable file fails only its own jobs. Batches go to ``payload_dir``, by default ``payload_files``
    in the state directory. Rerun an interrupted run with the same ``batch_size`` to write the missing batches.

    Results and the report, which is also appended to ``publication_reports``, are derived from the published files.
    """
    workspace = Workspace.of(spark, source)
    output_dir = payload_dir or f"{workspace.store.state_dir}/payload_files"
    validated_jobs, lines, rows = load_delivery_inputs(
        workspace, load_validated_queue(workspace), ALL_FILE_KINDS
    )
    gapless = bool(workspace.dataset_dir)
    publish_payloads(
        delivery.build_job_payloads(
            validated_jobs, lines, rows, batch_size=batch_size, gapless_rows=gapless
        ),
        output_dir,
    )
    deliverable_jobs = validated_jobs.filter(validated_jobs["outcome"] == OK).select(
        "job_id", "audience_id"
    )
    published_batches = materialize(
        describe_payloads(published_payloads(deliverable_jobs, output_dir)).join(
            deliverable_jobs, "job_id"
        )
    )
    report = workspace.store.stage(
        "publication_reports",
        delivery.build_publication_report(validated_jobs, lines, published_batches),
    )
    finish_jobs(
        workspace, validated_jobs, published_batches, {"publication_reports": report}
    )
    return report.frame


def arranged_delivery(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int = layouts.NUM_BUCKETS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Process the queue from partitioned content and bucketed lookup tables, and return each job's result.

    Scans are pruned to the partitions and buckets the queued jobs reference. If the workspace has no ``layout_dir``,
    a layout is first built on scratch storage, so it can be tested before the inputs are landed in it.
    """
    workspace = Workspace.of(spark, source)
    if not workspace.layout:
        layout = layouts.TableLayout(spark, scratch_folder(spark))
        for table_name in layouts.TABLES:
            layout.append(table_name, workspace.input(table_name), buckets)
        workspace.layout = layout
    jobs = materialize(load_current_queue(workspace))
    results = process_jobs(
        workspace, validate_queue(workspace, jobs), batch_size=batch_size, jobs=jobs
    ).results
    return results.select(
        "job_id", "outcome", "status", "batch_count", "member_count", "schema_codes"
    )
