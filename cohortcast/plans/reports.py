"""Operational reports on deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import failure_model, gaps, progress
from cohortcast.operators.accounts import extract_custom_audiences
from cohortcast.operators.commands import CommandTable
from cohortcast.operators.events import decode_connections
from cohortcast.operators.jobs import decode_jobs
from cohortcast.operators.logs import parse_delivery_reports
from cohortcast.operators.profiles import with_token_status
from cohortcast.sources.scratch import materialize
from cohortcast.workspace import Source, Workspace


def _load_commands_and_jobs(
    spark: SparkSession, source: Source
) -> tuple[CommandTable, DataFrame]:
    workspace = Workspace.of(spark, source)
    return workspace.commands(), decode_jobs(workspace.table("job_queue"))


def _load_profiles(workspace: Workspace) -> DataFrame:
    return with_token_status(*workspace.tables("stored_profiles", "api_objects"))


def delivery_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Report the delivery progress of each command."""
    return progress.compute_command_progress(*_load_commands_and_jobs(spark, source))


def queue_status_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the queue with the file statuses to find missing, duplicate, redundant and orphaned jobs."""
    return progress.reconcile_file_statuses(*_load_commands_and_jobs(spark, source))


def queue_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Report each recipient's backlog and queue position, including the backfill jobs that the metrics omit."""
    return progress.backlog(*_load_commands_and_jobs(spark, source))


def connection_delivery_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List each connection's undelivered dataset files, including those that no command tracks."""
    workspace = Workspace.of(spark, source)
    connections, listings = workspace.tables("dataset_connections", "file_listings")
    records = workspace.all_records()
    return gaps.find_undelivered_files(
        workspace.commands(),
        materialize(decode_connections(connections)),
        listings,
        records,
    )


def expired_token_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List the customers who must reauthorise, with the deliveries blocked by their invalid tokens."""
    workspace = Workspace.of(spark, source)
    return progress.compute_invalid_token_impact(
        workspace.commands(),
        workspace.table("dataset_connections"),
        _load_profiles(workspace),
    )


def company_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report deliveries and their failure rate per company, kind and day, with company totals and a grand total."""
    workspace = Workspace.of(spark, source)
    return progress.build_company_report(
        workspace.commands(),
        *workspace.tables("dataset_connections", "stored_profiles")
    )


def delivery_latency(
    spark: SparkSession, source: Source, *, stage: str | None = None
) -> DataFrame:
    """Report each file's latency from its command to its first successful delivery, and its failed attempts."""
    workspace = Workspace.of(spark, source, stage)
    reports = materialize(
        parse_delivery_reports(workspace.table("service_logs"), workspace.stage)
    )
    return progress.compute_file_latencies(workspace.commands(), reports)


def delivery_latency_quantiles(
    spark: SparkSession, source: Source, *, stage: str | None = None
) -> DataFrame:
    """Report the approximate median and tail delivery latency per kind and day."""
    return progress.compute_latency_quantiles(
        delivery_latency(spark, source, stage=stage)
    )


def delivery_failure_model(
    spark: SparkSession, source: Source, *, retrain: bool = True
) -> DataFrame:
    """Train a delivery failure model on finished files and score every file, including pending ones.

    The model is stored in the ``failure_model`` state table and reused when ``retrain`` is false.
    """
    workspace = Workspace.of(spark, source)
    connections, settings, api_objects, listings = workspace.tables(
        "dataset_connections", "delivery_settings", "api_objects", "file_listings"
    )
    features = materialize(
        failure_model.build_file_features(
            workspace.commands(),
            connections,
            _load_profiles(workspace),
            settings,
            extract_custom_audiences(api_objects),
            listings,
        )
    )
    if retrain or workspace.table("failure_model") is None:
        workspace.store.commit(replace={"failure_model": failure_model.train(features)})
    return failure_model.score(features, workspace.table("failure_model"))
