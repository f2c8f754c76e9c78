"""Jobs that transform delivery files into hashed audience members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.member_fields import hashed_fields, resolve_identifier_source
from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators.members import (
    DATASET_FILE_KEY,
    SUBSCRIPTION_FILE_KEY,
    parse_line_members,
    extract_row_members,
    validate_lines,
)
from cohortcast.sources.delivery_files import read_dataset_folder
from cohortcast.sources.json_lines import export_line, split_export_lines
from cohortcast.workspace import Source, Workspace

_LINE_KEY = [*SUBSCRIPTION_FILE_KEY, "line_no"]
_ROW_KEY = [*DATASET_FILE_KEY, "row_no"]


def _load_line_members(spark: SparkSession, source: Source) -> DataFrame:
    return parse_line_members(Workspace.of(spark, source).all_lines())


def line_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Count each file's valid and invalid lines, and write the invalid ones to ``quarantined_lines``."""
    workspace = Workspace.of(spark, source)
    lines = workspace.all_lines()
    quarantined = workspace.store.replace(
        "quarantined_lines", validate_lines(lines).filter("not kept").drop("kept")
    )
    quarantine_stats = quarantined.groupBy(*SUBSCRIPTION_FILE_KEY).agg(
        F.count("*").alias("dropped"), F.min("line_no").alias("first_dropped_line")
    )
    valid_count = (F.col("line_count") - F.zeroifnull("dropped")).alias("kept")
    return (
        lines.groupBy(*SUBSCRIPTION_FILE_KEY)
        .agg(F.count("*").alias("line_count"))
        .join(quarantine_stats, SUBSCRIPTION_FILE_KEY, "left")
        .select(
            *SUBSCRIPTION_FILE_KEY,
            "line_count",
            valid_count,
            *fill_null_counts("dropped"),
            "first_dropped_line"
        )
    )


def member_birth_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hashed day, month and year of birth of each subscription record."""
    return _load_line_members(spark, source).select(
        *_LINE_KEY, *hashed_fields("birth_day", "birth_month", "birth_year")
    )


def member_name_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hashed country, names, initial and gender of each subscription record."""
    fields = hashed_fields(
        "country", "first_name", "first_name_initial", "gender", "last_name"
    )
    return _load_line_members(spark, source).select(*_LINE_KEY, *fields)


def member_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hashed email and device id of each subscription record, with their source fields."""
    lines = Workspace.of(spark, source).all_lines()
    members = parse_line_members(
        lines, resolve_identifier_source("email"), resolve_identifier_source("maid")
    )
    return members.select(*_LINE_KEY, "email", "email_source", "maid", "maid_source")


def subscription_members(spark: SparkSession, source: Source) -> DataFrame:
    """Write one hashed member per valid line of the subscription files to ``subscription_members``."""
    workspace = Workspace.of(spark, source)
    members = _load_line_members(spark, workspace).select(*_LINE_KEY, *hashed_fields())
    return workspace.store.replace("subscription_members", members)


def dataset_members(spark: SparkSession, source: Source) -> DataFrame:
    """Write one hashed member per record of the dataset files to ``dataset_members``."""
    workspace = Workspace.of(spark, source)
    members = extract_row_members(workspace.all_records()).select(
        *_ROW_KEY, *hashed_fields()
    )
    return workspace.store.replace("dataset_members", members)


def mixed_schema_ingest(
    spark: SparkSession, source: Source, *, folder: str
) -> DataFrame:
    """Write one hashed member per record of all Parquet files under ``folder`` to ``ingested_members``.

    The files may have different schemas: a missing or mistyped field does not affect the rest of the record.
    Files that cannot be read as Parquet are listed in ``unreadable_files``.
    """
    workspace = Workspace.of(spark, source)
    rows, failures = read_dataset_folder(spark, folder)
    members = extract_row_members(rows).select(*_ROW_KEY, *hashed_fields())
    outputs = workspace.store.commit(
        replace={"ingested_members": members}, append={"unreadable_files": failures}
    )
    return outputs["ingested_members"]


def dataset_json_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the dataset files as JSON lines to ``dataset_json``, for consumers that cannot read Parquet.

    When the output is read in file name order, each source file's records are contiguous and in row order.
    Members parsed from the exported lines are written to ``dataset_json_members`` and match those
    extracted from the typed files. Returns one record per exported line.
    """
    workspace = Workspace.of(spark, source)
    sorted_records = (
        workspace.all_records()
        .repartitionByRange(*_ROW_KEY)
        .sortWithinPartitions(*_ROW_KEY)
    )
    exported = workspace.store.stage(
        "dataset_json", sorted_records.select(export_line().alias("line")), "text"
    )
    members = parse_line_members(
        split_export_lines(exported.frame), envelope=None
    ).select(*_ROW_KEY, *hashed_fields())
    outputs = workspace.store.commit(
        replace={"dataset_json": exported, "dataset_json_members": members}
    )
    return split_export_lines(outputs["dataset_json"])
