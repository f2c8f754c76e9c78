"""Jobs that show how files are split into upload batches, whether or not they are queued."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.member_fields import field_mask, schema_codes
from cohortcast.operators.batches import (
    BATCH_SIZE,
    explode_batches,
    build_file_batches,
    number_members,
    pack_blocks,
    render_batches,
)
from cohortcast.operators.members import (
    DATASET_FILE_KEY,
    SUBSCRIPTION_FILE_KEY,
    parse_line_members,
    extract_row_members,
    validate_lines,
)
from cohortcast.workspace import Source, Workspace


def batch_assignment(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Number the members of each subscription file in line order and assign each to its batch."""
    valid_lines = validate_lines(Workspace.of(spark, source).all_lines()).filter("kept")
    numbered = number_members(
        pack_blocks(valid_lines, SUBSCRIPTION_FILE_KEY, "line_no"),
        SUBSCRIPTION_FILE_KEY,
        batch_size,
    )
    return numbered.selectExpr(
        *SUBSCRIPTION_FILE_KEY,
        "member.position as line_no",
        "member_no",
        "batch_no",
        "batch_position"
    )


def batch_schemas(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report the populated fields and line range for each batch of each subscription file."""
    members = parse_line_members(Workspace.of(spark, source).all_lines())
    blocks = pack_blocks(
        members, SUBSCRIPTION_FILE_KEY, "line_no", field_mask().alias("mask")
    )
    return (
        number_members(blocks, SUBSCRIPTION_FILE_KEY, batch_size)
        .groupBy(*SUBSCRIPTION_FILE_KEY, "batch_no")
        .agg(
            schema_codes("bit_or(member.mask)"),
            F.count("*").alias("member_count"),
            F.count_if(F.col("member.mask") == 0).alias("empty_members"),
            F.min("member.position").alias("first_line_no"),
            F.max("member.position").alias("last_line_no"),
        )
    )


def batch_payloads(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build the JSON upload payload for each batch of each subscription file."""
    members = parse_line_members(Workspace.of(spark, source).all_lines())
    batches = render_batches(
        build_file_batches(members, SUBSCRIPTION_FILE_KEY, "line_no", batch_size)
    )
    return batches.select(*SUBSCRIPTION_FILE_KEY, "batch_no", "member_count", "payload")


def dataset_batch_rows(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Map each dataset record to its batch and upload row, so uploaded rows can be traced to their source records."""
    members = extract_row_members(Workspace.of(spark, source).all_records())
    return explode_batches(
        build_file_batches(members, DATASET_FILE_KEY, "row_no", batch_size)
    ).selectExpr(
        *DATASET_FILE_KEY,
        "position as row_no",
        "batch_no",
        "batch_position",
        "schema_codes",
        "row_values"
    )
