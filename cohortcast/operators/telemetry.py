"""Worker log generation, using the message formats and schema that ``operators.logs`` parses.

An *entry* has a ``level`` and a ``message``. Entries with the same ``subject`` get increasing ids by ``order``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.instants import format_iso_timestamp
from cohortcast.operators.commands import COMMAND_FILE_KEY, FAILED
from cohortcast.operators.logs import HEARTBEAT

# The low bits of a log id hold the partition id, so tasks can generate unique ids without coordination.
_PARTITION_BITS = 20
# monotonically_increasing_id() stores the row index within the partition in its low bits.
_ROW_MASK = 2**33 - 1


def _entry(
    level: Column, message: Column, subject: Column, order: Column
) -> list[Column]:
    return [
        level.alias("level"),
        message.alias("message"),
        subject.alias("subject"),
        order.alias("order"),
    ]


def heartbeat(spark: SparkSession) -> DataFrame:
    """Build the event consumer's heartbeat log entry."""
    return spark.range(0, 1, numPartitions=1).select(
        *_entry(F.lit("INFO"), F.lit(HEARTBEAT), F.col("id"), F.col("id"))
    )


def build_delivery_log_entries(batches: DataFrame, results: DataFrame) -> DataFrame:
    """Build one upload entry per batch and one delivery report per job that references a file.

    Each file's reports are ordered by job, with the latest last.
    """
    upload_message = F.format_string(
        "posting %s members to audience %s", "member_count", "audience_id"
    )
    uploads = batches.select(
        *_entry(
            F.lit("INFO"),
            upload_message,
            F.xxhash64("job_id", "batch_no"),
            F.col("job_id"),
        )
    )
    is_failed = F.col("status") == FAILED
    level = F.when(is_failed, "ERROR").otherwise("INFO")
    outcome = F.when(is_failed, "failed").otherwise("success")
    report_message = F.format_string(
        "delivery %s. revision=%s file=%s", outcome, *COMMAND_FILE_KEY
    )
    reports = results.filter("event_revision is not null")
    return uploads.union(
        reports.select(
            *_entry(
                level, report_message, F.xxhash64(*COMMAND_FILE_KEY), F.col("job_id")
            )
        )
    )


def build_log_rows(
    entries: DataFrame, stage: str, now: datetime, first_id: int
) -> DataFrame:
    """Convert entries to ``service_logs`` rows with unique ids no lower than ``first_id``."""
    row_bits = F.shiftleft(
        F.monotonically_increasing_id().bitwiseAND(_ROW_MASK), _PARTITION_BITS
    )
    fields = [
        format_iso_timestamp("logged_at").alias("@timestamp"),
        "message",
        F.lit("cohortcast").alias("logger_name"),
    ]
    return (
        entries.repartition("subject")
        .sortWithinPartitions("subject", "order", "message")
        .withColumn("logged_at", F.lit(now))
        .select(
            (row_bits + F.spark_partition_id() + first_id).alias("log_id"),
            F.lit(stage).alias("stage"),
            F.lit("worker").alias("log_group"),
            "logged_at",
            F.col("logged_at").alias("ingested_at"),
            F.to_json(F.struct(*fields, "level")).alias("line"),
        )
    )
