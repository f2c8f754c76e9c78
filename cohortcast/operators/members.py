"""Convert person records from subscription and dataset files into members."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.instants import parse_iso_timestamp_to_date, utc_date
from cohortcast.functions.member_fields import FIELDS, plaintext_fields
from cohortcast.functions.strict_json import parse_json
from cohortcast.sources.schemas import RECORD_FIELDS

SUBSCRIPTION = "subscription"
DATASET = "dataset"

SUBSCRIPTION_FILE_KEY = ["event_revision", "file_name"]
DATASET_FILE_KEY = ["dataset_id", "snapshot_id", "file_name"]
# Non-null composite key for subscription and dataset files, so that both can share one join or shuffle.
UNIFIED_FILE_KEY = ["source_id", "source_snapshot", "file_name", "source"]

_LINE_FIELDS = RECORD_FIELDS | {"birthdate": "string"}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kept`` flag that is true when ``line`` is strict JSON and therefore produces a member."""
    parsed, line = parse_json(lines, "line")
    return parsed.select(*lines.columns, line.is_valid().alias("kept"))


def parse_line_members(
    lines: DataFrame, *extra_cols: Column, envelope: str | None = "data"
) -> DataFrame:
    """Parse each strict JSON ``line`` into a plaintext member, passing the other columns through.

    The record is nested under the key ``envelope``, or is at the top level if that is None. A field of the wrong
    type becomes null without affecting the others; a line without a record produces an empty member.
    ``extra_cols`` are additional columns to compute from the record fields.
    """
    parsed, line = parse_json(lines, "line", drop_invalid=True)
    record = line[envelope] if envelope else line
    records = parsed.select("*", F.inline(F.array(record.members(_LINE_FIELDS))))
    with_birth_fields = records.withColumns(
        {
            "_date": parse_iso_timestamp_to_date("birthdate"),
            "_year": record["birth_year"].integer("birth_year"),
        }
    )
    return with_birth_fields.select(
        *(name for name in lines.columns if name != "line"),
        *plaintext_fields("_date", "_year"),
        *extra_cols,
    )


def extract_row_members(rows: DataFrame) -> DataFrame:
    """Convert each typed record into a plaintext member, passing non-record columns through."""
    passthrough_cols = [name for name in rows.columns if name not in RECORD_FIELDS]
    return rows.withColumn("_date", utc_date("birthdate")).select(
        *passthrough_cols, *plaintext_fields("_date", "birth_year")
    )


def unified_file_key_columns(is_subscription: Column) -> dict[str, Column]:
    """Derive the ``UNIFIED_FILE_KEY`` columns, except ``file_name``, from a row's subscription and dataset ids."""
    return {
        "source_id": F.when(is_subscription, F.col("event_revision")).otherwise(
            F.col("dataset_id")
        ),
        "source_snapshot": F.when(is_subscription, 0).otherwise(F.col("snapshot_id")),
        "source": F.when(is_subscription, SUBSCRIPTION).otherwise(DATASET),
    }


def union_members(lines: DataFrame | None, rows: DataFrame | None) -> DataFrame:
    """Union the plaintext members of either or both sources, keyed by ``UNIFIED_FILE_KEY`` and ``source_no``."""
    member_dfs = []
    if lines is not None:
        key_exprs = [
            "event_revision",
            "0L",
            "file_name",
            f"'{SUBSCRIPTION}'",
            "line_no",
        ]
        member_dfs.append(parse_line_members(lines).selectExpr(*key_exprs, *FIELDS))
    if rows is not None:
        member_dfs.append(
            extract_row_members(rows).selectExpr(
                *DATASET_FILE_KEY, f"'{DATASET}'", "row_no", *FIELDS
            )
        )
    return reduce(DataFrame.union, member_dfs).toDF(
        *UNIFIED_FILE_KEY, "source_no", *FIELDS
    )
