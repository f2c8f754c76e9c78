"""Build upload payloads from checked jobs, and aggregate the payloads into job and file results."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.member_fields import schema_codes
from cohortcast.functions.outcomes import fill_null_counts, sum_columns
from cohortcast.operators.batches import (
    BATCH_SIZE,
    build_audience_batches,
    build_contiguous_batches,
    has_hot_file,
    render_batches,
    with_shard,
)
from cohortcast.operators.commands import COMMAND_FILE_KEY, DELIVERED, FAILED
from cohortcast.operators.events import SUBSCRIPTION_DELIVERY
from cohortcast.operators.jobs import OK
from cohortcast.operators.members import (
    DATASET,
    DATASET_FILE_KEY,
    SUBSCRIPTION,
    SUBSCRIPTION_FILE_KEY,
    union_members,
    unified_file_key_columns,
)
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.sources.scratch import materialize

FILE_KEYS = {SUBSCRIPTION: SUBSCRIPTION_FILE_KEY, DATASET: DATASET_FILE_KEY}
SENT_COUNT_COLUMNS = ["batch_count", "member_count", "email_count", "maid_count"]
_JOB_COLUMNS = ["job_id", "event_revision", *DATASET_FILE_KEY]
_KEY_SLICES = 64


def is_valid_job(source_type: str) -> Column:
    """Return a predicate for jobs that passed validation and reference a file of this source type."""
    return (F.col("outcome") == OK) & (
        (F.col("payload_type") == SUBSCRIPTION_DELIVERY)
        == (source_type == SUBSCRIPTION)
    )


def get_required_files(checked_jobs: DataFrame, source_type: str) -> DataFrame:
    """Return the file key of each valid job of this source type."""
    return checked_jobs.filter(is_valid_job(source_type)).select(
        *FILE_KEYS[source_type]
    )


def build_key_range_filter(files: DataFrame, key: str, low: int, high: int) -> Column:
    """Build a range filter covering every integer ``key`` in ``files``, from ``low`` to ``high``, skipping wide gaps.

    The key range is split into a fixed number of buckets, so the filter stays small regardless of the file count.
    """
    bucket_width = (high - low) // _KEY_SLICES + 1
    ranges = []
    for _, start, end in sorted(
        files.groupBy(F.expr(f"{key} div {bucket_width}"))
        .agg(F.min(key), F.max(key))
        .collect()
    ):
        if ranges and start - ranges[-1][1] <= bucket_width:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return reduce(or_, (F.col(key).between(start, end) for start, end in ranges))


def build_job_payloads(
    checked_jobs: DataFrame,
    lines: DataFrame | None,
    rows: DataFrame | None,
    *passthrough_cols: str,
    batch_size: int = BATCH_SIZE,
    gapless_rows: bool = False,
) -> DataFrame:
    """Build one payload per valid job and batch, clustered by audience and keyed by (``job_id``, ``batch_no``).

    Only the files of valid jobs are parsed, and each only once, regardless of how many jobs reference it.
    ``passthrough_cols`` names additional job columns to keep. Set ``gapless_rows`` only if ``row_no`` is each
    row's index in its file; this saves a shuffle.
    """
    file_key_cols = unified_file_key_columns(
        F.col("payload_type") == SUBSCRIPTION_DELIVERY
    )
    valid_jobs = checked_jobs.filter(F.col("outcome") == OK).withColumns(
        file_key_cols | {"start": F.lit(0)}
    )
    is_skewed = has_hot_file(valid_jobs)

    def filter_to_required_files(
        content: DataFrame | None, source_type: str
    ) -> DataFrame | None:
        files = get_required_files(checked_jobs, source_type)
        required_files = prepare_for_skew_join(files.distinct()) if is_skewed else files
        return (
            None
            if content is None
            else content.join(required_files, files.columns, "left_semi")
        )

    lines = filter_to_required_files(lines, SUBSCRIPTION)
    rows = filter_to_required_files(rows, DATASET)
    file_uses = with_shard(valid_jobs, "job_id")
    key = [*_JOB_COLUMNS, *passthrough_cols]
    batches = []
    if gapless_rows and rows is not None and not is_skewed:
        file_uses = materialize(file_uses)
        batches.append(
            build_contiguous_batches(
                union_members(None, rows), file_uses, key, batch_size
            )
        )
        rows = None
    if lines is not None or rows is not None:
        batches.append(
            build_audience_batches(
                union_members(lines, rows), file_uses, key, is_skewed, batch_size
            )
        )
    return render_batches(reduce(DataFrame.unionByName, batches))


def mark_jobs_failed(
    checked_jobs: DataFrame, failures: DataFrame, key: list[str]
) -> DataFrame:
    """Set the outcome of each valid job that matches a row of ``failures`` to that row's ``failure``."""
    failure = F.when(F.col("outcome") == OK, F.col("failure"))
    joined = checked_jobs.join(failures.select(*key, "failure"), key, "left")
    return joined.withColumn("outcome", F.coalesce(failure, "outcome")).select(
        *checked_jobs.columns
    )


def job_results(checked_jobs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per job with its outcome, derived status and payload statistics."""
    payload_stats = payloads.groupBy("job_id").agg(
        F.count("*").alias("batch_count"),
        *sum_columns(*SENT_COUNT_COLUMNS[1:]),
        F.bit_or("field_mask").alias("field_mask"),
    )
    return checked_jobs.join(payload_stats, "job_id", "left").select(
        "job_id",
        *COMMAND_FILE_KEY,
        "settings_id",
        "outcome",
        F.when(F.col("outcome") == OK, DELIVERED).otherwise(FAILED).alias("status"),
        *fill_null_counts(*SENT_COUNT_COLUMNS),
        schema_codes("field_mask"),
    )


def build_publication_report(
    checked_jobs: DataFrame, lines: DataFrame, published: DataFrame
) -> DataFrame:
    """Report each job's outcome, its count of non-empty lines that yielded no member, and its published batches."""
    ordered_hashes = F.expr(
        "array_join(sort_array(collect_list(struct(batch_no, rows_sha256))).rows_sha256, ',') as hashes"
    )
    batch_stats = published.groupBy("job_id").agg(
        F.count("*").alias("batch_count"), *sum_columns("member_count"), ordered_hashes
    )
    line_counts = (
        lines.filter("line != ''")
        .groupBy(*SUBSCRIPTION_FILE_KEY)
        .agg(F.count("*").alias("filled"))
    )
    job_line_counts = checked_jobs.filter(is_valid_job(SUBSCRIPTION)).join(
        prepare_for_skew_join(line_counts), SUBSCRIPTION_FILE_KEY
    )
    joined = checked_jobs.join(
        job_line_counts.select("job_id", "filled"), "job_id", "left"
    ).join(batch_stats, "job_id", "left")
    return joined.select(
        *(
            "job_id",
            "outcome",
            F.expr("zeroifnull(filled - zeroifnull(member_count)) as dropped_lines"),
        ),
        *(
            *fill_null_counts("batch_count", "member_count"),
            F.expr("nvl(hashes, '') as batch_hashes"),
        ),
    )


def aggregate_file_results(results: DataFrame) -> DataFrame:
    """Aggregate job results by revision and file name. The latest job sets the status; counts cover all jobs."""
    return results.groupBy(*COMMAND_FILE_KEY).agg(
        F.when(F.max_by(F.col("outcome") == OK, "job_id"), DELIVERED)
        .otherwise(FAILED)
        .alias("status"),
        F.count("*").alias("job_count"),
        *sum_columns("batch_count", "member_count"),
    )


def aggregate_revision_results(results: DataFrame) -> DataFrame:
    """Aggregate job results by revision, excluding malformed jobs that have no revision."""
    return (
        results.filter("event_revision is not null")
        .groupBy("event_revision", "settings_id")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if(F.col("status") == DELIVERED).alias("delivered_jobs"),
            F.count_if(F.col("status") == FAILED).alias("failed_jobs"),
            *sum_columns(*SENT_COUNT_COLUMNS),
        )
    )
