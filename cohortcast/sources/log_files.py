"""Incrementally load folders of JSON log files as log rows, handling appends and log rotation.

The files contain no ids, so each line is assigned a unique sequential id at load time. Each load records a bookmark
per file: its line count, a digest of all lines but the last, and a hash of the last, which may be partially written.
A file that still starts with those lines is resumed after them. Otherwise it is treated as a new file.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.instants import parse_access_log_timestamp
from cohortcast.operators.skew import with_running_total
from cohortcast.sources.scratch import materialize, materialize_with_metrics
from cohortcast.sources.text_scans import read_lines

BOOKMARK_TYPE = "struct<lines: bigint, digest: bigint, last: bigint>"


class LogLoadResult(NamedTuple):
    """The new ``rows``, the loaded ``files`` with updated bookmarks, the read ``failures``, and the next unused id."""

    rows: DataFrame
    files: DataFrame
    failures: DataFrame
    next_id: int


def _compute_bookmarks(lines: DataFrame) -> DataFrame:
    """Compute each non-empty ``file``'s new ``bookmark`` and how many lines its previous one covers (``known``)."""
    agg_exprs = [
        "count(*) as lines",
        "bit_xor(hash) as digest",
        "max_by(hash, number) as last",
        "bit_xor(if(number < bookmark.lines - 1, hash, 0)) = max(bookmark.digest) as continued",
        "count_if(number < bookmark.lines - 1 or number = bookmark.lines - 1 and hash = bookmark.last) as known",
    ]
    file_stats = (
        lines.withColumn("hash", F.xxhash64("number", "line"))
        .groupBy("file")
        .agg(*map(F.expr, agg_exprs))
    )
    bookmark_expr = "struct(lines, digest ^ last as digest, last) as bookmark"
    return file_stats.selectExpr(
        "file", bookmark_expr, "if(continued, known, 0) as known"
    )


def read_log_files(
    files: DataFrame, stage: str, log_group: str, first_id: int
) -> LogLoadResult:
    """Read the lines after each listed file's nullable ``bookmark`` as ``service_logs`` rows.

    Ids are sequential from ``first_id``, ordered by path and line number. A line without a valid timestamp falls back
    to its file's modification time. A line that was partially written at the previous load is reloaded in full.
    """
    lines, failures = read_lines(
        files.selectExpr("path", "modified as ingested_at", "path as file", "bookmark")
    )
    new_line_count = F.expr("bookmark.lines - known")
    running_totals = with_running_total(
        materialize(_compute_bookmarks(lines)), "so_far", new_line_count, ["file"], []
    )
    progress, metrics = materialize_with_metrics(
        running_totals, lines=F.sum(new_line_count)
    )
    id_offsets = progress.selectExpr(
        "file", "known", f"{first_id}L + so_far - bookmark.lines as id_of_first"
    )
    new_lines = lines.join(id_offsets, "file").filter("number >= known")
    event_time = F.coalesce(
        F.try_to_timestamp("log_time"), parse_access_log_timestamp("request_time")
    )
    rows = new_lines.selectExpr(
        "*", "json_tuple(line, '@timestamp', 'requestTime') as (log_time, request_time)"
    ).select(
        (F.col("id_of_first") + F.col("number")).alias("log_id"),
        F.lit(stage).alias("stage"),
        F.lit(log_group).alias("log_group"),
        F.coalesce(event_time, "ingested_at").alias("logged_at"),
        "ingested_at",
        "line",
    )
    readable_files = files.drop("bookmark").join(
        failures.selectExpr("file as path"), "path", "left_anti"
    )
    bookmarked_files = readable_files.join(
        progress.selectExpr("file as path", "bookmark"), "path", "left"
    )
    return LogLoadResult(
        rows,
        bookmarked_files,
        failures.select("file", "failure"),
        first_id + (metrics.get("lines") or 0),
    )
