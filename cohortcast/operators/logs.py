"""Parse the JSON logs of the worker, the API and its gateway into typed rows.

Rows shipped more than once are deduplicated last, so that only the few relevant columns and rows are
shuffled. Streaming jobs apply these functions to each micro-batch (see ``streaming.first_copies``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.instants import parse_access_log_timestamp, utc_date
from cohortcast.functions.platform_errors import error_class, next_delay_ms
from cohortcast.functions.strict_json import parse_json
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.commands import COMMAND_FILE_KEY, DELIVERED, FAILED

# The stage that the command, queue and settings tables belong to.
MAIN_STAGE = "prod"

# The worker's log messages.
HEARTBEAT = "event consumer heartbeat"
REPORT_MARKER = ". revision="
_DELIVERY_RESULT_PATTERN = r"delivery (success|failed)\. revision=(\d+) file=(.*)"
_SETTINGS_STORED_PATTERN = r"settings stored\. id=(\S+) audience=(\S+)"
_BATCH_POSTED_PATTERN = r"posting (\d{1,9}) members to audience (\S+)"
_REQUEST_FAILED_PATTERN = r"platform request failed\. retries=(\d{1,9}) body=(.*)"

_WORKER_LOG_FIELDS = ["level", "logger_name", "message", "stack_trace"]
_ACCESS_LOG_FIELDS = [
    "requestId",
    "ip",
    "requestTime",
    "httpMethod",
    "resourcePath",
    "protocol",
    "status",
    "responseLength",
]


def _with_parsed_entry(logs: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``entry``, a struct of the given string fields. It is null unless the line is a JSON object."""
    parsed, line = parse_json(logs, "line")
    return evaluate_once(parsed, "entry", line.members(dict.fromkeys(fields, "string")))


def may_contain(substring: str) -> Column:
    """Build a cheap prefilter that avoids parsing most lines. Only a \\u escape can hide a plain-text substring."""
    return F.col("line").contains(substring) | F.col("line").contains("\\u")


def records(logs: DataFrame) -> DataFrame:
    """Parse worker and API log rows. All parsed fields are null if the line is not a JSON object."""
    entries = _with_parsed_entry(
        logs.filter("log_group in ('worker', 'api')"), _WORKER_LOG_FIELDS
    )
    columns = [
        "log_id",
        "stage",
        "log_group",
        "logged_at",
        "entry is not null as is_json",
        "entry.*",
    ]
    return entries.selectExpr(*columns).distinct()


def error_records(logs: DataFrame) -> DataFrame:
    """Return the records whose level is exactly ERROR."""
    entries = _with_parsed_entry(
        logs.filter("log_group in ('worker', 'api')").filter(may_contain("ERROR")),
        _WORKER_LOG_FIELDS,
    )
    errors = entries.filter("entry.level = 'ERROR'").dropDuplicates(
        ["log_id", "logged_at"]
    )
    return errors.select("log_id", "stage", "log_group", "logged_at", "entry.*").drop(
        "level"
    )


def requests(logs: DataFrame, *columns: str) -> DataFrame:
    """Parse gateway access logs, optionally selecting ``columns``. A ``-`` means unknown and becomes null."""

    def null_if_unknown(field: str) -> Column:
        return F.nullif(F.col(f"entry.{field}"), F.lit("-"))

    def null_if_not_numeric(field: str) -> Column:
        return F.regexp_substr(F.col(f"entry.{field}"), F.lit(r"\A\d{1,9}\z"))

    entries = _with_parsed_entry(
        logs.filter("log_group = 'access'"), _ACCESS_LOG_FIELDS
    ).filter("entry is not null")
    typed = entries.select(
        "log_id",
        "logged_at",
        "ingested_at",
        "stage",
        null_if_unknown("requestId").alias("request_id"),
        null_if_unknown("ip").alias("ip"),
        parse_access_log_timestamp("entry.requestTime").alias("request_time"),
        null_if_unknown("httpMethod").alias("http_method"),
        null_if_unknown("resourcePath").alias("resource_path"),
        null_if_unknown("protocol").alias("protocol"),
        null_if_not_numeric("status").cast("int").alias("status"),
        null_if_not_numeric("responseLength").cast("bigint").alias("response_length"),
    )
    projected = (
        typed.select("log_id", "logged_at", *columns)
        if columns
        else typed.drop("logged_at", "ingested_at")
    )
    return projected.distinct()


def _parse_worker_messages(logs: DataFrame, substring: str) -> DataFrame:
    return _with_parsed_entry(
        logs.filter("log_group = 'worker'").filter(may_contain(substring)), ["message"]
    )


def _extract_matching_messages(
    logs: DataFrame, substring: str, pattern: str, *group_names: str
) -> DataFrame:
    """Extract capture groups from worker messages that fully match ``pattern``, which must contain ``substring``."""
    anchored_pattern = rf"(?s)\A{pattern}\z"
    message = F.col("entry.message")
    captures = (
        F.regexp_extract(message, anchored_pattern, index).alias(name)
        for index, name in enumerate(group_names, 1)
    )
    matches = _parse_worker_messages(logs, substring).filter(
        message.rlike(anchored_pattern)
    )
    return matches.select("log_id", "stage", "logged_at", *captures).distinct()


def heartbeats(logs: DataFrame, *columns: str) -> DataFrame:
    """Return the event consumer's heartbeat records, with any additional ``columns``."""
    heartbeat_logs = _parse_worker_messages(logs, HEARTBEAT).filter(
        F.col("entry.message").contains(HEARTBEAT)
    )
    return heartbeat_logs.select("log_id", "stage", "logged_at", *columns).distinct()


def parse_delivery_reports(logs: DataFrame, stage: str = MAIN_STAGE) -> DataFrame:
    """Parse the logged result of each file delivery attempt."""
    stage_logs = logs.filter(F.col("stage") == stage)
    reports = _extract_matching_messages(
        stage_logs,
        REPORT_MARKER,
        _DELIVERY_RESULT_PATTERN,
        "result",
        "revision",
        "file_name",
    )
    typed_exprs = [
        "try_cast(revision as bigint) as event_revision",
        "file_name",
        "result = 'failed' as failed",
    ]
    return reports.selectExpr("log_id", "logged_at", *typed_exprs).filter(
        "event_revision is not null"
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each file's report counts and the ``status`` of its latest report, by log time and then log id."""
    latest = F.max(F.struct("logged_at", "log_id", "failed"))
    return reports.groupBy(*COMMAND_FILE_KEY).agg(
        F.when(latest["failed"], FAILED).otherwise(DELIVERED).alias("status"),
        F.count("*").alias("report_count"),
        F.count_if("failed").alias("failure_count"),
        latest["logged_at"].alias("last_report_at"),
        latest["log_id"].alias("last_log_id"),
    )


def parse_settings_assignments(logs: DataFrame, stage: str = MAIN_STAGE) -> DataFrame:
    """Parse the logged assignments of an audience to a settings key."""
    stage_logs = logs.filter(F.col("stage") == stage)
    return _extract_matching_messages(
        stage_logs,
        "settings stored",
        _SETTINGS_STORED_PATTERN,
        "settings_id",
        "audience_id",
    )


def count_daily_posts(logs: DataFrame) -> DataFrame:
    """Count the batches and members posted per stage, audience and UTC day."""
    size = F.col("size").cast("bigint")
    return (
        _extract_matching_messages(
            logs, "members to audience", _BATCH_POSTED_PATTERN, "size", "audience_id"
        )
        .groupBy("stage", "audience_id", utc_date("logged_at").alias("day"))
        .agg(
            F.count("*").alias("post_count"),
            F.sum(size).alias("member_count"),
            F.count_if(size >= BATCH_SIZE).alias("full_batches"),
            F.min(size).alias("smallest_batch"),
        )
    )


def parse_platform_failures(logs: DataFrame) -> DataFrame:
    """Return each failed platform request with its error class and the backoff delay before its next retry."""
    failures, body = parse_json(
        _extract_matching_messages(
            logs, "platform request failed", _REQUEST_FAILED_PATTERN, "retries", "body"
        ),
        "body",
    )
    code = F.col("error_code")
    retries = F.col("retries").cast("bigint")
    return failures.withColumn("error_code", body["error"]["code"].integer()).select(
        "log_id",
        "stage",
        retries.alias("retries"),
        code,
        error_class(code).alias("error_class"),
        next_delay_ms(code, retries).alias("next_delay_ms"),
    )
