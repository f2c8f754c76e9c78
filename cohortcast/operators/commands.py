"""The command table: one row per consumed event, with the status of each of its files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.canonical_json import canonical_json
from cohortcast.functions.outcomes import first_match, fill_null_counts
from cohortcast.functions.strict_json import parse_json
from cohortcast.operators.events import with_event_ids
from cohortcast.operators.skew import join_optional
from cohortcast.sources.state import VERSION_COLUMN

PENDING, DELIVERED, FAILED = FILE_STATUSES = ("pending", "delivered", "failed")
FILE_COUNT_COLUMNS = [f"{status}_files" for status in FILE_STATUSES]

# A status either lists the command's files or records why the whole command failed.
PROCESSING_FILES = "processing_files"
INVALID_TOKEN = "invalid_token"
FAILURE_TYPES = (INVALID_TOKEN, "audience_creation_failed")

COMMAND_FILE_KEY = ["event_revision", "file_name"]
COMMAND_COLUMNS = [
    "event_revision",
    "payload",
    "settings_id",
    "status",
    "created_at",
    "updated_at",
]
# Placeholder status for a command whose files are stored as separate rows.
EMPTY_FILES_STATUS = f'{{"files":{{}},"type":"{PROCESSING_FILES}"}}'


def decode_commands(commands: DataFrame) -> DataFrame:
    """Add typed event and status columns, which are all null for a command with a ``reject_reason``.

    ``files`` maps the file names in the status JSON to their statuses, and is null for a failure status.
    It can be large, so drop it before joining commands to anything that has many rows per command.
    """
    parsed, event = parse_json(commands, "payload")
    parsed, status = parse_json(parsed, "status", depth=1)
    trace = status["stack_trace"]
    status_fields = F.struct(
        status["type"].string().alias("type"),
        status.texts("files").alias("files"),
        status["details"].string().alias("details"),
        trace.string().alias("stack_trace"),
        trace.is_absent().alias("no_trace"),
    )
    parsed = evaluate_once(parsed, "payload_type", event["payload_type"].string())
    parsed = evaluate_once(
        with_event_ids(parsed, event["payload"]), "_status", status_fields
    )

    is_processing = F.col("_status.type") == PROCESSING_FILES
    is_failure = F.col("_status.type").isin(*FAILURE_TYPES)
    # A lambda would exclude this step from whole-stage codegen, costing two extra copies of each full row.
    file_statuses_valid = (
        F.array_size(
            F.array_except(F.map_values("_status.files"), F.lit(list(FILE_STATUSES)))
        )
        == 0
    )
    details_valid = F.expr(
        "_status.details is not null and (_status.no_trace or _status.stack_trace is not null)"
    )
    status_valid = (is_processing & file_statuses_valid) | (is_failure & details_valid)
    reject_reason = (
        F.when(F.col("ids").isNull(), "bad_event")
        .when(status_valid, None)
        .otherwise("bad_status")
    )
    typed_cols = {
        "payload_type": F.col("payload_type"),
        **{
            name: F.col(f"ids.{name}")
            for name in (
                "profile_id",
                "subscription_id",
                "connection_id",
                "snapshot_id",
            )
        },
        "status_type": F.col("_status.type"),
        "files": F.when(is_processing, F.col("_status.files")),
        "details": F.when(is_failure, F.col("_status.details")),
        "stack_trace": F.when(is_failure, F.col("_status.stack_trace")),
    }
    is_valid = F.col("reject_reason").isNull()
    return evaluate_once(parsed, "reject_reason", reject_reason).select(
        *commands.columns,
        "reject_reason",
        *(F.when(is_valid, value).alias(name) for name, value in typed_cols.items()),
    )


def with_connection(decoded: DataFrame, connections: DataFrame) -> DataFrame:
    """Enrich dataset commands with their connection's ``profile_id`` and ``dataset_id``, null if it is missing."""
    connection_lookup = connections.selectExpr(
        "connection_id", "profile_id as connected_profile_id", "dataset_id"
    )
    return (
        join_optional(decoded, connection_lookup, "connection_id", "event_revision")
        .withColumn("profile_id", F.coalesce("profile_id", "connected_profile_id"))
        .drop("connected_profile_id")
    )


def _status_json_agg() -> Column:
    """Aggregate a command's files into its status JSON, skipping null file names."""
    entries = F.collect_list(
        F.when(F.col("file_name").isNotNull(), F.struct("file_name", "status"))
    )
    return canonical_json(
        files=F.map_from_entries(F.sort_array(entries)), type=F.lit(PROCESSING_FILES)
    )


@dataclass(frozen=True)
class CommandTable:
    """The command table in its storage layout, which avoids collecting all files of a command in one place.

    A command's files are those in the status JSON of its row in ``heads``, plus the ``listed`` rows written by the
    same commit, which start as pending. Among the job ``results`` since then, the newest job sets a file's status,
    regardless of completion order. Results never add files. Replaying an event writes a new head, resetting its state.

    Methods that take ``decoded`` expect the result of ``decoded()``, which the caller has filtered or joined.
    """

    heads: DataFrame
    listed: DataFrame | None = None
    results: DataFrame | None = None

    def decoded(self) -> DataFrame:
        return decode_commands(self.heads)

    def accepted(self) -> DataFrame:
        """Return the decoded commands whose event and status are valid."""
        return self.decoded().filter("reject_reason is null")

    def files(self, *columns: str, decoded: DataFrame | None = None) -> DataFrame:
        """Return one row per file of each valid command, with its ``status`` and the given command columns."""
        return self._files(
            self.decoded() if decoded is None else decoded, *columns
        ).drop("stored")

    def _files(self, decoded: DataFrame, *columns: str) -> DataFrame:
        """Return the rows of ``files`` plus ``stored``, the status before any job result is applied."""
        head_cols = ["event_revision", VERSION_COLUMN, *columns]
        files = decoded.select(
            *head_cols, F.explode("files").alias("file_name", "stored")
        )
        if self.listed is not None:
            parent_commands = decoded.filter(
                (F.col("status") == EMPTY_FILES_STATUS)
                & F.col("reject_reason").isNull()
            ).select(*head_cols)
            listed = self.listed.join(
                parent_commands, ["event_revision", VERSION_COLUMN]
            ).withColumn("stored", F.lit(PENDING))
            files = files.unionByName(listed)
        status = F.col("stored")
        if self.results is not None:
            # Fall back to the last written result when the newest job's result predates the head.
            orderings = {
                "last": (VERSION_COLUMN, "job_id"),
                "newest": ("job_id", VERSION_COLUMN),
            }
            latest_results = (
                F.max(F.struct(*order_cols, "status")).alias(name)
                for name, order_cols in orderings.items()
            )
            files = files.join(
                self.results.groupBy(*COMMAND_FILE_KEY).agg(*latest_results),
                COMMAND_FILE_KEY,
                "left",
            )
            for result in map(F.col, orderings):
                status = F.when(
                    result[VERSION_COLUMN] >= F.col(VERSION_COLUMN), result["status"]
                ).otherwise(status)
        return files.select(
            *COMMAND_FILE_KEY, status.alias("status"), *columns, "stored"
        )

    def with_file_counts(self, decoded: DataFrame | None = None) -> DataFrame:
        """Replace ``files`` with ``FILE_COUNT_COLUMNS`` in ``decoded``, which defaults to the valid commands."""
        decoded = self.accepted() if decoded is None else decoded
        count_cols = dict(zip(FILE_STATUSES, FILE_COUNT_COLUMNS))
        if self.listed is None and self.results is None:
            # All files are stored inline in their command's row, so no shuffle is needed.
            count_template = "coalesce(bigint(array_size(filter(map_values(files), s -> s = '{}'))), 0)"
            counts = (
                F.expr(count_template.format(status)).alias(name)
                for status, name in count_cols.items()
            )
            return decoded.select("*", F.inline(F.array(F.struct(*counts)))).drop(
                "files"
            )
        counts = (
            F.count_if(F.col("status") == status).alias(name)
            for status, name in count_cols.items()
        )
        file_counts = self.files().groupBy("event_revision").agg(*counts)
        commands = decoded.drop("files")
        return commands.join(file_counts, "event_revision", "left").select(
            *commands.columns, *fill_null_counts(*FILE_COUNT_COLUMNS)
        )

    def rendered(self) -> DataFrame:
        """Denormalize each command's file statuses into its status JSON, for readers that need that format."""
        heads = self.heads.drop(VERSION_COLUMN)
        if self.listed is None and self.results is None:
            return heads
        # Include listed files in the JSON even when a malformed stored event makes the command invalid.
        decoded = self.decoded().withColumns(
            {
                "as_rows": F.col("status") == EMPTY_FILES_STATUS,
                "reject_reason": F.lit(None),
            }
        )
        is_stale = F.bool_or(F.col("as_rows") | (F.col("status") != F.col("stored")))
        status_json = F.when(is_stale, _status_json_agg()).alias("text")
        updates = (
            self._files(decoded, "as_rows").groupBy("event_revision").agg(status_json)
        )
        current = heads.join(updates, "event_revision", "left").withColumn(
            "status", F.coalesce("text", "status")
        )
        return current.select(*heads.columns)

    def statuses_after(self, reports: DataFrame) -> DataFrame:
        """Return the ``status`` JSON and ``changed_files`` of each command that lists files, after applying reports.

        ``reports`` has at most one ``status`` per revision and file name. It never adds a file.
        """
        # A placeholder row with a null file name ensures that a command with no files still gets an empty status.
        placeholders = (
            self.decoded()
            .filter(F.col("status_type") == PROCESSING_FILES)
            .select("event_revision")
        )
        return (
            self.files()
            .withColumnRenamed("status", "old_status")
            .join(reports.select(*COMMAND_FILE_KEY, "status"), COMMAND_FILE_KEY, "left")
            .withColumn("changed", F.col("status") != F.col("old_status"))
            .withColumn("status", F.coalesce("status", "old_status"))
            .unionByName(placeholders, allowMissingColumns=True)
            .groupBy("event_revision")
            .agg(
                _status_json_agg().alias("status"),
                F.count_if("changed").alias("changed_files"),
            )
        )


def with_statuses(commands: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the commands that have a match in ``statuses``, with only their ``status`` updated."""
    updates = statuses.select("event_revision", "status")
    return (
        commands.drop("status").join(updates, "event_revision").select(*COMMAND_COLUMNS)
    )


def merge_commands(
    existing: DataFrame, incoming: DataFrame, now: datetime, how: str = "full"
) -> DataFrame:
    """Upsert ``incoming`` commands and label each row with its ``action``.

    An existing revision takes only the incoming status; its payload, settings and creation time are preserved.
    """
    updates = incoming.selectExpr(
        "event_revision", "struct(payload, settings_id, status) as new"
    )
    is_unchanged = F.col("new").isNull()
    return existing.join(updates, "event_revision", how).select(
        "event_revision",
        first_match(
            {"kept": is_unchanged, "inserted": F.col("created_at").isNull()}, "updated"
        ).alias("action"),
        F.coalesce("payload", "new.payload").alias("payload"),
        F.coalesce("settings_id", "new.settings_id").alias("settings_id"),
        F.coalesce("new.status", "status").alias("status"),
        F.coalesce("created_at", F.lit(now)).alias("created_at"),
        F.when(is_unchanged, F.col("updated_at"))
        .otherwise(F.lit(now))
        .alias("updated_at"),
    )


def get_command_upserts(
    existing: DataFrame, incoming: DataFrame, now: datetime
) -> DataFrame:
    """Return only the rows that ``merge_commands`` inserts or updates, ready to be written."""
    return merge_commands(existing, incoming, now, "right").drop("action")


def build_invalid_token_statuses(
    commands: CommandTable, connections: DataFrame, invalid_profiles: DataFrame
) -> DataFrame:
    """Build a failure ``status`` and ``dropped_files`` for each command with pending files and an invalid profile."""
    failure_status = canonical_json(
        type=F.lit(INVALID_TOKEN), details=F.lit("token no longer valid")
    )
    return (
        with_connection(
            commands.with_file_counts().filter("pending_files > 0"), connections
        )
        .join(invalid_profiles, "profile_id", "left_semi")
        .select(
            "event_revision",
            failure_status.alias("status"),
            F.expr(" + ".join(FILE_COUNT_COLUMNS)).alias("dropped_files"),
        )
    )
