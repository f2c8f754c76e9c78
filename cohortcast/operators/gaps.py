"""Audit connections against their dataset catalogues to find undelivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.instants import parse_iso_timestamp
from cohortcast.functions.outcomes import first_match, is_true, fill_null_counts
from cohortcast.functions.strict_json import parse_json
from cohortcast.operators.commands import (
    DELIVERED,
    FAILED,
    FILE_STATUSES,
    PENDING,
    CommandTable,
)
from cohortcast.operators.events import CONNECTION_CREATED, SNAPSHOT_APPENDED
from cohortcast.operators.members import DATASET_FILE_KEY
from cohortcast.operators.skew import join_many_to_many, prepare_for_skew_join
from cohortcast.sources.scratch import materialize

_CONNECTION_FILE_KEY = ["connection_id", "dataset_id", "file_name"]


def _get_tracked_files(commands: CommandTable, connections: DataFrame) -> DataFrame:
    """Return the files of dataset commands. A backfill covers listings strictly before ``until``, its event time."""
    parsed, payload = parse_json(
        commands.decoded().filter("connection_id is not null"), "payload"
    )
    timestamped = parsed.withColumn("stamp", payload["metadata"]["timestamp"].string())
    timestamped = timestamped.withColumn(
        "until", parse_iso_timestamp("stamp", round_up=True)
    )
    joined = timestamped.join(
        connections.select("connection_id", "dataset_id"), "connection_id"
    )
    return commands.files(
        "connection_id",
        "dataset_id",
        "payload_type",
        "snapshot_id",
        "until",
        decoded=joined,
    )


def find_undelivered_files(
    commands: CommandTable, connections: DataFrame, listings: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return each decoded connection's undelivered files: ``pending``, ``failed``, or ``untracked`` by any command.

    A connection with historical data enabled should receive the whole catalogue. Any other should receive files
    no older than the earliest file covered by its own commands. Commands are first aggregated to one row per
    connection and file, so duplicate events and file names that recur in every snapshot cause no join fan-out.
    """
    listings_by_file = listings.dropna(subset=DATASET_FILE_KEY).groupBy(
        *DATASET_FILE_KEY
    )
    catalogue = materialize(listings_by_file.agg(F.min("file_time").alias("file_time")))
    tracked = materialize(_get_tracked_files(commands, connections))
    has_status = {status: F.col("status") == status for status in FILE_STATUSES}
    snapshots = (
        tracked.filter(F.col("payload_type") == SNAPSHOT_APPENDED)
        .groupBy(*_CONNECTION_FILE_KEY, "snapshot_id")
        .agg(
            *(
                F.bool_or(condition).alias(status)
                for status, condition in has_status.items()
            )
        )
    )
    backfills = prepare_for_skew_join(
        tracked.filter(F.col("payload_type") == CONNECTION_CREATED)
        .groupBy(*_CONNECTION_FILE_KEY)
        .agg(
            *(
                F.max(F.when(condition, F.col("until"))).alias(f"{status}_until")
                for status, condition in has_status.items()
            )
        )
    )

    def is_in_backfill(status: str) -> Column:
        return is_true(F.col("file_time") < F.col(f"{status}_until"))

    earliest_listings = prepare_for_skew_join(
        catalogue.groupBy("dataset_id", "file_name").agg(
            F.min("file_time").alias("file_time")
        )
    )
    backfill_files = backfills.join(earliest_listings, _CONNECTION_FILE_KEY[1:]).filter(
        F.greatest(*map(is_in_backfill, FILE_STATUSES))
    )
    covered = backfill_files.unionByName(
        snapshots.join(catalogue, DATASET_FILE_KEY), allowMissingColumns=True
    )
    start_times = covered.groupBy("connection_id").agg(
        F.min("file_time").alias("since")
    )
    history_enabled = is_true("quick.historical_data_enabled")
    eligible_connections = connections.join(
        start_times, "connection_id", "left"
    ).filter(history_enabled | F.col("since").isNotNull())
    state = first_match(
        {s: is_true(s) | is_in_backfill(s) for s in (DELIVERED, PENDING, FAILED)},
        "untracked",
    )
    row_counts = prepare_for_skew_join(
        rows.groupBy(*DATASET_FILE_KEY).agg(F.count("*").alias("row_count"))
    )
    return (
        join_many_to_many(
            eligible_connections,
            catalogue,
            "dataset_id",
            ["connection_id"],
            DATASET_FILE_KEY,
        )
        .filter(history_enabled | (F.col("file_time") >= F.col("since")))
        .join(snapshots, [*_CONNECTION_FILE_KEY, "snapshot_id"], "left")
        .join(backfills, _CONNECTION_FILE_KEY, "left")
        .withColumn("state", state)
        .filter(F.col("state") != DELIVERED)
        .join(row_counts, DATASET_FILE_KEY, "left")
        .select(
            "connection_id",
            *DATASET_FILE_KEY,
            "file_time",
            "state",
            *fill_null_counts("row_count"),
        )
    )
