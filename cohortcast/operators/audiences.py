"""Audience membership and metrics across all commands and both file types.

``files`` is always the output of ``resolve_audience_files``, and ``members`` the output of ``union_members``.
A file can fan out to many audiences, so members are pre-aggregated per file before the join where possible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.identifiers import normalize_identifier
from cohortcast.functions.member_fields import (
    FIELD_CODES,
    FIELDS,
    IDENTIFIER_FIELDS,
    field_mask,
    hashed_fields,
)
from cohortcast.functions.outcomes import fill_null_counts, sum_columns
from cohortcast.operators.batches import (
    BATCH_SIZE,
    MEMBERS_PER_PART,
    build_audience_batches,
    has_hot_file,
    render_batches,
    with_shard,
)
from cohortcast.operators.commands import DELIVERED, CommandTable, with_connection
from cohortcast.operators.events import CONNECTION_CREATED, SUBSCRIPTION_DELIVERY
from cohortcast.operators.members import UNIFIED_FILE_KEY, unified_file_key_columns
from cohortcast.operators.skew import prepare_for_skew_join, with_running_total
from cohortcast.sources.scratch import materialize

DELIVERY_KEY = ["audience_id", "event_revision"]

# 2 ** 14 registers: a sketch of at most 16 KiB with a standard error of 0.8%.
_SKETCH_BITS = 14


def resolve_audience_files(
    commands: CommandTable,
    settings: DataFrame,
    connections: DataFrame,
    dataset_rows: DataFrame,
) -> DataFrame:
    """Map each command's files, identified by ``UNIFIED_FILE_KEY``, to their target audience.

    A connection's historical files have no snapshot id, so they are matched by file name against every
    snapshot of the dataset in ``dataset_rows``.
    """
    targets = settings.select("settings_id", "audience_id")
    audience_commands = with_connection(commands.decoded(), connections).join(
        targets, "settings_id"
    )
    snapshots = dataset_rows.selectExpr(
        "dataset_id as history_of", "file_name", "snapshot_id as found_in"
    ).distinct()
    return (
        commands.files(
            "audience_id",
            "payload_type",
            "dataset_id",
            "snapshot_id",
            decoded=audience_commands,
        )
        .withColumn(
            "history_of",
            F.when(F.col("payload_type") == CONNECTION_CREATED, F.col("dataset_id")),
        )
        .join(snapshots, ["history_of", "file_name"], "left")
        .withColumn("snapshot_id", F.coalesce("snapshot_id", "found_in"))
        .withColumns(
            unified_file_key_columns(F.col("payload_type") == SUBSCRIPTION_DELIVERY)
        )
        .selectExpr(
            *UNIFIED_FILE_KEY, *DELIVERY_KEY, "snapshot_id", "status as file_status"
        )
        .dropna(subset=UNIFIED_FILE_KEY)
    )


def join_audience_members(
    files: DataFrame, members: DataFrame, *member_columns: Column | str
) -> DataFrame:
    """Return one row per command file and member, pruning members to ``member_columns`` before the join."""
    return members.select(*UNIFIED_FILE_KEY, *member_columns).join(
        files, UNIFIED_FILE_KEY
    )


def build_member_table(files: DataFrame, members: DataFrame) -> DataFrame:
    """Return every audience's hashed members with lineage columns, sorted by audience within each partition.

    An audience with very many or very large files is split across several partitions.
    """
    lineage_columns = [
        *DELIVERY_KEY,
        "file_name",
        "snapshot_id",
        "source_no",
        "file_status",
    ]
    sharded_files = materialize(
        with_shard(
            files.withColumn("use", F.xxhash64("event_revision", *UNIFIED_FILE_KEY)),
            "use",
        )
    )
    return (
        join_audience_members(sharded_files, members, "source_no", *FIELDS)
        .repartition(
            "audience_id", "shard", F.expr(f"source_no div {MEMBERS_PER_PART}")
        )
        .sortWithinPartitions("audience_id")
        .select(*lineage_columns, *hashed_fields())
    )


def compute_field_coverage(files: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the count and share of members with each match field populated, per audience."""
    file_counts = members.groupBy(*UNIFIED_FILE_KEY).agg(
        F.count("*").alias("member_count"),
        *(F.count(field).alias(field) for field in FIELDS),
    )
    field_code_columns = [F.col(name).alias(code) for name, code in FIELD_CODES.items()]
    return (
        prepare_for_skew_join(file_counts)
        .join(files, UNIFIED_FILE_KEY)
        .groupBy("audience_id")
        .agg(*sum_columns("member_count", *FIELDS))
        .unpivot(
            ["audience_id", "member_count"],
            field_code_columns,
            "field_code",
            "filled_count",
        )
        .selectExpr(
            "audience_id",
            "field_code",
            "member_count",
            "filled_count",
            "filled_count / member_count as filled_share",
        )
    )


def reach(files: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each audience's total member count and exact distinct counts of members, emails and devices.

    Each file is joined once per audience, weighted by its number of occurrences. Members are deduplicated
    before any columns are derived, so only distinct members are expanded into email and device rows.
    """
    any_delivered = F.bool_or("delivered").alias("delivered")
    grouped_files = files.withColumn(
        "delivered", F.col("file_status") == DELIVERED
    ).groupBy(*UNIFIED_FILE_KEY, "audience_id")
    deduplicated = (
        join_audience_members(
            prepare_for_skew_join(
                grouped_files.agg(F.count("*").alias("copies"), any_delivered)
            ),
            members,
            *FIELDS,
        )
        .groupBy("audience_id", *FIELDS)
        .agg(*sum_columns("copies"), any_delivered)
        .withColumn("filled", (field_mask() > 0).cast("int"))
        .withColumns(
            {field: normalize_identifier(field) for field in IDENTIFIER_FIELDS}
        )
    )
    # Each member also emits a 'member' row; these aggregate into a single row of totals per audience.
    unpivot_expr = (
        "stack(3, 'member', '', 'email', email, 'maid', maid) as (kind, value)"
    )
    return (
        deduplicated.selectExpr(
            "audience_id",
            "copies",
            "copies * (1 - filled) as empty",
            "filled",
            "delivered",
            unpivot_expr,
        )
        .filter("value is not null")
        .groupBy("audience_id", "kind", "value")
        .agg(*sum_columns("copies", "empty", "filled"), any_delivered)
        .groupBy("audience_id")
        .agg(
            F.expr("sum(if(kind = 'member', copies, 0)) as member_count"),
            F.expr("sum(if(kind = 'member', empty, 0)) as empty_members"),
            F.expr("sum(if(kind = 'member', filled, 0)) as distinct_members"),
            F.expr("count_if(kind = 'email') as distinct_emails"),
            F.expr("count_if(kind = 'maid') as distinct_maids"),
            F.expr("count_if(kind = 'email' and delivered) as delivered_emails"),
        )
    )


def reach_sketches(files: DataFrame, members: DataFrame) -> DataFrame:
    """Return the member count and HyperLogLog sketches of emails and devices per audience and delivery."""
    file_sketches = members.groupBy(*UNIFIED_FILE_KEY).agg(
        F.count("*").alias("member_count"),
        *(
            F.hll_sketch_agg(normalize_identifier(field), _SKETCH_BITS).alias(
                f"{field}_sketch"
            )
            for field in IDENTIFIER_FIELDS
        ),
    )
    return (
        prepare_for_skew_join(file_sketches)
        .join(files, UNIFIED_FILE_KEY)
        .groupBy(*DELIVERY_KEY)
        .agg(*_sketch_merge_aggs())
    )


def _sketch_merge_aggs() -> list[Column]:
    sketch_columns = (f"{field}_sketch" for field in IDENTIFIER_FIELDS)
    return [
        *sum_columns("member_count"),
        *(F.hll_union_agg(name, True).alias(name) for name in sketch_columns),
    ]


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct emails and devices per audience and overall, using only the output of ``reach_sketches``."""
    audiences = sketches.groupBy(F.lit("audience").alias("level"), "audience_id").agg(
        *_sketch_merge_aggs()
    )
    total = sketches.select(F.lit("total"), F.lit(""), *_sketch_merge_aggs())
    # Union each sketch with itself so that the estimate does not depend on insertion order.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({field}_sketch, {field}_sketch)) as approx_{field}s"
        for field in IDENTIFIER_FIELDS
    )
    return audiences.union(total).selectExpr(
        "level", "audience_id", "member_count", *estimate_exprs
    )


def distinct_members(files: DataFrame, members: DataFrame) -> DataFrame:
    """Return each delivery's distinct, non-empty, unhashed members, with their occurrence count in ``copies``."""
    non_empty_members = join_audience_members(
        files, evaluate_once(members, "mask", field_mask()).filter("mask > 0"), *FIELDS
    )
    return non_empty_members.groupBy(*DELIVERY_KEY, *FIELDS).agg(
        F.count("*").alias("copies")
    )


def get_first_deliveries(delivery_members: DataFrame) -> DataFrame:
    """Return each audience's distinct members, hashed, with the earliest revision that included them."""
    first_deliveries = delivery_members.groupBy("audience_id", *FIELDS).agg(
        F.min("event_revision").alias("event_revision")
    )
    return first_deliveries.select(*DELIVERY_KEY, *hashed_fields())


def compute_audience_growth(
    delivery_members: DataFrame, first_deliveries: DataFrame
) -> DataFrame:
    """Compute the number of new members and the cumulative audience size for each delivery."""
    member_counts = delivery_members.groupBy(*DELIVERY_KEY).agg(
        F.sum("copies").alias("member_count"), F.count("*").alias("distinct_members")
    )
    new_member_counts = first_deliveries.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("new_members")
    )
    deliveries = member_counts.join(new_member_counts, DELIVERY_KEY, "left").select(
        *member_counts.columns, *fill_null_counts("new_members")
    )
    return with_running_total(
        deliveries,
        "audience_size",
        F.col("new_members"),
        ["event_revision"],
        ["audience_id"],
    )


def with_file_offsets(files: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Add each file's ``start`` (inclusive) and ``end`` (exclusive) offsets in its audience's member list."""
    files_with_size = files.join(
        prepare_for_skew_join(file_sizes), UNIFIED_FILE_KEY
    ).select(*UNIFIED_FILE_KEY, *DELIVERY_KEY, "size")
    order_by = ["event_revision", "file_name", "source_snapshot"]
    file_offsets = with_running_total(
        files_with_size, "end", F.col("size"), order_by, ["audience_id"]
    )
    return file_offsets.withColumn("start", F.col("end") - F.col("size"))


def regrouped_payloads(
    file_offsets: DataFrame, members: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Render each audience's full member list as batch payloads, filling batches across file boundaries."""
    single_shard_files = file_offsets.withColumn("shard", F.lit(0))
    return render_batches(
        build_audience_batches(
            members, single_shard_files, [], has_hot_file(file_offsets), batch_size
        )
    )


def get_batch_revision_ranges(
    file_offsets: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the minimum and maximum revision with members in each regrouped batch."""
    batch_no = F.explode(
        F.expr(f"sequence(start div {batch_size}, (end - 1) div {batch_size})")
    )
    return (
        file_offsets.withColumn("batch_no", batch_no)
        .groupBy("audience_id", "batch_no")
        .agg(
            F.min("event_revision").alias("first_revision"),
            F.max("event_revision").alias("last_revision"),
        )
    )
