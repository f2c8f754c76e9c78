"""Split files of any size into ordered upload batches.

No task has to hold a whole file. Members are first grouped into *blocks* of adjacent positions. A
running sum over the block sizes alone gives each block the offset of its first member in the file.
Blocks are then sliced at batch boundaries, and the slices of each batch are concatenated. Members are
parsed once and shuffled twice in unhashed form; they are hashed only when a batch is rendered.

The blocks are read twice, for their sizes and for their members. Both reads reuse one shuffle as long
as no filter is pushed down to just one of them, so the offsets are wrapped in ``with_optimizer_barrier``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.barriers import with_optimizer_barrier
from cohortcast.functions.member_fields import (
    FIELD_CODES,
    FIELDS,
    IDENTIFIER_FIELDS,
    field_mask,
    header_codes,
    schema_codes,
    format_upload_row,
    upload_rows,
)
from cohortcast.operators.members import UNIFIED_FILE_KEY
from cohortcast.operators.skew import prepare_for_skew_join, with_group_aggregates

# Maximum number of members that the platform accepts in one request.
BATCH_SIZE = 10_000

# A block spans 2 ** 13 positions. Positions are unique within a file, so this also caps the block size.
_BLOCK_BITS = 13
# Per-task write limits for one audience: the number of files, and the number of members from each.
FILES_PER_SHARD = 50
MEMBERS_PER_PART = 50_000
_HOT_FILE_USES = 1000
_ROWS_SHA256 = "sha2(concat_ws(chr(10), transform(data, row -> concat_ws(',', row))), 256) as rows_sha256"


def pack_blocks(
    rows: DataFrame, file_key: list[str], position_col: str, *content: Column | str
) -> DataFrame:
    """Group rows by file and ``block`` into ``members``, an unordered array of position and content structs."""
    key = [*file_key, position_col]
    # Apply the null filters that downstream joins would infer, so all consumers of the blocks reuse one shuffle.
    non_null_rows = rows.filter(" and ".join(f"{name} is not null" for name in key))
    block = F.coalesce(F.shiftright(position_col, _BLOCK_BITS), F.lit(0)).alias("block")
    member = F.struct(F.col(position_col).alias("position"), *content)
    return non_null_rows.groupBy(*file_key, block).agg(
        F.collect_list(member).alias("members")
    )


def pack_member_blocks(
    members: DataFrame, file_key: list[str], position_col: str
) -> DataFrame:
    """Pack unhashed members into blocks, keeping all fields and adding each member's field ``mask``."""
    return pack_blocks(
        members, file_key, position_col, field_mask().alias("mask"), *FIELDS
    )


def compute_block_offsets(blocks: DataFrame, file_key: list[str]) -> DataFrame:
    """Compute each block's ``offset``: the number of members that precede it in the file."""
    preceding_window = (
        Window.partitionBy(*file_key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = blocks.select(*file_key, "block", F.size("members").alias("size"))
    offsets = sizes.select(
        *file_key,
        "block",
        F.zeroifnull(F.sum("size").over(preceding_window)).alias("offset"),
    )
    return with_optimizer_barrier(offsets)


def _join_block_offsets(
    blocks: DataFrame, offsets: DataFrame, file_key: list[str]
) -> DataFrame:
    # Shuffle the offsets to match the blocks' partitioning. The hint is needed as Spark underestimates the blocks' size.
    sorted_blocks = blocks.withColumn("members", F.sort_array("members"))
    return sorted_blocks.join(
        with_optimizer_barrier(offsets).hint("shuffle_hash"), [*file_key, "block"]
    )


def number_members(
    blocks: DataFrame, file_key: list[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per ``member``, with its ``member_no``, ``batch_no`` and ``batch_position`` in the file."""
    offset_blocks = _join_block_offsets(
        blocks, compute_block_offsets(blocks, file_key), file_key
    )
    members = offset_blocks.select(
        *file_key, "offset", F.posexplode("members").alias("index", "member")
    )
    return members.selectExpr(
        *file_key,
        "member",
        "offset + index as member_no",
        f"(offset + index) div {batch_size} as batch_no",
        f"(offset + index) % {batch_size} as batch_position",
    )


def _slice_blocks(
    offset_blocks: DataFrame, columns: list[str], batch_size: int
) -> DataFrame:
    """Split blocks at batch boundaries using their offsets, giving one ``slice`` per block and ``batch_no``."""
    batch_numbers = f"explode(sequence(offset div {batch_size}, (offset + size(members) - 1) div {batch_size})) as batch_no"
    slice_start = f"greatest(batch_no * {batch_size} - offset, 0)"
    members = f"slice(members, int({slice_start} + 1), int((batch_no + 1) * {batch_size} - offset - {slice_start}))"
    return offset_blocks.selectExpr("*", batch_numbers).selectExpr(
        *columns, "batch_no", f"struct(offset, {members} as members) as slice"
    )


def _assemble_batches(slices: DataFrame, key: list[str]) -> DataFrame:
    sorted_members = F.expr(
        "flatten(sort_array(collect_list(slice)).members) as members"
    )
    return slices.groupBy(*key, "batch_no").agg(sorted_members)


def build_file_batches(
    members: DataFrame,
    file_key: list[str],
    position_col: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the sorted, unhashed ``members`` per file and ``batch_no``. Only a file's last batch may be partial."""
    blocks = pack_member_blocks(members, file_key, position_col)
    offset_blocks = _join_block_offsets(
        blocks, compute_block_offsets(blocks, file_key), file_key
    )
    return _assemble_batches(
        _slice_blocks(offset_blocks, file_key, batch_size), file_key
    )


def with_shard(file_uses: DataFrame, id_col: str) -> DataFrame:
    """Add ``shard``, which splits the files sent to one audience into groups of about ``FILES_PER_SHARD``."""
    with_counts = with_group_aggregates(
        file_uses, ["audience_id"], id_col, _uses=(F.sum, F.lit(1))
    )
    return with_counts.selectExpr(
        *file_uses.columns,
        f"pmod(xxhash64({id_col}), ceil(_uses / {FILES_PER_SHARD})) as shard",
    )


def has_hot_file(file_uses: DataFrame) -> bool:
    """Return whether any file is a hot key, with too many uses for a single task. Triggers a Spark job."""
    return (
        not file_uses.groupBy(*UNIFIED_FILE_KEY)
        .count()
        .filter(f"count > {_HOT_FILE_USES}")
        .isEmpty()
    )


def build_audience_batches(
    members: DataFrame,
    file_uses: DataFrame,
    list_key: list[str],
    is_skewed: bool,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build batches, clustered by audience, for member lists composed of files.

    Each row of ``file_uses`` assigns the file ``UNIFIED_FILE_KEY`` to the list ``list_key`` of an
    ``audience_id`` and ``shard``, at member offset ``start``. Files and lists are many-to-many. On disk,
    an audience is one contiguous run per shard and part, so filters can locate it using Parquet
    statistics; a partition directory per audience would create millions of small files.
    """
    key = ["audience_id", "shard", *list_key]
    file_key = ["source_id", "file"]
    # Constant key columns would be optimized out of the join, which then would not match the blocks' partitioning.
    members, file_uses = (
        df.withColumn("file", F.struct(*UNIFIED_FILE_KEY[1:]))
        for df in (members, file_uses)
    )
    blocks = pack_member_blocks(members, file_key, "source_no")
    offsets = compute_block_offsets(blocks, file_key)
    offsets = (prepare_for_skew_join(offsets) if is_skewed else offsets).join(
        file_uses, file_key
    )
    offsets = offsets.selectExpr(
        *dict.fromkeys([*file_key, *key]), "block", "start + offset as offset"
    )
    if is_skewed:
        # Salt the join: replicate each block across tasks first, so each handles a subset of its lists.
        offsets = offsets.withColumn(
            "copy", F.pmod(F.xxhash64(*key, "offset"), F.lit(_HOT_FILE_USES))
        )
        blocks = _join_block_offsets(
            blocks, offsets.select(*file_key, "block", "copy").distinct(), file_key
        )
        file_key = [*file_key, "copy"]
    slices = _slice_blocks(
        _join_block_offsets(blocks, offsets, file_key), key, batch_size
    )
    parts = slices.selectExpr(
        "*", f"batch_no * {batch_size} div {MEMBERS_PER_PART} as part"
    )
    batches = _assemble_batches(
        parts.repartition("audience_id", "shard", "part"), [*key, "part"]
    )
    return batches.sortWithinPartitions(*key, "batch_no").drop("shard", "part")


def build_contiguous_batches(
    members: DataFrame, file_uses: DataFrame, list_key: list[str], batch_size: int
) -> DataFrame:
    """Fast path of ``build_audience_batches`` for single-file lists whose ``source_no`` is contiguous from 0.

    Each member's batch can then be computed at read time. As long as ``file_uses`` is a materialized table small
    enough for Spark to broadcast, members are shuffled only once.
    """
    key = ["audience_id", "shard", *list_key]
    member = F.struct(
        F.col("source_no").alias("position"), field_mask().alias("mask"), *FIELDS
    ).alias("member")
    joined = members.select(
        *UNIFIED_FILE_KEY, member, F.expr(f"source_no div {batch_size} as batch_no")
    ).join(file_uses, UNIFIED_FILE_KEY)
    parts = joined.selectExpr(
        "*", f"batch_no * {batch_size} div {MEMBERS_PER_PART} as part"
    )
    sorted_members = F.sort_array(F.collect_list("member")).alias("members")
    batches = (
        parts.repartition("audience_id", "shard", "part")
        .groupBy(*key, "part", "batch_no")
        .agg(sorted_members)
    )
    return batches.sortWithinPartitions(*key, "batch_no").drop("shard", "part")


def _with_batch_mask(batches: DataFrame) -> DataFrame:
    """Add ``field_mask``, a bitmask of the fields populated for at least one member of the batch."""
    return batches.withColumn(
        "field_mask",
        F.expr("aggregate(array_distinct(members.mask), 0, (a, b) -> a | b)"),
    )


def render_batches(batches: DataFrame) -> DataFrame:
    """Replace ``members`` with the hashed JSON ``payload`` and its summary statistics.

    ``rows_sha256`` is a checksum of the data rows (values joined by commas, rows by line feeds), so that
    two uploads can be compared without reading their payloads.
    """
    encoded = _with_batch_mask(batches).withColumn(
        "data", upload_rows("members", "field_mask")
    )
    return encoded.select(
        *(name for name in batches.columns if name != "members"),
        F.expr("bigint(size(members)) as member_count"),
        *(
            F.expr(f"bigint(size(array_compact(members.{name}))) as {name}_count")
            for name in IDENTIFIER_FIELDS
        ),
        "field_mask",
        schema_codes("field_mask"),
        F.expr(_ROWS_SHA256),
        F.to_json(F.struct(header_codes("field_mask").alias("schema"), "data")).alias(
            "payload"
        ),
    )


def describe_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each ``payload`` with the statistics of ``render_batches``, computed from its JSON alone."""
    parsed = F.from_json(
        "payload",
        "schema array<string>, data array<array<string>>",
        {"mode": "FAILFAST"},
    )
    field_positions = {
        name: f"int(array_position(schema, '{code}'))"
        for name, code in FIELD_CODES.items()
    }
    count_template = (
        "bigint(size(filter(data, row -> get(row, {} - 1) != ''))) as {}_count"
    )
    return payloads.select("*", F.inline(F.array(parsed))).selectExpr(
        *payloads.drop("payload").columns,
        "bigint(size(data)) as member_count",
        *(
            count_template.format(field_positions[name], name)
            for name in IDENTIFIER_FIELDS
        ),
        " + ".join(
            f"if({pos} > 0, {1 << bit}, 0)"
            for bit, pos in enumerate(field_positions.values())
        )
        + " as field_mask",
        _ROWS_SHA256,
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Return one row per batch member, with its ``position`` in the file and its upload row as text."""
    key = [name for name in batches.columns if name != "members"]
    rows = _with_batch_mask(batches).selectExpr(
        *key, "field_mask", "posexplode(members) as (index, member)"
    )
    return rows.select(
        *key,
        "member.position",
        F.expr("bigint(index) as batch_position"),
        schema_codes("field_mask"),
        format_upload_row("member", "field_mask").alias("row_values"),
    )
