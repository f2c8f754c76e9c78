"""Sort-based exact deduplication using only Spark expressions.

1. A byte-weighted sample gives *boundaries* that range-partition the corpus into equally sized ranges.
2. Every text is shuffled to its range, where Spark's external sort makes equal texts adjacent.
3. Each text is compared in full with the previous one. The first row of each *run* of equal texts is kept.

A boundary is a text's byte prefix followed by two hashes used only as tie-breakers: the text hash separates
texts that share a prefix, and the id hash separates duplicates of one text. Large groups therefore cannot
skew a range, and boundaries stay short regardless of text length. Runs split by a boundary, up to two per
range, are merged again by comparing their texts. Equality is never decided by a hash.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.sources.scratch import materialize, materialize_with_metrics, release

RANGE_BYTES = 32 << 20
# Caps the boundaries, which every task holds, at 2.5 MiB. Beyond this limit, ranges grow and their sorts spill.
MAX_RANGES = 1 << 16

_LEAD_BYTES, _HASH_BYTES = 24, 8
_TEXT_KEY_BYTES = _LEAD_BYTES + _HASH_BYTES
_KEY_BYTES = _TEXT_KEY_BYTES + _HASH_BYTES
_BYTES_PER_SAMPLE = 1 << 14
_SAMPLES_PER_RANGE = 16
# Per-row sort overhead, excluding the text.
_ROW_BYTES = 128

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _rows(
    docs: DataFrame,
    doc_id: str,
    text: str,
    normalise: Normaliser,
    passthrough_cols: list[str],
) -> DataFrame:
    """Select the ``id``, the normalised text as binary ``content``, and ``passthrough_cols`` as a ``carried`` struct."""
    content = F.coalesce(normalise(F.coalesce(text, F.lit(""))), F.lit("")).cast(
        "binary"
    )
    columns = (
        F.col("`{}`".format(name.replace("`", "``"))) for name in passthrough_cols
    )
    return docs.select(
        F.col(doc_id).alias("id"),
        content.alias("content"),
        F.struct(*columns).alias("carried"),
    )


def _key() -> Column:
    """Build a row's range partitioning key, which is ``_KEY_BYTES`` bytes long."""
    hashes = (
        F.unhex(F.lpad(F.hex(F.xxhash64(name)), 2 * _HASH_BYTES, "0"))
        for name in ("content", "id")
    )
    return F.concat(F.rpad("content", _LEAD_BYTES, F.lit(b"\0")), *hashes)


def _compute_range_boundaries(df: DataFrame, range_bytes: int) -> list[bytes]:
    """Return fewer than ``MAX_RANGES`` sorted keys, about ``range_bytes`` apart or closer to avoid idle tasks."""
    stride = max(1, min(_BYTES_PER_SAMPLE, range_bytes // _SAMPLES_PER_RANGE))
    # Sample a row once per ``stride`` bytes, so that long texts are weighted by their size.
    row_bytes = F.octet_length("content").cast("long") + _ROW_BYTES
    sample_weight = F.floor(
        (F.pmod(F.xxhash64("id", row_bytes), F.lit(stride)) + row_bytes) / stride
    )
    weighted_keys = df.filter(sample_weight > 0).select(
        _key().alias("key"), sample_weight.alias("draws")
    )
    sample, metrics = materialize_with_metrics(
        weighted_keys, draws=F.zeroifnull(F.sum("draws"))
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        MAX_RANGES, max(shuffle_partitions, metrics["draws"] * stride // range_bytes)
    )
    downsample_factor = max(1, metrics["draws"] // (num_ranges * _SAMPLES_PER_RANGE))
    exploded = sample.selectExpr("key", "explode(sequence(1, draws)) as draw")
    keys = sorted(
        bytes(row.key)
        for row in exploded.filter(
            f"pmod(xxhash64(draw, key), {downsample_factor}) = 0"
        ).collect()
    )
    release(sample)
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _assign_ranges(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Add each row's ``range`` by binary search, and a ``cut`` flag if a boundary falls within its duplicate group."""
    packed_boundaries = F.lit(b"".join(boundaries))
    key = F.col("key")

    def get_boundary(index: Column, width: int) -> Column:
        return F.when(
            index.between(1, len(boundaries)),
            F.substring(packed_boundaries, (index - 1) * _KEY_BYTES + 1, width),
        )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            get_boundary(index + step, _KEY_BYTES) <= key, index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    assigned_df = evaluate_once(
        evaluate_once(df, "key", _key()),
        "range",
        F.aggregate(steps, F.lit(0), advance_search),
    )
    range_bounds = [
        get_boundary(F.col("range") + offset, _TEXT_KEY_BYTES) for offset in (0, 1)
    ]
    return assigned_df.withColumn(
        "cut", F.substring(key, 1, _TEXT_KEY_BYTES).isin(range_bounds)
    ).drop("key")


def _sort_within_ranges(
    df: DataFrame, keep: KeepStrategy, range_bytes: int
) -> DataFrame:
    """Sort each range, adding the row number as ``place`` and flagging the first row of each run as ``opens``.

    ``content`` is retained only for the first row of a run split by a boundary.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    boundaries = _compute_range_boundaries(df, range_bytes)
    id_order = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    is_run_start = ~F.lag("content").over(range_window).eqNullSafe(F.col("content"))
    return (
        _assign_ranges(df, boundaries)
        .repartitionById(len(boundaries) + 1, "range")
        .withColumns(
            {"place": F.row_number().over(range_window), "opens": is_run_start}
        )
        .withColumn("content", F.when(F.col("opens") & F.col("cut"), F.col("content")))
        .drop("cut")
    )


def _with_group_stats(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Add the group-wide ``keep_id`` and ``group_size``, and a ``kept`` flag, to each row of the materialized runs."""
    agg_fn = F.min if keep == "smallest" else F.max
    # Null ids rank last under either strategy.
    rank = F.struct(F.col("id").isNull() == (keep == "smallest"), "id", "range")
    split_runs = F.collect_list(F.struct("range", "run")).alias("pieces")
    merged_runs = (
        runs.filter("content is not null")
        .groupBy("content")
        .agg(
            agg_fn(rank).alias("winner"),
            F.sum("run_size").alias("whole_size"),
            split_runs,
        )
        .select(F.inline("pieces"), "winner", "whole_size")
    )
    # Safe to broadcast: a boundary splits one group, giving two small rows for each of at most MAX_RANGES.
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "carried",
        F.coalesce("winner.id", "run_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (
            F.col("opens") & (F.coalesce("winner.range", "range") == F.col("range"))
        ).alias("kept"),
    )


def exact_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size`` and ``kept`` added and the text column dropped.

    Rows form a group if their full texts are byte-identical after ``normalise``; null text is treated as empty.
    Exactly one row per group is ``kept``: the one with the smallest or largest id, according to ``keep``. Identical
    rows all count and ties are broken arbitrarily. A null id is kept only if the group has no other id. Existing
    columns with the new names are replaced, and empty input produces no rows. The texts are shuffled once and
    never materialized.
    """
    added_cols = ["keep_id", "group_size", "kept"]
    content_df = _rows(
        docs, doc_id, text, normalise, docs.drop(text, *added_cols).columns
    )
    run_start = F.max(F.when(F.col("opens"), F.col("place"))).over(
        Window.partitionBy("range").orderBy("place")
    )
    run_window = Window.partitionBy("range", "run")
    runs = (
        _sort_within_ranges(content_df, keep, range_bytes)
        .withColumn("run", run_start)
        .withColumns(
            {
                "run_id": F.max(F.when(F.col("opens"), F.col("id"))).over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )
    return _with_group_stats(materialize(runs), keep).select("carried.*", *added_cols)


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, unchanged. Full rows are sorted to avoid a join back."""
    first_rows = _sort_within_ranges(
        _rows(docs, doc_id, text, normalise, docs.columns), keep, range_bytes
    ).filter("opens")
    runs = first_rows.selectExpr("*", "place as run", "id as run_id", "1L as run_size")
    return _with_group_stats(materialize(runs), keep).filter("kept").select("carried.*")
