"""Window functions and joins that stay parallel on heavily skewed data.

Group columns must not be null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]
RunningTotals = Callable[..., DataFrame]

_NUM_SALTS = 1024
# Target rows per task for a single join key, and a cap on the number of salted keys to bound their broadcast size.
ROWS_PER_SALT = 1_000_000
_MAX_SALTED_KEYS = 10_000


def with_global_row_number(
    frame: DataFrame, name: str, order: list[str], first: int = 1
) -> DataFrame:
    """Add consecutive row numbers across all rows, sorted by ``order`` and starting at ``first``.

    Rows are numbered within sorted range partitions, then offset by the row counts of preceding partitions.
    Range boundaries are sampled, so the partitions are materialized to keep them consistent across reads.
    """
    sorted_rows = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() as _range",
            "monotonically_increasing_id() as _slot",
        )
    )
    # Safe to collect: one row per partition, regardless of data size.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_row_id
        first += row_count
    return partitioned.selectExpr(
        *frame.columns,
        f"_slot + array({', '.join(map(str, offsets))})[_range] as {name}",
    )


def _with_running_aggregate(
    frame: DataFrame,
    values: dict[str, Column],
    order: list[Column | str],
    group: list[str],
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an inclusive running aggregate of each of ``values`` within each group, sorted by ``order``.

    Rows are split into range partitions of similar size, so a group may span several. Each partition is aggregated
    independently, then combined with the group's carry-over from preceding partitions, which may be null.
    """
    partition_keys = [*group, "_range"]
    partitioned = materialize(
        frame.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        partitioned.groupBy(*partition_keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumn(
            "_carried",
            F.struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in values)
            ),
        )
        .filter(" or ".join(f"_carried.{name} is not null" for name in values))
        .select(*partition_keys, "_carried")
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = (
        combine(aggregate(values[name]).over(window), F.col("_carried")[name]).alias(
            name
        )
        for name in values
    )
    # Safe to broadcast: only a partition's first group can have a carry-over, so there is at most one row for each.
    return partitioned.join(F.broadcast(carry_over), partition_keys, "left").select(
        *frame.columns, *running
    )


def with_running_totals(
    frame: DataFrame, order: list[Column | str], group: list[str], **weights: Column
) -> DataFrame:
    """Add an inclusive running total of each weight within each group. Only identical rows may tie in ``order``."""
    return _with_running_aggregate(
        frame,
        weights,
        order,
        group,
        F.sum,
        lambda total, offset: total + F.zeroifnull(offset),
    )


def with_running_total(
    frame: DataFrame,
    name: str,
    weight: Column,
    order: list[Column | str],
    group: list[str],
) -> DataFrame:
    """Add the running total of a single weight. See ``with_running_totals``."""
    return with_running_totals(frame, order, group, **{name: weight})


def with_running_max(
    frame: DataFrame,
    name: str,
    value: Column,
    order: list[Column | str],
    group: list[str],
) -> DataFrame:
    """Add the inclusive running maximum of ``value`` within each group. This is the basis of an as-of join."""
    return _with_running_aggregate(
        frame, {name: value}, order, group, F.max, F.greatest
    )


def with_row_number(
    frame: DataFrame, name: str, order: list[Column | str], group: list[str]
) -> DataFrame:
    """Add consecutive row numbers within each group, sorted by ``order`` and starting at 1."""
    return with_running_total(frame, name, F.lit(1), order, group)


def _with_window_totals(
    frame: DataFrame, order: list[Column | str], group: list[str], **weights: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return frame.select(
        "*",
        *(F.sum(weight).over(window).alias(name) for name, weight in weights.items()),
    )


def apply_by_group_size(
    frame: DataFrame,
    group: list[str],
    transform: Callable[[DataFrame, RunningTotals], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Apply ``transform`` to all groups, passing it a ``with_running_totals`` equivalent suited to the group size.

    Groups of up to ``rows_per_task`` rows use plain window functions, which all share one shuffle. Only
    larger groups incur the cost of range partitioning. Counting group sizes takes an extra pass over ``frame``.
    """
    skewed_groups = (
        frame.groupBy(*group)
        .count()
        .filter(F.col("count") > rows_per_task)
        .drop("count")
    )
    if not skewed_groups.count():
        return transform(frame, _with_window_totals)
    skewed_groups = materialize(skewed_groups)
    regular_rows, skewed_rows = (
        frame.join(skewed_groups, group, how) for how in ("left_anti", "left_semi")
    )
    return transform(regular_rows, _with_window_totals).unionByName(
        transform(skewed_rows, with_running_totals)
    )


def with_group_aggregates(
    frame: DataFrame, group: list[str], row_id: str, **values: tuple[Aggregate, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, e.g. ``size=(F.sum, F.lit(1))``.

    Each aggregate must be able to merge its own partial results (sum, min, max). Groups are salted
    by ``row_id`` for both the aggregation and the join back, which adaptive query execution (AQE)
    could not split. ``frame`` is read twice.
    """
    salted_key = [*group, "_salt"]
    salted = frame.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(_NUM_SALTS)))
    partial = salted.groupBy(*salted_key).agg(
        *(agg(value).alias(name) for name, (agg, value) in values.items())
    )
    window = Window.partitionBy(*group)
    merged = partial.select(
        *salted_key,
        *(agg(name).over(window).alias(name) for name, (agg, _) in values.items()),
    )
    return salted.join(merged, salted_key).select(*frame.columns, *values)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on its grouping key to a side that may have a hot key.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not the case for
    an aggregate that is already partitioned by the join key.
    """
    return aggregated.hint("rebalance")


def join_salted(
    frame: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join, salting the hot keys of ``frame`` by ``row_id`` to distribute them across tasks.

    Only ``lookup`` rows with a hot key are replicated, once per ``rows_per_salt`` matching rows. Counting
    keys takes an extra pass over ``frame``, so it should be a stored table.
    """
    counts = frame.groupBy(F.col(key).alias("_crowded")).agg(
        F.ceil(F.count(key) / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(
        counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_crowded")
        .limit(_MAX_SALTED_KEYS)
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, F.col(key) == F.col("_crowded"), "left").select(
            *side.columns, salt.alias("_salt")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt(frame, F.pmod(F.xxhash64(row_id), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: list[str],
    right_id: list[str],
    pairs: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join on a many-to-many key, salting both sides and returning one row per matching pair.

    AQE detects skew from input size, but a few thousand rows per side can produce millions. A key with more than
    ``pairs`` output rows is therefore split into a grid of cells of about that size. ``left_id`` is hashed to pick
    the grid row and ``right_id`` to pick the grid column. Counting keys takes an extra pass over both sides.
    """
    tagged_keys = (
        left.select(key, F.lit(True).alias("_left"))
        .union(right.select(key, F.lit(False)))
        .dropna()
    )
    n_left = F.count_if("_left").cast("double")
    n_right = F.count_if(~F.col("_left")).cast("double")

    def num_salts(row_count: Column, other_count: Column) -> Column:
        return F.ceil(
            row_count
            / F.greatest(F.sqrt(F.lit(pairs)), F.try_divide(F.lit(pairs), other_count))
        )

    grids = tagged_keys.groupBy(F.col(key).alias("_crowded")).agg(
        (n_left * n_right).alias("_pairs"),
        num_salts(n_left, n_right).alias("_rows"),
        num_salts(n_right, n_left).alias("_columns"),
    )
    hot_keys = F.broadcast(
        grids.filter(f"_pairs > {pairs}")
        .orderBy(F.desc("_pairs"), "_crowded")
        .limit(_MAX_SALTED_KEYS)
    )
    join_keys = [key, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_salts(
        side: DataFrame, row_id: list[str], hash_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(*row_id), F.coalesce(f"{hash_axis}s", F.lit(1))).alias(
            hash_axis
        )
        replica_id = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{replica_axis}s", F.lit(1)) - 1)
        ).alias(replica_axis)
        salted = side.join(hot_keys, F.col(key) == F.col("_crowded"), "left").select(
            *side.columns, salt, replica_id
        )
        # An explicit partition count prevents AQE from coalescing the small partitions.
        return salted.repartition(num_partitions, *join_keys)

    joined = with_salts(left, left_id, "_row", "_column").join(
        with_salts(right, right_id, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")


def join_optional(
    frame: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on an often-null string or binary ``key``, distributing null-key rows by ``row_id`` to avoid skew."""
    join_key = F.coalesce(
        key, F.col(row_id).cast("string").cast(frame.schema[key].dataType)
    )
    join_condition = (join_key == F.col("_lookup_key")) & F.col(key).isNotNull()
    return frame.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, "left"
    ).drop("_lookup_key")
