import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.skew import (
    join_many_to_many,
    join_optional,
    join_salted,
    prepare_for_skew_join,
    with_group_aggregates,
    with_global_row_number,
    with_running_total,
)
from tests.support import final_plan, rows

RNG = random.Random(3)
RECORDS = [
    (n * n, "hot" if n % 2 else f"g{n % 37}", RNG.randrange(4)) for n in range(3000)
]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(RECORDS[::-1], "id long, team string, weight long")


def test_global_row_numbers_are_consecutive(frame):
    numbered_df = with_global_row_number(frame, "n", ["id"], first=2**40)
    assert rows(numbered_df) == [
        (*record, 2**40 + n) for n, record in enumerate(RECORDS)
    ]
    assert rows(with_global_row_number(frame.limit(0), "n", ["id"])) == []


def test_running_totals_accumulate_across_range_partitions(frame):
    totals, expected = Counter(), []
    for record in RECORDS:
        totals[record[1]] += record[2]
        expected.append((*record, totals[record[1]]))
    assert (
        rows(with_running_total(frame, "total", F.col("weight"), ["id"], ["team"]))
        == expected
    )


def test_group_aggregates_are_added_to_every_row(frame):
    group_sizes = Counter(team for _, team, _ in RECORDS)
    min_ids = {team: row_id for row_id, team, _ in reversed(RECORDS)}
    result_df = with_group_aggregates(
        frame, ["team"], "id", low=(F.min, F.col("id")), size=(F.sum, F.lit(1))
    )
    assert rows(result_df) == [
        (*record, min_ids[record[1]], group_sizes[record[1]]) for record in RECORDS
    ]


def test_optional_join_distributes_null_keys_without_matching_them(spark, frame):
    nullable_key_df = frame.withColumn("team", F.nullif("team", F.lit("hot")))
    lookup_df = spark.createDataFrame(
        [("g2", "found"), ("1", "an id is no key")], "team string, label string"
    )
    joined_df = join_optional(nullable_key_df, lookup_df.hint("merge"), "team", "id")
    assert rows(joined_df, "id", "label") == [
        (row_id, "found" if team == "g2" else None) for row_id, team, _ in RECORDS
    ]
    assert "hashpartitioning(coalesce(team" in final_plan(joined_df)


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(name, value)
    fact_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) as key", "xxhash64(id) as value"
    )
    joined_df = fact_df.join(
        prepare_for_skew_join(fact_df.groupBy("key").count()), "key"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in final_plan(joined_df)


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "id", "case when id % 2 = 0 then 0 when id % 9 > 0 then id % 50 end as key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")], "key long, value string"
    )
    for how in ("inner", "left"):
        salted_df = join_salted(df, lookup_df, "key", "id", how, rows_per_salt=50)
        assert Counter(salted_df.collect()) == Counter(
            df.join(lookup_df, "key", how).collect()
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr("id", "id div 3000 as key")
    dim_df = session.range(1).toDF("key")
    partition_ids = (
        join_salted(skewed_df, dim_df, "key", "id", rows_per_salt=50)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 3000 and max(Counter(partition_ids).values()) < 1000


def test_many_to_many_join_distributes_hot_keys_across_partitions(spark):
    def make_df(id_column: str, key_counts: dict) -> DataFrame:
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return spark.createDataFrame(
            list(enumerate(keys)), f"{id_column} long, key string"
        ).coalesce(1)

    left_df = make_df(
        "a",
        {"square": 200, "tall": 900, "flat": 1, "small": 2, "only left": 500, None: 30},
    )
    right_df = make_df(
        "b",
        {"square": 150, "tall": 2, "flat": 800, "small": 3, "only right": 1, None: 30},
    )
    joined_df = join_many_to_many(left_df, right_df, "key", ["a"], ["b"], pairs=400)
    actual = rows(joined_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:-1] for row in actual] == rows(left_df.join(right_df, "key"))
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3
