"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

LONG_TEXT = "the quick brown fox jumps over the lazy dog and " * 30_000
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (None, "a text without any id of its own", "en", "a"),
    (5, "the same row stands here twice", "en", "a"),
    (5, "the same row stands here twice", "en", "a"),
    (5, "and another one has that id too", "en", "b"),
    (8, LONG_TEXT, "en", "a"),
    (9, "\x00 😀 1234 ???", "en", "a"),
]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values. Omitted columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def documents_from_texts(spark, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_ordered(df: DataFrame, column) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def prose(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
