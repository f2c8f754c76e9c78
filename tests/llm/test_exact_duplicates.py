import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import exact_duplicates, queries
from cohortcast.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    fold_case_and_space,
)
from tests.llm.support import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, rows

SMALL_RANGES = 20_000


@pytest.fixture
def skewed_texts() -> list[str]:
    """Return skewed texts: a third identical, a third sharing a long prefix, and a third in small duplicate groups."""
    texts = ["the same"] * 1000 + [f"{'preamble ' * 20}{n}" for n in range(1000)]
    texts += [prose(n % 400, 20) for n in range(1000)]
    random.Random(2).shuffle(texts)
    return texts


def reference_groups(texts: list[str], select_id) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text, []).append(doc_id)
    return [
        (
            doc_id,
            select_id(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == select_id(ids_by_text[text]),
        )
        for doc_id, text in enumerate(texts)
    ]


def collect_groups(docs, **options) -> list[tuple]:
    return rows(
        exact_duplicate_groups(docs, **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_deduplicates_across_range_boundaries(spark, skewed_texts, keep, best):
    docs = documents_from_texts(spark, skewed_texts)
    expected = reference_groups(skewed_texts, best)
    assert collect_groups(docs, keep=keep, range_bytes=SMALL_RANGES) == expected
    deduplicated_df = drop_exact_duplicates(docs, keep=keep, range_bytes=SMALL_RANGES)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, skewed_texts[doc_id]) for doc_id, _, _, is_kept in expected if is_kept
    ]


def test_duplicates_and_shared_prefixes_do_not_skew_range_partitions(
    spark, skewed_texts
):
    content_df = exact_duplicates._rows(
        documents_from_texts(spark, skewed_texts), "doc_id", "text", F.trim, ["doc_id"]
    )
    sorted_df = exact_duplicates._sort_within_ranges(
        content_df, "smallest", SMALL_RANGES
    )
    assert (
        max(size for _, size in sorted_df.groupBy("range").count().collect())
        < len(skewed_texts) / 10
    )
    plan = physical_plan(sorted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_hash_collisions_do_not_merge_distinct_texts(spark, skewed_texts, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: xxhash64(F.lit(0) if columns[0] == "content" else columns[0]),
    )
    assert collect_groups(
        documents_from_texts(spark, skewed_texts), range_bytes=SMALL_RANGES
    ) == reference_groups(skewed_texts, min)


def test_compares_full_text_after_normalisation(spark):
    texts = [
        LONG_TEXT,
        LONG_TEXT,
        f"{LONG_TEXT[:-1]}!",
        "É  b\n",
        "é B",
        "é b\x00",
        None,
        "",
        " ",
    ]
    docs = documents_from_texts(spark, texts)
    assert [row[1] for row in collect_groups(docs)] == [0, 0, 2, 3, 4, 5, 6, 6, 8]
    assert [row[1] for row in collect_groups(docs, normalise=fold_case_and_space)] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        6,
        6,
    ]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_keeps_one_row_per_group_and_sorts_null_ids_last(spark, keep):
    docs = documents(spark, [(5, "a"), (5, "a"), (None, "a"), (5, "b"), (None, "c")])
    assert collect_groups(docs, keep=keep, range_bytes=100) == [
        *((None, None, 1, True), (None, 5, 3, False)),
        *((5, 5, 1, True), (5, 5, 3, False), (5, 5, 3, True)),
    ]


def test_preserves_extra_columns_with_conflicting_names(odd_docs):
    docs = with_conflicting_columns(
        odd_docs, "id", "content", "range", "carried", "kept"
    )
    groups_df = exact_duplicate_groups(docs)
    assert groups_df.columns == [
        *docs.drop("text", "kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]
    assert rows(groups_df.groupBy("content", "`odd.name`", "kept").count()) == [
        ("mine", "mine", False, 2),
        ("mine", "mine", True, 7),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.count() == 7
        and deduplicated_df.exceptAll(docs).isEmpty()
    )


def test_handles_empty_input(no_docs):
    assert (
        exact_duplicate_groups(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(
        queries.find_exact_duplicates(spark, str(sample_dir)).toArrow(), expected
    )
