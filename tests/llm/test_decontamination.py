"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortcast.llm import wand
from cohortcast.llm.decontamination import BenchmarkIndex
from cohortcast.llm.queries import find_benchmark_leaks
from cohortcast.llm.wand import BlockMaxIndex
from tests.llm.support import documents_from_texts, prose, with_conflicting_columns
from tests.support import rows

QUESTION = "Which river flows past the old mill in Großdorf during early spring?"


def benchmark(spark, items, schema="item_id long, text string"):
    return spark.createDataFrame(items, schema).coalesce(1)


@pytest.mark.parametrize("threshold", [0.05, 0.8, 2.5, 99])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "_BLOCKS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    impacts = rng.random((60, 101)) * (
        rng.random((60, 101)) < 1 / np.arange(1, 61)[:, None]
    )
    queries = rng.random((200, 60)) < 0.3
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], len(impacts))
    query_ids, entry_ids, scores = index.search(*np.nonzero(queries), threshold)
    exact_scores = queries @ impacts
    assert sorted(zip(query_ids, entry_ids)) == list(
        zip(*np.nonzero(exact_scores >= threshold))
    )
    assert np.allclose(scores, exact_scores[query_ids, entry_ids])


@pytest.mark.parametrize("index_words", [300, 1_000_000])
def test_finds_items_at_any_offset_with_one_or_multiple_shards(spark, index_words):
    items = [prose(1000 + n, size) for n, size in enumerate([8, 20, 63, 64, 65, 500])]
    injected_leaks = [
        (item_id, offset)
        for item_id in range(len(items))
        for offset in (0, 1, 63, 64, 100, 127, 5000)
    ]
    texts = [
        f"{prose(offset, offset)}\n{items[item_id].upper()}! {prose(1, offset % 7)}"
        for item_id, offset in injected_leaks
    ]
    docs = documents_from_texts(spark, [*texts, *(prose(n, 2000) for n in range(20))])
    index = BenchmarkIndex(benchmark(spark, enumerate(items)), index_words=index_words)
    assert rows(index.find_leaks(docs)) == [
        (n, item_id, 1, 1, None) for n, (item_id, _) in enumerate(injected_leaks)
    ]
    assert rows(index.drop_contaminated(docs)) == rows(docs)[len(injected_leaks) :]


def test_retrieved_items_must_overlap_in_word_order(spark):
    long_answer = prose(1, 30)
    words = QUESTION.split()
    items = [
        (1, QUESTION, "the Elbe"),
        (2, prose(2, 20), long_answer),
        (3, "Yes or no?", "yes"),
    ]
    texts = [
        f"{QUESTION.upper()} It is the Elbe.",
        f"{QUESTION} Nobody knows.",
        QUESTION.replace("early", "late"),
        " ".join(reversed(words)),
        "Yes or no? Yes, the Elbe.",
        long_answer,
    ]
    index = BenchmarkIndex(
        benchmark(spark, items, "item_id long, q string, a string"),
        question="q",
        answer="a",
    )
    leaks_df = index.find_leaks(documents_from_texts(spark, texts)).drop("score")
    assert rows(leaks_df) == [
        (0, 1, 1, 1),
        (1, 1, 1, 0),
        (2, 1, 10 / 12, 0),
        (4, 3, 1, 1),
        (5, 2, 0, 1),
    ]


def test_short_items_and_unsegmented_scripts_match_on_full_text(spark):
    chinese_item = "小明有三个苹果，又买了五个，一共有几个？"
    items = [
        "What is the capital of Australia? Answer: Canberra",
        chinese_item,
        "Answer: Ouagadougou Tuesday",
        "2 + 2 = 4",
    ]
    contaminated_texts = [
        f"{prose(n, 100)} {item} {prose(n, 9)}" for n, item in enumerate(items)
    ]
    contaminated_texts += [
        f"第一题{chinese_item}请作答",
        "WHAT is the capital of Australia? The answer is Canberra.",
    ]
    clean_texts = [
        "What is the capital of Australia? Not Sydney.",
        "Canberra is the capital of Australia",
        "小明买了苹果",
    ]
    docs = documents_from_texts(
        spark,
        [*contaminated_texts, *clean_texts, "Tuesday in Ouagadougou", "2 or 4 and 2"],
    )
    leaks_df = BenchmarkIndex(benchmark(spark, enumerate(items))).find_leaks(docs)
    assert rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
        (5, 0),
    ]


def test_score_is_bm25_normalised_by_item_self_score(spark):
    items = [
        text.split()
        for text in (
            "a b c d e f g h i a j k",
            "a b l m n o p q",
            "a c r s t u v w x y",
        )
    ]

    def bm25(item: list[str], query: list[str]) -> float:
        length_ratio = len(item) * len(items) / sum(map(len, items))
        score = 0
        for term in set(item) & set(query):
            doc_freq = sum(term in other for other in items)
            tf = item.count(term)
            idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
        return score

    index = BenchmarkIndex(benchmark(spark, enumerate(map(" ".join, items))))
    (leak,) = index.find_leaks(
        documents_from_texts(spark, [" ".join(items[0][:9])])
    ).collect()
    assert leak.score == pytest.approx(
        bm25(items[0], items[0][:9]) / bm25(items[0], items[0]), abs=1e-6
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, odd_docs, no_docs
):
    item_text = "the quick brown fox jumps over the lazy dog\nAnswer: cat"
    null_id_item = (None, "A text without any id of its own")
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            null_id_item,
            (4, item_text),
            (4, item_text),
            (5, item_text),
        ],
    )
    docs = with_conflicting_columns(odd_docs, "leaks", "item", "score")
    index = BenchmarkIndex(with_conflicting_columns(items, "item", "question", "words"))
    leaks = rows(index.find_leaks(docs), "doc_id", "item_id", "answer_overlap")
    assert leaks == [(None, None, None), (8, 4, 0), (8, 5, 0)]
    assert rows(index.drop_contaminated(docs)) == rows(docs.filter("doc_id != 8"))
    assert index.find_leaks(no_docs).collect() == []
    assert (
        BenchmarkIndex(benchmark(spark, [])).drop_contaminated(docs).count()
        == docs.count()
    )


def test_report_matches_brute_force_search_on_sample_data(spark, sample_dir):
    def read_normalised(table: str) -> list[tuple[int, str]]:
        ids, texts = (
            pq.read_table(sample_dir / f"{table}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} ")
            for row_id, text in zip(ids, texts)
        ]

    items = read_normalised("benchmark")
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in read_normalised("documents")
        for item_id, item_text in items
        if item_text in text
    )
    assert (
        expected
        and rows(find_benchmark_leaks(spark, str(sample_dir)), "doc_id", "item_id")
        == expected
    )
