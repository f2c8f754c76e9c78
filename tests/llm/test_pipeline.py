"""Tests for the corpus pipeline. The documents and the email address in them are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortcast.llm.bpe import Vocabulary
from cohortcast.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import rows

BENCHMARK_ITEM = prose(99, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    original = prose(1, 3000)
    texts = [
        original,
        original.upper(),
        f"{original} more",
        f"{prose(2, 200)} {BENCHMARK_ITEM}",
    ]
    texts.append("write to jo@mail.example.org now")
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((10 + n, text, "en", "b") for n, text in enumerate(texts))],
    )
    docs = with_conflicting_columns(
        docs, "prediction", "row", "fingerprint", "leaks", "ids", "score"
    )
    input_columns = docs.columns
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == input_columns
        doc_ids_per_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_per_stage == [
        [None, 5, 5, 5, 8, 10, 11, 12, 13, 14],
        [None, 5, 5, 8, 10, 13, 14],
        *[[None, 5, 5, 8, 10, 14]] * 2,
    ]
    assert rows(docs.filter("doc_id = 14"), "text", "n_chars") == [
        ("write to <EMAIL> now", 20)
    ]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(encoded) == 6 and all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded
    )
    token_ids = pa.array([row.ids for row in encoded if row.doc_id == 14])
    assert Vocabulary.load().decode(token_ids).to_pylist() == ["write to <EMAIL> now"]


def test_redaction_and_tokenization_handle_null_text(spark, odd_docs, folder):
    null_text_df = odd_docs.filter("text is null")
    assert rows(
        corpus_pipeline.redact_documents(spark, null_text_df, folder), "text", "n_chars"
    ) == [("", 0)]
    assert rows(
        corpus_pipeline.tokenize_documents(spark, null_text_df, folder),
        "ids",
        "round_trip",
    ) == [([], True)]


def test_handles_empty_corpus(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_keeps_unlabelled_documents_and_leaves_no_unredacted_checkpoints(spark, folder):
    docs = documents(
        spark,
        [
            (1, "write to jo@mail.example.org now", None),
            (2, prose(1, 40), None),
            (3, "123", None),
        ],
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    assert rows(corpus_pipeline.run(spark, folder), "doc_id") == [(1,), (2,)]
    remaining_files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in new_dir.rglob("part-*.parquet")
    ]
    assert "jo@mail" not in str(
        [pq.read_table(file).to_pylist() for file in remaining_files]
    )
