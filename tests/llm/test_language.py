import zlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm.gru import PAD, BiGru
from cohortcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cohortcast.llm.queries import detect_document_languages
from tests.llm.support import (
    documents,
    collect_ordered,
    documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

# Two synthetic languages that share an alphabet and differ only in character order.
FORWARD, BACKWARD = "abc def ghi", "cba fed ihg"


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (n, prose(n, 30, (FORWARD, BACKWARD)[n % 2]), ("fw", "bw")[n % 2])
        for n in range(60)
    ]
    return documents(
        spark,
        [*records, (60, None, "null"), (61, "", "empty"), (62, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=80)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = BiGru.initial(3, 2, rng, np.float64)
    symbols = np.array([[1, 2], [2, 0], [1, PAD], [0, PAD]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[:, labels, [0, 1]][symbols != PAD]
        ).mean()

    for weights, gradient in zip(
        network.arrays(), network.gradients(symbols, labels).arrays()
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BiGru.initial(4, 3, np.random.default_rng(0))
    sequences = ([1, 2, 3], [1, 2, 9], [9, 2, 3])
    baseline, changed_end, changed_start = (
        network.probabilities(np.array([sequence]).T) for sequence in sequences
    )
    assert not np.allclose(baseline[0], changed_end[0]) and not np.allclose(
        baseline[2], changed_start[2]
    )
    assert np.allclose(
        network.probabilities(np.array([[1, 2, 3, PAD, PAD]]).T)[:3], baseline
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = detect_document_languages(spark, str(sample_dir))
    results = predictions_df.join(
        spark.read.parquet(str(sample_dir / "documents.parquet")).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in results
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in results if row.held_out]) > 0.97
    )


def test_probabilities_reflect_language_proportions_in_full_text(spark, model):
    mixed_text = f"{prose(1, 5_000, FORWARD)} {prose(2, 15_000, BACKWARD).upper()}"
    (row,) = identify_languages(
        documents_from_texts(spark, [mixed_text]), model
    ).collect()
    assert (model.languages, row.lang_pred) == (("bw", "fw"), "bw")
    assert row.probabilities == pytest.approx([0.75, 0.25], abs=0.05)


def test_training_is_independent_of_partitioning(labelled):
    original_model, repartitioned_model = (
        fit_language_model(docs, sample_size=20, steps=2)
        for docs in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(
        original_model.network.inputs, repartitioned_model.network.inputs
    )


def test_training_covers_heavily_duplicated_languages_and_ends_of_long_texts(spark):
    texts = [
        f"{prose(1, 300, 'xyz')} {prose(n, 300, words)}"
        for n, words in enumerate((FORWARD, BACKWARD))
    ]
    duplicates_df = spark.range(100_000).selectExpr(
        "'qu ' || id % 3 as text", "'copied' as lang"
    )
    docs = duplicates_df.union(
        spark.createDataFrame(zip(texts, ("fw", "bw")), "text string, lang string")
    )
    model = fit_language_model(docs, sample_size=9, steps=120)
    assert model.languages == ("bw", "copied", "fw")
    held_out_df = documents_from_texts(
        spark, [prose(7, 50, FORWARD), prose(8, 50, BACKWARD)]
    )
    assert collect_ordered(identify_languages(held_out_df, model), "lang_pred") == [
        "fw",
        "bw",
    ]


def test_pooling_matches_per_window_inference(model):
    texts = [
        "a",
        prose(1, 40, FORWARD),
        f"{prose(2, 700, BACKWARD)} é {prose(3, 200, FORWARD)}",
    ]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        windows = (np.array([list(window)]).T for window in batched(text.encode(), 256))
        byte_probabilities = np.concatenate(
            [model.network.probabilities(window)[..., 0] for window in windows]
        )
        assert prediction["probabilities"] == pytest.approx(
            byte_probabilities.mean(axis=0), abs=1e-3
        )


def test_filters_by_language_and_min_score(spark, model):
    docs = with_conflicting_columns(
        documents_from_texts(
            spark, [prose(1, 50, FORWARD), prose(2, 50, BACKWARD), "123", None]
        ),
        "prediction",
    )
    assert rows(filter_by_language(docs, model)) == rows(docs)[:2]
    assert collect_ordered(
        filter_by_language(docs, model, languages=["bw"]), "doc_id"
    ) == [1]
    assert filter_by_language(docs, model, min_score=1.1).collect() == []


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    odd_docs, no_docs, model
):
    predictions_df = identify_languages(
        with_conflicting_columns(odd_docs, "score", "fields"), model
    )
    assert rows(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (9, 0),
    ]
    assert rows(predictions_df, "fields") == [("mine",)] * odd_docs.count()
    assert identify_languages(no_docs, model).collect() == []
    assert set(
        rows(identify_languages(odd_docs, fit_language_model(no_docs)), "lang_pred")
    ) == {("und",)}
