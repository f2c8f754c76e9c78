"""Check that windowed processing of long texts matches unsplit processing and uses far less memory.

All PII and credentials here are synthetic, produced by the training data generators.
"""

import random
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from cohortcast.llm import bpe, pii, secrets, simhash
from cohortcast.llm.pii_examples import generate_pii_examples
from cohortcast.llm.secret_examples import generate_secret_examples
from tests.llm.support import prose

UNSPLIT_SIZE = 1 << 30
EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "  <|endoftext|>!",
    "we'll it's'd",
    " " * 90,
    "　\xa0\n\n",
    "語😀" * 40,
    "x-1," * 70,
    "",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def mixed_text() -> str:
    rng = random.Random(0)
    parts = [
        example.text
        for examples in (generate_pii_examples(), generate_secret_examples())
        for example in examples[:70]
    ]
    parts += EDGE_CASE_TEXTS * 6
    rng.shuffle(parts)
    return "".join(part + rng.choice(["", " ", "\n"]) for part in parts)


@pytest.fixture(params=["tokens", "fingerprints", "personal data", "secrets"])
def work(request, vocabulary):
    return {
        "tokens": vocabulary.encode,
        "fingerprints": partial(simhash._compute_fingerprints, shingle_words=4),
        "personal data": pii.built_in_model().tag,
        "secrets": secrets.built_in_model().tag,
    }[request.param]


def test_results_are_independent_of_window_size(work, mixed_text):
    expected = work(pa.array([mixed_text]), window_bytes=UNSPLIT_SIZE)
    assert len(expected)
    for size in (61, 257, 4096):
        assert work(pa.array([mixed_text]), window_bytes=size) == expected
    for text in (*EDGE_CASE_TEXTS, "a b c d", "a b c d e" + " " * 40):
        assert work(pa.array([text]), window_bytes=3) == work(
            pa.array([text]), window_bytes=UNSPLIT_SIZE
        )


def test_windowing_reduces_peak_memory(work):
    def measure_peak_memory(window_bytes: int) -> int:
        tracemalloc.start()
        try:
            work(text, window_bytes=window_bytes)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = pa.array([f"{prose(0, 3000)}\n" * 100])
    assert 10 * measure_peak_memory(1 << 14) < measure_peak_memory(UNSPLIT_SIZE)


def test_decoding_preserves_characters_across_window_boundaries(vocabulary, mixed_text):
    ids = vocabulary.encode(pa.array([mixed_text]))
    assert vocabulary.decode(ids, window_ids=7).to_pylist() == [mixed_text]
    # Random single-byte tokens, many of which form invalid UTF-8.
    malformed_ids = random.Random(0).choices([*range(256), None, -1, 10**6], k=2000)
    single_row_batch, multi_row_batch = (
        pa.array([malformed_ids] * count, ids.type) for count in (1, 2)
    )
    assert (
        vocabulary.decode(single_row_batch, window_ids=3)[0]
        == vocabulary.decode(multi_row_batch)[0]
    )
