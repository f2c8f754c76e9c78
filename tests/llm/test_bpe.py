import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortcast.llm.bpe import DEFAULT_VOCABULARY, Vocabulary, decode, encode
from cohortcast.llm.queries import compute_token_round_trips
from cohortcast.llm.texts import Utf8
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows, sha

FRAGMENTS = [
    *(
        "'s",
        "'",
        "'ll",
        "'re",
        "'S",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "\x00",
    ),
    *(
        "a",
        "l",
        "the",
        "é",
        "日本",
        "1",
        "²",
        "!",
        "😀",
        "<|endoftext|>",
        "<|",
        "a" * 70,
        "=" * 70,
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=8).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encodes_very_long_words(vocabulary, library):
    texts = [
        "".join(random.Random(0).choices(string.ascii_lowercase, k=50_000)),
        "a" * 50_001,
        " " * 9_999 + "x",
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_flags_exactly_the_greedy_mismatches_for_bpe_merging(vocabulary, library):
    texts = prose(1, 3000, "th er ing a aa tion ly").split()
    words = Utf8.of(pa.array(texts))
    tokens = vocabulary.propose(words)
    greedy_ids = [
        word[word >= 0].tolist() for word in np.split(tokens, words.offsets[1:-1])
    ]
    mismatch_indices = [
        index
        for index, ids in enumerate(reference_token_ids(library, texts))
        if ids != greedy_ids[index]
    ]
    assert 0 < len(mismatch_indices) < len(texts)
    assert vocabulary.refuted(words, tokens).tolist() == mismatch_indices


def test_decoding_invalid_id_sequences_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(94, 200), 50256, 60000, 2634], k=6) for _ in range(300)
    ]
    df = spark.createDataFrame(
        enumerate([*sequences, None, [None, -1, 64]]), "n int, ids array<int>"
    ).coalesce(1)
    decoded = [text for _, text in rows(df.select("n", decode("ids", vocabulary)))]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    odd_docs, no_docs, vocabulary
):
    round_trip = decode(encode("text", vocabulary), vocabulary)
    pairs = (
        with_conflicting_columns(odd_docs, "ids").select("text", round_trip).collect()
    )
    assert [decoded for _, decoded in pairs] == [text or "" for text, _ in pairs]
    assert no_docs.select(round_trip).collect() == []


def test_report_digests_match_reference(spark, sample_dir, library):
    docs = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    encoded = zip(
        docs["doc_id"], reference_token_ids(library, docs["text"]), docs["text"]
    )
    expected = [
        (doc_id, len(ids), sha(",".join(map(str, ids))), sha(text))
        for doc_id, ids, text in encoded
    ]
    assert rows(compute_token_round_trips(spark, str(sample_dir))) == sorted(expected)
