import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortcast.llm import simhash
from cohortcast.llm.queries import find_near_duplicates
from cohortcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_groups,
    near_duplicate_groups,
)
from cohortcast.session import configure_session
from tests.llm.support import (
    collect_ordered,
    documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints: list[int], distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using brute-force comparison."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \x0b\x0c",
        "One",
        "a B\tc",
        "a b c d",
        "a b c d e",
        "É\xa0é \x1c x y z  w\n",
        prose(0, 3000),
    ]
    actual = collect_ordered(documents_from_texts(spark, texts), fingerprint("text"))
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


def test_covering_code_anchors_every_half_and_halves_within_two_bits_share_an_anchor(
    spark,
):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(3)
        for bits in combinations(range(32), weight)
    ]
    syndrome_samples_df = spark.range(32).selectExpr(
        "shiftleft(1L, int(id)) ^ 123456789 as half"
    )
    pairs_df = syndrome_samples_df.withColumn("flip", F.explode(F.lit(flip_masks)))
    half = F.col("half")
    overlap = F.arrays_overlap(
        simhash._find_anchors(half, 2),
        simhash._find_anchors(half.bitwiseXOR(F.col("flip")), 2),
    )
    assert pairs_df.filter(
        ~overlap | (F.size(simhash._find_anchors(half, 1)) == 0)
    ).isEmpty()


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 4096), (4, 8), (1, 4096), (6, 4096)]
)
def test_fingerprint_groups_match_brute_force(spark, monkeypatch, distance, tile_size):
    monkeypatch.setattr(simhash, "_HELD_ROWS", 1000)
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    for _ in range(700):
        base = rng.choice([values[2], rng.choice(values)])
        values.append(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            )
        )
    values = list(dict.fromkeys(values))
    table = pa.table(
        {
            "fingerprint": np.array(values, np.uint64).view(np.int64),
            "first": range(len(values)),
        }
    )
    groups = dict(
        fingerprint_groups(spark.createDataFrame(table), distance, tile_size).collect()
    )
    assert [
        groups[value] for value in table["fingerprint"].to_pylist()
    ] == reference_component_ids(values, distance)


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_splitting_large_anchor_buckets_by_block_preserves_connectivity(distance):
    rng = random.Random(distance)

    def flip_bits(base: int) -> int:
        return base ^ sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
        )

    unrelated = [rng.getrandbits(32) << 32 for _ in range(500)]
    tiles = [
        [*unrelated, *map(flip_bits, unrelated)],
        [flip_bits(2**64 - 1) for _ in range(400)],
        [0xFFFF_0000_00FF_FFFF],
    ]
    for members in tiles:
        fingerprints = np.array([*members, 5, *members], np.uint64)
        tile_ids = np.repeat([1, 2, 3], [len(members), 1, len(members)])
        edges = simhash._build_spanning_forest(
            tile_ids, fingerprints.view(np.int64), distance
        )
        roots = dict(
            zip(
                *(
                    edges[endpoint].to_numpy().view(np.uint64).tolist()
                    for endpoint in "ab"
                )
            )
        )
        labels = [roots.get(value, value) for value in members]
        assert list(map(labels.index, labels)) == reference_component_ids(
            members, distance
        )


def test_unrelated_fingerprints_sharing_an_anchor_yield_few_candidate_pairs():
    fingerprints = np.random.default_rng(0).integers(2**32, size=4000).astype(np.uint64)
    num_pairs = sum(
        pair_counts.sum()
        for _, pair_counts in simhash._candidate_runs(np.zeros(4000), fingerprints, 4)
    )
    assert num_pairs < 0.02 * 4000 * 3999 / 2


def test_find_near_duplicates_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = pq.read_table(sample_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    fingerprints = [reference_fingerprint(text) for text in docs["text"]]
    groups = [
        docs["doc_id"][index] for index in reference_component_ids(fingerprints, 4)
    ]
    expected = list(zip(docs["doc_id"], map("{:016x}".format, fingerprints), groups))
    assert rows(find_near_duplicates(spark, str(sample_dir))) == expected


def test_groups_edge_case_rows_and_keeps_one_row_per_group(odd_docs):
    docs = with_conflicting_columns(
        odd_docs, "row", "fingerprint", "first", "component_id"
    )
    groups = rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        *[(5, 5)] * 3,
        (8, 8),
        (9, 9),
    ]
    expected = rows(docs.filter("doc_id is null or doc_id not in (2, 3)").distinct())
    assert (
        rows(drop_near_duplicates(docs))
        == rows(drop_near_duplicates(docs, shipped_keys=0))
        == expected
    )


@pytest.mark.parametrize(("shipped_keys", "shuffles"), [(2, 0), (1, 1)])
def test_text_is_shuffled_once_only_when_duplicates_exceed_broadcast_limit(
    spark, capsys, shipped_keys, shuffles
):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(4).selectExpr("id as doc_id", "string(id % 2) as text")
    drop_near_duplicates(docs, shipped_keys=shipped_keys).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("first#" in columns or "text#" in columns for columns in exchange_inputs)
        == shuffles
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
