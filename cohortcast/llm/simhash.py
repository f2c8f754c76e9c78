"""Near-duplicate detection with SimHash, using anchor points to bucket similar fingerprints.

The anchors are the codewords of a covering code: every bit string is within the covering radius of one.
Each fingerprint is replicated to every anchor within the covering radius plus a threshold, and fingerprints
are compared per anchor. No match is missed, and two facts keep the threshold and the replication factor small:

* Fingerprints that differ in at most ``d`` bits differ in at most ``d // 2`` bits of one of their
  halves, so each half has its own anchors: a 32-bit Hamming code with radius 1 and 2**27 codewords.
* Two such halves have a midpoint at half the distance from each, so they can share the midpoint's anchor.

For ``d = 4`` this gives 33 replicas on average. There are enough anchors that 30 billion unrelated documents
yield fewer than 4,000 fingerprints per anchor. Blocking avoids an all-pairs comparison of those: matching
fingerprints agree on two of ``d + 2`` bit blocks, so a large anchor is sorted by each pair of blocks and compared
within runs. Identical fingerprints are deduplicated before replication, and an anchor skewed by near duplicates
is split into tiles of bounded size. Tasks emit a spanning forest instead of every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import unique_column_name
from cohortcast.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
)
from cohortcast.llm.texts import CHUNK_BYTES, Utf8, WindowCursor, make_text_udf
from cohortcast.operators.components import connected_components
from cohortcast.operators.skew import join_salted
from cohortcast.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 4096
# Maximum number of duplicate row keys to broadcast, at roughly 50 bytes each.
MAX_BROADCAST_KEYS = 1_000_000

_SEED = 42
_HALF_BITS = 32
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 9
_SAMPLES_PER_SLICE = 64
_HELD_ROWS = 200_000
_MAX_BUFFERED_PAIRS = 1_000_000
# Up to this many rows, an all-pairs comparison is faster than sorting by blocks.
_MAX_BRUTE_FORCE_ROWS = 256


def _compute_bit_margins(
    text: Utf8, start: np.ndarray, end: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return, per bit and text, the number of shingle hashes with the bit set minus the number with it unset."""
    # Join all words with single spaces so that each shingle is a contiguous slice.
    joined = pc.binary_join(
        to_list_array([0, len(start)], text.slices(start, end)),
        pa.scalar(b" ", pa.large_binary()),
    )
    word_offsets = sizes_to_offsets(end - start + 1)
    first_word = np.searchsorted(start, text.offsets)
    word_counts = np.diff(first_word)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first = concat_ranges(first_word[:-1], shingle_counts)
    text_idx = sequence_indices(shingle_counts)
    stop = np.minimum(first + shingle_words, first_word[text_idx + 1])
    shingles = map(
        joined[0].as_py().__getitem__,
        map(slice, word_offsets[first].tolist(), (word_offsets[stop] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first)
    ).view(np.int64)
    margins = np.zeros((64, len(word_counts)), np.int64)
    non_empty = np.flatnonzero(shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)[non_empty]
    for bit in range(64):
        margins[bit, non_empty] = (
            2 * np.add.reduceat(hashes >> bit & 1, offsets) - shingle_counts[non_empty]
        )
    return margins


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, window_bytes: int = CHUNK_BYTES
) -> pa.Array:
    cursor = WindowCursor(texts, window_bytes)
    margins = 0
    for window in cursor:
        text = Utf8.of(pc.ascii_lower(window))
        start, end = text.runs(
            (text.data != 0x20) & ((text.data < 0x09) | (text.data > 0x0D))
        )
        if cursor.is_last:
            margins += _compute_bit_margins(text, start, end, shingle_words)
        elif len(start) > shingle_words:
            # The last word may be truncated, so the next window starts at the first shingle that contains it.
            margins += _compute_bit_margins(text, start[:-1], end[:-1], shingle_words)
            cursor.advance(start[-shingle_words])
    return pa.array(np.bitwise_or.reduce((margins > 0) << np.arange(64)[:, None]))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text: each bit is a majority vote over the XXH64 of its word shingles.

    A-Z are lowercased, words are split on ASCII whitespace, and a tie gives 0. A text with fewer
    words than a shingle is treated as one shingle. A null or blank text has fingerprint 0. For very long
    texts, votes are accumulated one window at a time.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )(text)


def _find_anchors(half: Column, reach: int) -> Column:
    """Return all codewords within Hamming distance ``reach`` of a 32-bit value.

    The syndrome of a value is the XOR of the positions of its set bits, and a codeword has
    syndrome 0. The flip masks that produce a codeword are therefore those with the same syndrome as the value.
    """
    flip_masks = [[] for _ in range(_HALF_BITS)]
    for weight in range(reach + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            flip_masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> i & 1) for i in range(5)
    ]
    syndrome = sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(parity_masks)
    )
    return F.transform(
        F.from_json(F.lit(str(flip_masks)), "array<array<long>>")[syndrome],
        half.bitwiseXOR,
    )


def _replicate_by_anchor(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` within range of either of its halves."""
    threshold = (max_distance // 2 + 1) // 2
    low = F.col("fingerprint").bitwiseAND(2**_HALF_BITS - 1)
    high = F.shiftrightunsigned("fingerprint", _HALF_BITS)
    return (
        fingerprints_df.select(
            "fingerprint", F.posexplode(F.array(low, high)).alias("side", "half")
        )
        .withColumn(
            "word",
            F.explode(_find_anchors(F.col("half"), _COVERING_RADIUS + threshold)),
        )
        .selectExpr("2 * word + side as anchor", "fingerprint")
    )


def _find_skewed_anchors(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return anchors with far more than ``tile_size`` fingerprints, and how many ``slices`` of that size each needs.

    The slice count does not affect which matches are found, so an estimate from a sample is sufficient.
    """
    stride = max(tile_size // _SAMPLES_PER_SLICE, 1)
    sample_df = fingerprints_df.filter(
        F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0
    )
    sizes_df = (
        _replicate_by_anchor(sample_df, max_distance)
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") * stride / tile_size))
    )
    return materialize(sizes_df.toDF("anchor", "slices").filter("slices > 2"))


def _assign_tiles(replicated_df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Assign each row the ``tile`` in which it is compared: its anchor, unless the anchor is in ``skewed_df``.

    A skewed anchor is hash-partitioned into slices, and each pair of slices forms a tile.
    """
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    other_ids = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    tiles = F.transform(
        other_ids,
        lambda x: F.xxhash64("anchor", F.least(slice_id, x), F.greatest(slice_id, x)),
    )
    tiles = F.when(F.col("slices").isNull(), F.array("anchor")).otherwise(tiles)
    return replicated_df.join(skewed_df, "anchor", "left").select(
        F.explode(tiles).alias("tile"), "fingerprint"
    )


def _union_pairs(root: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Merge the sets of each pair (union-find), so that every node points to the smallest node in its set."""
    left, right = root[np.concatenate(pairs, axis=1)]
    while (unmerged := left != right).any():
        np.minimum.at(
            root, np.maximum(left, right)[unmerged], np.minimum(left, right)[unmerged]
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _block_masks(max_distance: int) -> list[np.uint64]:
    """Return bit masks such that any two matching fingerprints agree on at least one. Blocks span both halves."""
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [np.uint64(left | right) for left, right in combinations(blocks, 2)]


def _count_remaining_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return the number of rows that follow each row in its run."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) - 1


def _candidate_runs(
    tile: np.ndarray, bits: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield arrays of [row indices, rows remaining in run]. Any two matching rows in a tile share a run.

    A tile is a single run unless blocking gives fewer candidate pairs, which it does not for near duplicates.
    """
    sizes = np.diff(offsets := run_offsets(tile))
    tile_idx = sequence_indices(sizes)
    block_runs = []
    pair_counts = np.zeros(len(sizes))
    large_tile_rows = np.flatnonzero(sizes[tile_idx] > _MAX_BRUTE_FORCE_ROWS)
    for mask in _block_masks(max_distance):
        rows = large_tile_rows[
            np.lexsort((bits[large_tile_rows] & mask, tile_idx[large_tile_rows]))
        ]
        remaining = _count_remaining_in_run(
            np.union1d(run_offsets(tile_idx[rows]), run_offsets(bits[rows] & mask))
        )
        pair_counts += np.bincount(tile_idx[rows], remaining, len(sizes))
        block_runs.append(np.array([rows, remaining], np.int32))
    use_blocking = (sizes > _MAX_BRUTE_FORCE_ROWS) & (
        2 * pair_counts < sizes * (sizes - 1)
    )
    yield np.stack([np.arange(len(tile)), _count_remaining_in_run(offsets)])[
        :, ~use_blocking[tile_idx]
    ]
    yield from (runs[:, use_blocking[tile_idx[runs[0]]]] for runs in block_runs)


def _link_runs(
    root: np.ndarray,
    node: np.ndarray,
    bits: np.ndarray,
    remaining: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Union the nodes in each run that are within Hamming distance ``limit``, comparing rows at offsets 1, 2, ..."""
    rows = np.arange(len(node))
    pairs = []
    num_buffered = 0
    max_step = remaining.max(initial=0)
    for step in range(1, max_step + 1):
        rows = rows[remaining[rows] >= step]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= limit]
        matches = matches[root[node[matches]] != root[node[matches + step]]]
        pairs.append(np.stack([node[matches], node[matches + step]]))
        num_buffered += len(matches)
        if num_buffered > _MAX_BUFFERED_PAIRS or step == max_step:
            root = _union_pairs(root, pairs)
            pairs = []
            num_buffered = 0
    return root


def _build_spanning_forest(
    tile: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return the edges of a spanning forest that connects matching fingerprints within each tile."""
    values, node = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    root = np.arange(len(values))
    for rows, remaining in _candidate_runs(tile, bits, max_distance):
        root = _link_runs(
            root, node[rows], bits[rows], np.ascontiguousarray(remaining), max_distance
        )
    has_parent = root != np.arange(len(root))
    return pa.record_batch({"a": values[has_parent], "b": values[root[has_parent]]})


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile, processing a bounded number of complete tiles at a time."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        if buffer.shape[1] > _HELD_ROWS:
            complete_tiles, buffer = np.split(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])], axis=1
            )
            yield _build_spanning_forest(*complete_tiles, max_distance)
    yield _build_spanning_forest(*buffer, max_distance)


def fingerprint_groups(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each distinct (``fingerprint``, ``first``) row to the minimum ``first`` in its connected component."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    df = materialize(df)
    # Replication greatly expands this small input, so the scan's partitioning would be far too coarse.
    fingerprints_df = df.select("fingerprint").repartition("fingerprint")
    edges_df = (
        _assign_tiles(
            _replicate_by_anchor(fingerprints_df, max_distance),
            _find_skewed_anchors(fingerprints_df, max_distance, tile_size),
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "a long, b long"
        )
        .distinct()
    )
    components_df = connected_components(
        materialize(edges_df.selectExpr("string(a)", "string(b)"))
    )
    matched_df = materialize(
        df.join(
            components_df.selectExpr("bigint(node) as fingerprint", "component"),
            "fingerprint",
        )
    )
    component_min_df = matched_df.groupBy("component").agg(
        F.min("first").alias("lowest")
    )
    labelled_df = join_salted(
        matched_df, component_min_df, "component", "fingerprint"
    ).select("fingerprint", "lowest")
    joined_df = df.join(labelled_df, "fingerprint", "left")
    return materialize(
        joined_df.selectExpr("fingerprint", "nvl(lowest, first) as first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in the group) for each input row.

    Fingerprints match within Hamming distance ``max_distance``, and each group is a connected component.
    Null and blank texts share fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Null ids are ignored when labelling, so ``component_id`` is null only if every id in the group is null.
    Other columns are not read, and empty input returns no rows.
    """
    fingerprints_df = materialize(
        docs.select(doc_id, fingerprint(text, shingle_words)).toDF(
            "doc_id", "fingerprint"
        )
    )
    groups_df = fingerprint_groups(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        max_distance,
    )
    labelled_df = join_salted(fingerprints_df, groups_df, "fingerprint", "doc_id")
    return labelled_df.selectExpr("doc_id", "fingerprint", "first as component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shipped_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group: the one with the lowest id.

    Null ids sort last. Ties on id are broken by a hash of the text, and ties on both id and text are broken
    arbitrarily. Up to ``shipped_keys`` duplicate keys are removed with a broadcast anti join. Above that
    threshold, the texts are shuffled once.
    """
    row_key = F.struct(
        F.col(doc_id).isNull().alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    key_col = unique_column_name(docs, "row")
    fingerprints_df = materialize(
        docs.select(
            row_key.alias(key_col),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    groups_df = fingerprint_groups(
        fingerprints_df.groupBy("fingerprint").agg(F.min(key_col).alias("first")),
        max_distance,
    )
    canonical_df = groups_df.select(F.col("first").alias(key_col)).distinct()
    flagged_df = fingerprints_df.select(key_col, F.lit(False).alias("stays")).union(
        canonical_df.withColumn("stays", F.lit(True))
    )
    counts_df = flagged_df.groupBy(key_col).agg(
        F.max("stays").alias("stays"), F.count_if(~F.col("stays")).alias("rows")
    )
    duplicates_df, metrics = materialize_with_metrics(
        counts_df.filter("rows > int(stays)"), keys=F.count("*"), repeats=F.max("stays")
    )
    keyed_df = docs.withColumn(
        key_col, row_key.cast(canonical_df.schema[key_col].dataType)
    )
    if metrics["keys"] > shipped_keys:
        # Duplicate rows are combined map-side. The key types match exactly, so the join reuses the same shuffle.
        return (
            keyed_df.dropDuplicates([key_col])
            .join(canonical_df, key_col, "left_semi")
            .drop(key_col)
        )
    deduped_df = keyed_df.join(F.broadcast(duplicates_df), key_col, "left_anti")
    if metrics["repeats"]:
        deduped_df = deduped_df.union(
            keyed_df.join(
                F.broadcast(duplicates_df.filter("stays")), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)
