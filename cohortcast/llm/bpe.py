"""Byte-level BPE using speculative tokenization and verification.

Merging byte pairs in rank order is slow, and for most words it produces the same tokens as greedy
longest match, so tokens are first *proposed* greedily. A sequence is the BPE encoding of its bytes
if and only if every adjacent pair is *compatible*, meaning that BPE encodes the pair's concatenated
bytes as those same two tokens. All pairs are checked in one vectorized pass, and only words with an
incompatible pair fall back to exact merging.

Encoding and decoding are projections: they need no shuffle and keep no state between chunks.
"""

import codecs
import heapq
import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    element_positions,
    split_by_budget,
    concat_ranges,
)
from cohortcast.llm.texts import LETTER, SPACE, Utf8, WindowCursor, make_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# English contraction suffixes, split into separate words when they follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_IDS = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _IDS, "decoded": pa.string()})
_NO_TOKEN = -1
_NO_MERGE_RANK = 1 << 30
# The vectorized code processes words in lockstep, so longer words would stall the whole batch.
_MAX_VECTORIZED_WORD_BYTES = 64
# Each distinct word is encoded once per chunk.
_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = _CHUNK_BYTES // 8
# A word boundary depends on at most two lookahead characters, plus any special token that follows them.
_LOOKAHEAD_BYTES = 8


def _byte_alphabet() -> dict[str, int]:
    """Map the printable characters used in vocabulary files to the bytes they represent."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


def _find_word_boundaries(text: Utf8) -> np.ndarray:
    """Return a boolean mask marking the start of each word and the end of the last one.

    A word is a contraction, a run of whitespace, or a run of letters, numbers or symbols with an optional
    leading space. The last whitespace character before a word is always split from its run.
    """
    data = text.data
    classes = np.minimum(text.classes(), LETTER)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text.offsets] = True
    is_word_boundary = is_text_boundary[:-2].copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]
    last_whitespace = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-3]
    )
    while (is_continuation_byte := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation_byte
    is_word_boundary[last_whitespace] = True
    is_word_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + 1 + len(suffix)] = True
    return is_word_boundary


class Vocabulary:
    """A tokenizer's tokens and merge rules, with vectorized methods to apply them to batches of text.

    Token arrays are indexed by byte position: a token's ID at its first byte and ``_NO_TOKEN`` elsewhere.
    """

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[bytes, int],
    ):
        id_to_token = {
            token_id: token
            for token, token_id in (*ids.items(), *special_tokens.items())
        }
        # The extra trailing entry is the placeholder for out-of-vocabulary IDs.
        self._spellings = pa.array(
            [id_to_token.get(n, b"") for n in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._specials = dict(
            sorted(special_tokens.items(), key=lambda item: -len(item[0]))
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        merge_table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int64,
        )
        self._left, self._right, self._merged = merge_table.T
        self._pairs = pd.Index(self._left << 32 | self._right)
        ranks = np.arange(len(merge_table))
        self._made_by = np.full(len(self._spellings), -1)
        self._made_by[self._merged] = ranks
        if (self._made_by[self._merged] != ranks).any() or (
            self._made_by[merge_table[:, :2]].max(axis=1) > ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, from tokens that earlier merges made"
            )
        self._edges, self._token_at = self._trie(self._reachable(ids))

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a byte-level BPE vocabulary in the ``tokenizers`` JSON format, by default from ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += (
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if pre_tokenizer.get("type") != "ByteLevel" or any(unsupported):
            raise ValueError(f"{file.name} is not a plain byte-level BPE")
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return bytes(map(alphabet.__getitem__, token))

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def _reachable(self, ids: dict[bytes, int]) -> dict[bytes, int]:
        """Return the tokens that BPE produces from their own bytes. No others can appear in an encoding."""
        words = Utf8.of(pa.array(list(ids), pa.large_binary()))
        tokens = np.empty(len(words.data), np.int64)
        self._merge_exactly(words, np.arange(len(ids)), tokens)
        return {
            token: merged_id
            for token, merged_id in zip(ids, tokens[words.offsets[:-1]].tolist())
            if merged_id == ids[token]
        }

    @staticmethod
    def _trie(ids: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie as edges keyed by node and byte (edge n leads to node n + 1) and the token ID at each node."""
        edges, terminal_nodes = {}, []
        for token in ids:
            node = 0
            for byte in token:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        token_at = np.full(len(edges) + 1, _NO_TOKEN)
        token_at[terminal_nodes] = list(ids.values())
        return pd.Index(list(edges)), token_at

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)

    def propose(self, words: Utf8) -> np.ndarray:
        """Tokenize the words by greedy longest match."""
        tokens = np.full(len(words.data), _NO_TOKEN)
        segment_counts = -(-np.diff(words.offsets) // _MAX_VECTORIZED_WORD_BYTES)
        start = np.repeat(
            words.offsets[:-1], segment_counts
        ) + _MAX_VECTORIZED_WORD_BYTES * element_positions(segment_counts)
        end = np.minimum(
            start + _MAX_VECTORIZED_WORD_BYTES,
            np.repeat(words.offsets[1:], segment_counts),
        )
        while len(start):
            match_end = start.copy()
            active = np.arange(len(start))
            node = np.zeros_like(start)
            pos = start
            while len(active):
                node = self._edges.get_indexer(node << 8 | words.data[pos]) + 1
                pos = pos + 1
                matches = np.flatnonzero(self._token_at[node] != _NO_TOKEN)
                tokens[start[active[matches]]] = self._token_at[node[matches]]
                match_end[active[matches]] = pos[matches]
                remaining = np.flatnonzero((node > 0) & (pos < end[active]))
                active = active[remaining]
                node = node[remaining]
                pos = pos[remaining]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated bytes as the same two tokens.

        The merges that produced the tokens are undone in reverse order. A pair is incompatible if, at any
        step, a merge across its boundary would precede the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(active):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            active = active[remaining]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[remaining]
            left = np.where(undo_left, self._right[left_rank], left)[remaining]
            right = np.where(undo_left, right, self._left[right_rank])[remaining]
        return is_compatible

    def refuted(self, words: Utf8, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent ``tokens``."""
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        word_indices = np.searchsorted(words.offsets, positions, "right") - 1
        pairs = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        failed_words = word_indices[
            pairs[
                ~self.compatible(tokens[positions[pairs]], tokens[positions[pairs + 1]])
            ]
        ]
        return np.flatnonzero(np.bincount(failed_words))

    def _merge_exactly(
        self, words: Utf8, word_indices: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode the words at ``word_indices`` by merging in rank order, updating ``tokens`` in place."""
        start = words.offsets[word_indices]
        end = words.offsets[word_indices + 1]
        positions = concat_ranges(start, end - start)
        tokens[positions] = self._byte_ids[words.data[positions]]
        is_short = end - start <= _MAX_VECTORIZED_WORD_BYTES
        self._merge_in_lockstep(tokens, start[is_short], end[is_short])
        if not is_short.all():
            ranks = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for word_start, word_end in zip(start[~is_short], end[~is_short]):
                tokens[word_start:word_end] = self._merge_by_heap(
                    tokens[word_start:word_end].tolist(), ranks
                )

    def _merge_in_lockstep(
        self, tokens: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> None:
        """Apply one merge per word per iteration, choosing the lowest rank and breaking ties by position."""
        prev_pos = np.arange(-1, len(tokens))
        next_pos = np.arange(1, len(tokens) + 2)
        priority = np.full(len(tokens) + 1, _NO_MERGE_RANK << 32)
        changed = concat_ranges(start, end - start - 1)
        while len(start):
            priority[changed] = (
                self._rank(tokens[changed], tokens[next_pos[changed]]) << 32 | changed
            )
            best = np.minimum.reduceat(priority, np.column_stack([start, end]).ravel())[
                ::2
            ]
            can_merge = best >> 32 < _NO_MERGE_RANK
            start = start[can_merge]
            end = end[can_merge]
            rank = best[can_merge] >> 32
            pos = best[can_merge] & 0xFFFFFFFF
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos], next_pos[pos] = (
                self._merged[rank],
                _NO_TOKEN,
                next_pos[right_pos],
            )
            priority[pos] = priority[right_pos] = _NO_MERGE_RANK << 32
            pos_with_next = pos[next_pos[pos] < end]
            prev_pos[next_pos[pos_with_next]] = pos_with_next
            changed = np.concatenate([pos_with_next, prev_pos[pos[pos > start]]])

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))

        def rank_at(pos: int) -> int:
            has_pair = pos >= 0 and next_pos[pos] < size and tokens[pos] != _NO_TOKEN
            return (
                ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE_RANK)
                if has_pair
                else _NO_MERGE_RANK
            )

        heap = sorted((rank_at(pos), pos) for pos in range(size))
        while heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos], next_pos[pos] = (
                    int(self._merged[rank]),
                    _NO_TOKEN,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[pos]] = pos
                for changed in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed), changed))
        return tokens

    def _words(self, text: Utf8) -> np.ndarray:
        """Pre-tokenize the text into word offsets. Each special token is one word and splits the text around it."""
        spans = np.zeros((0, 2), np.int64)
        if self._specials:
            special_pattern = re.compile(b"|".join(map(re.escape, self._specials)))
            raw = text.data.tobytes()
            text_spans = zip(text.offsets[:-1].tolist(), text.offsets[1:].tolist())
            matches = [
                match.span()
                for start, end in text_spans
                for match in special_pattern.finditer(raw, start, end)
            ]
            spans = np.array(matches, np.int64).reshape(-1, 2)
        is_word_boundary = _find_word_boundaries(
            Utf8(text.data, np.union1d(text.offsets, spans))
        )
        is_word_boundary[
            concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)
        ] = False
        return np.flatnonzero(is_word_boundary)

    def encode(self, texts: pa.Array, window_bytes: int = _CHUNK_BYTES) -> pa.ListArray:
        """Encode each text as token IDs, deferring words that a window may have truncated to the next window."""
        windows = WindowCursor(texts, window_bytes)
        parts = []
        lookahead = _LOOKAHEAD_BYTES + max(map(len, self._specials), default=0)
        for text in map(Utf8.of, windows):
            offsets = self._words(text)
            if windows.is_last:
                parts.append(self._encode_words(text, offsets))
            elif len(safe_offsets := offsets[offsets < len(text.data) - lookahead]) > 1:
                parts.append(
                    self._encode_words(
                        Utf8(text.data, safe_offsets[[0, -1]]), safe_offsets
                    )
                )
                windows.advance(safe_offsets[-1])
        if len(parts) == 1:
            return parts[0]
        ids = pa.concat_arrays([part.flatten() for part in parts])
        return to_list_array([0, len(ids)], ids)

    def _encode_words(self, text: Utf8, offsets: np.ndarray) -> pa.ListArray:
        occurrences = text.slices(offsets[:-1], offsets[1:]).dictionary_encode()
        words = Utf8.of(occurrences.dictionary)
        tokens = self.propose(words)
        self._merge_exactly(words, self.refuted(words, tokens), tokens)
        special_indices = pc.index_in(
            pa.array(list(self._specials), pa.large_binary()), occurrences.dictionary
        )
        for word_index, token_id in zip(
            special_indices.to_pylist(), self._specials.values()
        ):
            if word_index is not None:
                tokens[words.offsets[word_index] : words.offsets[word_index + 1]] = (
                    _NO_TOKEN
                )
                tokens[words.offsets[word_index]] = token_id
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        encoded = to_list_array(
            np.searchsorted(positions, words.offsets),
            tokens[positions].astype(np.int32),
        ).take(occurrences.indices)
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(offsets, text.offsets)],
            encoded.values,
        )

    def _spelled(self, ids: pa.Array) -> Utf8:
        unknown_id = len(self._spellings) - 1
        token_ids = ids.fill_null(unknown_id).to_numpy()
        return Utf8.of(
            self._spellings.take(
                np.where(
                    (token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids
                )
            )
        )

    def decode(self, sequences: pa.ListArray, window_ids: int = _CHUNK_IDS) -> pa.Array:
        ids = sequences.flatten()
        if len(sequences) == 1:
            windows = (
                self._spelled(ids[n : n + window_ids]).data.tobytes()
                for n in range(0, len(ids), window_ids)
            )
            return pa.array(
                [
                    b"".join(
                        map(str.encode, codecs.iterdecode(windows, "utf-8", "replace"))
                    )
                ],
                pa.string(),
            )
        token_bytes = self._spelled(ids)
        offsets = token_bytes.offsets[
            sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        text_bytes = token_bytes.slices(offsets[:-1], offsets[1:])
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token IDs, returning an empty array for null or empty input.

    No special tokens are added, but those present in the text are mapped to their IDs. Very long text is
    encoded in word-aligned windows, which does not affect the result.
    """
    return make_text_udf(vocabulary.encode, _IDS, _CHUNK_BYTES)(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens. A null array decodes to an empty string.

    Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_in_chunks(sequences: pa.Array) -> pa.Array:
        sizes = sequences.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                vocabulary.decode(sequences[chunk])
                for chunk in split_by_budget(sizes, _CHUNK_IDS)
            ]
        )

    return F.arrow_udf(decode_in_chunks, "string")(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], type=_ROUND_TRIP_TYPE
        )

    return make_text_udf(round_trip, _ROUND_TRIP_TYPE, _CHUNK_BYTES)(text)
