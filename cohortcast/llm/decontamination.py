"""Detect training documents that contain benchmark items.

Items are stored in a BM25 inverted index, and every passage of every document is a query. Block-max
WAND (see ``wand``) retrieves all items that reach a threshold, and each hit is verified by the n-gram
overlap of the item's question and answer with the text around the passage.

Scores are normalised by an item's score against its own text, so one threshold works for long and short
items. Questions and answers are indexed in chunks no longer than the overlap between two passages, so
any occurrence of a chunk is fully contained in one passage.

The index is shipped to the executors, so the corpus is never shuffled. A benchmark larger than
``index_words`` is split into shards that share BM25 statistics, and the corpus is scanned once per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.columns import unique_column_name
from cohortcast.llm.ragged import (
    to_list_array,
    sequence_indices,
    element_positions,
    concat_ranges,
    run_offsets,
)
from cohortcast.llm.texts import NUMBER, Utf8, make_text_udf
from cohortcast.llm.wand import BlockMaxIndex, Hits
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.sources.scratch import materialize

_PIECE_WORDS = 64
_PASSAGE_WORDS = 2 * _PIECE_WORDS
_K1, _B = 1.2, 0.75
_ANSWER_MARKER_PATTERN = r"(?i)\banswer\s*:"
# Maximum number of words between a question and its answer, as in "the right answer is".
_MAX_ANSWER_GAP_WORDS = 4
# Scripts that are written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)

_METRIC_NAMES = ("score", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct({"item": pa.int64()} | dict.fromkeys(_METRIC_NAMES, pa.float64()))
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    An item is retrieved at ``min_score`` times its BM25 self-score. A word of its question or answer is
    *matched* if it is in a shingle of ``shingle_words`` words (or the whole part, if shorter) that also occurs
    in the document. A part qualifies if at least ``min_overlap`` of its words are matched, and the item has
    leaked if the qualifying parts total at least ``min_words`` matched words. A short answer can therefore
    confirm a question, but cannot flag a document on its own. An item shorter than ``min_words`` requires an
    exact match: the question verbatim, followed by the answer.
    """

    min_score: float = 0.45
    shingle_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenise texts into lowercase alphanumeric runs, or single characters for scripts without spaces.

    Sharp s is expanded to "ss" so that it matches its uppercase spelling.
    """
    lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    text = Utf8.of(
        pc.replace_substring_regex(lowered, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    start, end = text.runs(text.classes() >= NUMBER)
    return to_list_array(
        np.searchsorted(start, text.offsets), text.slices(start, end).cast(pa.binary())
    )


def _found(part: list[int], context: list[int], shingle_words: int) -> int:
    """Count the words of ``part`` covered by a shingle that also occurs in ``context``."""
    width = min(shingle_words, len(part))
    context_shingles = set(zip(*(context[n:] for n in range(width))))
    shingles = enumerate(zip(*(part[n:] for n in range(width))))
    return len(
        {
            start + n
            for start, shingle in shingles
            if shingle in context_shingles
            for n in range(width)
        }
    )


def _contains_exact_item(
    context: list[int], question: list[int], answer: list[int]
) -> bool:
    question_ends = (
        end
        for end in range(len(question), len(context) + 1)
        if context[end - len(question) : end] == question
    )
    return any(
        context[pos : pos + len(answer)] == answer
        for end in question_ends
        for pos in range(end, end + _MAX_ANSWER_GAP_WORDS + 1)
    )


class _IndexShard:
    """A subset of the benchmark items and their inverted index, held in memory by each task."""

    def __init__(self, items: pa.Table, postings: pa.Table, criteria: LeakCriteria):
        self._criteria = criteria
        items = items.sort_by("item")
        self._items = items["item"].to_numpy()
        parts = [items[name].combine_chunks() for name in ("question", "answer")]
        self._terms = pa.concat_arrays([part.flatten() for part in parts]).unique()
        self._parts = [
            to_list_array(part.offsets, pc.index_in(part.values, self._terms))
            for part in parts
        ]
        # Chunks with similar total weight have similar impacts, so sorting keeps the block-max bounds tight.
        postings = postings.sort_by(
            [(name, "ascending") for name in ("total", "item", "piece")]
        )
        item_indices = np.searchsorted(self._items, postings["item"].to_numpy())
        chunk_ids, chunk_keys = pd.factorize(
            item_indices << 32 | postings["piece"].to_numpy()
        )
        self._item_of_piece = chunk_keys >> 32
        term_ids = (
            pc.index_in(postings["term"], self._terms).to_numpy().astype(np.int64)
        )
        self._index = BlockMaxIndex(
            term_ids, chunk_ids, postings["impact"].to_numpy(), len(self._terms)
        )

    def _term_numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self._terms).fill_null(-1).to_numpy().astype(np.int64)

    def _verify(
        self, item: int, document: np.ndarray, start: int
    ) -> tuple[int, list[float | None]]:
        """Return the matched word count (0 if no leak) and both overlaps, within one item length of a passage."""
        parts = [part[item].as_py() for part in self._parts]
        item_length = sum(map(len, parts))
        context = document[
            max(0, start - item_length) : start + _PASSAGE_WORDS + item_length
        ].tolist()
        match_counts = [
            _found(part, context, self._criteria.shingle_words) for part in parts
        ]
        matched_words = sum(
            count
            for count, part in zip(match_counts, parts)
            if count >= self._criteria.min_overlap * len(part)
        )
        min_words = self._criteria.min_words
        has_leaked = (
            _contains_exact_item(context, *parts)
            if item_length < min_words
            else matched_words >= min_words
        )
        return matched_words * has_leaked, [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts)
        ]

    def _retrieve(
        self, term_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> Hits:
        """Query the index with the distinct in-vocabulary terms of each passage ``term_ids[start:stop]``."""
        known_positions = np.flatnonzero(term_ids >= 0)
        first = np.searchsorted(known_positions, start)
        sizes = np.searchsorted(known_positions, stop) - first
        query_keys = np.sort(
            sequence_indices(sizes) << 32
            | term_ids[known_positions[concat_ranges(first, sizes)]]
        )
        query_keys = query_keys[run_offsets(query_keys)[:-1]]
        return self._index.search(
            query_keys >> 32, query_keys & 0xFFFFFFFF, self._criteria.min_score
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaked items for each text, with the metrics of their best-matching passage."""
        words = _words(texts)
        offsets = words.offsets.to_numpy().astype(np.int64)
        term_ids = self._term_numbers(words.values)
        passage_counts = np.maximum(1, (np.diff(offsets) - 1) // _PIECE_WORDS)
        doc_indices = sequence_indices(passage_counts)
        start = _PIECE_WORDS * element_positions(passage_counts)
        stop = np.minimum(
            offsets[doc_indices] + start + _PASSAGE_WORDS, offsets[doc_indices + 1]
        )
        passages, chunk_ids, scores = self._retrieve(
            term_ids, offsets[doc_indices] + start, stop
        )
        best_matches = [{} for _ in range(len(texts))]
        for passage, item, score in zip(
            passages, self._item_of_piece[chunk_ids], scores.round(6)
        ):
            doc = doc_indices[passage]
            matched_words, overlaps = self._verify(
                item, term_ids[offsets[doc] : offsets[doc + 1]], start[passage]
            )
            if (
                matched_words
                and (matched_words, score) > best_matches[doc].get(item, ())[:2]
            ):
                best_matches[doc][item] = (matched_words, score, *overlaps)
        rows = [
            [(self._items[item], *matches[item][1:]) for item in sorted(matches)]
            for matches in best_matches
        ]
        return pa.array(rows, _LEAKS_TYPE)


def _postings(items: DataFrame, min_words: int) -> DataFrame:
    """Build one posting per chunk and term, where ``impact`` is the term's share of the chunk's BM25 self-score."""
    # A short answer is no evidence of a leak without its question, and would match almost everywhere.
    should_index_answer = (F.size("answer") >= min_words) | (F.size("question") == 0)
    indexed_parts = F.array("question", F.when(should_index_answer, F.col("answer")))
    term_counts = materialize(
        items.select("item", F.posexplode(indexed_parts).alias("part", "words"))
        .selectExpr(
            "item", "part", "size(words) as size", "posexplode(words) as (place, term)"
        )
        .selectExpr(
            "item",
            f"2 * (place * ceil(size / {_PIECE_WORDS}) div size) + part as piece",
            "term",
        )
        .groupBy("item", "piece", "term")
        .agg(F.count("*").alias("tf"))
    )
    num_chunks, num_words = term_counts.agg(
        F.count_distinct("item", "piece"), F.zeroifnull(F.sum("tf"))
    ).first()
    term_idf = term_counts.groupBy("term").agg(
        F.log1p((num_chunks - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("idf")
    )
    chunk_window = Window.partitionBy("item", "piece")
    length_ratio = F.sum("tf").over(chunk_window) * num_chunks / max(num_words, 1)
    return (
        term_counts.join(prepare_for_skew_join(term_idf), "term")
        .withColumn(
            "weight",
            F.col("idf")
            * F.col("tf")
            * (_K1 + 1)
            / (F.col("tf") + _K1 * (1 - _B + _B * length_ratio)),
        )
        .withColumn("total", F.sum("weight").over(chunk_window))
        .selectExpr("item", "piece", "term", "total", "weight / total as impact")
    )


class BenchmarkIndex:
    """A sharded BM25 index for finding benchmark items in documents.

    Without an ``answer`` column, the text after *Answer:* in the question is used as the answer. Null parts
    are treated as empty, items are deduplicated, and every item with at least one word is indexed.
    ``index_words`` bounds the number of words in the shard that each task holds.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        item_id: str = "item_id",
        question: Column | str = "text",
        answer: Column | str | None = None,
        *,
        criteria: LeakCriteria = LeakCriteria(),
        index_words: int = 1_000_000,
    ):
        self._criteria = criteria
        tokenise = make_text_udf(_words, pa.list_(pa.binary()))
        if answer is None:
            question, answer = (
                F.get(F.split(question, _ANSWER_MARKER_PATTERN, 2), part)
                for part in (0, 1)
            )
        self._items = materialize(
            benchmark.select(item_id, tokenise(question), tokenise(answer))
            .toDF("item_id", "question", "answer")
            .distinct()
            .selectExpr(
                "*", "xxhash64(*) as item", "size(question) + size(answer) as words"
            )
            .where("words > 0")
        )
        self._shards = max(
            1,
            -(-self._items.agg(F.zeroifnull(F.sum("words"))).first()[0] // index_words),
        )
        self._postings = materialize(_postings(self._items, criteria.min_words))

    def _searches(self, text: str) -> Iterator[tuple[DataFrame, Column]]:
        """Yield each shard's item ids and an array column of its items that leaked into ``text``."""
        for shard_id in range(self._shards):
            in_shard = F.pmod("item", F.lit(self._shards)) == shard_id
            items = self._items.where(in_shard).select("item", "question", "answer")
            shard = _IndexShard(
                items.toArrow(),
                self._postings.where(in_shard).toArrow(),
                self._criteria,
            )
            yield self._items.where(in_shard).select("item", "item_id"), make_text_udf(
                shard.leaks, _LEAKS_TYPE
            )(text)

    def _settled(self, df: DataFrame) -> DataFrame:
        """Materialize a shard's result if there are several shards, so that only one is in memory at a time."""
        return materialize(df) if self._shards > 1 else df

    def find_leaks(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per document and leaked item, with the metrics of the best-matching passage.

        The columns are ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``
        (null for an empty part). Texts are scanned in full, null and empty texts never match, and duplicate
        documents are each reported. Other columns are not read. An empty table or benchmark produces no rows.
        """
        shard_results = []
        for item_ids, leaks in self._searches(text):
            hits = (
                docs.select(doc_id, leaks)
                .toDF("doc_id", "leaks")
                .select("doc_id", F.inline("leaks"))
            )
            # ``index_words`` bounds a shard's ids, so broadcast them to avoid shuffling hits that may be skewed by item.
            shard_results.append(
                self._settled(
                    hits.join(F.broadcast(item_ids), "item").select(
                        "doc_id", "item_id", *_METRIC_NAMES
                    )
                )
            )
        return reduce(DataFrame.union, shard_results)

    def drop_contaminated(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows with no ``find_leaks`` match, unchanged. Only digests are materialized between shards."""
        leak_columns = (leaks for _, leaks in self._searches(text))
        if self._shards == 1:
            return docs.where(F.size(next(leak_columns)) == 0)
        digest = F.sha2(F.col(text), 256)
        digest_col = unique_column_name(docs, "leaked")
        leaked_digests = [
            materialize(
                docs.where(F.size(leaks) > 0)
                .select(digest.alias(digest_col))
                .distinct()
            )
            for leaks in leak_columns
        ]
        return docs.join(
            reduce(DataFrame.union, leaked_digests),
            digest == F.col(digest_col),
            "left_anti",
        )
