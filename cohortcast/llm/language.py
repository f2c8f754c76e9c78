"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for each byte, which are mean-pooled over the document. The
result therefore also estimates each language's proportion in a mixed document. Texts are split into
windows and processed in batches, so one long document costs the same as many short ones.

Training draws random windows from a bounded sample of texts. Prediction is a projection and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortcast.llm.columns import unique_column_name, with_struct_fields
from cohortcast.llm.gru import PAD, BiGru
from cohortcast.llm.ragged import to_list_array, sequence_indices, element_positions
from cohortcast.llm.texts import Utf8, make_text_udf, to_valid_utf8
from cohortcast.sources.scratch import materialize, release

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "probabilities": pa.list_(pa.float64()),
    }
)
_HASH_BITS = 62
_TRAINING_WINDOW = 64
_TRAINING_BATCH_SIZE = 64
_INFERENCE_WINDOW = 256
# Windows per batch, chosen so that the hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024


def _to_lowercase_bytes(texts: pa.Array) -> Utf8:
    """Convert to lowercase UTF-8. Case is a weak language signal, and all-caps text would need extra training."""
    return Utf8.of(pc.utf8_lower(texts))


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a (time, batch) array of up to ``width`` bytes from each start offset, padded from its end offset."""
    indices = starts + np.arange(min(width, (ends - starts).max()))[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip").astype(np.int64), PAD
    )


@dataclass(frozen=True)
class LanguageModel:
    """A network and its output labels. Without training data, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: BiGru | None

    @classmethod
    def fit(
        cls, windows: Sequence[str], labels: Sequence[str], hidden: int, seed: int
    ) -> "LanguageModel":
        """Train on non-empty text ``windows`` in the given order, with one optimizer step per batch."""
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        if not len(languages):
            return cls((), None)
        utf8 = _to_lowercase_bytes(pa.array(windows, pa.string()))
        batch_starts = range(0, len(label_ids), _TRAINING_BATCH_SIZE)

        def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in (
                slice(batch_start, batch_start + _TRAINING_BATCH_SIZE)
                for batch_start in batch_starts
            ):
                starts = utf8.offsets[:-1][batch]
                ends = utf8.offsets[1:][batch]
                yield _build_padded_windows(
                    utf8.data, starts, ends, _TRAINING_WINDOW
                ), label_ids[batch]

        network = BiGru.initial(hidden, len(languages), np.random.default_rng(seed))
        network.train(
            iter_batches(), np.linspace(0.04, 0.002, len(batch_starts)).tolist()
        )
        return cls(tuple(languages), network)

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, averaged over its bytes."""
        utf8 = _to_lowercase_bytes(texts)
        byte_lengths = np.diff(utf8.offsets)
        window_counts = -(-byte_lengths // _INFERENCE_WINDOW)
        text_ids = sequence_indices(window_counts)
        starts = utf8.offsets[text_ids] + _INFERENCE_WINDOW * element_positions(
            window_counts
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            tokens = _build_padded_windows(
                utf8.data,
                starts[batch],
                utf8.offsets[text_ids[batch] + 1],
                _INFERENCE_WINDOW,
            )
            np.add.at(
                totals,
                text_ids[batch],
                self.network.probabilities(tokens).sum(axis=0).T,
            )
        return np.minimum(totals / np.maximum(byte_lengths, 1)[:, None], 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            scores[:, 1:] = (
                self._pooled(texts)
                * np.asarray(pc.match_substring_regex(texts, r"\pL"))[:, None]
            )
        # Round off floating-point noise, which depends on the other texts in the batch.
        scores = scores.round(4)
        lang_pred = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        probabilities = to_list_array(
            np.arange(len(texts) + 1) * len(self.languages), scores[:, 1:].ravel()
        )
        return pa.StructArray.from_arrays(
            [lang_pred, scores.max(axis=1), probabilities], type=_PREDICTION_TYPE
        )


def _sample_hashes_by_language(
    labelled_df: DataFrame, sample_size: int
) -> dict[str, list[int]]:
    """Return each language's smallest distinct text hashes, with equal quotas and at most ``sample_size`` in total."""
    hashes_df = materialize(labelled_df.select("lang", "hash").distinct())
    counts = dict(hashes_df.groupBy("lang").count().limit(sample_size + 1).collect())
    if len(counts) > sample_size:
        raise ValueError(
            f"a sample of {sample_size} documents cannot hold all languages"
        )
    if not counts:
        return {}
    quota = sample_size // len(counts)
    # Hashes are uniformly distributed, so each threshold keeps well over the quota but few enough rows for one task.
    thresholds = [
        min(count, 2 * quota + 64) * 2**_HASH_BITS // count for count in counts.values()
    ]
    candidates_df = hashes_df.filter(
        F.col("hash")
        < F.map_from_arrays(F.lit(list(counts)), F.lit(thresholds))[F.col("lang")]
    )
    sample = dict(
        candidates_df.groupBy("lang")
        .agg(F.slice(F.sort_array(F.collect_list("hash")), 1, quota))
        .collect()
    )
    release(hashes_df)
    return dict(sorted(sample.items()))


def _extract_windows(texts: pa.Array, shares: pa.Array) -> pa.Array:
    """Extract windows from each text at the fractional offsets in ``shares``, dropping partial UTF-8 characters."""

    def extract_window(text: bytes, fraction: float) -> str:
        start = int(fraction * max(0, len(text) - _TRAINING_WINDOW // 8))
        return text[start : start + _TRAINING_WINDOW].decode(errors="ignore")

    pairs = (
        (text.as_py(), fractions.as_py())
        for text, fractions in zip(texts.cast(pa.large_binary()), shares)
    )
    return pa.array(
        [[extract_window(text, f) for f in fractions] for text, fractions in pairs],
        pa.list_(pa.string()),
    )


def _sample_training_windows(
    labelled_df: DataFrame, sample: dict[str, list[int]], count: int, seed: int
) -> list[Row]:
    """Sample ``count`` rows of ``window`` and ``lang``, drawing the language, text and offset uniformly in turn."""
    rng = np.random.default_rng(seed)
    languages = list(sample)
    draws_by_text = defaultdict(list)
    for i, lang_id in enumerate(rng.integers(len(languages), size=count)):
        hashes = sample[languages[lang_id]]
        draws_by_text[languages[lang_id], hashes[rng.integers(len(hashes))]].append(
            {"n": i, "at": rng.random()}
        )
    draws_table = pa.Table.from_pylist(
        [
            {"lang": lang, "hash": text_hash, "draws": draws}
            for (lang, text_hash), draws in draws_by_text.items()
        ]
    )
    draws_df = F.broadcast(labelled_df.sparkSession.createDataFrame(draws_table))
    join_keys = ["lang", "hash"]
    texts_df = (
        labelled_df.join(draws_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .join(draws_df, join_keys)
    )
    windows = F.arrow_udf(_extract_windows, "array<string>")("text", "draws.at").alias(
        "window"
    )
    windows_df = texts_df.select("lang", "draws.n", windows).select(
        F.inline(F.arrays_zip("n", "window")), "lang"
    )
    return sorted(windows_df.collect())


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    sample_size: int = 20_000,
    hidden: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on at most ``sample_size`` full texts from ``docs``.

    Rows with a null language or no letters are ignored. Texts are deduplicated, and every language with at
    least one text is included. The model does not depend on row order or partitioning. Increase ``hidden``
    and ``steps`` when training on dozens of languages.
    """
    labelled_df = docs.select(
        to_valid_utf8(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter(r"lang is not null and text rlike r'\p{L}'")
    labelled_df = labelled_df.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - _HASH_BITS)
    )
    sample = _sample_hashes_by_language(labelled_df, sample_size)
    train_rows = (
        _sample_training_windows(
            labelled_df, sample, steps * _TRAINING_BATCH_SIZE, seed
        )
        if sample
        else []
    )
    return LanguageModel.fit(
        [row.window for row in train_rows],
        [row.lang for row in train_rows],
        hidden,
        seed,
    )


def _predict_language(text: str, model: LanguageModel) -> Column:
    return make_text_udf(model.predict, _PREDICTION_TYPE)(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the ``probabilities`` of all ``model.languages`` to every row.

    Texts are not truncated. The prediction is ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages. Ties go to the first language in sorted order. Duplicate rows are
    preserved, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(text, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    temp_col = unique_column_name(docs, "prediction")
    is_allowed = F.col(temp_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = F.col(temp_col)["score"] >= min_score
    return (
        docs.withColumn(temp_col, _predict_language(text, model))
        .filter(is_allowed & is_confident)
        .drop(temp_col)
    )
