"""Finding and redacting personal data with a semi-Markov conditional random field.

Candidate segments of up to ``MAX_TOKENS`` tokens are scored by features of the whole span: its layout,
how many digits it has, whether they pass the Luhn test, whether all its numbers fit a byte, and what
stands around it. Dynamic programming then chooses boundaries and kinds together. A candidate begins
with a figure, an ``@`` or a capitalised word after a cue such as *Dr*; everything else is outside.

Fixed patterns for e-mail addresses, IP addresses, cards and phone numbers give a floor that does not
depend on training. Scanning is a projection and shuffles nothing.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from cohortcast.llm import crf
from cohortcast.llm.pii_examples import KINDS, passes_luhn, generate_pii_examples
from cohortcast.llm.ragged import sizes_to_offsets
from cohortcast.llm.spans import (
    SPANS_TYPE,
    Example,
    Pattern,
    Span,
    find_annotated_token_ranges,
    as_spans,
    merge_spans,
    redacted,
)
from cohortcast.llm.texts import CHUNK_BYTES, WindowCursor, make_text_udf
from cohortcast.llm.tokens import (
    DIGITS,
    JOINED,
    LOWER,
    NEW_LINE,
    OTHER_SYMBOL,
    TITLE,
    Tokens,
    TokenWindow,
    get_punctuation_form,
    iter_token_windows,
)

MAX_TOKENS = 16

# Keywords that indicate the type of the following value, one group per line.
_CONTEXT_KEYWORDS = (
    "email mail mailto",
    "ip host server",
    "card visa mastercard amex",
    "phone call tel telephone telefon mobile cell fax",
    "ssn security passport",
    "iban account",
    "born dob birth birthday geboren",
    "mr mrs ms dr prof herr frau mme sra",
    "dear",
    "name",
    "address lives ship",
    "version build release",
    "order invoice tracking isbn ref serial",
)
# Keywords that appear inside an entity, or between a context keyword and its entity.
_ENTITY_KEYWORDS = (
    "street avenue road lane drive boulevard ave rd blvd rue",
    "january february march april may june july august september october november december",
    "is",
    "of",
)
_LEXICON = _CONTEXT_KEYWORDS + _ENTITY_KEYWORDS
_MAX_KEYWORD_DISTANCE = 4
# Features only use tokens within this distance of a segment's first token.
_CONTEXT_TOKENS = MAX_TOKENS + 2
_SEGMENT_START_BATCH_SIZE = 8192
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_octet(number: str) -> bool:
    return len(number := number.lstrip("0")) < 3 or len(number) == 3 and number <= "255"


# The email and IP regexes never restart inside a character run, which gives the same matches in linear time.
PATTERNS = (
    Pattern(
        "email",
        r"@[A-Za-z0-9-]+\.",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    Pattern(
        "ip",
        r"\.[0-9]+\.[0-9]+\.",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        lambda match: all(map(_is_octet, match[0].split("."))),
    ),
    Pattern(
        "card",
        r"[0-9]([ -]?[0-9]){15}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda match: 16 <= len(digits := _digits(match)) <= 19 and passes_luhn(digits),
    ),
    Pattern(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_digits(match)) <= 15,
    ),
)


def _key(*parts: np.ndarray | int) -> np.ndarray:
    """Hash each combination of small integers into an int64 key. Overflow is intentional."""
    key = np.zeros(1, np.int64)
    for part in parts:
        key = (key + part + 1) * _HASH_MULTIPLIER
    return key


class _Lattice:
    """Candidate segments that start in a window's non-overlapping token range, and their features."""

    def __init__(self, window: TokenWindow):
        self.tokens = tokens = window.tokens
        is_word = tokens.form < OTHER_SYMBOL
        is_trigger = (is_word & (tokens.form >= DIGITS)) | (
            tokens.form == get_punctuation_form("@")
        )
        chunk_ids = np.cumsum(tokens.gap != JOINED)
        chunk_has_trigger = (
            np.bincount(chunk_ids[is_trigger], minlength=len(tokens) + 1)[chunk_ids] > 0
        )
        self._cue_distance = tokens.since(
            (tokens.word > 0) & (tokens.word <= len(_CONTEXT_KEYWORDS)),
            _MAX_KEYWORD_DISTANCE,
        )
        can_start = (
            is_word
            | (tokens.form == get_punctuation_form("+"))
            | (tokens.form == get_punctuation_form("("))
        )
        is_start = (chunk_has_trigger & can_start) | (
            (tokens.form == TITLE) & (self._cue_distance > 0)
        )
        self._starts = window.own.start + np.flatnonzero(is_start[window.own])
        self._closes = is_word & (chunk_has_trigger | (tokens.form != LOWER))
        self._digits_at = np.flatnonzero(tokens.text.data - np.uint8(ord("0")) <= 9)
        self._digits = tokens.text.data[self._digits_at].astype(np.int64) - ord("0")
        doubled = 2 * self._digits % 10 + self._digits // 5
        parity = np.arange(len(self._digits)) % 2
        self._luhn_sums = np.stack(
            [
                sizes_to_offsets(
                    np.where(parity == doubled_parity, doubled, self._digits)
                )
                for doubled_parity in (0, 1)
            ]
        )

    def segments(self) -> Iterator[crf.Segments]:
        """Yield candidate segments in bounded batches. Features are hash keys, not yet mapped to weight indices."""
        for offset in range(0, len(self._starts), _SEGMENT_START_BATCH_SIZE):
            yield self._segments_from(
                self._starts[offset : offset + _SEGMENT_START_BATCH_SIZE]
            )

    def _exceeds_byte(self, token_idx: np.ndarray) -> np.ndarray:
        start = self.tokens.start[token_idx]
        size = self.tokens.end[token_idx] - self.tokens.start[token_idx]
        prefix_value = (
            self.tokens.text.data.take(start[..., None] + np.arange(3), mode="clip")
            - ord("0")
        ) @ [100, 10, 1]
        return (self.tokens.form[token_idx] == DIGITS) & (
            (size > 3) | ((size == 3) & (prefix_value > 255))
        )

    def _beside(self, token_idx: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Encode an adjacent token's form and ``gap`` as a context feature, or 0 across a line break."""
        return np.where(
            gap == NEW_LINE, 0, 2 * self.tokens.form.take(token_idx, mode="clip") + gap
        )

    def _is_tied(
        self, token_idx: np.ndarray, inner_gap: np.ndarray, outer_gap: np.ndarray
    ) -> np.ndarray:
        """Check whether punctuation joins a span to another word, which usually indicates a partial match."""
        return (
            (inner_gap == JOINED)
            & (outer_gap == JOINED)
            & (self.tokens.form.take(token_idx, mode="clip") < OTHER_SYMBOL)
        )

    def _segments_from(self, starts: np.ndarray) -> crf.Segments:
        tokens = self.tokens
        # Use one row per start and one column per length, so cumulative sums give span-level features.
        token_grid = np.minimum(
            starts[:, None] + np.arange(MAX_TOKENS), len(tokens) - 1
        )
        line_ends = tokens.next_gap[token_grid] == NEW_LINE
        is_valid = self._closes[token_grid] & (
            np.cumsum(line_ends, axis=1) == line_ends
        )
        form = tokens.form[token_grid]
        has_space_before = (tokens.gap[token_grid] != JOINED) & (
            np.arange(MAX_TOKENS) > 0
        )

        def sum_per_span(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values, axis=1)[is_valid]

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return sum_per_span(
                (2 * values + has_space_before + 1)
                * _HASH_MULTIPLIER ** np.arange(MAX_TOKENS)
            )

        first = starts[np.nonzero(is_valid)[0]]
        last = token_grid[is_valid]
        size = last - first + 1
        layout_hash = hash_sequence(
            np.where(form == DIGITS, tokens.shape[token_grid], form)
        )
        coarse_layout_hash = hash_sequence(np.where(form < OTHER_SYMBOL, LOWER, form))
        form_bits = np.bitwise_or.accumulate(np.int64(1) << form, axis=1)[is_valid]
        symbol_bits = form_bits >> OTHER_SYMBOL
        space_count = sum_per_span(has_space_before)
        at_sign_count = sum_per_span(form == get_punctuation_form("@"))
        has_dotted_domain = (
            sum_per_span(
                (form == get_punctuation_form("."))
                & (np.cumsum(form == get_punctuation_form("@"), axis=1) > 0)
            )
            > 0
        )
        entity_keyword_bits = (
            np.bitwise_or.accumulate(1 << tokens.word[token_grid], axis=1)[is_valid]
            >> len(_CONTEXT_KEYWORDS) + 1
        )
        digit_start, digit_end = np.searchsorted(
            self._digits_at, [tokens.start[first], tokens.end[last]]
        )
        digit_count = np.minimum(digit_end - digit_start, 30)
        is_luhn_valid = (
            self._luhn_sums[digit_end % 2, digit_end]
            - self._luhn_sums[digit_end % 2, digit_start]
        ) % 10 == 0
        keyword_distance = self._cue_distance[first]
        context_keyword = np.where(
            keyword_distance > 0, tokens.word[first - keyword_distance], 0
        )
        left_context = self._beside(first - 1, tokens.gap[first])
        right_context = self._beside(last + 1, tokens.next_gap[last])
        is_joined_left = self._is_tied(
            first - 2, tokens.gap[first], tokens.gap[first - 1]
        )
        is_joined_right = self._is_tied(
            last + 2, tokens.next_gap[last], tokens.next_gap.take(last + 1, mode="clip")
        )
        feature_templates = [
            (np.zeros_like(size),),
            (layout_hash,),
            (layout_hash, context_keyword),
            (coarse_layout_hash,),
            (
                coarse_layout_hash,
                form_bits,
                sum_per_span(self._exceeds_byte(token_grid)) > 0,
            ),
            (form_bits, digit_count),
            (digit_count, is_luhn_valid, space_count),
            (symbol_bits, space_count),
            (at_sign_count, has_dotted_domain, space_count > 0),
            (form_bits, entity_keyword_bits),
            (tokens.shape[first],),
            (tokens.form[first], tokens.form[last], tokens.word[last]),
            (left_context,),
            (right_context,),
            (is_joined_left * left_context,),
            (is_joined_right * right_context,),
            (
                context_keyword,
                keyword_distance,
                left_context,
                tokens.word[first - 1] * (keyword_distance > 0),
            ),
            (context_keyword, form_bits),
        ]
        return crf.Segments(
            first,
            size,
            np.stack(
                [
                    _key(template_id, *parts)
                    for template_id, parts in enumerate(feature_templates)
                ]
            ),
        )


@dataclass(frozen=True)
class PiiModel:
    """A trained PII tagger: its entity types, the features seen in training, and their weights."""

    kinds: tuple[str, ...]
    features: pd.Index
    weights: crf.Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], kinds: Sequence[str] = KINDS, epochs: int = 3
    ) -> "PiiModel":
        """Train on annotated sentences. Spans that do not match a candidate segment cannot be learned."""
        lattice = _Lattice(
            TokenWindow.whole(
                Tokens(pa.array([example.text for example in examples]), _LEXICON)
            )
        )
        batches = [
            (batch.first, batch.size, batch.features) for batch in lattice.segments()
        ]
        first, size, keys = (
            np.concatenate(column, axis=-1) for column in zip(*batches)
        )
        feature_ids, features = pd.factorize(keys.ravel())
        labels = np.array(
            [
                kinds.index(span.kind) + 1
                for example in examples
                for span in example.spans
            ]
        )
        segment_idx = pd.Index(_key(first, first + size)).get_indexer(
            _key(*find_annotated_token_ranges(lattice.tokens, examples))
        )
        gold_labels = np.zeros(len(first), np.int64)
        gold_labels[segment_idx[segment_idx >= 0]] = labels[segment_idx >= 0]
        segments = crf.Segments(first, size, feature_ids.reshape(keys.shape))
        # The last row of weights is reserved for unseen features and stays zero.
        weights = crf.fit(
            segments,
            gold_labels,
            lattice.tokens.offsets,
            len(features) + 1,
            len(kinds),
            epochs,
        )
        return cls(tuple(kinds), pd.Index(features), weights)

    def tag(
        self, texts: pa.Array, window_bytes: int = CHUNK_BYTES
    ) -> list[tuple[int, Span]]:
        """Return (text index, span) pairs for the highest-scoring labelling.

        Segments are scored and pruned per window. The few remaining candidates are then decoded together.
        """
        candidates = [(np.zeros(0, np.int64),) * 7]
        for window in iter_token_windows(
            WindowCursor(texts, window_bytes), _LEXICON, _CONTEXT_TOKENS
        ):
            for segments in _Lattice(window).segments():
                scores = self.weights.score(
                    [self.features.get_indexer(keys) for keys in segments.features]
                )
                row, label = np.nonzero(self.weights.hopeful(scores))
                token_ranges = np.stack(
                    [segments.first[row], segments.first[row] + segments.size[row]]
                )
                candidates.append(
                    (
                        *(token_ranges + window.tokens_before),
                        label,
                        scores[row, label],
                        *window.locate(*token_ranges),
                    )
                )
        first, stop, label, score, text_idx, start, end = map(
            np.concatenate, zip(*candidates)
        )
        best_path = crf.decode_segments(
            first, stop, label, score, self.weights.transitions
        )
        return as_spans(
            text_idx[best_path],
            start[best_path],
            end[best_path],
            (self.kinds[label_id] for label_id in label[best_path]),
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        return merge_spans(texts, PATTERNS, self.tag(texts))


@cache
def built_in_model() -> PiiModel:
    """Return the model trained on ``generate_pii_examples``. Training takes seconds and runs once per process."""
    return PiiModel.fit(generate_pii_examples())


def find_personal_data(text: Column | str, model: PiiModel | None = None) -> Column:
    """All spans of personal data in a whole text of any length, by position; none for a null or empty text.

    Each has a ``kind``, ``start`` and exclusive ``end`` in code points, and the ``source`` that found it,
    ``pattern`` or ``model``. Spans of different kinds or sources may overlap. A very long text is scored in
    overlapping windows, cut at white space, with the same result.
    """
    model = model or built_in_model()
    return make_text_udf(
        lambda texts: pa.array(model.scan(texts), SPANS_TYPE), SPANS_TYPE
    )(text)


def redact_personal_data(text: Column | str, model: PiiModel | None = None) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Null becomes an empty string."""
    model = model or built_in_model()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redacted, texts.to_pylist(), model.scan(texts)), pa.string()
        )

    return make_text_udf(redact, pa.string())(text)
