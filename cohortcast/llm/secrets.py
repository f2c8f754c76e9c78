"""Credential detection with a linear-chain conditional random field (CRF).

Each token gets a BIO tag: beginning, inside or outside of a secret. Features include the shape of the
token and of the contiguous value that contains it, the neighbouring words, and the file type.
Viterbi decoding finds the highest-scoring tag sequence.

Regex patterns for assignments, access key ids and long hexadecimal strings provide a baseline that does
not depend on training. Scanning is a projection and requires no shuffle.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import repeat, tee
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cohortcast.llm import crf
from cohortcast.llm.ragged import concat_ranges, run_offsets
from cohortcast.llm.secret_examples import generate_secret_examples
from cohortcast.llm.spans import (
    SPANS_TYPE,
    Example,
    Pattern,
    Span,
    find_annotated_token_ranges,
    as_spans,
    merge_spans,
)
from cohortcast.llm.texts import WindowCursor, make_text_udf
from cohortcast.llm.tokens import (
    NUM_FORMS,
    GAPS,
    JOINED,
    NUM_LENGTH_CLASSES,
    OTHER_SYMBOL,
    NUM_SHAPES,
    Tokens,
    TokenWindow,
    get_punctuation_form,
    get_length_class,
    iter_token_windows,
)

OUTSIDE, BEGIN, INSIDE = range(3)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]"""
PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        re.compile(_ASSIGNMENT_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", "AKIA", re.compile("AKIA[A-Z0-9]{16,}")),
    Pattern("hex", "[0-9a-f]{24}", re.compile("[0-9a-f]{24,}")),
)
KINDS = (*(pattern.kind for pattern in PATTERNS), "secret")

# Keywords that indicate the type of the following value, one word class per line.
_CONTEXT_KEYWORDS = (
    "password passwd pwd passphrase",
    "secret token apikey credential credentials",
    "key",
    "bearer",
    "commit checksum sha sha1 sha256 md5 digest etag id uuid",
    "host user name version timeout region path count file url",
)
# Well-known token prefixes, placeholder values and other informative keywords.
_OTHER_KEYWORDS = (
    "ghp gho ghs ghu glpat xoxb xoxp xoxa sk rk npm hf",
    "changeme example null none todo true false your redacted",
    "os env environ getenv self",
    "is",
)
_LEXICON = _CONTEXT_KEYWORDS + _OTHER_KEYWORDS
_NUM_WORD_CLASSES = len(_LEXICON) + 1
_MAX_KEYWORD_DISTANCE = 8
_NUM_FILE_KINDS = 12
# Each token has about a dozen features; keep chunks small enough for them to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def _matches_punctuation(tokens: Tokens, chars: str) -> np.ndarray:
    form_mask = np.zeros(NUM_FORMS, bool)
    form_mask[[get_punctuation_form(char) for char in chars]] = True
    return form_mask[tokens.form]


def _count_syntax_tokens(window: TokenWindow) -> np.ndarray:
    """Count the tokens, assignment operators and brackets per text in a window, excluding its overlap."""
    tokens = window.tokens
    bounds = np.clip(window.tokens.offsets, window.own.start, window.own.stop)
    cumulative_counts = (
        np.searchsorted(np.flatnonzero(_matches_punctuation(tokens, chars)), bounds)
        for chars in ("=:", "()[]{};")
    )
    return np.diff([bounds, *cumulative_counts])


def _classify_files(texts: pa.Array, windows: Iterable[TokenWindow]) -> np.ndarray:
    """Classify each full text by assignment density, bracket density and PEM block type."""
    counts = sum(map(_count_syntax_tokens, windows))
    is_assignment_heavy, is_bracket_heavy = counts[1:] > 0.06 * counts[0]
    pem_kind = sum(
        np.asarray(pc.match_substring_regex(texts, marker), int)
        for marker in ("-----BEGIN ", "PRIVATE KEY-----")
    )
    return (4 * pem_kind + 2 * is_assignment_heavy + is_bracket_heavy).astype(np.int32)


def _find_value_spans(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first token index, last token index and shape of the value containing each token.

    A value is a contiguous run of words and the punctuation used in keys (``+/_-``).
    """
    is_word = tokens.form < OTHER_SYMBOL
    is_value_token = is_word | _matches_punctuation(tokens, "+/_-")
    first = np.flatnonzero(
        ~(is_value_token & np.roll(is_value_token, 1) & (tokens.gap == JOINED))
    )
    sizes = np.diff(first, append=len(tokens))
    last = first + sizes - 1
    max_form = np.maximum.reduceat(tokens.form * is_word, first)
    shape = max_form * NUM_LENGTH_CLASSES + get_length_class(
        tokens.end[last] - tokens.start[first]
    )
    return tuple(np.repeat(values, sizes) for values in (first, last, shape))


def _extract_features(
    tokens: Tokens, file_kinds: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Return the per-token feature ids for each feature template, and the size of the feature space."""
    first, last, value_shape = _find_value_spans(tokens)
    indices = np.arange(len(tokens))
    distance = tokens.since(
        (tokens.word > 0) & (tokens.word <= len(_CONTEXT_KEYWORDS)),
        _MAX_KEYWORD_DISTANCE,
    )[first]
    prev_form = tokens.neighbour(tokens.form, -1)
    next_form = tokens.neighbour(tokens.form, 1)
    # Each attribute is a (values, cardinality) pair.
    form = (tokens.form, NUM_FORMS)
    shape = (tokens.shape, NUM_SHAPES)
    value = (value_shape, OTHER_SYMBOL * NUM_LENGTH_CLASSES)
    gap = (tokens.gap, len(GAPS))
    next_gap = (tokens.next_gap, len(GAPS))
    position = (2 * (indices == first).astype(np.int32) + (indices == last), 4)
    keyword = (tokens.word[first - distance] * (distance > 0), _NUM_WORD_CLASSES)
    value_form = (value_shape // NUM_LENGTH_CLASSES, OTHER_SYMBOL)
    file_kind = (np.repeat(file_kinds, np.diff(tokens.offsets)), _NUM_FILE_KINDS)
    templates = [
        (shape, gap),
        (value, position),
        (value, keyword),
        (value, file_kind),
        (form, gap, file_kind),
        (keyword, (distance, _MAX_KEYWORD_DISTANCE + 1), position),
        (value_form, (prev_form[first], NUM_FORMS)),
        (value_form, (next_form[last], NUM_FORMS)),
        ((tokens.word[first], _NUM_WORD_CLASSES), value_form),
        (
            (tokens.neighbour(tokens.word, -1), _NUM_WORD_CLASSES),
            (tokens.word, _NUM_WORD_CLASSES),
            gap,
        ),
        ((tokens.neighbour(tokens.word, 1), _NUM_WORD_CLASSES), next_gap),
        ((prev_form, NUM_FORMS), form, gap),
        (form, (next_form, NUM_FORMS), next_gap),
    ]
    features, num_features = [], 0
    for template in templates:
        feature_ids = template[0][0]
        for values, cardinality in template[1:]:
            feature_ids = feature_ids * cardinality + values
        features.append(feature_ids + num_features)
        num_features += prod(cardinality for _, cardinality in template)
    return features, num_features


@dataclass(frozen=True)
class SecretModel:
    weights: crf.Weights

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 4) -> "SecretModel":
        """Train on annotated files of a few lines each. Every span is treated as a secret, regardless of kind."""
        texts = pa.array([example.text for example in examples])
        tokens = Tokens(texts, _LEXICON)
        first, stop = find_annotated_token_ranges(tokens, examples)
        tags = np.full(len(tokens), OUTSIDE)
        tags[concat_ranges(first, stop - first)] = INSIDE
        tags[first] = BEGIN
        features, num_features = _extract_features(
            tokens, _classify_files(texts, [TokenWindow.whole(tokens)])
        )
        segments = crf.Segments(
            np.arange(len(tokens)), np.ones(len(tokens), np.int64), np.stack(features)
        )
        return cls(
            crf.fit(segments, tags, tokens.offsets, num_features, INSIDE, epochs)
        )

    def tag(
        self, texts: pa.Array, window_bytes: int = _CHUNK_BYTES
    ) -> list[tuple[int, Span]]:
        """Return (text index, span) pairs for the highest-scoring tag sequence.

        Tokens are scored one window at a time. The few candidate secret tokens are then decoded together.
        """
        window_iters = [
            iter_token_windows(
                WindowCursor(texts, window_bytes), _LEXICON, _MAX_KEYWORD_DISTANCE + 1
            )
            for _ in range(2)
        ]
        # File classification needs the full text, so a text spanning multiple windows requires two passes.
        to_count, to_score = (
            tee(window_iters[0])
            if WindowCursor(texts, window_bytes).is_last
            else window_iters
        )
        file_kinds = _classify_files(texts, to_count)
        candidates = []
        for window in to_score:
            scores = self.weights.score(_extract_features(window.tokens, file_kinds)[0])
            flat_indices = np.flatnonzero(self.weights.hopeful(scores[window.own]))
            indices = window.own.start + np.unique(flat_indices // scores.shape[1])
            candidates.append(
                (
                    indices + window.tokens_before,
                    scores[indices],
                    *window.locate(indices, indices + 1),
                )
            )
        indices, scores, text_indices, start, end = map(
            np.concatenate, zip(*candidates)
        )
        chain_offsets = run_offsets(indices - np.arange(len(indices)) + text_indices)
        tags = crf.viterbi(scores, chain_offsets, self.weights)
        continues_span = np.append(
            (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False
        )
        continues_span[chain_offsets] = False
        first, last = (
            np.flatnonzero((tags != OUTSIDE) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        return as_spans(text_indices[first], start[first], end[last], repeat(KINDS[-1]))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        return merge_spans(texts, PATTERNS, self.tag(texts))


@cache
def built_in_model() -> SecretModel:
    """Return the model trained on ``generate_secret_examples``. Training takes seconds and runs once per process."""
    return SecretModel.fit(generate_secret_examples())


def find_secrets(text: Column | str, model: SecretModel | None = None) -> Column:
    """Return all secret spans in a text of any length, ordered by position. Null or empty text has no spans.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the ``source`` that detected it
    (``pattern`` or ``model``). Assignment spans include the key name. Spans of different kinds may overlap.
    Very long texts are split on whitespace and scored in overlapping windows, which does not change the result.
    """
    model = model or built_in_model()
    return make_text_udf(
        lambda texts: pa.array(model.scan(texts), SPANS_TYPE), SPANS_TYPE, _CHUNK_BYTES
    )(text)
