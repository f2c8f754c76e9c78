"""Text spans that scanners detect with regex patterns or a model, and helpers to merge and redact them."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.tokens import Tokens

PATTERN, MODEL = "pattern", "model"

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "source": pa.string(),
        }
    )
)


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    source: str = MODEL


class Example(NamedTuple):
    """A short text annotated with all the spans that a model should detect."""

    text: str
    spans: Sequence[Span]


class Pattern(NamedTuple):
    """A rule that detects the leftmost non-overlapping matches of ``regex`` that pass the ``valid`` check.

    Every valid match must contain ``hint``, a regex used to prefilter all texts at once with a linear-time engine.
    """

    kind: str
    hint: str
    regex: re.Pattern
    valid: Callable[[re.Match], object] = bool


def _find_pattern_matches(
    texts: pa.Array, patterns: Iterable[Pattern]
) -> Iterator[tuple[int, Span]]:
    for kind, hint, regex, is_valid in patterns:
        for text_idx in np.flatnonzero(pc.match_substring_regex(texts, hint)).tolist():
            for match in filter(is_valid, regex.finditer(texts[text_idx].as_py())):
                yield text_idx, Span(kind, *match.span(), PATTERN)


def merge_spans(
    texts: pa.Array,
    patterns: Iterable[Pattern],
    model_spans: Iterable[tuple[int, Span]],
) -> list[list[Span]]:
    """Return each text's spans sorted by position. A pattern match takes precedence over an identical model span."""
    spans_by_text = [{} for _ in range(len(texts))]
    for text_idx, span in (*model_spans, *_find_pattern_matches(texts, patterns)):
        spans_by_text[text_idx][span.start, span.end, span.kind] = span
    return [[spans[key] for key in sorted(spans)] for spans in spans_by_text]


def as_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray, kinds: Iterable[str]
) -> list[tuple[int, Span]]:
    """Convert the character offsets of token ranges to (text index, span) pairs."""
    return list(zip(text_idx.tolist(), map(Span, kinds, start.tolist(), end.tolist())))


def find_annotated_token_ranges(
    tokens: Tokens, examples: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of ``tokens`` that cover the examples' annotated spans."""
    locations = [
        (i, span.start, span.end)
        for i, example in enumerate(examples)
        for span in example.spans
    ]
    return tokens.covering(*np.array(locations, np.int64).reshape(-1, 3).T)


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans merge and take the kind of the earliest, then longest."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
