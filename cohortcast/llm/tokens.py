"""Tokenization and token shape features for the conditional random fields.

A token is a run of letters and digits, or any other single non-whitespace character.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.texts import CAPITAL, SPACE, SYMBOL, Utf8, WindowCursor, translate

# The type of gap before a token. The first token of a text counts as starting a new line.
JOINED, SPACED, NEW_LINE = GAPS = range(3)

_PUNCTUATION = b"\"#$%&'()*+,-./:;<=>?@[\\]_`{|}!"
# Token form ids. These are followed by one id per punctuation mark.
(
    NOTHING,
    LOWER,
    TITLE,
    UPPER,
    MIXED,
    DIGITS,
    HEX,
    LOWER_DIGITS,
    UPPER_DIGITS,
    MIXED_DIGITS,
    OTHER_SYMBOL,
) = range(11)
NUM_FORMS = OTHER_SYMBOL + 1 + len(_PUNCTUATION)

# Inclusive lower bounds of the token length buckets.
_LENGTH_BOUNDARIES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 17, 20, 24, 32, 41)
NUM_LENGTH_CLASSES = len(_LENGTH_BOUNDARIES) + 1
NUM_SHAPES = NUM_FORMS * NUM_LENGTH_CLASSES

_SMALL, _BIG, _DIGIT, _BEYOND_HEX, _BIG_FIRST, _BREAK = (1 << bit for bit in range(6))
_FLAGS_BY_CLASS = np.array([0, 0, _DIGIT, _SMALL, _BIG] + [0] * 251, np.uint8)
_FLAGS_BY_BYTE = np.zeros(256, np.uint8)
_FLAGS_BY_BYTE[np.r_[ord("g") : ord("z") + 1, ord("G") : ord("Z") + 1, 0xC3:0x100]] = (
    _BEYOND_HEX
)
_FLAGS_BY_BYTE[list(b"\n\r")] = _BREAK


def get_punctuation_form(mark: str) -> int:
    """Return the form id of a punctuation mark."""
    return OTHER_SYMBOL + 1 + _PUNCTUATION.index(mark.encode())


def _classify_word_form(flags: int) -> int:
    has_lower = flags & _SMALL
    has_upper = flags & (_BIG | _BIG_FIRST)
    if not flags & _DIGIT:
        return (
            (MIXED if has_lower else UPPER)
            if flags & _BIG
            else TITLE if has_upper else LOWER
        )
    if has_lower and has_upper:
        return MIXED_DIGITS
    if has_lower or has_upper:
        return (
            (LOWER_DIGITS if has_lower else UPPER_DIGITS)
            if flags & _BEYOND_HEX
            else HEX
        )
    return DIGITS


_WORD_FORMS = np.array([_classify_word_form(flags) for flags in range(256)], np.uint8)
_SYMBOL_FORMS = np.array(
    [OTHER_SYMBOL + 1 + _PUNCTUATION.find(byte) for byte in range(256)], np.uint8
)
_LENGTH_CLASS = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(_LENGTH_BOUNDARIES[-1] + 1), "right"
).astype(np.int32)


def get_length_class(lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_CLASS.take(lengths, mode="clip")


class Tokens:
    """A tokenized batch of texts. The tokens of text ``i`` have indices from ``offsets[i]`` to ``offsets[i + 1]``.

    ``start`` and ``end`` are byte offsets, ``shape`` combines ``form`` with the length class, and ``word`` is the
    1-based index of the ``lexicon`` group that contains the lowercased token, or 0 if there is none.
    """

    def __init__(self, texts: pa.Array, lexicon: Sequence[str]):
        self.text = text = Utf8.of(texts)
        classes = text.classes()
        is_symbol = classes == SYMBOL
        split_before = (is_symbol | np.roll(is_symbol, 1)) & (text.data >> 6 != 2)
        self.start, self.end = start, end = text.runs(classes != SPACE, split_before)
        self.offsets = np.searchsorted(start, text.offsets)

        leading_class = classes[start]
        flags = translate(classes, _FLAGS_BY_CLASS) | translate(
            text.data, _FLAGS_BY_BYTE
        )
        flags[start[leading_class == CAPITAL]] ^= _BIG | _BIG_FIRST
        # Each token's flags include those of its trailing whitespace.
        flags = np.bitwise_or.reduceat(flags, start)
        forms = translate(text.data[start], _SYMBOL_FORMS), translate(
            flags, _WORD_FORMS
        )
        self.form = np.where(leading_class == SYMBOL, *forms).astype(np.int32)
        self.shape = self.form * NUM_LENGTH_CLASSES + get_length_class(end - start)

        gap = np.full(len(start) + 1, NEW_LINE, np.int32)
        gap[1:-1] = np.where(flags[:-1] & _BREAK, NEW_LINE, start[1:] > end[:-1])
        gap[self.offsets] = NEW_LINE
        self.gap, self.next_gap = gap[:-1], gap[1:]

        group_ids = {
            word.encode(): group_id
            for group_id, group in enumerate(lexicon, 1)
            for word in group.split()
        }
        lowercased = Utf8.of(pc.ascii_lower(texts)).slices(start, end)
        word_idx = pc.index_in(
            lowercased, pa.array(list(group_ids), pa.large_binary())
        ).fill_null(len(group_ids))
        self.word = np.array([*group_ids.values(), 0], np.int32)[word_idx.to_numpy()]

    def __len__(self) -> int:
        return len(self.start)

    def neighbour(self, values: np.ndarray, step: int) -> np.ndarray:
        """Return the value at relative offset ``step`` from each token, or 0 if that falls outside its text."""
        shifted = np.roll(values, -step)
        boundary_idx = self.offsets[:, None] + (
            np.arange(-step, 0) if step > 0 else np.arange(-step)
        )
        shifted[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(self))]] = 0
        return shifted

    def since(self, mask: np.ndarray, max_distance: int) -> np.ndarray:
        """Return the distance to the previous ``mask`` token on the same line, or 0 if none within ``max_distance``."""
        distance = np.zeros(len(self), np.int32)
        indices = np.flatnonzero(mask)
        for step in range(1, max_distance + 1):
            indices = indices[self.next_gap[indices] != NEW_LINE] + 1
            distance[indices] = step
            indices = indices[~mask[indices]]
        return distance

    def locate(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token range's text index and its start and end code point offsets within that text."""
        text_idx = np.searchsorted(self.offsets, first, "right") - 1
        byte_offsets = np.stack(
            [self.text.offsets[text_idx], self.start[first], self.end[stop - 1]]
        )
        text_start, start, end = self.text.code_points_before(byte_offsets)
        return text_idx, start - text_start, end - text_start

    def covering(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest token ranges that cover the given code point spans. The inverse of ``locate``."""
        byte_offsets = np.append(
            np.flatnonzero(self.text.data >> 6 != 2), len(self.text.data)
        )
        text_start = np.searchsorted(byte_offsets, self.text.offsets[text_idx])
        first = np.searchsorted(self.end, byte_offsets[text_start + start], "right")
        return first, np.searchsorted(self.start, byte_offsets[text_start + end])


class TokenWindow(NamedTuple):
    """A window of ``tokens`` in which the ``own`` slice is to be labelled and the rest provide context."""

    tokens: Tokens
    own: slice
    tokens_before: int = 0
    characters_before: int = 0

    @classmethod
    def whole(cls, tokens: Tokens) -> "TokenWindow":
        return cls(tokens, slice(0, len(tokens)))

    def locate(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``Tokens.locate``, but with offsets relative to the full text."""
        text_idx, start, end = self.tokens.locate(first, stop)
        return text_idx, start + self.characters_before, end + self.characters_before


def iter_token_windows(
    cursor: WindowCursor, lexicon: Sequence[str], context: int
) -> Iterator[TokenWindow]:
    """Yield windows that own each token once, with ``context`` extra tokens per side, splitting only at whitespace."""

    def find_split_before(token_idx: int) -> int:
        return int(
            split_points[
                max(np.searchsorted(split_points, token_idx - context, "right") - 1, 0)
            ]
        )

    first = tokens_before = characters_before = 0
    for texts in cursor:
        tokens = Tokens(texts, lexicon)
        if cursor.is_last:
            yield TokenWindow(
                tokens, slice(first, len(tokens)), tokens_before, characters_before
            )
        elif len(split_points := np.flatnonzero(tokens.gap != JOINED)):
            stop = find_split_before(split_points[-1])
            if stop > first and (num_consumed := find_split_before(stop)):
                yield TokenWindow(
                    tokens, slice(first, stop), tokens_before, characters_before
                )
                cursor.advance(tokens.start[num_consumed])
                first = stop - num_consumed
                tokens_before = tokens_before + num_consumed
                characters_before += tokens.text.code_points_before(
                    tokens.start[num_consumed]
                )
