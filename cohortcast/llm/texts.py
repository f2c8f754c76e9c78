"""Text columns as NumPy arrays of UTF-8 bytes, for vectorized processing of many documents at once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortcast.llm.ragged import split_by_budget

SPACE, SYMBOL, NUMBER, LETTER, CAPITAL = range(5)

# Texts are processed in chunks of this size, regardless of Spark's batch size. For longer texts, see ``WindowCursor``.
CHUNK_BYTES = 1 << 20

# The characters with the Unicode property White_Space.
_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_letter = pc.utf8_is_alpha(characters)
    masks = {
        CAPITAL: pc.and_(is_letter, pc.utf8_is_upper(characters)),
        LETTER: is_letter,
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    return np.select(
        [np.asarray(mask) for mask in masks.values()], list(masks), SYMBOL
    ).astype(np.uint8)


_ASCII_CLASSES = _classify_characters(pa.array([chr(byte) for byte in range(256)]))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for bytes, without first upcasting every byte to an index type."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), np.uint8)


@dataclass(frozen=True)
class Utf8:
    """Texts stored in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        """Create a view of a string or binary array that contains no nulls."""
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def slices(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the bytes of each span. Spans must be sorted and non-overlapping."""
        boundaries = np.append(np.column_stack([start, end]), len(self.data)).astype(
            np.int64
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(start), buffers
        )
        return spans_and_gaps.take(np.arange(0, 2 * len(start), 2))

    def classes(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = translate(self.data, _ASCII_CLASSES)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        if len(non_ascii_idx):
            lead_idx = non_ascii_idx[self.data[non_ascii_idx] >= 0xC0]
            width = 2 + (self.data[lead_idx] >= 0xE0) + (self.data[lead_idx] >= 0xF0)
            characters = self.slices(lead_idx, lead_idx + width).dictionary_encode()
            class_lookup = _classify_characters(characters.dictionary.cast(pa.string()))
            classes[non_ascii_idx] = np.repeat(
                class_lookup[characters.indices.to_numpy()], width
            )
        return classes

    def runs(
        self, mask: np.ndarray, split_before: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the runs in ``mask``, split at text boundaries and ``split_before``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        if split_before is not None:
            continues_run[:-1] &= ~split_before
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 2), byte_offsets
        )


class WindowCursor:
    """Iterates over one long text in windows of ``size`` bytes, which bounds the size of intermediate arrays.

    The caller sets the start of the next window with ``advance``, so that truncated content can be read again in full.
    If it cannot advance at all, the window is retried at twice the length. A chunk of short texts is a single window.
    """

    def __init__(self, texts: pa.Array, size: int):
        self._texts = texts
        self._data = Utf8.of(texts).data
        self._size = size
        self._start = 0
        self.is_last = len(texts) > 1 or len(self._data) <= size

    def advance(self, consumed_bytes: int) -> None:
        self._start += consumed_bytes

    def __iter__(self) -> Iterator[pa.Array]:
        if self.is_last:
            yield self._texts
        data, width = self._data, self._size
        while not self.is_last:
            start, stop = self._start, self._start + width
            while stop < len(data) and data[stop] >> 6 == 2:
                stop += 1
            self.is_last = stop >= len(data)
            yield pa.array([data[start:stop].tobytes()], pa.string())
            width = self._size if self._start > start else 2 * width


def to_valid_utf8(text: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, treating nulls as empty strings.

    The UDF is marked non-deterministic only to stop Catalyst from re-evaluating it for every filter.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        result = pa.concat_arrays(
            [func(texts[chunk]) for chunk in split_by_budget(sizes, chunk_bytes)]
        )
        # Spark reuses the worker for later tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        return result

    text_udf = F.arrow_udf(
        apply_in_chunks, from_arrow_type(return_type)
    ).asNondeterministic()
    return lambda text: text_udf(to_valid_utf8(text))
