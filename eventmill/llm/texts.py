"""Utilities for passing text to Python UDFs as bytes and splitting it without copying."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.sizes import MIB

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 * MIB
_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_BYTES = 48


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_texts(
    column: str, func: Callable[[pa.BinaryArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole UTF-8 encoded texts, a few megabytes at a time."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_bounded_slices(batch, layout(batch)[1]):
                yield func(texts)

    return F.arrow_udf(map_batches, return_type)(text_or_empty(column).cast("binary"))


def iter_bounded_slices(rows: pa.Array, offsets: np.ndarray) -> Iterator[pa.Array]:
    """Yield consecutive slices of rows that start in the same block of ``_SLICE_BYTES`` items."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // _SLICE_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows[start:end]


def layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and the offsets: each text's start, then the final end."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_layout(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets. The inverse of ``layout``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_windows(text: bytes, size: int) -> Iterator[bytes]:
    """Split a text at whitespace into windows of about ``size`` bytes to bound memory use."""
    whitespace = re.compile(rb"\s")
    start = 0
    while match := whitespace.search(text, start + size):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks, mostly words, that can be tokenized independently.

    The chunks of text ``i`` are ``distinct[numbers[firsts[i]:firsts[i + 1]]]``.
    """

    distinct: list[bytes]
    numbers: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, can_split: np.ndarray) -> "Chunks":
        """Split texts between adjacent bytes ``a`` and ``b`` where ``can_split[a, b]`` is true."""
        data, offsets = layout(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_layout(data, boundaries).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def offsets(self, sizes: np.ndarray) -> np.ndarray:
        """Return the cumulative size at each text boundary, given each distinct chunk's size."""
        return cumulative_offsets(sizes[self.numbers])[self.firsts]


def cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class ChunkCache[Value]:
    """Per-worker cache of results for short chunks, cleared when full."""

    def __init__(self) -> None:
        self._known: dict[bytes, Value] = {}

    def fetch(
        self, chunks: list[bytes], compute: Callable[[list[bytes]], list[Value]]
    ) -> list[Value]:
        """Return the result for each chunk, passing all cache misses to ``compute`` in one call."""
        values = list(map(self._known.get, chunks))
        misses = [i for i, value in enumerate(values) if value is None]
        if len(self._known) > _CACHE_MAX_ENTRIES:
            self._known.clear()
        for i, value in zip(misses, compute([chunks[i] for i in misses]), strict=True):
            values[i] = value
            if len(chunks[i]) <= _CACHE_MAX_KEY_BYTES:
                self._known[chunks[i]] = value
        return values
