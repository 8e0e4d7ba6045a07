"""Handling Arrow text columns as plain bytes inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: Base of hashes that are sums of bytes times powers, modulo 2**64, and its inverse.
BASE = 0x100000001B3
BACK = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of a base, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``max_bytes``.

    Yields ``(first row, end row, bytes, offsets)``; text ``i`` of the range is
    ``bytes[offsets[i]:offsets[i + 1]]``.  Nulls are empty texts, and a text
    longer than ``max_bytes`` comes whole, in a range of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted ``positions`` fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def word_table(separators: bytes) -> np.ndarray:
    """Byte table for :func:`join_words`: A-Z becomes a-z, separators become 255, which UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 255
    return table


def join_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rewrite texts as lower-case words with one space before each.

    Returns the new bytes, the words' starts and ends in them, and the texts'
    offsets counted in words.  Two spaces stand between texts, so nothing that
    has single spaces runs from one text into the next.
    """
    signs = table[data]
    within = signs < 255
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = within[heads]
    starts = np.flatnonzero(begins)
    word_offsets = np.searchsorted(starts, offsets)
    places = np.flatnonzero(within)
    lengths = np.diff(np.append(np.searchsorted(places, starts), len(places)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets))
    word_starts = np.cumsum(lengths) - lengths + np.arange(1, len(starts) + 1) + owner
    joined = np.full(len(places) + len(starts) + len(offsets), 32, np.uint8)
    joined[np.arange(len(places)) + np.repeat(word_starts - (np.cumsum(lengths) - lengths), lengths)] = signs[places]
    return joined, word_starts, word_starts + lengths, word_offsets
