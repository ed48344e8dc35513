"""Word hashes of a whole Arrow text column at once.

The tasks of several operators need the hash of every word of every text.
These helpers work on the column's bytes with numpy, without a Python object
per word.  Texts are handled in slices of about a megabyte, so a task's
memory follows its longest text and not its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
SLICE_BYTES = 1 << 20


def byte_table(word_bytes: bytes) -> np.ndarray:
    """A table from byte to lower-cased byte, 0 where the byte ends a word."""
    table = np.zeros(256, np.uint8)
    for byte in word_bytes:
        table[byte] = byte + 32 if 65 <= byte <= 90 else byte
    return table


#: Words end at ASCII white space, as in ``bytes.split()``.
SPACED_WORDS = byte_table(bytes(b for b in range(1, 256) if b not in b" \t\n\r\x0b\x0c"))


@dataclass
class TextSlice:
    """Some consecutive texts: their bytes, and where each starts (one more than texts)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole texts; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, kept between calls up to twice a slice."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


def word_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray = SPACED_WORDS
                ) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and the index of the text that holds it.

    A word's hash is the polynomial of its bytes, read off a running sum, so
    it depends on the word alone and not on where it stands.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    folded = table[data]
    inside = folded != 0
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[inner] = inside[inner]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[inner - 1] = inside[inner - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _power_table(_INVERSE, len(data))[begin]
    return mixed(hashes), np.searchsorted(starts, begin, "right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a slot."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
