"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. A column is cut into pieces of a few megabytes, so memory
stays bounded whatever the batch size; one text is never cut.

Hashes are 64-bit polynomials over bytes or words with a final mixing step.
Equal words give equal hashes in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
_BLOCK = 1 << 16
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


_BYTE_POWERS = _powers(_BYTE_BASE, _BLOCK)
_BYTE_INVERSES = _powers(_inverse(_BYTE_BASE), _BLOCK)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[_SPACE] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


@dataclass
class Words:
    """Words of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are byte positions in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word, with A-Z read as a-z on request."""
        values = _LOWER_VALUES if lower else _VALUES
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(self.start):
            at = self.start[i]
            j = int(np.searchsorted(self.end, at + _BLOCK, side="right"))
            if j <= i:  # one word longer than a block
                word = self.data[at:self.end[i]].tobytes()
                word = word.lower() if lower else word
                digest = hashlib.blake2b(word, digest_size=8).digest()
                out[i] = int.from_bytes(digest, "little")
                i += 1
                continue
            block = values[self.data[at:self.end[j - 1]]] * _BYTE_POWERS[:self.end[j - 1] - at]
            starts = self.start[i:j] - at
            out[i:j] = np.add.reduceat(block, starts) * _BYTE_INVERSES[starts]
            i = j
        return mix(out)

    def windows(self, size: int) -> np.ndarray:
        """Index of the first word of every window of ``size`` words of one text."""
        n = np.maximum(self.counts - size + 1, 0)
        ends = np.cumsum(n)
        return np.arange(n.sum()) + np.repeat(self.first[:-1] - (ends - n), n)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last positions of
    the array, which lack words, are left out."""
    n = len(words)
    if n < size:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, n), dtype=np.uint64, out=total[1:])
    return mix((total[size:] - total[:-size]) * _powers(_inverse(_WORD_BASE), n)[:n - size + 1])


def alphabet(plain: bytes) -> np.ndarray:
    """Table for ``split`` under which words are runs of lower-cased ``plain`` and
    non-ASCII bytes, and all other bytes part them."""
    table = np.full(256, 0x20, dtype=np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for byte in plain:
        table[byte] = ord(chr(byte).lower())
    return table


def split(texts: pa.Array, read_as: np.ndarray | None = None) -> Words:
    """Find the words of a text column; a null text has none.

    ``read_as`` replaces every byte by the one that it gives for it first.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data and len(data) else (
        np.empty(0, dtype=np.uint8))
    raw = raw if read_as is None else read_as[raw]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[raw]
    begins, stops = inside.copy(), ~inside
    begins[1:] &= ~inside[:-1]
    stops[1:] &= inside[:-1]
    stops[0] = False
    # Texts lie end to end: a text border inside a run of letters parts two words.
    borders = bounds[1:-1]
    borders = borders[borders > 0]
    joined = borders[inside[borders] & inside[borders - 1]]
    begins[joined] = True
    stops[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(raw, bounds, start, end, np.searchsorted(start, bounds))


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``size`` text bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
        offsets = offsets[column.offset:column.offset + len(column) + 1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            stop = max(row + 1, min(stop, batch.num_rows))
            yield batch.slice(row, stop - row)
            row = stop
