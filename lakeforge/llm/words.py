"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. All of these are ASCII, so words can be found in the
UTF-8 bytes themselves, without decoding a text. A word is identified by a
64-bit hash: a polynomial over its bytes that does not depend on where it
stands, taken from running sums over the whole buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Words(NamedTuple):
    """Words of all texts of a column, in order.

    Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``; ``starts``
    and ``ends`` are byte positions in ``data``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def text_index(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column's texts and their offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def _cut(data: np.ndarray, start: int) -> int:
    """Where a segment that begins at ``start`` ends: before a separator, or with the data."""
    at = start + SEGMENT_BYTES
    while at < len(data):
        found = np.flatnonzero(_SEPARATOR[data[at:at + 4096]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` reads A-Z as a-z."""
    data, at = text_bytes(texts)
    starts, ends, hashes, begin = [], [], [], 0
    while begin < len(data):
        end = _cut(data, begin)
        part = data[begin:end]
        first = at[np.searchsorted(at, begin):np.searchsorted(at, end)] - begin
        gap = _SEPARATOR[part]
        before = np.concatenate(([True], gap[:-1]))
        before[first] = True
        after = np.concatenate((gap[1:], [True]))
        after[first[first > 0] - 1] = True
        s, e = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
        up, down = _powers(SEGMENT_BYTES * 2 if len(part) <= SEGMENT_BYTES * 2 else len(part))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[part] if lower else part] * up[:len(part)], out=total[1:])
        starts.append(s + begin)
        ends.append(e + begin)
        hashes.append(mix((total[e] - total[s]) * down[s]))
        begin = end
    s = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    return Words(np.searchsorted(s, at), s, np.concatenate(ends) if ends else s,
                 np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word of each.

    The hash depends on the order of the words.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))
    first = np.flatnonzero(np.arange(n) + size <= last[:n])
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        out = mix(out + words.hashes[first + k])
    return out, first


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each offset and the next."""
    out = np.zeros(len(offsets) - 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=out.dtype)
    return out


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most so many bytes of text (``SLICE_BYTES`` if not given), or a single row."""
    most = SLICE_BYTES if most is None else most
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, begin = np.concatenate(([0], np.cumsum(size))), 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
