"""Hashing of words and byte windows, many texts at a time.

The helpers work on the UTF-8 bytes of an Arrow string column with numpy, so
no Python object is made per word.  The hash of any stretch of bytes comes from
running sums: with ``P[i] = sum(v[j] * B**j for j < i)`` modulo 2**64, the
stretch ``[s, e)`` has the hash ``(P[e] - P[s]) * B**-s``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E6C63D0876A9A35
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

#: ASCII white space: the blank and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are hashed in slices of whole documents of about so many bytes, which
#: bounds the temporary arrays whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 18

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h = h * _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(33)
    return h


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))


def _power(which: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(which)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """``len(data) + 1`` running sums, from which :func:`stretch_hash` reads."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches ``[start, end)``; equal bytes, equal hash."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts]


def window_hash(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` bytes, by start."""
    n = len(sums) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    return (sums[size:] - sums[:n]) * _power("down", _INVERSE, len(sums))[:n]


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into slices of whole values.

    Yields the first row of each slice, its bytes, and the offsets of its rows
    in them (one more than there are rows).  A null is an empty value.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, "right")) - 1)
        last = min(last, n)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


class Words:
    """The words of a slice: hashes, places, and where each document's begin.

    A word is a longest run of bytes that aren't ASCII white space; A-Z count
    as a-z.  ``offsets[d]:offsets[d + 1]`` are the words of document ``d``.
    ``breaks`` are further places at which a word ends and the next begins.
    """

    def __init__(self, data: np.ndarray, docs: np.ndarray, breaks: np.ndarray | None = None):
        data = LOWER[data]
        solid = np.zeros(len(data) + 2, bool)
        np.logical_not(SPACE[data], out=solid[1:-1])
        begins = solid[1:-1] & ~solid[:-2]
        ends = solid[1:-1] & ~solid[2:]
        inner = docs[(docs > 0) & (docs < len(data))]
        if breaks is not None:
            inner = np.concatenate([inner, breaks])
        begins[inner] |= solid[1:-1][inner]  # a word ends with its document
        ends[inner - 1] |= solid[1:-1][inner - 1]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.sums = running_sums(data)
        self.hashes = mix(stretch_hash(self.sums, self.starts, self.ends))
        self.offsets = np.searchsorted(self.starts, docs)

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes (whole words, if shorter)."""
        return mix(stretch_hash(self.sums, self.starts, np.minimum(self.starts + size, self.ends)) + _U(size))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles of ``size`` words, sorted, as hashes.

    Returns them end to end with the offsets by document.  A document with
    fewer words has its whole sequence as its one shingle; one without words
    has none.
    """
    h, at = words.hashes, words.offsets
    n = max(0, len(h) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = rolled * _U(_BASE) + h[k : k + n]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            s = np.sort(rolled[a : b - size + 1])
            sets.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k in range(a, b):
                whole = whole * _U(_BASE) + h[k]
            sets.append(mix(whole + _U(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    offsets = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=offsets[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of consecutive stretches of ``data``'s elements."""
    data = np.ascontiguousarray(data)
    at = (offsets * data.itemsize).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return column.cast(pa.binary())
