"""Vectorised words, lines and 64-bit fingerprints over Arrow text columns.

Everything here works on one bounded slice of whole texts at a time, inside a
task. Fingerprints of equal byte strings are equal everywhere and at any time;
two different strings share one with probability 2**-64 (never, if both have
the same length of at most eight bytes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.ones(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = False
#: Words made of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
LINES = np.ones(256, bool)
LINES[10] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Texts laid end to end: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """A null text counts as an empty one."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets, data = column.buffers()[1:]
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(whole[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def spans(self, inside: np.ndarray) -> Spans:
        """Longest runs of bytes whose ``inside[byte]`` is true; no run crosses two texts."""
        held = inside[self.data]
        first, last = held.copy(), held.copy()
        first[1:] &= ~held[:-1]
        last[:-1] &= ~held[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(held))]
        first[edges] = held[edges]
        last[edges - 1] = held[edges - 1]
        starts = np.flatnonzero(first)
        return Spans(self, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds))


@dataclass
class Spans:
    """Parts of texts: text i has parts ``of[i]:of[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), np.diff(self.of))

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes in each part."""
        if not len(self):
            return np.zeros(0, np.int64)
        edges = np.column_stack([self.starts, self.ends]).ravel()
        return np.add.reduceat(np.append(mask, False), edges, dtype=np.int64)[::2]

    def fingerprints(self, letters: np.ndarray | None = LOWER) -> np.ndarray:
        """64 bits for each part; ``letters`` maps bytes first (default: A-Z to lower case)."""
        data = self.texts.data if letters is None else letters[self.texts.data]
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        words = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, 0, (1,))
        length = self.ends - self.starts
        out = mix(length.astype(np.uint64) * _STEP)
        at, todo = 0, np.arange(len(length))
        while len(todo):
            left = length[todo] - at
            out[todo] = mix(out[todo] ^ (words[self.starts[todo] + at] & _LOW_BYTES[np.minimum(left, 8)]))
            at += 8
            todo = todo[left > 8]
        return out


def windows(keys: np.ndarray, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``size`` consecutive keys and the position each starts at; none crosses two texts."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out *= _STEP
        out += keys[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = of[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def within(keys: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Keys told apart by the text that holds them."""
    return mix(keys ^ mix((index.astype(np.uint64) + np.uint64(1)) * _STEP))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys that occur twice or more, and of every copy but one."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    later, any_copy = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_copy[order[1:][same]] = any_copy[order[:-1][same]] = True
    return any_copy, later


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Arrow batches cut so that each part holds at most ``most`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = Texts.of(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(texts.bounds, texts.bounds[at] + most, "right")) - 1)
            to = min(to, len(texts))
            first, last = texts.bounds[at], texts.bounds[to]
            yield batch.slice(at, to - at), Texts(texts.data[first:last], texts.bounds[at : to + 1] - first)
            at = to


def packed(values: np.ndarray, bounds: np.ndarray, most: int) -> pa.Array:
    """Numbers up to ``most`` as one binary value per sequence, in as few bytes as they need."""
    data = values.astype(np.min_scalar_type(most))
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def unpacked(column: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``packed`` was given."""
    kind = np.min_scalar_type(most)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(kind)
    return values.astype(np.int64), (bounds - bounds[0]).astype(np.int64) // kind.itemsize
