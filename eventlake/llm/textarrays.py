"""Whole texts as numpy arrays: words, lines, characters and their hashes.

Python steps receive Arrow batches. The helpers here treat the UTF-8 bytes of
many documents at once, so no Python code runs per word. Work proceeds in
chunks of about ``CHUNK_BYTES`` (one longer document makes a longer chunk),
which bounds the memory of a task whatever the batch holds: some steps need
several hundred bytes for each byte of a chunk.

Hashes are polynomials modulo 2**64 over random byte codes. With prefix sums,
the hash of any byte span is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 5
STEP = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64 - 1, 256, np.uint64)

_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(which: str, n: int) -> np.ndarray:
    """BASE**i (up) or its modular inverse (down) for i < n, grown on demand."""
    if len(_POWERS[which]) < n:
        factor = BASE if which == "up" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, CHUNK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _POWERS[which] = np.multiply.accumulate(steps)
    return _POWERS[which][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Chunk:
    """Some consecutive documents of a batch: their bytes and where each begins.

    ``rows`` is the slice of the batch; ``bounds`` has one entry more than the
    chunk has documents.
    """

    def __init__(self, rows: slice, data: np.ndarray, bounds: np.ndarray):
        self.rows, self.data, self.bounds = rows, data, bounds
        self.size = len(bounds) - 1

    @cached_property
    def sums(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(CODES[self.data] * _powers("up", len(self.data)), out=out[1:])
        return out

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in [start, end), equal for equal spans."""
        return (self.sums[end] - self.sums[start]) * _powers("down", len(self.data) + 1)[start]

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each document."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def doc_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, position, "right") - 1

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that aren't breaks, within documents."""
        inside = ~breaks
        first, last = inside.copy(), inside.copy()
        first[1:] &= breaks[:-1]
        last[:-1] &= breaks[1:]
        filled = np.flatnonzero(np.diff(self.bounds))
        at = self.bounds[:-1][filled]
        first[at] = inside[at]
        at = self.bounds[1:][filled] - 1
        last[at] = inside[at]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def characters(self) -> np.ndarray:
        """Byte position of each character, and the end of the data."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def char_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """First character of each run of ``order`` characters in one document, and its document."""
        at = self.characters
        if len(at) <= order:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        doc = np.repeat(np.arange(self.size), self.per_doc((self.data & 0xC0) != 0x80))
        first = np.flatnonzero(doc[: len(doc) - order + 1] == doc[order - 1:])
        return first, doc[first]


def chunks(texts: pa.Array, read_as: np.ndarray | None = None, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column in order; null reads as empty text.

    ``read_as`` is a table of 256 bytes through which the text is read, such as
    ``LOWER``, which lower-cases A to Z and nothing else. ``size`` is about how many bytes a chunk has.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        part = data[offsets[low]: offsets[high]]
        yield Chunk(slice(low, high), part if read_as is None else read_as[part], offsets[low: high + 1] - offsets[low])
        low = high


class Words:
    """The words of a chunk (runs without ASCII white space) and their hashes.

    With ``tails``, a word also ends before one of these characters that follows
    an ASCII letter, and another begins there.
    """

    def __init__(self, chunk: Chunk, tails: bytes = b""):
        self.start, self.end = chunk.spans(SPACE[chunk.data])
        if tails:
            cut = np.isin(np.arange(256), list(tails))[chunk.data]
            cut[1:] &= LETTER[chunk.data[:-1]]
            cut[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = False
            cut = np.flatnonzero(cut)
            self.start, self.end = np.sort(np.append(self.start, cut)), np.sort(np.append(self.end, cut))
        self.doc = chunk.doc_of(self.start)
        self.per_doc = np.bincount(self.doc, minlength=chunk.size)
        self.hash = mixed(chunk.span_hash(self.start, self.end))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words within one document."""
        count = max(len(self.hash) - size + 1, 0)
        total = np.zeros(count, np.uint64)
        for i in range(size if count else 0):
            total = total * STEP + self.hash[i: i + count]
        first = np.flatnonzero(self.doc[:count] == self.doc[size - 1:]) if count else np.zeros(0, np.int64)
        return first, mixed(total[first])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and hash of each distinct window, sorted by both.

        A document with fewer words than ``size`` has its whole word sequence
        as its only shingle; one without words has none.
        """
        first, value = self.windows(size)
        doc = self.doc[first]
        begin = np.cumsum(self.per_doc) - self.per_doc
        for n in range(1, size):
            short = np.flatnonzero(self.per_doc == n)
            total = np.full(len(short), n, np.uint64)
            for i in range(n):
                total = total * STEP + self.hash[begin[short] + i]
            doc, value = np.append(doc, short), np.append(value, mixed(total))
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        return doc[new], value[new]


def gathered(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs that begin at ``start`` and have ``size`` elements."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
