"""Words of whole texts as NumPy arrays: positions, 64-bit hashes and hashes of word windows.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Everything works on UTF-8 bytes and on chunks of about a megabyte, so the
memory of a task does not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20

_GENERATOR = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _GENERATOR.integers(1, 2**64, 256, dtype=np.uint64)
#: Odd bases have an inverse modulo 2**64, which moves a window's hash to position zero.
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a fixed one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when needed."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << int(n).bit_length()
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self.tables


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


class RollingHash:
    """Hash of any range of a sequence of 64-bit codes in constant time."""

    def __init__(self, codes: np.ndarray, powers: _Powers = _WORD_POWERS):
        forward, self.inverse = powers.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * forward[:len(codes)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each range ``start <= i < end``; equal contents have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


class Words:
    """The words of a few documents, in order.

    ``first[d]`` is the index of document d's first word and ``first[d + 1]`` the end of
    its words; ``start`` and ``end`` are byte positions in ``data``, where document d begins at
    ``offset[d]``.
    """

    def __init__(self, texts: list[bytes | None]):
        self.data = b" ".join([b"", *(text or b"" for text in texts), b""])
        codes = np.frombuffer(self.data, np.uint8)
        space = _IS_SPACE[codes]
        self.start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self.end = np.flatnonzero(~space[:-1] & space[1:]) + 1
        sizes = np.fromiter((len(text or b"") + 1 for text in texts), np.int64, len(texts))
        bounds = np.concatenate(([1], 1 + np.cumsum(sizes)))
        self.offset = bounds[:-1]
        self.first = np.searchsorted(self.start, bounds)
        self._codes = codes

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return RollingHash(_BYTE_CODES[self._codes], _BYTE_POWERS).ranges(self.start, self.end)

    def document_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def chunks(texts: list[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of the rows, each of about ``limit`` bytes (one longer text stands alone)."""
    begin = held = 0
    for k, text in enumerate(texts):
        size = len(text or b"")
        if k > begin and held + size > limit:
            yield slice(begin, k)
            begin, held = k, 0
        held += size
    if begin < len(texts):
        yield slice(begin, len(texts))
