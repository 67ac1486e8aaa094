"""Rabin-Karp hashes of word windows over many texts at once.

The words of a block of texts are joined by single spaces into one byte
buffer. A running polynomial sum over the buffer (modulo 2**64) gives the hash
of any stretch of bytes from two look-ups, so the hash of every window of
``k`` consecutive words costs a constant amount of work whatever ``k`` is.
Equal word sequences have equal hashes wherever they stand; two different
sequences collide with odds of about 2**-64.

Words are separated by ASCII white space (space and 0x09 to 0x0D), which is
what ``bytes.split`` without arguments does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15                      # any odd number
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240917)).integers(
    1, 1 << 63, size=256, dtype=np.uint64)
_LONG_WORD = 4096
BLOCK_BYTES = 1 << 20                           # text hashed at once

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (invertible, so nothing collides)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class HashedWords:
    """Hashes of the word windows of one list of words."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        data = np.frombuffer(b" ".join(words), np.uint8)
        spaces = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], spaces + 1]) if self.n else np.zeros(0, np.int64)
        self._ends = np.append(spaces, len(data)) if self.n else np.zeros(0, np.int64)
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """One hash per start of ``width`` consecutive words."""
        count = self.n - width + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        first = self.starts[:count]
        return mix((self._sums[self._ends[width - 1:]] - self._sums[first]) * self._inverse[first])


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; none for null. ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()
    if len(data) > _LONG_WORD and max(map(len, words), default=0) > _LONG_WORD:
        # A word of many megabytes is hashed by its digest, to keep blocks small.
        words = [w if len(w) <= _LONG_WORD else b"\0" + hashlib.sha256(w).hexdigest().encode()
                 for w in words]
    return words


def word_blocks(texts: Iterable[list[bytes]], overlap: int) -> Iterator[tuple[list, list[bytes]]]:
    """Group texts, given as word lists, into blocks of about ``BLOCK_BYTES``.

    Yields ``(pieces, words)``; a piece ``(text number, first word, place in
    block, number of words)`` is a text or, for a very long text, a part of it
    that shares ``overlap`` words with the next part, so no window is lost.
    """
    per_piece = BLOCK_BYTES // 8
    pieces, words, size = [], [], 0
    for number, own in enumerate(texts):
        for first in range(0, max(1, len(own) - overlap), per_piece):
            part = own[first:first + per_piece + overlap]
            pieces.append((number, first, len(words), len(part)))
            words += part
            size += sum(map(len, part)) + len(part)
            if size >= BLOCK_BYTES:
                yield pieces, words
                pieces, words, size = [], [], 0
    if pieces:
        yield pieces, words
