"""Words of many texts at once, as numpy arrays over an Arrow column's own bytes.

Used inside Spark tasks by operators that compare word sequences. Texts are
UTF-8; every byte of a multi-byte character counts as part of a word, so word
borders can be found byte by byte. A-Z are lower-cased. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Words are runs of characters other than these ASCII ones.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

# Odd multipliers of the two polynomial hashes (bytes in a word, words in a window).
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

# Texts are handled in blocks of about so many bytes, to bound the arrays' memory.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def inverse_powers(base: int, n: int) -> np.ndarray:
    return powers(pow(base, -1, 1 << 64), n)


@dataclass
class Words:
    """The words of a block of texts.

    ``hashes`` holds all words in order; those of text ``d`` are
    ``hashes[first[d]:first[d + 1]]``.
    """

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``size`` words that stay within a text."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(_WORD_BASE, n), out=total[1:])
        value = mix((total[size:] - total[:-size]) * inverse_powers(_WORD_BASE, n - size + 1))
        ends = np.repeat(self.first[1:], self.counts)[: n - size + 1]
        starts = np.flatnonzero(np.arange(size, n + 1) <= ends)
        return starts, value[starts]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """The words of texts whose bytes are ``data[offsets[d]:offsets[d + 1]]``."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    n = len(data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    borders = offsets[(offsets > 0) & (offsets < n)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BYTE_BASE, n), out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse_powers(_BYTE_BASE, n)[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow string column's bytes and the offsets of its texts; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    return bytes_of(column.fill_null("") if column.null_count else column)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column without NULLs."""
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, separators: bytes) -> Iterator[tuple[int, Words]]:
    """The column's texts in blocks of bounded size: number of the first text, and the words."""
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, find_words(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at], separators)
        at = to
