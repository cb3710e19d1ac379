"""Words, lines and their hashes for many texts at once, on numpy arrays.

An Arrow column of texts is one run of UTF-8 bytes with the place where each
text begins.  The functions here work on that run directly, so a task handles
thousands of texts with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one step works on; a longer text is a step of its own.
PIECE_BYTES = 1 << 20
_CHUNK = 1 << 20

#: True for the bytes that part words: space, tab, line feed, \v, \f, \r.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Translation table for bytes: A-Z to a-z, all else as it is.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, _CHUNK + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ignored: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, from its start to the next one's.

    `ignored` says for each byte value whether it is left out.  Equal spans
    have equal hashes in every process.
    """
    table = np.where(ignored, np.uint64(0), _VALUES)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _CHUNK, "right")) - 1)
        end = starts[j] if j < len(starts) else len(data)
        at = starts[i:j] - starts[i]
        up, down = _power(int(end - starts[i]))
        values = table[data[starts[i] : end]]
        values *= up[: len(values)]
        out[i:j] = np.add.reduceat(values, at) * down[at]
        i = j
    return mix(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins, with the end last. Null is empty."""
    column = column.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about `size` bytes together."""
    _, bounds = utf8(batch.column(text))
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


@dataclass
class Words:
    starts: np.ndarray  #: where each word begins
    ends: np.ndarray  #: where each word ends
    first: np.ndarray  #: number of words before each text, with the number of all words last

    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """Runs of bytes that aren't `space`; none goes beyond its text."""
    inside = ~space[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cut], closes[cut - 1] = inside[cut], inside[cut - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(LOWER), np.uint8)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n consecutive words, by the place of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k : k + len(out)]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out)


def within(first: np.ndarray, n: int) -> np.ndarray:
    """For every run of n words by the place of its first word: whether one text holds it all."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first))  # end of each word's text
    return np.arange(max(0, total - n + 1)) + n <= left[: max(0, total - n + 1)]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it stands there more than once, and whether an earlier place has it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later
