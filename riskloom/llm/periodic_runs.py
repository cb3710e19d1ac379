"""Find stretches of a text that repeat with one period, and reduce each to its first period.

A run is a stretch of consecutive words with smallest period q, at least
`shortest` words and two periods long, that neither neighbour extends.

The method is internal pattern matching.  A suffix array with the ranks of all
stretches of 2**k words answers where two places stop being alike.  For each k,
blocks of 2**k words start at every half block.  A run of a period near that size
holds such a block in its first period, and so the block again one period later.
The later places of a block come from a wavelet matrix over the suffix array: the
next place at or after x among the rows that begin with the block.  Places less
than half a block apart make a progression, which is stepped over as a whole.
The distances are the candidate periods, and each is then extended to both sides.

Many texts are searched at once: words of different texts count as different.

Null, empty and blank texts have no runs, and their collapsed text is empty.
Repeated rows each get their own result.  Other columns than the id and the text
are left out, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.llm import words as W

SHORTEST = 12  #: words that a run has at least
_LEAST_SHORTEST = 9  #: below this, a run may hold no block of four words twice

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class SuffixRanks:
    """The suffix array of a sequence, and the rank of the 2**k items from each place.

    A rank is the first row of the array whose suffix begins with the same 2**k items.
    """

    def __init__(self, items: np.ndarray):
        n = len(items)
        self.rows, self.levels = np.zeros(n, np.int64), []
        rank, slots, key, places = np.full(n + 1, -1), np.arange(n), items, np.arange(n)
        while len(slots):
            order = np.argsort(key, kind="stable")
            key, places = key[order], places[order]
            self.rows[slots] = places
            first = np.concatenate([[True], key[1:] != key[:-1]])
            rank = rank.copy()
            rank[places] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
            self.levels.append(rank)
            slots = slots[~(first & np.append(first[1:], True))]  # only equal stretches need a closer look
            places = self.rows[slots]
            after = np.minimum(places + (1 << (len(self.levels) - 1)), n)
            key = rank[places] * (n + 2) + rank[after] + 1

    def alike_from(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from place a on equal those from place b on."""
        at = a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            rank = self.levels[k]
            at += (rank[at] == rank[at + b - a]).astype(np.int64) << k
        return at - a

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items right before place a equal those before the later place b."""
        at = a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            rank, back = self.levels[k], np.maximum(at - (1 << k), 0)
            at -= ((at >> k > 0) & (rank[back] == rank[back + b - a])).astype(np.int64) << k
        return a - at


class NextPlace:
    """A wavelet matrix over the suffix array: the next place at or after x within a range of rows."""

    def __init__(self, rows: np.ndarray):
        self.end, self.levels = len(rows), []
        for bit in range(max(1, len(rows).bit_length()) - 1, -1, -1):
            up = (rows >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~up)]), len(rows) - int(up.sum())))
            rows = np.concatenate([rows[~up], rows[up]])

    def find(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The smallest place >= x in rows low to high; the length of the sequence if there is none."""
        a, b, smaller = low, high, np.zeros_like(low)
        for bit, zeros, n_zeros in self.levels:
            up = (x >> bit) & 1 == 1
            za, zb = zeros[a], zeros[b]
            smaller = smaller + np.where(up, zb - za, 0)
            a, b = np.where(up, n_zeros + a - za, za), np.where(up, n_zeros + b - zb, zb)
        found = smaller < high - low
        a, b, nth, out = low[found], high[found], smaller[found], np.zeros(int(found.sum()), np.int64)
        for bit, zeros, n_zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            up = nth >= zb - za
            out |= up.astype(np.int64) << bit
            nth = nth - np.where(up, zb - za, 0)
            a, b = np.where(up, n_zeros + a - za, za), np.where(up, n_zeros + b - zb, zb)
        places = np.full(len(low), self.end)
        places[found] = out
        return places


def candidate_periods(ranks: SuffixRanks, places: NextPlace, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs: blocks of 2**k words, and how much later each stands again."""
    n, size, half = places.end, 1 << k, 1 << (k - 1)
    shortest, longest = (1 if k == 2 else 3 * half - 1), 3 * size - 2
    rank = ranks.levels[k][:n]
    block = np.arange(0, n - size + 1, half)
    low = rank[block]
    high = low + np.bincount(rank, minlength=n)[low]
    live = high > low + 1
    block, low, high = block[live], low[live], high[live]
    x, found = block + 1, []
    while len(block):
        first = places.find(low, high, x)
        live = first <= np.minimum(block + longest, n - 1)
        block, low, high, first = block[live], low[live], high[live], first[live]
        second = places.find(low, high, first + 1)
        # A block that stands again within half its size is periodic itself, with that distance as period.
        own = first - block <= half
        step = np.where(own, first - block, second - first)
        origin, row = np.where(own, block, first), own | ((step <= half) & (second < n))
        last = first.copy()
        alike = ranks.alike_from(origin[row], origin[row] + step[row])
        last[row] = origin[row] + (alike + step[row] - size) // step[row] * step[row]
        # Further places in a block's own progression are multiples of its period and say nothing new.
        count = np.where(own | ~row, 1, (np.minimum(last, block + longest) - first) // step + 1)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        period = np.repeat(first - block, count) + nth * np.repeat(step, count)
        found.append((np.repeat(block, count), period))
        x = last + 1
    block, period = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return block[period >= shortest], period[period >= shortest]


def find_runs(items: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """(start, length, period) of every run in a sequence, by start, then period."""
    if shortest < _LEAST_SHORTEST:
        raise ValueError(f"runs of fewer than {_LEAST_SHORTEST} words are not searched for")
    ranks = SuffixRanks(items)
    if len(ranks.levels) < 4:  # no four words stand anywhere twice
        return np.zeros((0, 3), np.int64)
    places, found = NextPlace(ranks.rows), []
    for k in range(2, len(ranks.levels) - 1):
        at, period = candidate_periods(ranks, places, k)
        start = at - ranks.alike_before(at, at + period)
        length = at + period + ranks.alike_from(at, at + period) - start
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start, length, period], 1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found with several periods has the smallest; the others are multiples of it.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batch: pa.RecordBatch, text: str, shortest: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each row."""
    data, bounds = W.utf8(batch.column(text))
    own = W.find_words(data, bounds)
    items = W.span_hashes(data, own.starts, W.SPACE)
    runs = find_runs(W.mix(items + W.mix(own.text_of().astype(np.uint64) + np.uint64(1))), shortest)
    drops = np.zeros(len(items) + 1, np.int64)
    np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(drops)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], own.first)
    raw, collapsed = data.tobytes(), []
    for i in range(len(batch)):
        words = raw[bounds[i] : bounds[i + 1]].split()
        if cuts[i] < cuts[i + 1]:
            words = compress(words, keep[own.first[i] : own.first[i + 1]])
        collapsed.append(b" ".join(words))
    runs[:, 0] -= own.first[np.searchsorted(own.first, runs[:, 0], "right") - 1]
    parts = [pa.array(runs[:, i]) for i in range(3)]
    listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(parts, RUN.names))
    return listed, pa.array(collapsed, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The runs of each text, and `collapsed`: its words joined by one space, without any run's later periods."""
    schema = T.StructType([docs.schema[key], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, text):
                yield pa.RecordBatch.from_arrays([piece.column(key), *_search(piece, text, shortest)], names=schema.names)

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(run, schema)
