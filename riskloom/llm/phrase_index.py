"""Find benchmark phrases in training texts with an FM-index per shard of texts.

Every benchmark item gives windows of 13 words (a shorter item is one window).
Each task indexes its own shard of the texts: it numbers the words, sorts the
suffixes, and keeps the Burrows-Wheeler transform in a wavelet matrix.  Backward
search then takes all windows through the index at once, sampled suffix
positions give the places of the matches, and overlapping matches merge into spans.

A word that no benchmark item has cannot be in a match, nor can a run of known
words shorter than the shortest window.  Such words are left out of the index,
which makes it small without changing what it finds.

The items are the query set.  They are read in blocks of bounded size, one pass
over the texts for each, so that tasks never hold more than a block.

Null and empty texts have no words and no matches; items without words are
left out, and repeated items count once by their id.  Repeated rows each get
their own result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import words as W

WINDOW = 13
BLOCK_BYTES = 16 << 20  #: item text that one pass searches for
MIN_SHARE = 20  #: a text is contaminated if one word in so many, or more, is in a match

#: Bytes that part words here: all ASCII but digits and lower-case letters.
BREAKS = np.array([b < 0x80 and not chr(b).isdigit() and not chr(b).islower() for b in range(256)])

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order, by prefix doubling."""
    rank, k = seq.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[: max(0, len(rank) - k)] = rank[k:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if k >= len(seq) or new[order[-1]] == len(seq) - 1:
            return order
        rank, k = new, 2 * k


class PhraseIndex:
    """FM-index over a sequence of small positive numbers."""

    def __init__(self, seq: np.ndarray, every: int = 16):
        seq = np.append(seq, 0)  # one smallest symbol ends the sequence
        order = suffix_order(seq)
        last = seq[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(seq))])  # suffixes with a smaller first symbol
        self.last, self.levels = last, []
        for bit in range(int(seq.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        sampled = order % every == 0
        self.sampled, self.nth, self.places = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            low = np.where(up, zeros + ones[low], low - ones[low])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the phrase, place) of every occurrence; phrases end at the last column."""
        n = len(self.last)
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), n)
        done = []
        for k in range(1, phrases.shape[1] + 1):
            symbol = phrases[live, -k]
            known = symbol < len(self.before) - 1
            live, symbol, low, high = live[known], symbol[known], low[known], high[known]
            low, high = (self.before[symbol] + self.rank(symbol, x) for x in (low, high))
            found = high > low
            live, low, high = live[found], low[found], high[found]
            ends = lengths[live] == k
            done.append((live[ends], low[ends], high[ends]))
            live, low, high = live[~ends], low[~ends], high[~ends]
        which, low, high = (np.concatenate(x) for x in zip(*done))
        count = high - low
        rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place of each row's suffix: steps back to a sampled one."""
        out, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows]
            out[left[hit]] = self.places[self.nth[rows[hit]]] + steps
            left, rows, steps = left[~hit], rows[~hit], steps + 1
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
        return out


class Windows:
    """The distinct windows of a block of items, their words numbered from 2."""

    def __init__(self, items: list[tuple[str, str]]):
        data, bounds = W.utf8(pa.array([text for _, text in items], pa.string()))
        data = W.lower(data)
        found = W.find_words(data, bounds, BREAKS)
        hashes = W.span_hashes(data, found.starts, BREAKS)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        owners: dict[tuple, set[str]] = defaultdict(set)
        for (item, _), a, b in zip(items, found.first[:-1], found.first[1:]):
            own = (numbers[a:b] + 2).tolist()
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                owners[tuple(own[i : i + WINDOW])].add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.phrases = np.array([[0] * (WINDOW - len(x)) + list(x) for x in owners], np.int64).reshape(-1, WINDOW)


def _matches(batch: pa.Array, sought: Windows) -> Iterator[tuple[int, int, list[str], list[list[int]]]]:
    """Words, words in matches, items and merged spans of each text of a shard."""
    kept, places, first = [], [], [0]
    shortest = int(sought.lengths.min()) if len(sought.lengths) else 0
    for part in W.pieces(pa.RecordBatch.from_arrays([batch], names=["text"])):
        data, bounds = W.utf8(part.column("text"))
        data = W.lower(data)
        found = W.find_words(data, bounds, BREAKS)
        if shortest and len(found.starts):
            hashes = W.span_hashes(data, found.starts, BREAKS)
            number = np.minimum(np.searchsorted(sought.vocabulary, hashes), len(sought.vocabulary) - 1)
            known = sought.vocabulary[number] == hashes
            # Runs of known words in one text that are long enough for a window.
            opens = known & np.append(True, ~known[:-1])
            opens[found.first[:-1][np.diff(found.first) > 0]] |= known[found.first[:-1][np.diff(found.first) > 0]]
            run = np.cumsum(opens)[known]
            at = np.flatnonzero(known)
            long = np.bincount(run)[run] >= shortest
            at, run = at[long], run[long]
            ends = np.append(np.diff(run) != 0, True)[: len(run)]
            spot = np.arange(len(run)) + np.concatenate([[0], np.cumsum(ends)[:-1]]) if len(run) else run
            seq, place = np.ones(len(run) + int(ends.sum()), np.int64), np.full(len(run) + int(ends.sum()), -1)
            seq[spot], place[spot] = number[at] + 2, at + first[-1]
            kept.append(seq)
            places.append(place)
        first += (found.first[1:] + first[-1]).tolist()
    first = np.array(first)
    seq = np.concatenate(kept) if kept else np.zeros(0, np.int64)
    which, at = PhraseIndex(seq).search(sought.phrases, sought.lengths) if len(seq) else (np.zeros(0, np.int64),) * 2
    at = np.concatenate(places)[at] if len(at) else at
    # Merge matches: a word is hit where more matches have begun than ended.
    depth = np.bincount(at, minlength=first[-1] + 1) - np.bincount(at + sought.lengths[which], minlength=first[-1] + 1)
    hit = np.append(np.cumsum(depth)[: first[-1]] > 0, False)
    text = np.searchsorted(first, at, "right") - 1
    pairs = np.unique(np.stack([text, which]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for t, w in pairs.T.tolist():
        items[t] |= sought.owners[w]
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if i not in items:
            yield b - a, 0, [], []
            continue
        own = np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(own))
        yield b - a, int(own.sum()), sorted(items[i]), edges.reshape(-1, 2).tolist()


def find_phrases(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with n_words, n_hit (words inside matches), items (ids found) and spans ([first, end) by word).

    Columns of `docs` with the names of new ones are replaced.
    """
    taken = [f for f in docs.schema if f.name not in MATCHES.names or f.name == text]
    docs = docs.select(*(f"`{f.name}`" for f in taken))
    items = items.where(F.col(item_text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")
    )
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    schema = T.StructType([*taken, *MATCHES])

    def search(block: int, docs: DataFrame) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sought = Windows([(r[0], r[1]) for r in rows])
            for batch in batches:
                if batch.num_rows:
                    new = list(_matches(batch.column(text), sought))
                    if block:
                        new = [_merge(x, *old) for x, old in zip(new, zip(*(c.to_pylist() for c in batch.columns[-2:])))]
                    kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.list_(pa.int32())))
                    found = [pa.array(x, kind) for x, kind in zip(zip(*new), kinds)]
                    yield pa.RecordBatch.from_arrays([*batch.columns[: len(taken)], *found], names=schema.names)

        return docs.mapInArrow(run, schema)

    for block in range(blocks):
        docs = search(block, docs)
    return docs


def _merge(new: tuple, items: list[str], spans: list[list[int]]) -> tuple:
    """A text's matches with those of earlier blocks of items."""
    merged: list[list[int]] = []
    for a, b in sorted([*new[3], *spans]):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return new[0], sum(b - a for a, b in merged), sorted({*new[2], *items}), merged


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether enough of a text's words are inside matches."""
    return (F.col(n_hit) > 0) & (MIN_SHARE * F.col(n_hit) >= F.col(n_words))

