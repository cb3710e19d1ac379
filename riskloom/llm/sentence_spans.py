"""Remove passages that repeat across texts, by hashes of runs of consecutive words.

There are two kinds of runs:

* whole sentences: the shortest run of 25 words or more that begins, or that ends,
  at a sentence.  A few common short sentences in a row are no repeat.
* 43 words from anywhere: of each 8 neighbouring ones, that with the lowest hash.

Equal words choose equal runs, so any 50 words that repeat hold a run of the second kind, also
if they begin and end inside sentences.  At most 7 words at either end of a repeated passage
stay, and none where the passage begins or ends with 25 words in whole sentences.

Runs are joined over the whole corpus.  The first occurrence of a run, by id and
place, stays; words that any later occurrence covers are removed.

A sentence ends at a line's end or after a word that ends in . ! or ?, also
inside closing quotes or brackets.  Words are compared without regard to case
or to the white space between them.  Null and empty texts have no sentences and stay as
they are, as do rows with a null id.  Rows that repeat an id are taken for one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import words as W
from riskloom.llm.repeats import repeated_entries
from riskloom.operators.lineage import materialize

MIN_WORDS = 25  #: of a run of whole sentences
PASSAGE_WORDS = 50  #: repeats of so many words are found wherever they begin
NEIGHBOURS = 8  #: places of which one begins a run
_RUN = PASSAGE_WORDS - NEIGHBOURS + 1

_STOP = np.isin(np.arange(256), list(b".!?"))
_CLOSE = np.isin(np.arange(256), list(b"\"')]"))
_ADDED = ["n_sentences", "n_removed"]


def _sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words, the number of each sentence's first word with their count last, and the sentences before each text."""
    found = W.find_words(data, bounds)
    n = len(found.starts)
    if not n:
        return found, np.zeros(1, np.int64), np.zeros(len(bounds), np.int64)
    last = found.ends - 1
    quoted = _CLOSE[data[last]] & (last > found.starts)
    ends = _STOP[data[last - quoted]]
    newlines = np.flatnonzero(data == 10)
    ends[:-1] |= np.searchsorted(newlines, found.starts[1:]) > np.searchsorted(newlines, found.ends[:-1])
    ends[found.first[1:][found.first[1:] > 0] - 1] = True
    first = np.append(0, np.flatnonzero(ends) + 1)
    return found, first, np.searchsorted(first[:-1], found.first)


def _chosen(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places whose key is the lowest of any NEIGHBOURS consecutive ones in a text."""
    at = np.flatnonzero(W.within(first, PASSAGE_WORDS))
    lowest = keys[at]
    for k in range(1, NEIGHBOURS):
        lowest = np.minimum(lowest, keys[at + k])
    chosen = np.zeros(len(keys), bool)
    for k in range(NEIGHBOURS):
        chosen[at[keys[at + k] == lowest] + k] = True
    return np.flatnonzero(chosen)


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, doc_id and first word << 32 | number of words of each run."""
    data, bounds = W.utf8(batch.column("text"))
    data = W.lower(data)
    found, first, before = _sentences(data, bounds)
    n = len(first) - 1
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(batch)), np.diff(before))
    at = np.arange(n)
    until = np.searchsorted(first, first[:-1] + MIN_WORDS)  # end of the run that begins at each sentence
    since = np.searchsorted(first, first[1:] - MIN_WORDS, "right") - 1  # start of the run that ends at each
    forward = until <= before[text + 1]
    backward = (first[1:] >= MIN_WORDS) & (since >= before[text])
    backward &= until[np.maximum(since, 0)] != at + 1  # not the same run again
    start = first[np.concatenate([at[forward], since[backward]])]
    end = first[np.concatenate([until[forward], at[backward] + 1])]

    hashes = W.span_hashes(data, found.starts, W.SPACE)
    up, down = W._power(len(hashes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    keys = W.mix((total[end] - total[start]) * down[start])
    every = W.mix((total[_RUN:] - total[:-_RUN]) * down[: max(0, len(total) - _RUN)])
    chosen = _chosen(every, found.first)
    start, end = np.concatenate([start, chosen]), np.concatenate([end, chosen + _RUN])
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    own = found.text_of()[start]
    return np.concatenate([keys, every[chosen]]), ids[own], ((start - found.first[own]) << 32) + end - start


def _without(text: pa.Array, runs: list[list[int] | None]) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """The texts without the given runs; how many sentences each has, and how many lose words."""
    data, bounds = W.utf8(text)
    found, first, before = _sentences(data, bounds)
    out, removed = text.to_pylist(), np.zeros(len(text), np.int64)
    for i, own in enumerate(runs):
        if own:
            a, b = found.first[i : i + 2]
            own = np.array(own, np.int64)
            start = own >> 32
            depth = np.bincount(start, minlength=b - a + 1) - np.bincount(start + (own & 0xFFFFFFFF), minlength=b - a + 1)
            gone = np.cumsum(depth)[:-1] > 0
            removed[i] = np.logical_or.reduceat(gone, first[before[i] : before[i + 1]] - a).sum()
            # Words go with the white space after them.
            places = np.append(found.starts[a:b], bounds[i + 1])
            turns = places[np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))]
            head = data[bounds[i] : places[0]].tobytes()
            out[i] = (head + b"".join(data[x:y].tobytes() for x, y in zip(turns[::2], turns[1::2]))).decode()
    return out, np.diff(before), removed


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated passages cut from `text`, n_sentences (before) and n_removed (those that lost words)."""
    taken = [f for f in docs.schema if f.name not in _ADDED]
    docs = docs.select(*(f"`{f.name}`" for f in taken))
    plain = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = materialize(repeated_entries(plain, _runs, parts), "repeated-runs")
    first = runs.groupBy("hash").agg(F.min(F.struct("doc_id", "detail")).alias("first"))
    later = runs.join(first, "hash").where(F.struct("doc_id", "detail") != F.col("first"))
    cut = later.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_set("detail").alias("_cut"))
    schema = T.StructType([*taken, *(T.StructField(c, T.LongType()) for c in _ADDED)])
    at = [f.name for f in taken].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.pieces(batch, text):
                new, n, removed = _without(part.column(at), part.column(len(taken)).to_pylist())
                columns = part.columns[: len(taken)]
                columns[at] = pa.array(new, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(removed)], names=schema.names)

    joined = docs.join(cut, docs[f"`{doc_id}`"] == cut["_cut_id"], "left").drop("_cut_id")
    return joined.mapInArrow(run, schema)
