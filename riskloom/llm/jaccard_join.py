"""Join texts whose sets of five-word runs have a Jaccard similarity of 0.75 or more.

All runs have one order: rare ones first, by counts over the whole corpus.  Two
texts that are similar share a run among the first quarter of both, so only
those prefixes are joined.  A shared run then also says how many runs can still
match after its two positions, which with the two lengths rules out most pairs.

Groups of near copies would give pairs by the square of their size.  So the
first pass pairs each text only with the one that has the shared run earliest,
usually the original.  The second pass pairs only texts that are still in
different components.  Texts with equal sets take part once.  Each pair is verified
once, on the whole sets, after a suffix filter on counts by range of hash.  No pair that could join two
components is left out, so the components are exact.

A text with under five words is one run; null, empty and blank texts have
none and are alone.  A row with a null id keeps its count and gets no component.
Rows that repeat an id are one node.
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
from riskloom.operators.graph import connected_components
from riskloom.operators.lineage import materialize

RUN = 5
SIMILARITY = 75  #: percent
#: So many of the most frequent runs are known to all tasks, to be put last.
FREQUENT = 1 << 18
#: Tables of up to so many ids are broadcast; larger ones are joined by shuffling both sides.
BROADCAST_IDS = 1_000_000

_PROFILE = "doc_id long, n long, content long, is_text boolean"
_SETS = "doc_id long, n long, runs binary, spread binary"
#: Parts of the range of hashes in which the suffix filter compares two sets.
SPREAD = 512
_SHIFT = np.uint64(64 - 9)


def _runs(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each text, by text and hash, and the number of the text of each."""
    data, bounds = W.utf8(text)
    data = W.lower(data)
    found = W.find_words(data, bounds)
    if not len(found.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, of = W.span_hashes(data, found.starts, W.SPACE), found.text_of()
    whole = np.flatnonzero(W.within(found.first, RUN))
    out, owner = [W.windows(hashes, RUN)[whole]], [of[whole]]
    size = np.diff(found.first)
    for n in range(1, RUN):
        short = np.flatnonzero(size == n)
        out.append(W.windows(hashes, n)[found.first[short]] ^ np.uint64(n))
        owner.append(short)
    runs, owner = np.concatenate(out), np.concatenate(owner)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], owner[new]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its number of runs and a hash of their set; also the runs that several texts of a batch have."""
    names = ["doc_id", "n", "content", "is_text"]
    for batch in batches:
        seen = []
        for part in W.pieces(batch):
            runs, owner = _runs(part.column("text"))
            n = np.bincount(owner, minlength=len(part))
            content = np.zeros(len(part), np.uint64)
            np.add.at(content, owner, W.mix(runs))
            columns = [part.column("doc_id"), pa.array(n), pa.array(content.view(np.int64)), pa.array(np.ones(len(part), bool))]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            seen.append(runs)
        runs = np.sort(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[: len(runs)])
        count = np.diff(np.append(starts, len(runs)))
        often = count > 2
        if often.any():
            runs, count = runs[starts[often]], count[often]
            columns = [pa.nulls(len(runs), pa.int64()), pa.array(count), pa.array(runs.view(np.int64)), pa.array(np.zeros(len(runs), bool))]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _prefixes(frequent: np.ndarray, rank: np.ndarray):
    """For a batch of texts: the first runs of each in the common order, with their position and the set's size."""

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, owner = _runs(batch.column("text"))
        order = runs >> np.uint64(1)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
            order = np.where(frequent[at] == runs, np.uint64(1 << 63) + rank[at], order)
        runs = runs[np.lexsort((runs, order, owner))]
        n = np.bincount(owner, minlength=len(batch))
        position = np.arange(len(runs)) - np.repeat(np.cumsum(n) - n, n)
        size = n[owner]
        first = position < size - (SIMILARITY * size + 99) // 100 + 1
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        return runs[first], ids[owner[first]], (size[first] << 32) + position[first]

    return entries


def _may_link(a: str, b: str):
    """Whether two texts that share a run can be similar, by their sizes and its positions in them."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.position"), F.col(f"{b}.n") - F.col(f"{b}.position"))
    return (100 * small >= SIMILARITY * large) & ((100 + SIMILARITY) * left >= SIMILARITY * (small + large))


def _fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same for details of entries, arrays of size << 32 | position."""
    (n, i), (m, j) = ((x >> 32, x & 0xFFFFFFFF) for x in (a, b))
    enough = (100 + SIMILARITY) * np.minimum(n - i, m - j) >= SIMILARITY * (n + m)
    return enough & (100 * np.minimum(n, m) >= SIMILARITY * np.maximum(n, m))


def _bounded(ids: DataFrame) -> DataFrame:
    """A stored table of ids, to be broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _enough(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether sets of `total` runs together are similar if they have `common` ones in common."""
    return (100 + SIMILARITY) * common >= SIMILARITY * total


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, sorted, and how many of them lie in each part of the range of hashes."""
    for batch in batches:
        for part in W.pieces(batch):
            runs, owner = _runs(part.column("text"))
            cuts = np.searchsorted(owner, np.arange(len(part) + 1))
            own = [runs[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            spread = [np.minimum(np.bincount((x >> _SHIFT).astype(np.int64), minlength=SPREAD), 255).astype(np.uint8) for x in own]
            columns = [pa.array([x.tobytes() for x in c], pa.binary()) for c in (own, spread)]
            n = pa.array(np.diff(cuts), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n, *columns], names=["doc_id", "n", "runs", "spread"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix filter: runs that one text has more of in a part of the range than the other can't all match."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SPREAD).astype(np.int64) for c in ("spread_a", "spread_b"))
        total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(_enough((total - np.abs(a - b).sum(axis=1)) // 2, total)))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for pair in zip(batch.column("runs_a"), batch.column("runs_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in pair)
            keep.append(bool(_enough(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _ids(pairs: DataFrame) -> DataFrame:
    return _bounded(materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids"))


def _verify(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar."""
    sets = materialize(docs.join(_ids(pairs), "doc_id", "left_semi").mapInArrow(_sets, _SETS), "sets")

    def with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    near = materialize(with_both(pairs, sets, "n", "spread").mapInArrow(_near, "a long, b long"), "near")
    sets = sets.join(_ids(near), "doc_id", "left_semi")
    return materialize(with_both(near, sets, "runs").mapInArrow(_verified, "a long, b long"), "similar")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each text; component_id is the smallest id of its component."""
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    profile = materialize(docs.mapInArrow(_profile, _PROFILE), "profile")
    often = profile.where("not is_text").groupBy("content").agg(F.sum("n").alias("n"))
    often = often.orderBy(F.desc("n"), "content").limit(FREQUENT).toPandas()
    frequent = often["content"].to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(frequent)
    rank = np.arange(len(frequent), 0, -1).astype(np.uint64)[by_hash]

    filled = docs.where("doc_id is not null")
    sizes = profile.where("is_text and doc_id is not null and n > 0")
    classes = sizes.groupBy("n", "content").agg(F.min("doc_id").alias("same"))
    copies = materialize(
        sizes.join(classes, ["n", "content"]).where("doc_id != same").groupBy("doc_id").agg(F.min("same").alias("same")), "copies"
    )
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + int(sizes.agg(F.sum("n")).first()[0] or 0) // (1 << 22))
    entries = repeated_entries(filled, _prefixes(frequent[by_hash], rank), parts, _fits)
    entries = entries.join(_bounded(copies), "doc_id", "left_anti").select(
        "hash", "doc_id", F.shiftright("detail", 32).alias("n"), F.col("detail").bitwiseAND(0xFFFFFFFF).alias("position")
    )
    entries = materialize(entries, "prefixes")

    first = entries.groupBy("hash").agg(F.min(F.struct("position", "doc_id", "n")).alias("s")).select("hash", "s.*")
    found = entries.alias("x").join(first.alias("y"), "hash").where(F.col("x.doc_id") != F.col("y.doc_id")).where(_may_link("x", "y"))
    pair = lambda df: df.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    tested = materialize(pair(found), "pairs")
    links = _verify(filled, tested)

    labels = connected_components(links)
    known = labels.select(F.col("node").alias("doc_id"), "label")
    open_ = entries.join(_bounded(known), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    mixed = open_.groupBy("hash").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    open_ = materialize(open_.join(mixed.select("hash"), "hash", "left_semi"), "open")
    rest = open_.alias("x").join(
        open_.alias("y"), (F.col("x.hash") == F.col("y.hash")) & (F.col("x.label") < F.col("y.label")) & _may_link("x", "y")
    )
    more = _verify(filled, materialize(pair(rest).join(tested, ["a", "b"], "left_anti"), "pairs"))
    if not more.isEmpty():
        known = connected_components(links.unionByName(more)).select(F.col("node").alias("doc_id"), "label")

    same = known.select(F.col("doc_id").alias("same"), "label")
    out = profile.where("is_text").join(copies, "doc_id", "left").withColumn("same", F.coalesce("same", "doc_id"))
    return out.join(same, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "same").alias("component_id")
    )
