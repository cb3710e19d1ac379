"""Mix sources to target weights in blocks of a fixed number of words.

Each source is one stream of words, packed into blocks.  An output shard has a
fixed number of slots and draws how many of them each source fills; the draws
of all shards together give each source exactly its share.  A source's k-th
slot takes the block that a pseudorandom permutation has at k, and a new permutation
begins when all blocks are used.  So no block is taken twice before all others
are taken once, and each shard can be made on its own, again with the same result.

Streams are packed by buckets of documents, so that a source with most of the
words isn't laid out in one task.

Documents without words, or with null text, have size 0 and are never taken.  A null source is a source of its
own, last in order.  Rows equal in id and text are one document.
An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import words as W
from riskloom.operators.lineage import materialize

WEIGHTS = (5, 2, 1)  #: of the sources in order of their names, repeating
TOTAL = 1.5  #: words of the mix for each word of the corpus
MOST = 2.0  #: times that a source may be used
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
BUCKET_DOCS = 50_000

_SLOTS = "shard long, slot long, source_no int, block long"


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> np.ndarray:
    """Words that each source gives: by weight, but at most `most` times its size; the excess goes to the others."""
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size)) * (size > 0)
    out, open_ = np.zeros(len(size)), size > 0
    left = total * size.sum()
    while open_.any():
        share = left * weight / weight[open_].sum()
        full = open_ & (share > most * size)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most * size[full]
        left -= out[full].sum()
        open_ &= ~full
    return out


def shard_draw(shard: int, shards: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of a shard each source fills, and how many it fills in all earlier shards.

    The slots of all shards are halved again and again.  Each half draws its
    counts with a seed of its own, so every shard finds the same ones.
    """
    low, high, counts, before = 0, shards, slots.astype(np.int64), np.zeros(len(slots), np.int64)
    total = int(slots.sum())
    while high - low > 1:
        middle = (low + high) // 2
        size = min(total, middle * SHARD_SLOTS) - low * SHARD_SLOTS
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, size, method="marginals")
        if shard < middle:
            high, counts = middle, draw
        else:
            low, before, counts = middle, before + draw, counts - draw
    return counts, before


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) sends each index: a Feistel network, walked until inside."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, out, left = np.uint64((1 << half) - 1), index.astype(np.uint64), np.arange(len(index))
    while len(left):
        x = out[left]
        a, b = x >> np.uint64(half), x & mask
        for k in range(4):
            a, b = b, a ^ (W.mix(b + np.uint64((key * 4 + k + 1) << half)) & mask)
        out[left] = (a << np.uint64(half)) | b
        left = left[out[left] >= size]
    return out.astype(np.int64)


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    text_ = F.col(f"`{text}`")
    sized = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_).alias("content"),
    )
    return materialize(sized.dropDuplicates(["doc_id", "content"]), "sizes")


def plan_mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 20240229
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in their source's blocks, and the slots of the mix.

    Documents: doc_id, content (hash of the text), source, size, source_size,
    target, source_no, first_block, offset (of the first word in that block).
    Slots: shard, slot, source_no, block.
    """
    spark = docs.sparkSession
    sized = _sized(docs, doc_id, text, source)
    buckets = 1 + sized.count() // BUCKET_DOCS
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "content"), F.lit(buckets)))
    filled = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    earlier = F.sum(blocks).over(Window.partitionBy("source").orderBy("bucket")) - blocks
    filled = materialize(filled.withColumn("earlier", earlier).withColumn("blocks", blocks), "buckets")

    # One row for each source, in order of the names' code points, null last.
    rows = filled.groupBy("source").agg(F.sum("words").alias("words"), F.sum("blocks").alias("blocks")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = targets([r["words"] for r in rows])
    n_blocks = np.array([r["blocks"] for r in rows], np.int64)
    size = np.array([max(1, r["words"]) for r in rows], float)
    slots = np.minimum(np.rint(goal / size * n_blocks), int(MOST) * n_blocks).astype(np.int64)
    sources = spark.createDataFrame(
        [(r["source"], k, int(r["words"]), float(t)) for k, (r, t) in enumerate(zip(rows, goal))],
        "name string, source_no int, source_size long, target double",
    )

    place = Window.partitionBy("source", "bucket").orderBy("doc_id", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(place), F.lit(0)))
    same = lambda a, b: a.eqNullSafe(b)
    placed = placed.join(filled.select(F.col("source").alias("name"), F.col("bucket").alias("b"), "earlier"), same(F.col("source"), F.col("name")) & (F.col("bucket") == F.col("b"))).drop("name", "b")
    placed = placed.join(F.broadcast(sources), same(F.col("source"), F.col("name"))).select(
        "doc_id", "content", "source", "size", "source_size", "target", "source_no",
        (F.col("earlier") + F.floor(F.col("start") / BLOCK_WORDS)).cast("long").alias("first_block"),
        (F.col("start") % BLOCK_WORDS).alias("offset"),
    )

    shards = -(-int(slots.sum()) // SHARD_SLOTS)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, before = shard_draw(shard, shards, slots, seed)
                number, block = np.repeat(np.arange(len(counts)), counts), np.empty(int(counts.sum()), np.int64)
                at = 0
                for k in np.flatnonzero(counts):
                    nth = before[k] + np.arange(counts[k])
                    for turn in np.unique(nth // n_blocks[k]):
                        own = nth // n_blocks[k] == turn
                        key = (seed + int(k) * 1009 + int(turn)) % (1 << 20)
                        block[at : at + counts[k]][own] = permuted(nth[own] % n_blocks[k], int(n_blocks[k]), key)
                    at += counts[k]
                order = np.random.default_rng([seed, shard]).permutation(len(block))
                columns = [pa.array(np.full(len(block), shard)), pa.array(np.arange(len(block))), pa.array(number[order].astype(np.int32)), pa.array(block[order])]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _SLOTS.split(", ")])

    return placed, spark.range(shards).mapInArrow(draw, _SLOTS)


def taken_parts(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """How often the mix takes each part of each document: its columns with first_word, n_words and times."""
    end = F.floor((F.col("offset") + F.col("size") - 1) / BLOCK_WORDS)
    parts = placed.where("size > 0").withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), end.cast("long"))))
    first = F.greatest(F.lit(0), F.col("k") * BLOCK_WORDS - F.col("offset"))
    last = F.least(F.col("size"), (F.col("k") + 1) * BLOCK_WORDS - F.col("offset"))
    parts = parts.select("doc_id", "content", "source_no", (F.col("first_block") + F.col("k")).alias("block"), first.alias("first_word"), (last - first).alias("n_words"))
    times = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    return parts.join(times.hint("merge"), ["source_no", "block"])


def mixed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as rows like `docs`: one for each unbroken stretch of a document, as often as it is taken.

    Words keep the white space that follows them.
    """
    placed, slots = plan_mix(docs, doc_id, text, source)
    taken = taken_parts(placed, slots).groupBy(F.col("doc_id").alias("taken_id"), F.col("content").alias("taken_content"))
    taken = taken.agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words", "times"))).alias("taken"))
    # The documents' own columns stay in a struct, where no name can clash.
    whole = docs.select(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("content"), F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"))
    joined = whole.dropDuplicates(["id", "content"]).join(taken, F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("content") == F.col("taken_content")))
    spare = "taken" + "_" * max(map(len, docs.columns))
    joined = joined.select("row.*", F.col("taken").alias(spare))
    schema, names = docs.schema, docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.pieces(batch, text):
                data, bounds = W.utf8(part.column(at))
                found = W.find_words(data, bounds)
                rows, texts = [], []
                for i, own in enumerate(part.column(len(names)).to_pylist()):
                    starts = np.append(found.starts[found.first[i] : found.first[i + 1]], bounds[i + 1])
                    for turn in range(1, 1 + max(x["times"] for x in own)):
                        end = None
                        for x in own:
                            if x["times"] < turn:
                                continue
                            if x["first_word"] != end:
                                rows.append(i)
                                texts.append(b"")
                            end = x["first_word"] + x["n_words"]
                            texts[-1] += data[starts[x["first_word"]] : starts[end]].tobytes()
                kept = part.take(pa.array(rows, pa.int64()))
                columns = kept.columns[: len(names)]
                columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(run, schema)
