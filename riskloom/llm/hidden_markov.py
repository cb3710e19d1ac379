"""A hidden Markov language model of a corpus, trained by Baum-Welch over all its texts.

Latent states emit word classes, and a class emits its words by their counts:

    P(text) = sum over state paths of  product of P(state | last state) * P(class | state) * P(word | class, state)

The most frequent words are classes of their own; the others share a class if they end alike.
Every word of the training texts has expected counts by state, so the model grows with the vocabulary.
One class closes each text.  Unknown words take the share that each class keeps for them.

Texts are stored in blocks of a few megabytes.  Words are counted over the corpus
by joining each block's distinct words, not every word, and each block gets its counts back the same way.
Each Baum-Welch round is one pass in which tasks return expected counts for their blocks, summed by class.
The first rounds take an equal part of every block's texts each, and choose among several random starts.
Later ones take all texts, until the likelihood settles.
One more round also sums the counts by word, in shards of the vocabulary, and each block gets back
the shares of the states in its own words, in half precision.

Texts run side by side, longest first.  Training cuts those beyond 512 tokens, and each cut loses one transition.
Scoring is exact over whole texts: each further stretch gives the scaled matrix that leads from
any state before it to any state after it, and the matrices of a text are multiplied in order.

Null and empty texts are only the closing token.  Which texts train the model is given by a column;
if none does, all words are unknown.  Rows that repeat are counted as often as they are there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words as W
from riskloom.sources import files

STATES = 6
STARTS = 4  #: random starts, of which the likeliest goes on after the rounds of TRIAL
TRIAL = (32,) * 12  #: first rounds: each takes one text in so many
PARTS = TRIAL + (4,) * 4
SETTLED = 0.002  #: gain of a round over all texts, in nats a token, below which it is the last
FREQUENT = 4096  #: words with a class of their own
ENDINGS = 2048  #: classes of the other words
STRETCH = 512
BLOCK_BYTES = 4 << 20
SHARD_WORDS = 2_000_000  #: distinct words of blocks that one shard of the vocabulary sums, about
_ADDED = 0.1  #: to each count

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_END = np.uint64(0xE2D)  # stands for the closing token among hashes of words
_BLOCK = "block long, doc_ids binary, missing binary, sizes binary, train binary, words binary, hashes binary, counts binary, endings binary"
_PACKED = ("words", "counts", "endings")
_WORDS = "block long, place long, hash long, n long, ending int"


def _pack(x: np.ndarray) -> bytes:
    """Numbers by byte, all lowest ones first, compressed: small numbers leave runs of zeros."""
    data = np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.dtype.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each few megabytes of texts: their words as places in the block's list of distinct words."""
    names, number = [x.split()[0] for x in _BLOCK.split(", ")], 0
    for batch in batches:
        for part in W.pieces(batch, size=BLOCK_BYTES):
            hashes, endings, sizes = [], [], []
            for piece in W.pieces(part):
                data, bounds = W.utf8(piece.column("text"))
                data = W.lower(data)
                found = W.find_words(data, bounds)
                own = W.span_hashes(data, found.starts, W.SPACE) if len(found.starts) else np.zeros(0, np.uint64)
                last = [np.where(found.ends - k > found.starts, data[np.maximum(found.ends - 1 - k, 0)], 0).astype(np.uint64) for k in range(3)] if len(own) else [np.zeros(0, np.uint64)] * 3
                tail = (W.mix(last[0] << np.uint64(16) | last[1] << np.uint64(8) | last[2]) % np.uint64(ENDINGS)).astype(np.int32)
                # The closing token stands after each text's words.
                hashes.append(np.insert(own, found.first[1:], _END))
                endings.append(np.insert(tail, found.first[1:], ENDINGS))
                sizes.append(np.diff(found.first) + 1)
            sizes = np.concatenate(sizes)
            distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            # Frequent words come first, so that most places are small numbers.
            order = np.argsort(-np.bincount(place), kind="stable")
            distinct, first = distinct[order], first[order]
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            place = rank[place]
            train = part.column("train").to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(place, np.repeat(train, sizes), minlength=len(distinct)).astype(np.int32)
            ids = part.column("doc_id")
            key = (TaskContext.get().partitionId() << 32) + number
            number += 1
            values = [ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), sizes, train, place, distinct, counts, np.concatenate(endings)[first]]
            yield pa.RecordBatch.from_arrays([pa.array([key]), *(pa.array([_pack(v) if name in _PACKED else np.ascontiguousarray(v).tobytes()], pa.binary()) for name, v in zip(names[1:], values))], names=names)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, hashes, counts, endings in zip(*(batch.column(c).to_pylist() for c in ("block", "hashes", "counts", "endings"))):
            hashes = np.frombuffer(hashes, np.int64)
            columns = [pa.array(np.full(len(hashes), key)), pa.array(np.arange(len(hashes))), pa.array(hashes)]
            columns += [pa.array(_unpack(counts, np.int32).astype(np.int64)), pa.array(_unpack(endings, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _WORDS.split(", ")])


def _store(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """The table, stored in a new folder, and that folder.  Its shuffle files go at once, as every round has some."""
    spark, path = df.sparkSession, files.fresh_folder(df.sparkSession, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path), path


class Model:
    """Start, transition and emission probabilities of the states."""

    def __init__(self, start: np.ndarray, middle: np.ndarray, step: np.ndarray, emit: np.ndarray, mix: np.ndarray | None = None, kept: float = 1.0):
        self.start, self.middle, self.step, self.emit = start, middle, step, emit  # emit: class by state
        self.mix, self.kept = mix, kept  # P(state | class), and the part of it that counts give

    @classmethod
    def from_counts(cls, start: np.ndarray, middle: np.ndarray, step: np.ndarray, emit: np.ndarray) -> Model:
        total = emit.sum(axis=1, keepdims=True) + 1e-3
        emit = emit + total / total.sum()  # each state keeps about one count for what the whole corpus has
        norm = lambda x: (x + 1e-3) / (x + 1e-3).sum(axis=-1, keepdims=True)
        return cls(norm(start), norm(middle), norm(step), emit / emit.sum(axis=0), emit / emit.sum(axis=1, keepdims=True), total.sum() / (total.sum() + emit.shape[1]))

    def with_words(self, own: np.ndarray, n: np.ndarray, shares: np.ndarray | None) -> Model:
        """The model with a row more for each word of a block: its class, its count, and the shares of the states in that.

        A row is P(class | state) * P(word | class, state) / P(word | class).  Each word's counts are smoothed
        as those of its class are, and take _ADDED from the class, so the words of a class sum to one in every state.
        """
        emit = self.emit[own]
        if shares is not None:
            n, mix = n[:, None], self.mix[own]
            smooth = self.kept * shares + (1 - self.kept) / shares.shape[1]
            emit = emit * (n * smooth + _ADDED * mix) / ((n + _ADDED) * mix)
        return Model(self.start, self.middle, self.step, np.vstack([self.emit, emit]))


def _stretches(sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts cut into stretches of at most STRETCH tokens, longest first, and how many of them reach each place.

    A stretch is given by its first token, its text and its number in the text.
    """
    rows = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), rows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    begin = (np.cumsum(sizes) - sizes)[text] + nth * STRETCH
    length = np.minimum(STRETCH, sizes[text] - nth * STRETCH)
    order = np.argsort(-length, kind="stable")
    reach = np.cumsum(np.bincount(length)[::-1])[::-1][1:]
    return begin[order], text[order], nth[order], reach


def expected_counts(model: Model, classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Baum-Welch: expected starts, middles, transitions and emissions of a block, and its log-likelihood by stretches."""
    begin, _, nth, reach = _stretches(sizes)
    states, emit = len(model.start), model.emit.astype(np.float32)
    step = model.step.astype(np.float32)
    x = np.where((nth == 0)[:, None], model.start, model.middle).astype(np.float32)
    seen, forward, scale = [], [], []
    for t, n in enumerate(reach):
        seen.append(classes[begin[:n] + t])
        x = (x[:n] @ step if t else x) * emit[seen[-1]]
        scale.append(x.sum(axis=1, keepdims=True))
        x = x / scale[-1]
        forward.append(x)
    moves = np.zeros((states, states))
    after = np.ones((0, states), np.float32)
    for t in range(len(forward) - 1, -1, -1):
        m = len(after)
        back = np.ones((len(forward[t]), states), np.float32)  # ends here unless it runs on
        if m:
            back[:m] = after @ step.T
            moves += forward[t][:m].T @ after
        forward[t] = forward[t] * back
        after = emit[seen[t]] * back / scale[t]
    at, every = np.concatenate(seen), np.concatenate(forward)
    counts = np.stack([np.bincount(at, x, minlength=len(emit)) for x in every.T], axis=1)
    opening = nth == 0
    return forward[0][opening].sum(axis=0), forward[0][~opening].sum(axis=0), moves * model.step, counts, sum(float(np.log(x).sum()) for x in scale)


def _lead(model: Model, classes: np.ndarray, begin: np.ndarray, reach: np.ndarray, x: np.ndarray, opening: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where rows of state weights `x` are led by each stretch, scaled, and the log of the scale."""
    log = np.zeros(len(begin))
    for t, n in enumerate(reach):
        now = x[:n]
        if t or not opening:  # a text begins without a step
            now = (now.reshape(-1, len(model.step)) @ model.step).reshape(now.shape)
        now = now * model.emit[classes[begin[:n] + t]][:, None, :]
        size = now.max(axis=(1, 2))
        x[:n] = now / size[:, None, None]
        log[:n] += np.log(size)
    return x, log


def log_likelihoods(model: Model, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each text's classes, by the scaled forward recursion."""
    begin, text, nth, reach = _stretches(sizes)
    out, state = np.zeros(len(sizes)), np.zeros((len(sizes), len(model.start)))
    first = nth == 0
    own = lambda rows: np.array([np.count_nonzero(rows[:n]) for n in reach])
    x, log = _lead(model, classes, begin[first], own(first), np.tile(model.start, (len(sizes), 1, 1)), True)
    state[text[first]], out[text[first]] = x[:, 0], log
    more = np.flatnonzero(~first)
    x, log = _lead(model, classes, begin[more], own(~first), np.tile(np.eye(len(model.start)), (len(more), 1, 1)), False)
    order = np.argsort(nth[more], kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(nth[more][order])) + 1) if len(more) else ():
        at = text[more[rows]]
        now = np.einsum("ij,ijk->ik", state[at], x[rows])
        size = now.sum(axis=1)
        state[at] = now / size[:, None]
        out[at] += np.log(size) + log[rows]
    return out + np.log(state.sum(axis=1))


def _sum_words(table: pa.Table) -> pa.Table:
    """For each block, the shares of the states in its words of one shard, over all blocks."""
    parts = [[_unpack(x, kind) for x in table.column(c).to_pylist()] for c, kind in (("hashes", np.int64), ("counts", np.int32), ("shares", np.float16))]
    hashes, n, shares = map(np.concatenate, parts)
    _, word = np.unique(hashes, return_inverse=True)
    total = np.bincount(word, n)
    shares = shares.reshape(-1, STATES)
    mean = np.stack([np.bincount(word, n * shares[:, k]) / total for k in range(STATES)], axis=1)
    mean = (mean / mean.sum(axis=1, keepdims=True)).astype(np.float16)
    out = [_pack(mean[w].ravel()) for w in np.split(word, np.cumsum([len(x) for x in parts[0]])[:-1])]
    return pa.table({"block": table.column("block"), "part": pa.array([{"shard": k, "shares": x} for k, x in zip(table.column("shard").to_pylist(), out)], _PART)})


def _block_model(model: Model, row: dict) -> Model:
    """The model with the words of a block, whose shares come in shards by ascending hash."""
    own, n = _unpack(row["word_classes"], np.int16), _unpack(row["word_counts"], np.int64)
    parts = sorted(row.get("parts") or [], key=lambda x: x["shard"])
    shares = np.concatenate([_unpack(x["shares"], np.float16) for x in parts]).reshape(-1, STATES).astype(float) if parts else None
    return model.with_words(own, n, shares)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


_STATES = [f"s{k}" for k in range(STATES)]
_SUMS = "row long, " + ", ".join(f"{c} double" for c in _STATES)


def _sums(total: np.ndarray) -> list[pa.Array]:
    used = np.flatnonzero(total.any(axis=1))
    return [pa.array(used), *(pa.array(x) for x in total[used].T)]


def _updated(sums: DataFrame, classes: int, starts: int = 1) -> list[tuple[Model, float]]:
    """The models that expected counts give, and the log-likelihood per token under the last ones; none without texts."""
    sums = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in _STATES)).toPandas()
    total = np.zeros((starts, classes + STATES + 3, STATES))
    total.reshape(-1, STATES)[sums["row"]] = sums.drop(columns="row").to_numpy()
    return [(Model.from_counts(x[-3], x[-2], x[classes:-3], x[:classes]), x[-1, 0] / x[:classes].sum()) for x in total if len(sums)]


def _counted(model: Model, units: np.ndarray, sizes: np.ndarray, own: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected counts of a block by class, with transitions, starts and the log-likelihood below; and those by word."""
    start, middle, moves, emitted, log = expected_counts(model, units, sizes)
    words = emitted[classes:]
    if len(words):
        emitted = emitted[:classes] + np.stack([np.bincount(own, x, minlength=classes) for x in words.T], axis=1)
    return np.vstack([emitted, moves, start, middle, np.full(STATES, log)]), words


def _settled(blocks: DataFrame, size: np.ndarray, seed: int) -> Model | None:
    """Baum-Welch by class over all training texts; none if there is no such text."""
    classes, rng = len(size), np.random.default_rng(seed)
    # States begin as different mixtures of what the whole corpus has.
    even, sticky = np.ones(STATES), np.ones((STATES, STATES)) + 30 * np.eye(STATES)
    emit = (size[:, None] + 0.01) * rng.gamma(1.0, 1.0, (STARTS, classes, STATES))
    models, last = [Model.from_counts(even, even, sticky, x) for x in emit], -np.inf
    texts = blocks.select("units", "sizes", "train", "word_classes")
    nth = 0
    while True:
        part = PARTS[nth] if nth < len(PARTS) else 1

        def count(batches: Iterator[pa.RecordBatch], models: list[Model] = models, part: int = part, nth: int = nth) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(models), classes + STATES + 3, STATES))
            for row in _rows(batches):
                sizes, train = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["train"], bool)
                every = min(part, len(sizes) // 64 + 1)  # small blocks give more of their texts
                taken = train & (W.mix(np.arange(len(sizes), dtype=np.uint64) + np.uint64(nth << 32)) % np.uint64(every) == 0)
                if taken.any():
                    own = _unpack(row["word_classes"], np.int16)
                    units = _unpack(row["units"], np.int32)[np.repeat(taken, sizes)]
                    units = np.concatenate([np.arange(classes, dtype=np.int16), own])[units]
                    for k, model in enumerate(models):
                        total[k] += _counted(model, units, sizes[taken], own, classes)[0]
            yield pa.RecordBatch.from_arrays(_sums(total.reshape(-1, STATES)), names=["row", *_STATES])

        found = _updated(texts.mapInArrow(count, _SUMS), classes, len(models))
        nth += 1
        if found:
            models = [model for model, _ in found]
            if nth >= len(TRIAL):
                models = [max(found, key=lambda x: x[1])[0]]
        if part == 1:
            if not found or not found[0][1] - last >= SETTLED:
                return models[0] if found else None
            last = found[0][1]


def _trained(blocks: DataFrame, size: np.ndarray, seed: int) -> tuple[Model | None, DataFrame]:
    """The model, and the blocks with the shares of the states in their words."""
    classes, model = len(size), _settled(blocks, size, seed)
    if model is None:
        return Model.from_counts(np.ones(STATES), np.ones(STATES), np.ones((STATES, STATES)), np.ones((classes, STATES))), blocks
    shards = int((blocks.agg(F.sum("distinct")).first()[0] or 0) // SHARD_WORDS) + 1
    edges = np.array([(k << 64) // shards - (1 << 63) for k in range(1, shards)], np.int64)
    schema = "shard int, block long, hashes binary, counts binary, shares binary, " + _SUMS
    names = [x.split()[0] for x in schema.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes + STATES + 3, STATES))
        for row in _rows(batches):
            sizes, train = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["train"], bool)
            hashes, own = _unpack(row["word_hashes"], np.int64), _unpack(row["word_classes"], np.int16)
            words = np.zeros((len(own), STATES))
            if train.any():
                units = _unpack(row["units"], np.int32)[np.repeat(train, sizes)]
                sums, words = _counted(_block_model(model, row), units, sizes[train], own, classes)
                total += sums
            if not len(own):
                continue
            # Words of other texts pass too: they get what other blocks know of them.
            n = words.sum(axis=1)
            shares = (words / np.maximum(n, 1e-9)[:, None]).astype(np.float16)
            bounds = [0, *np.searchsorted(hashes, edges), len(hashes)]
            cuts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            columns = [[k for k, _ in cuts], [row["block"]] * len(cuts), *([_pack(x[c].ravel()) for _, c in cuts] for x in (hashes, np.rint(n).astype(np.int32), shares))]
            arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int64(), *[pa.binary()] * 3))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(cuts), pa.int64()), *[pa.nulls(len(cuts), pa.float64())] * STATES], names=names)
        sums = _sums(total)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(sums[0]), kind) for kind in (pa.int32(), pa.int64(), *[pa.binary()] * 3)), *sums], names=names)

    counted, folder = _store(blocks.mapInArrow(count, schema), "expected-counts")
    [(model, _)] = _updated(counted.where("row is not null").select("row", *_STATES), classes)
    parts = counted.where("shard is not null").select("shard", "block", "hashes", "counts", "shares")
    parts, _ = _store(parts.groupBy("shard").applyInArrow(_sum_words, "block long, part struct<shard: int, shares: binary>"), "word-shares")
    files.remove_folder(blocks.sparkSession, folder)
    return model, blocks.join(parts.groupBy("block").agg(F.collect_list("part").alias("parts")), "block", "left")


def score_texts(docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """(doc_id, train, n_tokens, n_known, train_tokens, base_score, score) for each text.

    `train` names a boolean column: whether the model learns from a row.  Scores
    are log10 probabilities: `score` the model's, `base_score` that of words drawn by their counts alone.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{train}`"), F.lit(False)).alias("train"))
    stored, blocks_folder = _store(docs.mapInArrow(_blocks, _BLOCK), "blocks")
    words = stored.select("block", "hashes", "counts", "endings").mapInArrow(_vocabulary, _WORDS)
    counts, counts_folder = _store(words.groupBy("hash").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")).where("n > 0"), "counts")

    end = int(_END)
    often = counts.where(F.col("hash") != end).orderBy(F.desc("n"), "hash").limit(FREQUENT).unionByName(counts.where(F.col("hash") == end)).toPandas()
    often = often.assign(own=np.where(often["hash"] == end, 0, np.arange(len(often)) + 1)).sort_values("hash")
    frequent, frequent_n, frequent_class = (often[c].to_numpy(np.int64) for c in ("hash", "n", "own"))
    classes = FREQUENT + ENDINGS + 2
    known = docs.sparkSession.createDataFrame([(h,) for h in frequent.tolist()], "hash long")
    others = counts.join(F.broadcast(known), "hash", "left_anti")
    sums = others.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    size, distinct = np.zeros(classes), np.zeros(classes)
    size[frequent_class], distinct[frequent_class] = frequent_n, 1
    size[sums["ending"] + 1 + FREQUENT], distinct[sums["ending"] + 1 + FREQUENT] = sums["n"], sums["v"]
    total, vocabulary = int(size.sum()), int(distinct.sum())

    # Each block gets back the counts of its other words, with their places above the lowest 36 bits.
    # A word beyond the most frequent ones has less than 1/4096 of all words, so its count has room.
    found = words.select("block", "place", "hash").join(others.select("hash", "n"), "hash")
    found = found.select("block", (F.shiftleft("place", 36) + F.col("n")).alias("w")).groupBy("block").agg(F.collect_list("w").alias("w"))
    found, found_folder = _store(found, "word-counts")
    files.remove_folder(docs.sparkSession, counts_folder)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                row = {name: row.column(name)[0] for name in row.schema.names}
                hashes, ending = np.frombuffer(row["hashes"].as_buffer(), np.int64), _unpack(row["endings"].as_py(), np.int32)
                n, of = np.zeros(len(hashes), np.int64), ending + 1 + FREQUENT
                if row["w"].is_valid:
                    w = row["w"].values.to_numpy()
                    n[w >> 36] = w & ((1 << 36) - 1)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    same = frequent[at] == hashes
                    n[same], of[same] = frequent_n[at[same]], frequent_class[at[same]]
                place = _unpack(row["words"].as_py(), np.int32)
                sizes, train = np.frombuffer(row["sizes"].as_buffer(), np.int64), np.frombuffer(row["train"].as_buffer(), bool)
                first = np.cumsum(sizes) - sizes
                base = np.log10((n + _ADDED) / (total + _ADDED * (vocabulary + 1)))
                inner = np.log10((n + _ADDED) / (size[of] + _ADDED * (distinct[of] + 1)))
                sums = [np.add.reduceat(x[place], first) for x in (base, inner, (n > 0).astype(np.int64))]
                # Known words outside the frequent ones have rows of their own behind the classes, by ascending hash.
                words = np.flatnonzero((n > 0) & (of > FREQUENT))
                words = words[np.argsort(hashes[words])]
                unit = of.astype(np.int32)
                unit[words] = classes + np.arange(len(words))
                values = [_pack(x) for x in (unit[place], hashes[words], of[words].astype(np.int16), n[words])]
                values += [len(words), *(v.tobytes() for v in sums)]
                out = [row["block"].as_py(), *(row[c].as_py() for c in ("doc_ids", "missing", "sizes", "train")), *values]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in out], names=_CLASSED)

    schema = ", ".join(f"{c} {'long' if c in ('block', 'distinct') else 'binary'}" for c in _CLASSED)
    joined = stored.drop("counts").join(found, "block", "left")
    ready, _ = _store(joined.mapInArrow(classify, schema), "classed-blocks")
    for folder in (blocks_folder, found_folder):
        files.remove_folder(docs.sparkSession, folder)
    model, ready = _trained(ready, size, seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            read = lambda c, kind: np.frombuffer(row[c], kind)
            sizes = read("sizes", np.int64)
            whole = log_likelihoods(_block_model(model, row), _unpack(row["units"], np.int32), sizes) / np.log(10) + read("inner", float)
            ids = pa.array(read("doc_ids", np.int64), mask=read("missing", bool))
            columns = [read("train", bool), sizes, read("known", np.int64), np.full(len(sizes), total), read("base", float), whole]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=_SCORED)

    return ready.mapInArrow(
        score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


_CLASSED = ["block", "doc_ids", "missing", "sizes", "train", "units", "word_hashes", "word_classes", "word_counts", "distinct", "base", "inner", "known"]
_PART = pa.struct([("shard", pa.int32()), ("shares", pa.binary())])
_SCORED = ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
