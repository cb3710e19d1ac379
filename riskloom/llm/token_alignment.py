"""Align the tokens of a byte-level BPE (A) with those of a sentencepiece model (B) over the same texts.

A gets a space before each text, as B adds one itself.  Both then cover the same
bytes.  Places where a token of A and one of B both end cut the tokens into groups,
and a link is a pair of tokens, one of each, that share bytes.

Neither tokenizer has a token that goes on past a space, so a text falls into
chunks that are encoded alone: each begins with the spaces before a word.  A task
encodes each distinct chunk once, many joined in one call.  Decoded bytes say where each
token ends and so which chunk it belongs to.

`weigh_links` counts for each pair of ids how many documents link it.  Tasks count
in blocks of texts first, so a common pair adds one row per block to the shuffle.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
doesn't give back byte for byte.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from riskloom.llm import words as W
from riskloom.operators.lineage import materialize

BLOCK_BYTES = 2 << 20  #: text of one block; a longer text is a block of its own
MOST_CHUNKS = 250_000  #: distinct chunks that a task remembers
_JOINED = 1 << 16  #: characters of chunks encoded in one call

# A chunk begins at a space after a character that isn't white space to either library. B writes a space as U+2581.
_CUT = re.compile(r"(?<=[^\s▁])(?= )")
_OPEN_END = re.compile(r"[\s▁]\Z")
_NO_CUT = [c + " " for c in map(chr, range(0x3001)) if _OPEN_END.search(c)]  #: white space before a space

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PRIVATE = T.StructType(
    [
        T.StructField("_block", T.StringType()),
        T.StructField("_pairs", T.ArrayType(T.LongType())),  # in one row of each block: its linked id pairs
        T.StructField("_docs", T.ArrayType(T.LongType())),  # ... and in how many of its documents each is
        T.StructField("_at", T.ArrayType(T.IntegerType())),  # a document's pairs, as places in that list
        T.StructField("_times", T.ArrayType(T.IntegerType())),  # ... and how many links each has
    ]
)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id. Bytes without a visible character are written as those from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of.get(c, 0) for c in entry) for entry in entries]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id."""
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def vocabulary_size(piece_model: str) -> int:
    return len(sentencepiece.SentencePieceProcessor(model_file=piece_model))


def chunks_of(text: str) -> list[str]:
    """A space and the text, cut where chunks begin: at every space, as long as none follows other white space."""
    if any(map((" " + text).__contains__, _NO_CUT)):
        return _CUT.split(" " + text)
    return [" " + word for word in text.split(" ")]


class Aligner:
    """Aligned tokens of every distinct chunk so far, by the chunk's number."""

    def __init__(self, byte_bpe: str, piece_model: str):
        self.a, self.b = Tokenizer.from_file(byte_bpe), sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.sizes = [np.array([len(x) for x in table]) for table in self.bytes]
        self.digits = [*map(str, range(max(map(len, self.bytes))))]
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: not given back byte for byte
        self.uses = np.zeros(0, np.int64)
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.first = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)  # id pairs of all chunks, one after the other

    def forget(self) -> None:
        """Keep the most used half of the chunks that a full memory may hold, and none that was used once."""
        keep = self.uses > max(1, np.partition(self.uses, -MOST_CHUNKS // 2)[-MOST_CHUNKS // 2])
        self.links = self.links[np.repeat(keep, self.counts[:, 3])]
        self.groups = [*compress(self.groups, keep)]
        self.number = {chunk: i for i, chunk in enumerate(compress(self.number, keep))}
        self._count(self.uses[keep], self.counts[keep])

    def _count(self, uses: np.ndarray, counts: np.ndarray) -> None:
        self.uses, self.counts, self.first = uses, counts, np.append(0, np.cumsum(counts[:, 3]))

    def _encode(self, text: str) -> list[np.ndarray] | None:
        """The ids of A and B, or None if either has other bytes than the text."""
        ids = [self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])]
        if text == " ":  # B adds no space to an empty text
            ids[1] = [self.b.piece_to_id("▁")]
        data = text.encode()
        if any(b"".join(map(table.__getitem__, own)) != data for table, own in zip(self.bytes, ids)):
            return None
        return [np.array(own, np.int64) for own in ids]

    def _add(self, chunks: list[str]) -> None:
        """Encode chunks together, or one by one if that fails; none but the last may end in white space."""
        ids = self._encode("".join(chunks))
        if ids is None and len(chunks) > 1:
            for chunk in chunks:
                self._add([chunk])
            return
        self.number.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        if ids is None:
            self.groups.append(None)
            self._new.append((np.zeros((1, len(COUNTS)), np.int64), np.zeros(0, np.int64)))
            return
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        stops = np.cumsum([*map(len, map(str.encode, chunks))])
        own = [np.searchsorted(stops, end) for end in ends]  # the chunk of each token
        shared = ends[1][np.searchsorted(ends[1], ends[0])] == ends[0]
        both, either = ends[0][shared], np.sort(np.concatenate([ends[0][~shared], ends[1]]))
        a, b = (np.searchsorted(end, either) for end in ends)
        ended = [own[0], own[1], own[0][np.searchsorted(ends[0], both)], own[0][a]]
        self._new.append((np.stack([np.bincount(x, minlength=len(chunks)) for x in ended], 1), ids[0][a] * len(self.sizes[1]) + ids[1][b]))
        # Groups in order, in each the ids of A, then those of B.
        place = np.concatenate([2 * np.searchsorted(both, end) + side for side, end in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place, chunk = place[order], np.concatenate(own)[order]
        mark = np.where(np.diff(place) == 0, ",", np.where(np.diff(place // 2) == 0, "|", np.where(np.diff(chunk) == 0, ";", "\n")))
        texts = map(self.digits.__getitem__, np.concatenate(ids)[order].tolist())
        self.groups += "".join(chain.from_iterable(zip(texts, [*mark.tolist(), ""]))).split("\n")

    def learn(self, chunks: list[str]) -> None:
        """Align the chunks that aren't known yet."""
        new, self._new, part, size = dict.fromkeys(filterfalse(self.number.__contains__, chunks)), [], [], 0
        for chunk in new:
            if "▁" in chunk or _OPEN_END.search(chunk):
                self._add([chunk])
                continue
            part.append(chunk)
            size += len(chunk)
            if size >= _JOINED:
                self._add(part)
                part, size = [], 0
        if part:
            self._add(part)
        self.links = np.concatenate([self.links, *(x for _, x in self._new)])
        self._count(np.append(self.uses, np.zeros(len(new), np.int64)), np.concatenate([self.counts, *(c for c, _ in self._new)]))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts and groups of each text, and for every link its text and its pair of ids."""
        if len(self.number) > MOST_CHUNKS:
            self.forget()
        chunks = [chunks_of(text) if text else [] for text in texts]
        self.learn([*chain.from_iterable(chunks)])
        numbers = [[*map(self.number.__getitem__, own)] for own in chunks]
        listed = [[*map(self.groups.__getitem__, own)] for own in numbers]
        numbers = [[] if None in own else n for n, own in zip(numbers, listed)]
        groups = ["" if None in own else ";".join(own) for own in listed]
        text_of = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        flat = np.fromiter(chain.from_iterable(numbers), np.int64, len(text_of))
        self.uses += np.bincount(flat, minlength=len(self.uses))
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        np.add.at(counts, text_of, self.counts[flat])
        n = self.counts[flat, 3]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return counts, groups, np.repeat(text_of, n), self.links[np.repeat(self.first[flat], n) + nth]


@lru_cache(1)
def _aligner(byte_bpe: str, piece_model: str) -> Aligner:
    """One for each worker process, so that its tasks share what it has learnt."""
    return Aligner(byte_bpe, piece_model)


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's key, its numbers of tokens, groups and links, and the groups as `a1,a2|b1;a3|b2,b3`.

    Columns that begin with an underscore are for `weigh_links`.
    """
    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    schema = T.StructType([docs.schema[key], *counts, T.StructField("groups", T.StringType()), *_PRIVATE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, piece_model)
        n_pairs = len(aligner.sizes[0]) * len(aligner.sizes[1])
        for batch in batches:
            for piece in W.pieces(batch, text, BLOCK_BYTES):
                size = len(piece)
                counts, groups, text_of, pair = aligner.align(piece.column(text).to_pylist())
                linked, times = np.unique(text_of * n_pairs + pair, return_counts=True)
                pairs, at, in_docs = np.unique(linked % n_pairs, return_inverse=True, return_counts=True)
                cuts = np.searchsorted(linked // n_pairs, np.arange(size + 1))
                once = np.minimum(np.arange(size + 1), 1)  # the block's own lists stand in its first row
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(key), *(pa.array(c) for c in counts.T), pa.array(groups, pa.string()),
                        pa.array([uuid.uuid4().hex] * size), _lists(pairs, once * len(pairs), pa.int64()),
                        _lists(in_docs, once * len(pairs), pa.int64()), _lists(at, cuts, pa.int32()), _lists(times, cuts, pa.int32()),
                    ],
                    names=schema.names,
                )

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(run, schema)


def weigh_links(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """Add how often each text's links are made elsewhere, from all texts of `align_tokens`.

    An id pair's count is the number of documents that link it.  `count_sum` adds
    it up over a document's links; `n_best` is the number of links whose pair has the
    highest count of its A id.  `n_pieces` is the size of B's vocabulary.
    """
    aligned = materialize(aligned, "token-alignment")  # block names differ from run to run
    blocks = aligned.where(F.size("_pairs") > 0).select("_block", F.posexplode(F.arrays_zip("_pairs", "_docs")).alias("_place", "_pair"))
    blocks = blocks.select("_block", "_place", F.col("_pair._pairs").alias("_pair"), F.col("_pair._docs").alias("_docs"))
    counts = blocks.groupBy("_pair").agg(F.sum("_docs").alias("_count"))
    of_a = Window.partitionBy(F.expr(f"_pair div {n_pieces}"))  # no more rows than B has ids
    counts = counts.withColumn("_best", F.col("_count") == F.max("_count").over(of_a))
    known = blocks.join(counts, "_pair").select(F.col("_block").alias("_of"), "_place", "_count", "_best")

    rows = aligned.drop("_pairs", "_docs")
    kept = [f for f in rows.schema if f.name not in _PRIVATE.names]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("_place").to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = pairs.column("_count").to_numpy(), pairs.column("_best").to_numpy()
        at, times = docs.column("_at").combine_chunks(), docs.column("_times").combine_chunks()
        cuts, at, times = at.offsets.to_numpy(), at.flatten().to_numpy(), times.flatten().to_numpy()
        sums = (np.append(0, np.cumsum(values[at] * times)) for values in (best, count))
        cuts = cuts - cuts[0]
        added = [pa.chunked_array([s[cuts[1:]] - s[cuts[:-1]]]) for s in sums]
        return pa.table([*(docs.column(f.name) for f in kept), *added], names=schema.names)

    return rows.groupBy("_block").cogroup(known.groupBy("_of")).applyInArrow(add_up, schema)
