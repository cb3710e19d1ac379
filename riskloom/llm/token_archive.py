"""Store a corpus as token ids in id order, with Elias-Fano coded document boundaries.

An archive is a Parquet dataset.  Each row is a segment of a few million ids:
`ids` is their plain array (two bytes each if the vocabulary allows), `ends`
the coded places where its documents end, and `doc_ids` their ids.
(part, segment) is the order of the rows.  Coded boundaries take about
two bits a document more than the logarithm of the mean length, and any of them
can be looked up without decoding the others.

Null and empty texts have only the end id.  A null doc_id comes first; documents
with equal ids stand next to each other.  An empty table gives an archive without rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import words as W

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEGMENT_IDS = 1 << 21
PIECE_BYTES = 4 << 20  #: texts whose words are looked up together
_CACHED = 1_200_000  #: words that a task remembers, about 30 MB
_NEW = 5_000  #: words that are encoded in one call
_SAMPLE = 64  #: every so many boundaries the select structure keeps a place

_MARKS = r"[!-/:-@\[-`{-~]"
#: Letters up to U+00FF, then ASCII marks. Normalising changes only the case of such a word, and it is cut where the marks begin.
_PLAIN = re.compile(rf"[a-zA-ZÀ-ÖØ-öø-ÿ]+{_MARKS}*")
#: The characters that a byte-level vocabulary writes for the bytes of such words and for a line feed.
_WRITTEN = np.arange(256, dtype="<u4")
_WRITTEN[[10, *range(0x80, 0xA1), 0xAD]] = [0x10A, *range(0x122, 0x143), 0x143]
#: 0 for the bytes of letters, 1 for marks, 2 for a line feed.
_CLASS = np.array([2 if b == 10 else bool(re.match(_MARKS, chr(b))) for b in range(256)], np.int8)

_SEGMENTS = "part int, segment int, n_ids long, width int, doc_ids array<long>, ids binary, ends binary"


class EliasFano:
    """A non-decreasing sequence in near-minimal space, with access to any element."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))
        self.places = ones[::_SAMPLE].copy()  # select structure: where every 64th one stands

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values, n = np.asarray(values, np.int64), len(values)
        bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros(n + (int(values[-1]) >> bits) + 1 if n else 1, np.uint8)
        high[(values >> bits) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little")
        return cls(n, bits, pack(low), pack(high))

    def to_bytes(self) -> bytes:
        return np.array([self.count, self.low_bits, len(self.low)], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, bits, size = np.frombuffer(data, "<i8", 3).tolist()
        body = np.frombuffer(data, np.uint8, offset=24)
        return cls(count, bits, body[:size], body[size:])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.places[i // _SAMPLE]), i % _SAMPLE
        byte = place // 8
        seen = -int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: place % 8].sum())
        while True:  # from the sampled place on, byte by byte
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))
            if seen + len(ones) > left:
                high = byte * 8 + int(ones[left - seen]) - i
                break
            seen, byte = seen + len(ones), byte + 1
        at = np.arange(i * self.low_bits, (i + 1) * self.low_bits)
        low = (self.low[at // 8] >> (at % 8).astype(np.uint8)) & 1
        return (high << self.low_bits) | int((low.astype(np.int64) << np.arange(self.low_bits)).sum())

    def all(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, np.int64)
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        low = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, -1).astype(np.int64)
        return (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


def _gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of `flat`, one after the other."""
    total = np.cumsum(size, dtype=np.int64)
    return flat[np.repeat(first - total + size, size) + np.arange(total[-1] if len(total) else 0)]


class _Encoder:
    """Encodes texts word by word; white space always parts tokens of this kind of vocabulary.

    The words known so far stand in arrays by ascending hash, which take far less than Python objects.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.between_id, self.between = max((k, t.content) for k, t in self.tokenizer.get_added_tokens_decoder().items())
        self.line_id = int(self.ids(chr(_WRITTEN[10]), self.plain)[0])
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros((2, 0), np.int32)  # where the ids of each word begin in `known`, and how many it has
        self.known = np.zeros(0, self.kind)

    def ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def learn(self, lines: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new words, one a line, and how many each has.

        Plain ones are encoded by the vocabulary's model alone, the others as a text with a special token between them.
        """
        texts = lines.decode().split("\n")[:-1]
        plain = np.fromiter(map(bool, map(_PLAIN.fullmatch, texts)), bool, len(texts))
        special = np.array(["<|" in x for x in texts]) if b"<|" in lines else np.zeros(len(texts), bool)
        others = ~plain & ~special
        letters = np.frombuffer("".join(x + "\n" for x in compress(texts, plain)).lower().encode(), np.uint8)
        cut = np.flatnonzero(np.diff(_CLASS[letters], prepend=0))  # where letters, marks or the end of a line begin
        written = _WRITTEN[np.insert(letters, cut, 32)].tobytes().decode("utf-32-le")
        text = "".join(x + self.between for x in compress(texts, others))

        parts = [self.ids(written, self.plain), self.ids(text), *(self.ids(x) for x in compress(texts, special))]
        begins = np.cumsum([0, *map(len, parts)])
        first, size = np.zeros((2, len(texts)), np.int64)
        for chosen, ids, closing, begin in zip((plain, others), parts, (self.line_id, self.between_id), begins):
            stops = np.flatnonzero(ids == closing)
            starts = np.append(0, stops + 1)[:-1]
            first[chosen], size[chosen] = begin + starts, stops - starts
        first[special], size[special] = begins[2:-1], np.diff(begins)[2:]
        return _gather(np.concatenate(parts), first, size), size

    def add(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Learn the words of these hashes and places."""
        data, learnt = np.append(data, np.uint8(0)), []
        for k in range(0, len(words), _NEW):
            length = ends[k : k + _NEW] - starts[k : k + _NEW] + 1
            lines = _gather(data, starts[k : k + _NEW], length)
            lines[np.cumsum(length) - 1] = 10
            learnt.append(self.learn(lines.tobytes()))
        ids, size = map(np.concatenate, zip(*learnt))
        words = np.append(self.words, words)
        order = np.argsort(words, kind="stable")
        first = np.append(self.first, len(self.known) + np.cumsum(size) - size)
        self.words, self.first, self.size = words[order], first[order].astype(np.int32), np.append(self.size, size)[order].astype(np.int32)
        self.known = np.append(self.known, ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a word that the texts have often is looked up once."""
        data, bounds = W.utf8(texts)
        # The vocabulary is of lower case. Only special tokens tell the case, and they begin with "<|".
        if b"<|" not in data.tobytes():
            data = W.lower(data)
        found = W.find_words(data, bounds)
        if not len(found.starts):
            return [np.zeros(0, self.kind)] * len(texts)
        words, first, number = np.unique(W.span_hashes(data, found.starts, W.SPACE), return_index=True, return_inverse=True)
        if len(self.words) > _CACHED:
            self.forget()
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            self.add(words[new], data, found.starts[first[new]], found.ends[first[new]])
        at = np.searchsorted(self.words, words)
        size = self.size[at][number]
        out = _gather(self.known, self.first[at][number], size)
        cuts = np.append(0, np.cumsum(size, dtype=np.int64))[found.first].tolist()
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


_encoders: dict[str, _Encoder] = {}


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the texts in ascending order of their ids, each closed by `end_id`, into a new archive.

    `tokenizer` is the path of a lower-case vocabulary file whose tokens never hold white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = _Encoder(tokenizer)
        encoder, part, segment = _encoders[tokenizer], TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.kind).tobytes()
        ids: list[bytes] = []
        owners: list[int | None] = []
        size = 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // encoder.kind.itemsize for x in ids])
            values = [part, segment, int(ends[-1]), encoder.kind.itemsize, owners, b"".join(ids), EliasFano.encode(ends).to_bytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = [x.split()[0] for x in _SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for piece in W.pieces(batch, size=PIECE_BYTES):
                for owner, own in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1))):
                    ids.append(own.tobytes() + end)
                    owners.append(owner)
                    size += len(own) + 1
                    if size >= SEGMENT_IDS:
                        yield row()
                        ids, owners, size, segment = [], [], 0, segment + 1
        if ids:
            yield row()

    ordered = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for each document, from the stored ids.

    `start` is the number of ids of all documents before it; the checksum is
    that of its ids as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = EliasFano.from_bytes(row["ends"]).all()
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [np.full(len(ends), row["part"]), np.full(len(ends), row["segment"]), starts, ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["doc_id", "part", "segment", "at", "n_tokens", "ids_crc32"],
                )

    found = segments.mapInArrow(run, "doc_id long, part long, segment long, at long, n_tokens long, ids_crc32 long")
    # Ids before each segment: by part first, then inside its part.
    before = lambda window: F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1))
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(before(Window.orderBy("part")), F.lit(0)).alias("earlier"))
    inner = F.coalesce(before(Window.partitionBy("part").orderBy("segment")), F.lit(0))
    bases = segments.select("part", "segment", inner.alias("inner")).join(parts, "part")
    return found.join(bases, ["part", "segment"]).select(
        "doc_id", (F.col("at") + F.col("inner") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"
    )
