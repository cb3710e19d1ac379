"""Identify the language of texts by error-correcting output codes.

Each language has a codeword, and each bit of it splits the languages in two.  A
naive Bayes classifier over n-grams of bytes predicts the bit: how much likelier the
text's n-grams are in the one half than in the other.  The language whose codeword
loses least over all bits wins.  Bits weigh by how often they were right for a
language in the training texts, so a bit that errs on it hardly counts against it.
A text is ambiguous if the runner-up is close.

Training reads every labelled text twice: once to count n-grams by language, once to
weigh the bits.  The model has BUCKETS numbers for each bit.  The counts that the
driver turns into it have BUCKETS numbers for each language; labels are names of
languages, so there are at most some hundreds.

Digits, signs and white space all count as space; upper-case ASCII letters as lower-case.
Null texts, and texts without a letter, are `und` with score 0, as are all if no text
has a label.  Repeated rows each get their own result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import words as W
from riskloom.operators.lineage import materialize

BUCKETS = 1 << 16  #: n-grams are counted by hash
ORDERS = (2, 3, 4)  #: bytes of an n-gram
MIN_SCORE = 0.6  #: below this, a text is ambiguous
MOST_EXHAUSTIVE = 6  #: up to so many languages, every way to split them has a bit
UNKNOWN = "und"

#: What each byte counts as.
_FOLD = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)], np.uint8)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages; every column has both, and no two rows are equal."""
    if n <= MOST_EXHAUSTIVE:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where((splits >> np.arange(n)[:, None]) & 1, 1, -1)
    rng, best, distance = np.random.default_rng(n), None, 0
    while best is None or rng.random() < 0.98:  # of about 50 random codes, the one whose closest rows differ most
        code = rng.choice([-1, 1], (n, math.ceil(10 * math.log2(n))))
        closest = (code.shape[1] - np.max(code @ code.T - 2 * code.shape[1] * np.eye(n))) / 2
        if closest > distance and (np.abs(code.sum(0)) < n).all():
            best, distance = code, closest
    return best


def ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the text that each n-gram stands in, and its bucket. N-grams that begin with two spaces are left out."""
    data, bounds = W.utf8(column)
    letters = _FOLD[data].astype(np.uint64)
    text_of = np.repeat(np.arange(len(column)), np.diff(bounds))
    for n in ORDERS:
        size = max(0, len(letters) - n + 1)
        value = np.full(size, n, np.uint64)
        for k in range(n):
            value = (value << np.uint64(8)) | letters[k : k + size]
        kept = (text_of[:size] == text_of[n - 1 :]) & ((letters[:size] != 0x20) | (letters[1 : size + 1] != 0x20))
        value = value[kept] * np.uint64(0x9E3779B97F4A7C15)
        yield text_of[:size][kept], (value >> np.uint64(48)).astype(np.int64) % BUCKETS


def count_ngrams(docs: DataFrame, text: str, label: str) -> DataFrame:
    """(label, bucket, count) over all texts."""
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("bucket", T.IntegerType()), T.StructField("count", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in W.pieces(batch, text):
                labels = piece.column(label).dictionary_encode()
                names, number = labels.dictionary.to_pylist(), labels.indices.to_numpy()
                found = sum(np.bincount(number[own] * BUCKETS + bucket, minlength=len(names) * BUCKETS) for own, bucket in ngrams(piece.column(text)))
                for name, row in zip(names, found.reshape(-1, BUCKETS)):
                    counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            bucket = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket, pa.int32()), pa.array(row[bucket])], names=schema.names)

    return docs.select(f"`{text}`", f"`{label}`").mapInArrow(run, schema).groupBy("label", "bucket").agg(F.sum("count").alias("count"))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  #: a codeword for each language
    bits: np.ndarray  #: for each bucket and bit: how far an n-gram speaks for 1
    weights: np.ndarray | None = None  #: for each language and bit: how much the bit counts
    scale: np.ndarray | None = None  #: the usual size of each bit's margin

    def margins(self, column: pa.Array) -> np.ndarray:
        """For each text and bit: the mean of its n-grams' votes."""
        total, seen = np.zeros((len(column), self.bits.shape[1])), np.zeros(len(column))
        for own, bucket in ngrams(column):
            count = np.bincount(own, minlength=len(column))
            any_, first = count > 0, np.cumsum(count) - count
            if len(own):
                total[any_] += np.add.reduceat(self.bits[bucket], first[any_], axis=0)
            seen += count
        return total / np.maximum(seen, 1)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """For each text and language: its share of the belief."""
        loss = np.logaddexp(0, -self.code[None] * (margins / self.scale)[:, None] * 2)
        belief = -(loss * self.weights[None]).sum(2) * self.code.shape[1]
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def _bit_weights(counts: DataFrame) -> LanguageModel:
    rows = counts.toArrow()  # at most BUCKETS rows for each language
    labels = rows.column("label").combine_chunks().dictionary_encode()
    languages = sorted(labels.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in labels.dictionary.to_pylist()], np.int64)
    share = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(share, (place[labels.indices.to_numpy()], rows.column("bucket").to_numpy()), rows.column("count").to_numpy())
    share /= share.sum(1, keepdims=True)
    code = codewords(len(languages))
    halves = [((code == side).T @ share) / np.maximum(1, (code == side).sum(0))[:, None] for side in (1, -1)]
    return LanguageModel(languages, code, np.log(halves[0] / halves[1]).T.astype(np.float32))


def _margins(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """`docs` with the array `_margins` in place of the text."""
    kept = [f for f in docs.schema if f.name != text]
    schema = T.StructType([*kept, T.StructField("_margins", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, text):
                found = model.margins(piece.column(text))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(piece) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in kept), lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def identify_languages(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """Each text's key, `train`, its language, `score` (0 to 1), the runner-up, and whether the text is ambiguous.

    The labelled texts for which `train` holds teach the model; labels of others are never read.
    """
    taught = F.when(train, F.col(f"`{label}`").cast("string"))
    found = docs.select(
        F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"), train.alias("_train"), taught.alias("_label"), F.col(f"`{text}`").rlike(r"\p{L}").alias("_letters")
    )
    model = _bit_weights(count_ngrams(found.where("_label is not null"), "_text", "_label"))
    result = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("second", T.StringType())])
    if not model.languages:
        guess = F.lit(None).cast(result)
        margins = found
    else:
        margins = materialize(_margins(found, model, "_text"), "language-margins")
        bits = range(model.code.shape[1])
        votes = [F.avg((F.col("_margins")[j] > 0).cast("int")) for j in bits] + [F.avg(F.abs(F.col("_margins")[j])) for j in bits]
        rows = {r[0]: r[1:] for r in margins.where("_label is not null").groupBy("_label").agg(F.count("*"), *votes).collect()}
        means = np.array([rows[name][1:] for name in model.languages], float).reshape(len(rows), 2, len(bits))
        right = np.where(model.code == 1, means[:, 0], 1 - means[:, 0]) + 1e-9
        model.weights = right / np.maximum(right.sum(1, keepdims=True), 1e-9)
        model.scale = np.maximum(means[:, 1].mean(0), 1e-9)

        @F.pandas_udf(result)
        def guess_language(margins):
            import pandas as pd

            belief = model.decode(np.stack(margins.to_numpy()).reshape(len(margins), -1))
            order, names = np.argsort(-belief, 1, kind="stable"), np.array([*model.languages, None], object)
            second = order[:, 1] if belief.shape[1] > 1 else np.full(len(belief), -1)
            return pd.DataFrame({"language": names[order[:, 0]], "score": belief.max(1), "second": names[second]})

        guess = guess_language("_margins")
    known = margins.withColumn("_guess", F.when(F.col("_letters"), guess))
    score = F.coalesce("_guess.score", F.lit(0.0))
    return known.select(
        F.col("_key").alias(key), F.col("_train").alias("train"), F.coalesce("_guess.language", F.lit(UNKNOWN)).alias("language"),
        score.alias("score"), F.col("_guess.second").alias("second"), (score < MIN_SCORE).alias("ambiguous"),
    )
