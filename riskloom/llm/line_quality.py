"""Line-first cleaning: judge every line, drop the failing ones, then judge the text by its loss.

A line fails as

* punctuation: marks other than those of plain prose come more than once in two words,
* navigation: one word in five or more is a separator, as in menus and breadcrumbs,
* boilerplate: one word in ten or more is in a phrase of legal, cookie or sharing notices, or it repeats an earlier line.

A text is rejected if under half of its characters in words are left, or if its
measures fail: under 50 words, or over half of them in repeated three-word runs.

Nulls and empty texts have no words and are rejected.  Rows are judged one by
one, so repeated rows and ties need no rule; other columns pass unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.llm import words as W

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  #: percent of the words
MIN_KEPT_SHARE = 50  #: percent of the characters in words

#: Phrases of notices that sites put on many pages.
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|copyright|\(c\) ?\d{4}|privacy policy|terms of (?:use|service)"
    rb"|cookie|enable javascript|subscribe to|sign up for|share this|read more|click here"
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"#*$%&<>!=@[]\\^_{}~+"))
_SEPARATORS = {ord("|"), ord(">"), ord("/")}
_NEWLINE = np.arange(256) == 10

MEASURES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField("clean_text", T.StringType())]
)


def _judge(text: pa.Array) -> list[pa.Array]:
    data, bounds = W.utf8(text)
    per_text = lambda places: np.diff(np.searchsorted(places, bounds))
    found = W.find_words(data, bounds)
    n_words = np.diff(found.first)
    chars = np.flatnonzero(~W.SPACE[data] & ((data & 0xC0) != 0x80))

    # Words in three-word runs that their text has twice or more.
    of = found.text_of()
    hashes = W.span_hashes(data, found.starts, W.SPACE) if len(found.starts) else np.zeros(0, np.uint64)
    runs = np.flatnonzero(W.within(found.first, 3))
    again, _ = W.repeated(W.windows(hashes, 3)[runs] ^ W.mix(of[runs].astype(np.uint64) + np.uint64(1)))
    hit = np.zeros(len(of) + 2, bool)
    for k in range(3):
        hit[runs[again] + k] = True
    n_repeat = np.bincount(of[hit[: len(of)]], minlength=len(text))

    # Lines that hold a word.
    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    per_line = lambda places: np.searchsorted(places, ends) - np.searchsorted(places, starts)
    line_words = per_line(found.starts)
    line_text = np.searchsorted(bounds, starts, "right") - 1
    line_hash = W.span_hashes(data, starts, _NEWLINE) if len(starts) else np.zeros(0, np.uint64)
    full = np.flatnonzero(line_words > 0)
    earlier = np.zeros(len(starts), bool)
    earlier[full] = W.repeated(line_hash[full] ^ W.mix(line_text[full].astype(np.uint64) + np.uint64(1)))[1]

    single = found.starts[found.ends - found.starts == 1]
    separators = single[np.isin(data[single], list(_SEPARATORS))]
    notices = np.array([m.span() for m in BOILERPLATE.finditer(W.lower(data).tobytes())], np.int64).reshape(-1, 2)
    opens = np.searchsorted(found.starts, notices[:, 0], "right") - 1
    closes = np.searchsorted(found.starts, notices[:, 1])
    depth = np.bincount(opens, minlength=len(of) + 1) - np.bincount(closes, minlength=len(of) + 1)
    noticed = found.starts[np.cumsum(depth)[:-1] > 0]
    bad = earlier | (2 * per_line(np.flatnonzero(_MARKS[data])) > line_words + 2)
    bad |= 5 * per_line(separators) >= np.maximum(line_words, 5)
    bad |= 10 * per_line(noticed) >= np.maximum(line_words, 1)
    bad &= line_words > 0

    line_chars = per_line(chars)
    word_chars = per_text(chars)
    left = word_chars - np.bincount(line_text[bad], line_chars[bad], minlength=len(text)).astype(np.int64)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_SHARE * n_words)
    kept = ~failed & (100 * left >= MIN_KEPT_SHARE * word_chars)

    texts = text.to_pylist()
    cut = np.flatnonzero(bad)
    for i in np.unique(line_text[cut]):
        own = slice(*np.searchsorted(line_text, [i, i + 1]))
        lines = (data[a:b].tobytes() for a, b, x in zip(starts[own], ends[own], bad[own]) if not x)
        texts[i] = b"".join(lines).decode().rstrip("\n")
    long = lambda x: pa.array(np.asarray(x, np.int64))
    n_dup = np.bincount(line_text[earlier], minlength=len(text))
    return [
        *map(long, (n_words, word_chars, per_text(np.flatnonzero(_SYMBOLS[data])), n_dup, n_repeat)),
        pa.array(failed), pa.array(kept), pa.array(texts, pa.string()),
    ]


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measures of each text, the verdict `kept` and `clean_text`, the text without failing lines."""
    taken = [f for f in docs.schema if f.name not in MEASURES.names or f.name == text]
    schema = T.StructType([*taken, *(f for f in MEASURES if f.name != text)])
    at = [i for i, f in enumerate(MEASURES) if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.pieces(batch, text):
                new = _judge(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, *(new[i] for i in at)], names=schema.names)

    return docs.select(*(f"`{f.name}`" for f in taken)).mapInArrow(run, schema)
