"""Find secrets: known forms of keys, and values beside a credential's name that are hard to guess.

The guess cost of a value is the least number of guesses, as a power of ten,
over all ways to cut it into words, dates, repeats, keyboard or alphabet walks,
and spans that take brute force.  Dynamic programming over its characters finds
it.  A word costs its place in a list by frequency: common passwords first, then
the whole words of a tokenizer's vocabulary, which come in the order they were
merged.  Letters that make no known word cost as much as any others.  Values that
cost 10 or more are secrets.

Places are code points, end exclusive.  Null and empty texts have no spans.
Rows are scanned one by one; other columns pass unchanged.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "guess")
MIN_COST = 10.0

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)["']?[\x20\t]*+[:=][\x20\t]*+["']?([^\s"'<>,;]{6,})""", re.A
)

#: Words that passwords often use, most frequent first.
COMMON = """password qwerty admin welcome login letmein monkey dragon master sunshine princess football shadow
michael jordan superman batman trustno baseball iloveyou starwars hello freedom whatever secret summer winter spring
autumn monday friday january october december test guest root user default changeme access hunter ranger soccer hockey
killer george charlie andrew michelle love jessica pepper daniel joshua maggie ginger cookie cheese computer internet
company server database system manager office london orange purple silver golden yellow flower angel lucky happy money
""".split()
_REACH = 16  #: characters of the longest pattern, other than runs of one character


def word_costs(vocabulary: str | None = None) -> dict[str, float]:
    """Guesses for each known word, as a power of ten.

    `vocabulary` is a tokenizers file whose whole words end in </w>.
    """
    words = dict.fromkeys(COMMON)
    if vocabulary:
        with open(vocabulary, encoding="utf-8") as f:
            entries = json.load(f)["model"]["vocab"]
        words |= dict.fromkeys(m[1] for entry in sorted(entries, key=entries.get) if (m := _WHOLE_WORD.fullmatch(entry)))
    return {word: _A_WORD + math.log10(k + 1) for k, word in enumerate(words)}


_A_WORD = 0.8  #: guesses, as a power of ten, that a word comes next and no other pattern
_WHOLE_WORD = re.compile(r"([a-z]{3,%d})</w>" % _REACH)
_COMMON_COSTS = word_costs()
#: Rows of a keyboard, the alphabet and the digits: a walk along one is easy to guess.
_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789"]
_NEXT = {a + b for row in _ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
_SETS = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"\d"), 10), (re.compile(r"[^A-Za-z\d]"), 33))


def _span_cost(value: str, plain: str, i: int, j: int, words: dict[str, float]) -> float | None:
    """Guesses for value[i:j] as one known pattern, as a power of ten."""
    part, low = value[i:j], plain[i:j]
    costs = []
    if low in words:
        costs.append(words[low] + 0.3 * (part != low))
    if len(set(low)) == 1 and j - i >= 3:
        costs.append(1.5 + math.log10(j - i))
    if j - i >= 3 and all(low[k : k + 2] in _NEXT for k in range(len(low) - 1)):
        costs.append(1.7 + math.log10(j - i))
    if j - i >= 4 and _DATE.fullmatch(part):
        costs.append(2.0 if j - i == 4 else 4.5)
    return min(costs, default=None)


def guess_cost(value: str, words: dict[str, float] = _COMMON_COSTS) -> float:
    """The least number of guesses that find a value, as a power of ten; from MIN_COST on, a lower bound of it."""
    each = math.log10(sum(n for kind, n in _SETS if kind.search(value)) or 1)
    plain = value.lower()
    best, run = [0.0], 0
    for j in range(1, len(value) + 1):
        if plain[j - 1] != plain[run]:
            run = j - 1
        least = best[j - 1] + each
        # A run of one character may be longer than other patterns, and one of those may take its first characters.
        for i in range(run, min(run + _REACH, j - _REACH)):
            least = min(least, best[i] + 1.5 + math.log10(j - i))
        if j - run <= 2 * _REACH:  # further inside a run, nothing is cheaper than the run
            for i in range(max(0, j - _REACH), j - 2):
                if (cost := _span_cost(value, plain, i, j, words)) is not None:
                    least = min(least, best[i] + cost)
        best.append(least)
        # Every longer cut goes on from one of these places.
        if (bound := min(best[-_REACH:] + best[run : run + _REACH])) >= MIN_COST:
            best[-1] = bound
            break
    # The same block again costs only the number of times.
    for size in range(2, min(len(value) // 2, len(best) - 1) + 1):
        if len(value) % size == 0 and value == value[:size] * (len(value) // size):
            return min(best[-1], best[size] + math.log10(len(value) // size))
    return best[-1]


def secret_spans(text: str | None, words: dict[str, float] = _COMMON_COSTS) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets, by start, then kind."""
    found: list[tuple[int, int, int]] = []
    if not text:
        return []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
        for m in _CONTEXT.finditer(text):
            a, b = m.span(1)
            if not any(x < b and a < y for x, _, y in found) and guess_cost(m[1], words) >= MIN_COST:
                found.append((a, 3, b))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(a, KINDS[kind], b) for a, kind, b in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", vocabulary: str | None = None) -> DataFrame:
    """`docs` with an array of (kind, start, end) for each text; `vocabulary` as for `word_costs`."""
    taken = [f for f in docs.schema if f.name != spans]
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*taken, T.StructField(spans, T.ArrayType(span))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_costs(vocabulary)
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in secret_spans(x.as_py(), words)] for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return docs.select(*(f"`{f.name}`" for f in taken)).mapInArrow(run, schema)
