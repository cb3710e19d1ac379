"""Store the exact number of tokens of every prefix of a text, to answer budget questions without encoding again.

The encoding of a prefix ends with exactly one token that byte-pair encoding
leaves next to the token before it.  So the count of a prefix is one more than
that of the shorter prefix before its last token, and one pass over a text gives all
counts.  White space with what follows it, up to the next white space, is
encoded on its own, so each task computes such a unit once.

The counts are stored as one signed byte for each character: how many tokens it
adds.  A column of them answers how many tokens a text or prefix has and which prefix fits a budget.

Null and empty texts have no characters and no tokens.  Rows are encoded one by
one; other columns pass unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_CACHED = 1_800_000  #: units that a task remembers, about 350 MB

#: White space as Unicode has it.
_WHITE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_UNIT = regex.compile(rf"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: How byte-level encoding splits what isn't white space, with one space before it at most.
_SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+")
_PAIRED = {"'re", "'ve", "'ll"}
_WORD = regex.compile(r" ?\p{L}++")
_LONG = 40  #: bytes from which a word is counted by itself
_HASH = np.uint64(0x9E3779B97F4A7C15)
_BYTE = (-1, b"", b"")  #: single bytes are there before any merge


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class PrefixCounter(dict):
    """Maps a unit of text to the tokens that each of its characters adds, as signed bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        byte = _byte_of()
        raw = lambda token: bytes(byte[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(pairs)}
        self.built = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        if len(self.built) < len(self.ranks):
            raise ValueError(f"{path}: two merges give the same token")
        self.tokens = {bytes([b]) for b in range(256)} | set(self.built)
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in file["added_tokens"]]
        self.names = [b"", *self.tokens]
        hashes = np.array([self.hash(x) for x in self.names[1:]], np.uint64)
        self.number = np.argsort(hashes) + 1  # of each token in `names`, in the order of the hashes
        self.hashes = hashes[self.number - 1]
        self.pairs: dict[int, bool] = {}  # `adjacent` by numbers
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self.before, self.last, self.count = b"", [b""], [0]
        self.short: dict[str, list[int]] = {}  # counts of pieces of up to three characters

    @staticmethod
    def hash(token: bytes) -> int:
        value = 0
        for byte in token:
            value = (value * int(_HASH) + byte + 1) % (1 << 64)
        return value

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by the merges in their order."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            pairs = list(zip(parts, parts[1:]))
            best = min(pairs, key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            merged, i = [], 0
            while i < len(parts):
                both = i + 1 < len(parts) and pairs[i] == best
                merged.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = merged
        return parts

    def stay(self, a: bytes, b: bytes) -> bool:
        """Whether token b can follow token a, which may be empty, with neither merged."""
        if (known := self.adjacent.get((a, b))) is None:
            if len(self.adjacent) > 1_000_000:
                self.adjacent.clear()
            known = self.stay(b"", b) and self.apart(a, b) if a else self.merge(b) == [b]
            self.adjacent[a, b] = known
        return known

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether no merge joins the end of a with the start of b while both are being built.

        Undoes the merges that built the two, the latest first.  What then stands
        at the border must not merge before the step that was undone.
        """
        until = len(self.ranks)
        while self.ranks.get((a, b), until) >= until:
            (rank_a, _, end), (rank_b, start, _) = self.built.get(a, _BYTE), self.built.get(b, _BYTE)
            if rank_a == rank_b == -1:
                return True
            if rank_a > rank_b:
                until, a = rank_a, end
            else:  # of equal merges the left one comes first
                until, b = rank_b + 1, start
        return False

    def counts(self, text: str) -> list[int]:
        """Tokens of each prefix of a text that is encoded as a whole.

        What the last text had in common with this one isn't computed again.
        """
        data = text.encode()
        before, last, count, tokens = self.before, self.last, self.count, self.tokens
        k, most = 0, min(len(before), len(data))
        while k < most and before[k] == data[k]:
            k += 1
        del last[k + 1 :], count[k + 1 :]
        for i in range(k + 1, len(data) + 1):
            for j in range(max(0, i - self.longest), i):
                token = data[j:i]
                if token in tokens and self.stay(last[j], token):
                    break
            last.append(token)
            count.append(count[j] + 1)
        self.before = data
        if len(data) == len(text):
            return count[1:]
        return [count[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def learn(self, words: list[str]) -> None:
        """Remember many words of fewer than `_LONG` bytes, counting the prefixes of one length in all of them at once."""
        words = sorted(words, key=lambda x: -len(x.encode()))
        data = [x.encode() for x in words]
        size = np.array(list(map(len, data)))
        width = int(size[0])
        grid = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in data), np.uint8).reshape(-1, width)
        spans = np.zeros((len(words), width), np.uint64)  # hash of what lies between each place and the current one
        last, count = np.zeros((2, len(words), width + 1), np.int32)
        for i in range(1, width + 1):
            n, low = int(np.searchsorted(-size, -i, "right")), max(0, i - self.longest)
            spans[:n, low:i] = spans[:n, low:i] * _HASH + (grid[:n, i - 1 : i] + np.uint64(1))
            own = spans[:n, low:i]
            at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
            token = np.where(self.hashes[at] == own, self.number[at], 0)
            left = np.arange(n)
            while len(left):  # the longest token that can follow what is before it
                j = (token[left] > 0).argmax(axis=1)
                b, a = token[left, j], last[left, j + low]
                fits = np.array(self.follow(a, b), bool)
                done = left[fits]
                last[done, i], count[done, i] = b[fits], count[done, j[fits] + low] + 1
                token[left, j] = 0
                left = left[~fits]
        # A character ends where the next byte doesn't continue it.
        ends = np.zeros((len(words), width + 1), bool)
        ends[:, 1:width] = grid[:, 1:] & 0xC0 != 0x80
        ends[:, 0] = ends[np.arange(len(words)), size] = True
        ends &= np.arange(width + 1) <= size[:, None]
        steps = np.diff(count[ends], prepend=0).astype(np.int8).tobytes()
        stop = np.cumsum(ends.sum(axis=1)).tolist()
        self.update((x, steps[a + 1 : b]) for x, a, b in zip(words, [0, *stop], stop))

    def follow(self, before: np.ndarray, token: np.ndarray) -> list[bool]:
        """`stay` for tokens by their numbers."""
        keys = (before.astype(np.int64) << 32 | token).tolist()
        found = list(map(self.pairs.get, keys))
        if None in found:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            for k, x in enumerate(found):
                if x is None:
                    found[k] = self.pairs[keys[k]] = self.stay(self.names[keys[k] >> 32], self.names[keys[k] & 0xFFFFFFFF])
        return found

    def piece(self, text: str) -> list[int]:
        """`counts`, with those of short pieces, mostly marks, kept beside."""
        if len(text) > 3:
            return self.counts(text)
        if not (own := self.short.get(text)):
            own = self.short[text] = self.counts(text)
        return own

    def unit(self, text: str) -> bytes:
        if (word := _WORD.match(text)) and word.end() < len(text):  # what follows a word is encoded on its own
            return self[word[0]] + self[text[word.end() :]]
        body = text.lstrip(_WHITE)
        blank = text[: len(text) - len(body)]
        out = list(self.piece(blank)) if blank else []
        if body:
            # White space before a word: all but its last character is one piece; a last space joins the word.
            base = out[-2] if len(blank) > 1 else 0
            joined = blank.endswith(" ")
            if blank and not joined:
                base += self.piece(blank[-1])[-1]
            for k, piece in enumerate(_SPLIT.findall(" " * joined + body)):
                own = self.piece(piece)
                if piece in _PAIRED:  # cut after its second character, it is a quote and a letter
                    own = [own[0], 2, own[2]]
                out += [base + x for x in own[joined and k == 0 :]]
                base += own[-1]
        return bytes([(b - a) & 255 for a, b in zip([0, *out], out)])

    def __missing__(self, text: str) -> bytes:
        steps = self.unit(text)
        if len(text) <= 64:
            self[text] = steps
        return steps

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _UNIT.findall(text)))

    def all_steps(self, texts: list[str | None]) -> list[bytes]:
        """`steps` of each text; the words that new units begin with are counted together."""
        units = [[] if any(s in (x or "") for s in self.special) else _UNIT.findall(x or "") for x in texts]
        if len(self) > _CACHED:
            self.clear()
        steps = [list(map(self.get, own)) for own in units]
        new = sorted({u for own, x in zip(units, steps) if None in x for u, y in zip(own, x) if y is None})
        words = {word[0] for u in new if (word := _WORD.match(u))}
        words = [x for x in words if x not in self and len(x.encode()) < _LONG]
        for k in range(0, len(words), 20_000):
            self.learn(words[k : k + 20_000])
        for own, x in zip(units, steps):
            if None in x:
                x[:] = [self[u] if y is None else y for u, y in zip(own, x)]
        return [b"".join(x) if x else self.steps(text) for x, text in zip(steps, texts)]

    def steps(self, text: str | None) -> bytes:
        """The tokens that each character of a text adds. A special token's string counts as that token once it is whole."""
        text, out = text or "", []
        while found := min(((text.find(s), s) for s in self.special if s in text), default=None):
            at, name = found
            open_ = np.frombuffer(self.plain(text[:at] + name[:-1]), np.int8)
            out += [open_.tobytes(), np.int8(1 - open_[at:].sum(dtype=np.int64)).tobytes()]
            text = text[at + len(name) :]
        return b"".join([*out, self.plain(text)])


_counters: dict[str, PrefixCounter] = {}


def count_prefixes(docs: DataFrame, tokenizer: str, text: str = "text", steps: str = "token_steps") -> DataFrame:
    """`docs` with the column `steps`: the tokens that each character of `text` adds. `tokenizer`: path of a byte-level BPE file."""
    taken = [f for f in docs.schema if f.name != steps]
    schema = T.StructType([*taken, T.StructField(steps, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = PrefixCounter(tokenizer)
        counter = _counters[tokenizer]
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                new = pa.array(counter.all_steps(part.column(text).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, new], names=schema.names)

    return docs.select(*(f"`{f.name}`" for f in taken)).mapInArrow(run, schema)


def token_budget(docs: DataFrame, limit: int, steps: str = "token_steps") -> DataFrame:
    """Replace stored steps by n_tokens and fit_chars, the length of the longest prefix of at most `limit` tokens."""
    taken = [f for f in docs.schema if f.name not in (steps, "n_tokens", "fit_chars")]
    schema = T.StructType([*taken, T.StructField("n_tokens", T.LongType()), T.StructField("fit_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, fit = [], []
            for x in batch.column(steps):
                counts = np.cumsum(np.frombuffer(x.as_buffer() if x.is_valid else b"", np.int8), dtype=np.int64)
                total.append(int(counts[-1]) if len(counts) else 0)
                fit.append(int(np.flatnonzero(counts <= limit)[-1]) + 1 if total[-1] > limit else len(counts))
            kept = [batch.column(f.name) for f in taken]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(total, pa.int64()), pa.array(fit, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)
