"""Repeating stretches of words, against a plain search for every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from riskloom.llm.periodic_runs import collapse_runs, find_runs
from riskloom.llm.queries import run_summary


def plain_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(shortest, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str]) -> str:
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_words(rng: random.Random) -> list[int]:
    """Few different words with periodic stretches written over each other, or a Fibonacci word."""
    n = rng.choice([0, 1, 11, 12, 25, 60, 150])
    if rng.random() < 0.15:
        a, b = [0], [0, 1]
        while len(b) < n:
            a, b = b, b + a
        return b[:n]
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(n)]
    for _ in range(rng.randrange(4) if n else 0):
        start, period = rng.randrange(n), rng.randint(1, 40)
        for i in range(start + period, min(n, start + rng.randint(1, n))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words, shortest = some_words(rng), rng.choice([9, 12, 20])
        assert find_runs(np.array(words, np.uint64), shortest).tolist() == [list(r) for r in plain_runs(words, shortest)]


def test_too_short_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(3, np.uint64), 8)


def test_each_text_is_searched_alone(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = [" ".join(f"é{w}" for w in some_words(rng)) for _ in range(150)] + ["again and " * 6] * 3
    docs = spark.createDataFrame([*enumerate(texts, 100)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    given = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    assert found == {k: (plain_runs(words), plain_collapse(words)) for k, words in given.items()}
    assert collapse_runs(no_docs).count() == 0


def test_summary_gives_the_longest_run_and_digests(spark):
    text = "x " + "a b c " * 5 + "y " + "d e " * 7 + "z " + "f g " * 7
    rows = {r.doc_id: r for r in run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1])[:6] == (1, 3, 1, 15, 3, 5000)
    assert rows[1].runs_sha256 == sha("1,15,3\n17,14,2\n32,14,2\n")
    assert rows[1].collapsed_sha256 == sha("x a b c y d e z f g")
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
