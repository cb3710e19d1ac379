"""Aligned tokens of two tokenizers, against the libraries' tokens of whole texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm.token_alignment import Aligner, align_tokens, chunks_of, vocabulary_size, weigh_links

# Made up for the test: characters of several bytes, white space of all kinds, special tokens' names.
PARTS = ["a", "the", " ", "  ", "\n", "\t", "é", "🙂", "字", "</s>", "▁", "'s", "12", "\x85", "\xa0", "\x1c", "　", "<|endoftext|>", "!", "\x00", "ﬁ", "é", "<0x0A>", " word", " Straße"]


@pytest.fixture(scope="module")
def paths(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


def plain(aligner: Aligner, text: str | None):
    """(ids of A, ids of B, groups, links) from the tokens of the whole text, one byte after the other."""
    text = text or ""
    ids = [aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)] if text else [[], []]
    tokens = [[table[i] for i in own] for table, own in zip(aligner.bytes, ids)]
    if not text or any(b"".join(own) != (" " + text).encode() for own in tokens):
        return [], [], [], []
    covers = [[k for k, token in enumerate(own) for _ in token] for own in tokens]
    links, groups = sorted(set(zip(*covers))), [([], [])]
    for i, (a, b) in enumerate(zip(*covers)):
        ends = [i + 1 == len(c) or c[i + 1] != c[i] for c in covers]
        for side, end, k in ((0, ends[0], a), (1, ends[1], b)):
            if end:
                groups[-1][side].append(ids[side][k])
        if all(ends):
            groups.append(([], []))
    return ids[0], ids[1], groups[:-1], [(ids[0][a], ids[1][b]) for a, b in links]


def test_groups_and_link_counts_equal_those_of_whole_texts(spark, odd_docs, no_docs, paths):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts, 100)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    aligner = Aligner(*paths)
    wanted = {r.doc_id: plain(aligner, r.text) for r in docs.collect()}
    count, best = Counter(), defaultdict(int)
    for _, _, _, links in wanted.values():
        count.update(set(links))
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r for r in weigh_links(align_tokens(docs, *paths), vocabulary_size(paths[1])).collect()}
    assert found.keys() == wanted.keys() and sum(not w[0] for w in wanted.values()) > 10
    for k, (a, b, groups, links) in wanted.items():
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sums = sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links)
        assert tuple(found[k]) == (k, len(a), len(b), len(groups), len(links), listed, *sums)
    assert weigh_links(align_tokens(no_docs, *paths), vocabulary_size(paths[1])).count() == 0


def test_forgotten_chunks_are_learnt_again(paths, monkeypatch):
    monkeypatch.setattr("riskloom.llm.token_alignment.MOST_CHUNKS", 2)
    aligner = Aligner(*paths)
    first = aligner.align(["one two three four"])
    assert aligner.align(["five"])[1] != first[1] and aligner.align(["one two three four"])[1] == first[1]


def test_chunks_begin_at_spaces_after_words():
    assert chunks_of("one two") == [" one", " two"]
    assert chunks_of("one  two \n three▁ four ") == [" one", "  two", " \n three▁ four", " "]
    assert chunks_of(" one two") == ["  one", " two"]


def test_texts_are_aligned_without_character_spans(paths):
    aligner, asked = Aligner(*paths), []
    encode = aligner.b.encode
    aligner.b.encode = lambda text, **options: asked.append(options) or encode(text, **options)
    aligner.align(["one two three"])
    assert asked == [{}]  # spans take twice the time
