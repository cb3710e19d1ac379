"""Operators over a whole corpus: against brute force, exact round trips and held-out texts."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.hidden_markov import FREQUENT, STRETCH, Model, log_likelihoods, score_texts
from riskloom.llm.jaccard_join import similar_texts
from riskloom.llm.prefix_tokens import PrefixCounter, count_prefixes, token_budget
from riskloom.llm.source_mix import mixed_texts, permuted, plan_mix, taken_parts, targets
from riskloom.llm.token_archive import EliasFano, _Encoder, read_archive, write_archive
from riskloom.sources.files import fresh_folder


def test_components_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(11)
    texts = []
    for _ in range(12):  # groups of copies that differ in a few words
        base = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.choice([3, 30, 90]))]
        for _ in range(rng.randint(1, 9)):
            own = base.copy()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice("xyz")
            texts.append(" ".join(own).title())
    texts += [None, "", " "]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, j in product(range(len(sets)), repeat=2):
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    rows = similar_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in similar_texts(odd_docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert similar_texts(no_docs).count() == 0


def test_every_prefix_has_the_tokens_that_the_library_gives(odd_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library, counter = Tokenizer.from_file(path), PrefixCounter(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rng = random.Random(3)
    parts = ["a", "'", "s", "re", " ", "  ", "\n", "1", ".", "é", "日", "th", "ing", "<|endoftext|>", "\t", "　"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert np.cumsum(np.frombuffer(counter.steps(text), np.int8)).tolist() == [count(text[:i]) for i in range(1, len(text) + 1)]
    for r in token_budget(count_prefixes(odd_docs, path), 100).collect():
        text = r.text or ""
        assert r.n_tokens == count(text) and count(text[: r.fit_chars]) <= 100
        assert r.fit_chars == len(text) or count(text[: r.fit_chars + 1]) > 100


def test_archive_gives_back_all_ids_in_order(spark, odd_docs, no_docs, tokenizers):
    path, library = fresh_folder(spark, "archive"), Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    write_archive(odd_docs, path, f"{tokenizers}/word_bpe_49k.json", end_id=1)
    start = 0
    for doc, r in zip(odd_docs.orderBy("doc_id").collect(), read_archive(spark, path).orderBy("doc_id").collect(), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = fresh_folder(spark, "archive")
    write_archive(no_docs, empty, f"{tokenizers}/word_bpe_49k.json", end_id=1)
    assert read_archive(spark, empty).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [*range(0, 90_000, 700)], [1, 10**12]])
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.all().tolist() == values == [coded[i] for i in range(len(coded))]


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    assert targets([100, 100, 0]).tolist() == pytest.approx([200, 100, 0])
    assert sorted(permuted(np.arange(1000), 1000, 5).tolist()) == [*range(1000)]
    rows = [(k, "w " * (k % 700), ["a", "b", "c", None][k % 7 % 4]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = taken_parts(*plan_mix(docs)).groupBy("doc_id").agg(F.sum(F.col("n_words") * F.col("times")).alias("n")).collect()
    taken = {r.doc_id: r.n for r in taken}
    assert all(n <= 2 * (k % 700) for k, n in taken.items())
    names = ["a", "b", "c", None]
    goal = targets([sum(k % 700 for k, _, s in rows if s == name) for name in names])
    for name, want in zip(names, goal):
        assert sum(taken.get(k, 0) for k, _, s in rows if s == name) == pytest.approx(want, rel=0.02)
    texts = {}
    for r in mixed_texts(docs).collect():
        texts[r.doc_id] = texts.get(r.doc_id, 0) + len(r.text.split())
    assert texts == taken
    assert mixed_texts(odd_docs).columns == odd_docs.columns and mixed_texts(no_docs).count() == 0


def test_known_words_take_little_memory(tokenizers):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=10)) for _ in range(20_000)]  # made up, nearly all distinct
    encoder = _Encoder(f"{tokenizers}/word_bpe_49k.json")
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    encoder.encode(pa.array([" ".join(words)]))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 60 * len(words)


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(2)
    model = Model.from_counts(*(rng.random(s) for s in (2, 2, (2, 2), (3, 2))))
    text = rng.integers(0, 3, 9)
    total = 0.0
    for path in product(range(2), repeat=len(text)):
        p = model.start[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.step[a, b]
        total += p * np.prod(model.emit[text, list(path)])
    long = np.tile(text, STRETCH)
    got = log_likelihoods(model, np.concatenate([text, long]), np.array([len(text), len(long)]))
    x, log = model.start * model.emit[long[0]], 0.0
    for c in long[1:]:
        log, x = log + np.log(x.sum()), (x / x.sum()) @ model.step * model.emit[c]
    assert got == pytest.approx([np.log(total), log + np.log(x.sum())])


def test_states_know_rare_words(spark):
    # Made-up texts on two subjects.  Their rare words end alike; only the common ones beside them tell the subjects apart.
    rng = random.Random(4)
    rare = [[f"{side}{k}ing" for k in range(400)] for side in "pq"]
    rows = []
    for k in range(200):
        words = rng.choices(rare[k % 2], k=30) + rng.choices("abcdefgh" if k % 2 else "stuvwxyz", k=30)
        rows.append((k, " ".join(rng.sample(words, 60)), True))
    # Words that only outnumber the rare ones stand in random order: a fixed one would be what the states learn best.
    others = [f"other{w}" for w in range(FREQUENT - 16)]
    rows += [(1000 + k, " ".join(rng.sample(others, len(others))), True) for k in range(30)]
    rows += [(2000 + k, " ".join(rng.choices(rare[k % 2], k=60)), False) for k in range(20)]
    rows += [(3000 + k, " ".join(rng.choice(rare[w % 2]) for w in range(60)), False) for k in range(20)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").where("not train")
    gain = {r.mixed: r.gain for r in scored.groupBy((F.col("doc_id") >= 3000).alias("mixed")).agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens")).alias("gain")).collect()}
    assert gain[False] > gain[True] + 0.1


def test_words_of_a_class_sum_to_one_in_every_state():
    rng = np.random.default_rng(3)
    n, shares = np.array([1, 5, 20]), rng.dirichlet(np.ones(2), 3)
    emitted = np.stack([n @ shares, [7.0, 2.0]])  # the words' class, and another one
    model = Model.from_counts(np.ones(2), np.ones(2), np.ones((2, 2)), emitted)
    words = model.with_words(np.zeros(3, int), n, shares).emit[2:] * ((n + 0.1) / (n.sum() + 0.4))[:, None]
    assert words.sum(axis=0) + model.emit[0] * 0.1 / (n.sum() + 0.4) == pytest.approx(model.emit[0], rel=1e-3)


def test_model_beats_word_counts_on_held_out_texts(spark, odd_docs, no_docs):
    # Made-up texts in two vocabularies, which latent states should tell apart.
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice("abcdefgh" if k % 2 else "stuvwxyz") for _ in range(60)), k % 5 > 0) for k in range(200)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").where("not train")
    sums = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert (sums.score - sums.base) / sums.n > 0.2
    odd = score_texts(odd_docs.withColumn("train", F.lit(False)), "train").collect()
    assert len(odd) == odd_docs.count() and all(r.train_tokens == 0 and r.n_known == 0 for r in odd)
    assert score_texts(no_docs.withColumn("train", F.lit(True)), "train").count() == 0
