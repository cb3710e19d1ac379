"""Languages of held-out texts, and texts that have none."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.language_codes import codewords, identify_languages

# Made-up languages: words of a few syllables each.
SYLLABLES = {"aa": "ka ti mo ru se", "bb": "sch ein ung ver ö", "cc": "thi ing ou ly ed", "dd": "ción ar es que ñ", "ee": "zł ość ny prz ę", "ff": "ij een van oe aa", "gg": "ão nh lh em os", "hh": "дом ра ни ко ть"}


def texts(seed: int, n: int, languages: int) -> list[tuple[int, str, str]]:
    rng, names, rows = random.Random(seed), sorted(SYLLABLES)[:languages], []
    for k in range(n):
        name = rng.choice(names)
        syllables = SYLLABLES[name].split()
        rows.append((k, " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(4, 40))), name))
    return rows


@pytest.mark.parametrize("n", [2, 4, 6, 7, 40])
def test_codewords_differ_in_several_bits(n):
    code = codewords(n)
    apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
    assert set(np.unique(code)) == {-1, 1} and min(apart) >= max(1, code.shape[1] // 5)
    assert (np.abs(code.sum(0)) < n).all()


@pytest.mark.parametrize("languages", [1, 2, 5, 8])
def test_held_out_texts_get_their_language(spark, languages):
    docs = spark.createDataFrame(texts(1, 400, languages), "doc_id long, text string, lang string")
    found = identify_languages(docs, F.col("doc_id") % 4 != 0).where("not train").join(docs, "doc_id").collect()
    assert len(found) == 100 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.language == r.lang for r in found) >= 98


def test_labels_of_held_out_texts_are_not_read(spark):
    rows = texts(2, 200, 3)
    swapped = [(k, text, name if k % 4 else "zz") for k, text, name in rows]
    found = [sorted(identify_languages(spark.createDataFrame(x, "doc_id long, text string, lang string"), F.col("doc_id") % 4 != 0).collect()) for x in (rows, swapped)]
    assert found[0] == found[1]


def test_texts_without_letters_or_labels(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(texts(3, 50, 2) + [(900, "12 + 3!", "aa"), (901, None, "aa"), (902, "é", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.lit(True)).collect()}
    assert [found[k].language for k in (900, 901)] == ["und", "und"] and found[900].score == found[901].score == 0
    assert found[902].language in ("aa", "bb") and found[902].ambiguous
    unlabelled = identify_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()
    assert len(unlabelled) == odd_docs.count() and {(r.language, r.score) for r in unlabelled} == {("und", 0.0)}
    assert identify_languages(no_docs.withColumn("lang", F.lit("aa")), F.lit(True)).count() == 0
