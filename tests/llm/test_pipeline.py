"""The stages that prepare a corpus, one by one and in a row."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.pseudonyms import pseudonymise
from riskloom.llm.source_mix import mixed_texts

#: Columns with names that operators use for their own results.
CLASHING = ("_id", "_hash", "_new", "n_words", "items", "spans", "kept", "taken", "content", "row")


@pytest.fixture(scope="module")
def docs(spark, small):
    found = spark.read.parquet(f"{small}/documents.parquet")
    return found.select("*", *(F.lit(-1).alias(c) for c in CLASHING)).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, small, docs, name, stage):
    found = stage(spark, docs, small)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == -1 for r in rows for c in CLASHING)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert stage(spark, docs.limit(0), small).count() == 0


def test_mixed_texts_are_unbroken_stretches(docs):
    words = {r.doc_id: " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    rows = mixed_texts(docs).collect()
    assert all(f" {' '.join(re.findall(r'[^\x20\x09-\x0D]+', r.text))} " in f" {words[r.doc_id]} " for r in rows)


def test_pseudonyms_keep_other_columns(docs):
    assert pseudonymise(docs, "key").columns == [*docs.columns, "n_replaced"]


def test_the_whole_pipeline_lists_every_stored_text(spark, small):
    found = corpus_pipeline.run(spark, small).orderBy("start").collect()
    assert found and found[0].start == 0
    assert all(b.start == a.start + a.n_tokens for a, b in zip(found, found[1:]))


def test_base_measures_of_documents(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text) for k, text in texts.items()}
    mix = queries.source_mix(spark, small).collect()
    assert {r.doc_id: r.size for r in mix} == {k: len(w) for k, w in words.items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in mix)
    for r in queries.secret_scan(spark, small).collect():
        text = texts[r.doc_id]
        assert r.n_hex == sum(len(x) >= 16 for x in re.findall(r"[0-9a-f]+", text))
        assert r.n_access == sum(len(x) >= 18 for x in re.findall(r"AKIA[A-Z0-9]+", text))
