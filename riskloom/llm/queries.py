"""Jobs over the corpus tables below a folder: documents, benchmark.

Each function takes (spark, folder), applies one operator with its production
parameters to the whole table, and returns one row per document.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hidden_markov import score_texts
from riskloom.llm.jaccard_join import similar_texts
from riskloom.llm.language_codes import identify_languages
from riskloom.llm.line_quality import clean_lines
from riskloom.llm.periodic_runs import collapse_runs
from riskloom.llm.phrase_index import contaminated, find_phrases
from riskloom.llm.prefix_tokens import count_prefixes, token_budget
from riskloom.llm.pseudonyms import pseudonymise
from riskloom.llm.secret_guess import find_secrets
from riskloom.llm.sentence_spans import remove_repeated_passages
from riskloom.llm.source_mix import plan_mix, taken_parts
from riskloom.llm.token_alignment import align_tokens, vocabulary_size, weigh_links
from riskloom.llm.token_archive import read_archive, write_archive
from riskloom.sources.files import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether line-first cleaning keeps it."""
    docs = clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.drop("text", "clean_text")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, and whether they contaminate it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_phrases(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_texts(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one has."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of each document, whether they exceed the limit, and how many characters fit it.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_budget(count_prefixes(docs, tokenizer).drop("text"), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def token_offsets(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents as a token archive and list where each one lies in it.

    `tokenizer` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return archive_listing(spark, _table(spark, folder, "documents"), tokenizer, end_id)


def archive_listing(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """The same for any documents."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_folder(spark, "token-archive")
    write_archive(docs, path, tokenizer, end_id)
    return read_archive(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    placed, slots = plan_mix(_table(spark, folder, "documents"))
    words = (F.col("n_words") * F.col("times")).cast("long")
    taken = taken_parts(placed, slots).groupBy("doc_id", "content").agg(F.sum(words).alias("taken"))
    same = F.col("p.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("p.content").eqNullSafe(F.col("t.content"))
    return placed.alias("p").join(taken.alias("t"), same, "left").select(
        "p.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "p.source"
    )


def secret_scan(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in each document: counts of the known forms and the places of all.

    `vocabulary`, a list of words by frequency, defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary=vocabulary)
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("guess"),
    )


def pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Each document with personal numbers, dates and addresses replaced.

    `key` defaults to the environment variable PSEUDONYM_KEY. Without either, a
    new key is drawn, which no later run can repeat.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a hidden Markov model that nine tenths of them train."""
    docs = _table(spark, folder, "documents").withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    scored = score_texts(docs, "train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_summary(docs: DataFrame) -> DataFrame:
    """The repeating stretches of each document: their number, the longest, and digests of all and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str, byte_bpe: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its matches are in all.

    They default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    byte_bpe = byte_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, folder, "documents"), byte_bpe, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = weigh_links(aligned.select("*", digest).drop("groups"), vocabulary_size(piece_model))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    train = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    found = identify_languages(_table(spark, folder, "documents"), train)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "second", "ambiguous")
