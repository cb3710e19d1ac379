"""Prepare a text corpus for training: one stage after the other, each stored before the next reads it.

Every stage takes (spark, docs, folder) and returns a DataFrame.  `run` applies
them to the documents below a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.jaccard_join import similar_texts
from riskloom.llm.line_quality import clean_lines
from riskloom.llm.phrase_index import contaminated, find_phrases
from riskloom.llm.queries import archive_listing
from riskloom.llm.source_mix import mixed_texts
from riskloom.operators.lineage import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all columns in a struct, where the names of an operator's results can't clash with them."""
    return docs.select("text", F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and the documents that lose too much or fail as a whole."""
    kept = clean_lines(_packed(docs)).where("kept")
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones."""
    others = similar_texts(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which benchmark items make up a part that counts."""
    found = find_phrases(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~contaminated()).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: a document is there once for each time the mix takes it."""
    return mixed_texts(docs)


def archive_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store the texts as token ids; list where each document lies in the archive."""
    return archive_listing(spark, docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token archive", archive_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
