"""Preparation of a text corpus for training a language model.

Every stage takes the documents that the one before it kept and returns those that
it keeps, with all their columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common, near_duplicates, packing, personal_data, repeated_text, toxicity
from estatetrack.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7, learnt from the stored labels."""
    insults, weights = toxicity.fit(docs, common.table(spark, sf_dir, "labels"))
    return toxicity.score(docs, insults, weights, into="_toxicity").where("_toxicity < 0.7").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-copies, and one row of those stored repeatedly."""
    if not common.unique(docs, "doc_id"):
        docs = stage(docs.dropDuplicates(["doc_id", "text"]), "distinct-rows")
    rows = common.numbered(docs, "doc_id")
    copies = near_duplicates.near_duplicate_groups(rows, common.ROW).where("not kept").select(common.ROW)
    return rows.join(copies, common.ROW, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier ones; characters that lost a byte go whole."""
    cut = repeated_text.without_repeats(docs)
    text = F.when(F.size("removed") > 0, repeated_text.as_text("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of sf_dir, each written before the next reads it."""
    docs = common.table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
