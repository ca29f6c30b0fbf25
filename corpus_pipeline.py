"""From raw documents to a training mix: language, repeated lines, near copies, benchmarks, sources.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame.  Between stages the
result is written to the cluster's shared folder and read again, so a lost executor
never costs more than one stage.  All stages but the last return the columns of docs; the
last returns the mix, whose rows are pieces of documents.  Null texts count as empty and are
dropped by the first stage.  Of rows that repeat a doc_id the near-copy stage keeps one.  Empty
tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, language, line_dedup, near_dedup, source_mixing
from ledgerflow.llm.storage import one_row_each, read_corpus, stored

#: The similarity from which on documents count as copies of each other.
COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    found = language.predict_languages(docs, docs)
    return docs.join(found.where("NOT ambiguous").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without repeated runs of lines; documents of which nothing else was left go."""
    cut = line_dedup.without_repeated_runs(docs).where(
        (F.col("lines_removed") == 0) | F.col("text").rlike(line_dedup.WORD))
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    found = stored(near_dedup.near_duplicates(docs, COPY_PERCENT).select("doc_id", "kept"), "near_copies")
    return one_row_each(docs, found).join(found.where("kept"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = decontamination.benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that the mix takes, in its order, with their texts."""
    return source_mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder.

    The last stage's result is not stored, since reading it back would lose its order.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *before, (_, last) = STAGES
    for name, stage in before:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return last(spark, docs, sf_dir)
