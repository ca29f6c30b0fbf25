"""Corpus tables and intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import output_path
from ledgerflow.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table: documents, labels, benchmark, conversations or embeddings."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not the work
    behind the table, and later joins are planned from its measured size.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_row_each(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """docs with one row for each doc_id, of which documents has one each.

    Texts are shuffled for this only where some id repeats.
    """
    return docs if docs.count() == documents.count() else docs.dropDuplicates(["doc_id"])


def bound(value: Column, use) -> Column:
    """use(value) with value computed once, even where use names it repeatedly or in lambdas."""
    return F.transform(F.array(value), use)[0]
