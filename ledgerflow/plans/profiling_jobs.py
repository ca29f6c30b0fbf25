"""Profiling jobs over the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import profiling
from ledgerflow.sources.tables import SCHEMAS, read_ledger, read_table, read_transactions

# Defaults of the duplicate-inspection lookup: the busiest business account
# on the first day of the ledger.
LOOKUP_ACCOUNT = 99999000001
LOOKUP_DATE = "2024-01-02"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the four ledger tables."""
    return profiling.null_profile({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row copies in the accounts and transactions tables."""
    return profiling.duplicate_stats(*read_ledger(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated transaction with its number of extra copies."""
    return profiling.duplicate_rows(read_transactions(spark, data_dir))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids of both tables compared."""
    return profiling.key_coverage(*read_ledger(spark, data_dir))


def approx_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of distinct and orphaned transaction accounts."""
    return profiling.approx_key_coverage(*read_ledger(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five transaction rows in key order."""
    return profiling.preview(read_transactions(spark, data_dir))


def transaction_lookup(spark: SparkSession, data_dir: str, account_id: int = LOOKUP_ACCOUNT,
                       date: str = LOOKUP_DATE, amount: float | None = None) -> DataFrame:
    """All rows of one account on one day, optionally with one amount."""
    return profiling.transaction_lookup(read_transactions(spark, data_dir), account_id, date, amount)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration's quality summary, one metric per row."""
    return profiling.data_quality_report(*read_ledger(spark, data_dir))
