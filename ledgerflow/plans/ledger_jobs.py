"""Ledger jobs: histories, flows, balances, features and training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CALENDAR, LEFT_CLOSED_CALENDAR
from ledgerflow.operators import features, flows, history, patterns, samples
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from ledgerflow.session import output_path
from ledgerflow.sources.tables import read_ledger, read_transactions


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean transaction dates per account and its history length."""
    return history.account_history(*read_ledger(spark, data_dir))


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than 180 days between their first clean transaction and U."""
    return history.eligible_accounts(*read_ledger(spark, data_dir))


def eligible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row of an eligible account, duplicates included."""
    return history.eligible_transactions(*read_ledger(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last transaction date per account seen in the transactions."""
    return history.activity_span(read_transactions(spark, data_dir))


def long_history_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose transactions span more than 180 days, and their share."""
    return history.long_history_share(read_transactions(spark, data_dir))


def eligibility_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training, serving and exploration history rules side by side."""
    return history.eligibility_rule_comparison(*read_ledger(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose newest clean transaction is a period or more before U."""
    return history.dormant_accounts(*read_ledger(spark, data_dir))


def future_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with transactions dated after their own update date."""
    return history.future_transactions(*read_ledger(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction accounts missing from the accounts table."""
    return history.orphan_transactions(*read_ledger(spark, data_dir))


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving history rules for every account; accepted and rejected tables are written.

    The rules are evaluated once into <shared>/ledgerflow/history_validation/
    <run>/all; the accepted and rejected tables are split from that copy and
    the returned frame reads both back.
    """
    result = history.history_validation(*read_ledger(spark, data_dir))
    out = output_path(spark, "history_validation")
    result.write.mode("overwrite").parquet(f"{out}/all")
    written = spark.read.parquet(f"{out}/all")
    for status in ("accepted", "rejected"):
        written.where(F.col("status") == status).write.mode("overwrite").parquet(f"{out}/{status}")
    tables = [spark.read.parquet(f"{out}/{s}") for s in ("accepted", "rejected")]
    return tables[0].unionByName(tables[1]).select("account_id", "n_transactions", "status", "reason")


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean money in and out per account and day."""
    return flows.daily_flows(*read_ledger(spark, data_dir))


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day periods of every update date in use."""
    return flows.period_calendar(*read_ledger(spark, data_dir))


def period_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 30-day inflow and outflow per account and age."""
    return flows.period_flows(*read_ledger(spark, data_dir))


def period_flows_left_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period flows on the left-closed, trimmed calendar."""
    return flows.period_flows(*read_ledger(spark, data_dir), LEFT_CLOSED_CALENDAR)


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clean money in and out per account."""
    return flows.flow_totals(*read_ledger(spark, data_dir))


def initial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's balance before its oldest clean transaction."""
    return flows.initial_balance(*read_ledger(spark, data_dir))


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-by-age matrix of the twelve newest periods."""
    return flows.flow_matrix(*read_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing balance of every period."""
    return flows.running_balance(*read_ledger(spark, data_dir))


def overdraft_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of days that an account ended below zero."""
    return patterns.overdraft_history(*read_ledger(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that return every month for three months or more."""
    return patterns.recurring_payments(*read_ledger(spark, data_dir))


def flow_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period sums against direct transaction sums per account."""
    return flows.flow_conservation_check(*read_ledger(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial balance plus all period flows against the closing balance."""
    return flows.balance_reconciliation(*read_ledger(spark, data_dir))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 model features of every account with a clean transaction."""
    return features.inference_features(*read_ledger(spark, data_dir))


def inference_features_left_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inference features on the left-closed, trimmed calendar."""
    return features.inference_features(*read_ledger(spark, data_dir), LEFT_CLOSED_CALENDAR)


def sliding_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seven-period window of eligible accounts, flagged active or not."""
    s = samples.sliding_samples(*read_ledger(spark, data_dir))
    return s.drop("grid_lo")


SAMPLE_COLUMNS = ["account_id", "label_age", "split", *FEATURE_COLS, LABEL_COL]


def write_training_set(spark: SparkSession, samples_df: DataFrame, name: str) -> DataFrame:
    """Write samples as one Parquet partition per split and read them back.

    The written table cuts the lineage: models, metrics and reports built on
    it do not recompute the flows.
    """
    out = output_path(spark, name)
    samples_df.write.partitionBy("split").mode("overwrite").parquet(out)
    return spark.read.schema(samples_df.schema).parquet(out).select(*SAMPLE_COLUMNS)


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, chronologically split samples, written one partition per split."""
    s = samples.training_set(*read_ledger(spark, data_dir), DEFAULT_CALENDAR)
    return write_training_set(spark, s, "training_set")


def training_set_build_left_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples on the left-closed, trimmed calendar."""
    return samples.training_set(*read_ledger(spark, data_dir), LEFT_CLOSED_CALENDAR)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and share of each split."""
    return samples.split_summary(samples.training_set(*read_ledger(spark, data_dir)))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label distribution per split."""
    return samples.label_profile(samples.training_set(*read_ledger(spark, data_dir)))
