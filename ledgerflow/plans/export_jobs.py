"""Jobs that turn delivered CSV exports into forecasts or bring them into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import exports, history
from ledgerflow.plans.model_jobs import forecaster
from ledgerflow.plans.scoring_jobs import forecast_accounts
from ledgerflow.session import output_path
from ledgerflow.sources import csv_lines
from ledgerflow.sources.tables import read_ledger, read_ledger_files


def _parsed(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The delivered lines, parsed and written once; rejected ones also go to out/quarantine."""
    lines = read_ledger_files(spark, data_dir)
    csv_lines.parse_lines(lines).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    csv_lines.quarantine(parsed, lines).write.parquet(f"{out}/quarantine")
    return parsed


def forecast_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next outflow of every delivered account whose history is long enough.

    Below <shared>/ledgerflow/forecast_exports/<run> it writes the forecasts, the rejected
    accounts with their reason, and the quarantined lines.
    """
    model, out = forecaster(spark, data_dir), output_path(spark, "forecast_exports")
    parsed = _parsed(spark, data_dir, out)
    records = exports.newest_records(parsed)
    accounts = records.select("id", "balance", "update_date")
    transactions = exports.paired_transactions(parsed, records)
    judged = history.history_validation(accounts, transactions).join(
        accounts.select(F.col("id").alias("account_id"), "update_date"), "account_id")
    forecasts = forecast_accounts(model, accounts, transactions)
    amount = F.when(F.col("reason").isNull(), F.col("predicted_amount"))
    judged.join(forecasts, "account_id", "left").select(
        "account_id", "update_date", "n_transactions", "reason", amount.alias("predicted_amount")).write.parquet(f"{out}/all")
    everything = spark.read.parquet(f"{out}/all")
    everything.where("reason IS NULL").drop("reason").write.parquet(f"{out}/forecasts")
    everything.where("reason IS NOT NULL").drop("predicted_amount").write.parquet(f"{out}/rejected")
    return everything


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring delivered exports into the ledger and report every account as it is afterwards.

    Below <shared>/ledgerflow/ledger_refresh/<run> it writes the refreshed accounts and
    transactions and the quarantined lines; the ledger's own tables stay as they are.
    """
    out = output_path(spark, "ledger_refresh")
    accounts, transactions = exports.refreshed_ledger(*read_ledger(spark, data_dir), _parsed(spark, data_dir, out))
    accounts.write.parquet(f"{out}/accounts")
    transactions.write.parquet(f"{out}/transactions")
    return exports.refresh_summary(spark.read.parquet(f"{out}/accounts"), spark.read.parquet(f"{out}/transactions"))
