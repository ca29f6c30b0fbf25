"""Accounts and transactions from delivered CSV exports, alone or merged into the ledger.

An export is a pair of files, accounts_X.csv and transactions_X.csv.  An account's history
is what the file paired with its newest record holds, never what another delivery says.
All functions take lines parsed by csv_lines.parse_lines and use the accepted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import cents_or_null, to_money
from ledgerflow.operators.ledger import daily_totals


def _pair() -> Column:
    """What the names of the two files of a pair have in common."""
    return F.regexp_extract("file_name", "^(?:accounts|transactions)(_.*)$", 1)


def newest_records(parsed: DataFrame) -> DataFrame:
    """One row per delivered account: id, balance, update_date, line_id and pair of its newest record.

    Of equal dates the highest line_id counts.
    """
    records = parsed.where("record = 'account' AND reject_reason IS NULL")
    return records.groupBy(F.col("account_id").alias("id")).agg(
        F.max(F.struct(F.col("event_date").alias("update_date"), "line_id", F.col("amount").cast("double").alias("balance"),
                       _pair().alias("pair"))).alias("newest")).select(
        "id", "newest.balance", "newest.update_date", "newest.line_id", "newest.pair")


def paired_transactions(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """account_id, date and amount of the transactions in each record's own pair; repeated lines all count."""
    lines = parsed.where("record = 'transaction' AND reject_reason IS NULL").select(
        "account_id", F.col("event_date").alias("date"), F.col("amount").cast("double").alias("amount"), _pair().alias("pair"))
    return lines.join(records.select(F.col("id").alias("account_id"), "pair"), ["account_id", "pair"], "left_semi").drop("pair")


def refreshed_ledger(accounts: DataFrame, transactions: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger's two tables after the exports: accounts with their source, and transactions.

    A delivered record replaces an account's balance, date and whole history if it is newer
    than the ledger's; so delivering the same files again changes nothing.  Transactions
    of other accounts stay, also those without an account.
    """
    delivered = newest_records(parsed).withColumnsRenamed({"balance": "new_balance", "update_date": "new_date"})
    both = accounts.join(delivered, "id", "full_outer")
    newer = F.col("new_date").isNotNull() & (F.col("update_date").isNull() | (F.col("new_date") > F.col("update_date")))
    merged = both.select(
        "id", F.when(newer, F.col("new_balance")).otherwise(F.col("balance")).alias("balance"),
        F.when(newer, F.col("new_date")).otherwise(F.col("update_date")).alias("update_date"),
        F.when(newer, F.lit("export")).otherwise(F.lit("ledger")).alias("source"), "pair")
    replaced = merged.where("source = 'export'")
    kept = transactions.join(replaced.select(F.col("id").alias("account_id")), "account_id", "left_anti")
    return merged.drop("pair"), kept.unionByName(paired_transactions(parsed, replaced))


def refresh_summary(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Balance, date, source and all transactions, counted and summed, of every refreshed account."""
    totals = daily_totals(transactions, keep_null_dates=True).groupBy(F.col("account_id").alias("id")).agg(
        F.sum("n_rows").alias("n"), F.sum(F.col("in_cents") + F.col("out_cents")).alias("cents"))
    return accounts.join(totals, "id", "left").select(
        F.col("id").alias("account_id"), to_money(cents_or_null("balance")).alias("balance"), "update_date", "source",
        F.coalesce("n", F.lit(0)).alias("n_transactions"),
        to_money(F.coalesce("cents", F.lit(0).cast("long"))).alias("total_amount"))
