"""History lengths, eligibility rules and ledger-integrity reports per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.calendar import days_between
from ledgerflow.functions.money import to_money
from ledgerflow.operators.ledger import (
    account_dim, account_totals, clean_daily, daily_totals, dated_daily)


def account_history(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """First and last clean dates per account and days from the first to U."""
    totals = account_totals(clean_daily(accounts, transactions))
    return totals.select(
        "account_id", "update_date", "first_date", "last_date",
        days_between("update_date", "first_date").alias("history_days"))


def eligible_accounts(accounts: DataFrame, transactions: DataFrame,
                      min_days: int = DEFAULT_CALENDAR.min_history_days) -> DataFrame:
    """Accounts whose update date lies strictly more than min_days after their first clean date."""
    history = account_history(accounts, transactions)
    return history.where(F.col("history_days") > min_days).select("account_id", "history_days")


def eligible_transactions(accounts: DataFrame, transactions: DataFrame,
                          min_days: int = DEFAULT_CALENDAR.min_history_days) -> DataFrame:
    """Every transaction row of an eligible account, unchanged, copies included.

    This is the one operator that keeps raw rows, so it is a semi-join of the
    whole table against the eligible ids.  Adaptive execution broadcasts the id
    list when its measured size allows and otherwise splits the partitions of
    busy accounts (skew join), so no single task receives a hot account whole.
    """
    ids = eligible_accounts(accounts, transactions, min_days).select("account_id")
    return transactions.join(ids, "account_id", "left_semi")


def activity_span(transactions: DataFrame) -> DataFrame:
    """Per account seen in the transactions: first and last dates, their gap and all rows."""
    per = transactions.groupBy("account_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))
    return (per.where(F.col("first_date").isNotNull())
            .select("account_id", "first_date", "last_date",
                    days_between("last_date", "first_date").alias("span_days"), "n_rows"))


def long_history_share(transactions: DataFrame,
                       min_span_days: int = DEFAULT_CALENDAR.explore_min_span_days) -> DataFrame:
    """How many accounts span more than min_span_days, and their truncated share."""
    span = activity_span(transactions)
    counts = span.agg(F.count(F.lit(1)).alias("accounts"),
                      F.count_if(F.col("span_days") > min_span_days).alias("long_accounts"))
    return counts.select(
        "accounts", "long_accounts",
        F.coalesce(F.floor(F.try_divide(100 * F.col("long_accounts"), F.col("accounts"))),
                   F.lit(0)).cast("int").alias("long_percent"))


def eligibility_rule_comparison(accounts: DataFrame, transactions: DataFrame,
                                config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """The training, serving and exploration history rules side by side."""
    h = account_history(accounts, transactions)
    return h.select(
        "account_id", "history_days",
        days_between("last_date", "first_date").alias("span_days"),
        (F.col("history_days") > config.min_history_days).alias("train_rule"),
        (F.col("history_days") > config.serve_min_history_days).alias("serve_rule"),
        (days_between("last_date", "first_date") > config.explore_min_span_days).alias("explore_rule"))


def dormant_accounts(accounts: DataFrame, transactions: DataFrame,
                     config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Accounts whose newest clean transaction is at least one period before U."""
    h = account_history(accounts, transactions)
    gap = days_between("update_date", "last_date")
    return (h.where(gap >= config.period_days)
            .select("account_id", "last_date", gap.alias("days_since_last"),
                    F.floor(gap / config.period_days).cast("int").alias("empty_newest_periods")))


def future_transactions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts with rows dated after their own update date, which flows leave out."""
    future = dated_daily(accounts, transactions).where(F.col("date") > F.col("update_date"))
    return future.groupBy("account_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("date").alias("first_future_date"),
        F.max("date").alias("last_future_date"),
        to_money(F.sum(F.col("in_cents") + F.col("out_cents"))).alias("total_amount"))


def orphan_transactions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transaction accounts missing from the accounts table, with their footprint."""
    daily = daily_totals(transactions, keep_null_dates=True)
    orphans = daily.join(account_dim(accounts).select("account_id"), "account_id", "left_anti")
    return orphans.groupBy("account_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        to_money(F.sum(F.col("in_cents") + F.col("out_cents"))).alias("total_amount"))


def history_validation(accounts: DataFrame, transactions: DataFrame,
                       config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """The serving history rules for every account; the first failing rule is the reason.

    Rules in order: at least one dated transaction ('no_transactions'), none
    after the update date ('future_transaction'), and more than
    serve_min_history_days from the oldest date to U ('short_history').
    """
    per = transactions.groupBy("account_id").agg(
        F.count("date").alias("n_transactions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    joined = account_dim(accounts).join(per, "account_id", "left")
    n = F.coalesce(F.col("n_transactions"), F.lit(0).cast("long"))
    reason = (F.when(n == 0, F.lit("no_transactions"))
              .when(F.col("last_date") > F.col("update_date"), F.lit("future_transaction"))
              .when(days_between("update_date", "first_date") <= config.serve_min_history_days,
                    F.lit("short_history")))
    return joined.select(
        "account_id", n.alias("n_transactions"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"))
