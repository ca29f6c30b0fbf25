"""Patterns in an account's past: overdrawn spells and payments that return every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import cents_or_null, to_money
from ledgerflow.operators.ledger import account_dim, daily_totals

MIN_MONTHS = 3


def overdraft_history(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every spell of days that an account ended below zero.

    Columns: account_id, start_date, end_date, n_days, lowest_balance, ongoing (the spell
    reaches the update date).  Days run from the first clean transaction, or the update date
    if there is none.  Accounts without a balance have no spells.

    The balance changes only on days with transactions, so one row per such day stands
    for all days up to the next; quiet days are never written out.
    """
    known = account_dim(accounts).select(
        "account_id", "update_date", cents_or_null("balance").alias("closing")).where("closing IS NOT NULL")
    daily = daily_totals(transactions).select(
        F.col("account_id").alias("owner"), "date", (F.col("in_cents") + F.col("out_cents")).alias("net"))
    days = known.join(daily, (F.col("owner") == F.col("account_id")) & (F.col("date") <= F.col("update_date")), "left")
    days = days.select("account_id", "update_date", "closing", F.coalesce("date", "update_date").alias("date"),
                       F.coalesce("net", F.lit(0).cast("long")).alias("net"))
    by_day = Window.partitionBy("account_id").orderBy("date")
    later = F.coalesce(F.sum("net").over(by_day.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    balances = days.select(
        "account_id", "update_date", "date", (F.col("closing") - later).alias("balance"),
        F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), "update_date").alias("until"))
    # Days in credit number the spells between them.
    spell = F.count_if(F.col("balance") >= 0).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return balances.withColumn("spell", spell).where("balance < 0").groupBy("account_id", "spell", "update_date").agg(
        F.min("date").alias("start_date"), F.max("until").alias("end_date"), F.min("balance").alias("lowest")).select(
        "account_id", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("n_days"),
        to_money("lowest").alias("lowest_balance"), (F.col("end_date") == F.col("update_date")).alias("ongoing"))


def _month(date: str) -> Column:
    """Calendar months since year 0, so that December and January are successive."""
    return F.year(date) * 12 + F.month(date)


def recurring_payments(accounts: DataFrame, transactions: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Runs of at least min_months successive months that each hold a clean transaction of one amount.

    Columns: account_id, amount, first_date, last_date, n_months, n_payments, ongoing (the
    last payment lies in the update date's month or the one before).  Amounts are compared
    in cents and with their sign; zero, null and NaN never recur.

    Equal payments of a day are counted before anything is sorted by account, so that the
    copies and the routine of a busy account shrink first.
    """
    cents = cents_or_null("amount")
    daily = transactions.where(F.col("date").isNotNull() & (cents != 0)).groupBy(
        "account_id", "date", cents.alias("cents")).agg(F.count("date").alias("n"))
    clean = daily.join(account_dim(accounts).drop("balance"), "account_id").where("date <= update_date")
    months = clean.groupBy("account_id", "update_date", "cents", _month("date").alias("month")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n"))
    # Within a run, months and their numbers rise together.
    number = F.row_number().over(Window.partitionBy("account_id", "cents").orderBy("month"))
    return months.withColumn("run", F.col("month") - number).groupBy("account_id", "update_date", "cents", "run").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("month").cast("int").alias("n_months"), F.sum("n").alias("n_payments")).where(
        F.col("n_months") >= min_months).select(
        "account_id", to_money("cents").alias("amount"), "first_date", "last_date", "n_months", "n_payments",
        (_month("last_date") >= _month("update_date") - 1).alias("ongoing"))
