"""The shared first stages of every ledger plan.

Transactions have no key and one account may hold a third of all rows, so no
plan shuffles raw transactions by account.  They are first summed per
(account, day) with map-side partial aggregation: the shuffle is keyed by
account and day, which spreads a busy account over many tasks, and after it
an account holds at most one row per calendar day.  Only that daily table is
joined to the accounts and re-partitioned by account.

"Clean" transactions are rows whose account is in the accounts table and
whose date is known and not after that account's update date; every copy
counts, and a null or NaN amount counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.calendar import period_age, period_end
from ledgerflow.functions.money import cents, negative_part, positive_part

FLOW_SUMS = ("in_cents", "out_cents", "n_rows")


def account_dim(accounts: DataFrame) -> DataFrame:
    """Accounts keyed like transactions: account_id, balance, update_date."""
    return accounts.select(F.col("id").alias("account_id"), "balance", "update_date")


def daily_totals(transactions: DataFrame, keep_null_dates: bool = False) -> DataFrame:
    """Per account and day: cents in, cents out and row count, never netted.

    With keep_null_dates, rows without a date form their own group per account
    (date null), so row counts cover every row of the table.
    """
    tx = transactions if keep_null_dates else transactions.where(F.col("date").isNotNull())
    signed = tx.select("account_id", "date", cents("amount").alias("c"))
    return signed.groupBy("account_id", "date").agg(
        F.sum(positive_part(F.col("c"))).alias("in_cents"),
        F.sum(negative_part(F.col("c"))).alias("out_cents"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def join_accounts(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Dated daily totals joined to their account, hash-partitioned by account_id.

    After a sort-merge join the repartition is a no-op that Spark removes;
    after a broadcast join it is the one shuffle of the compact daily table.
    Every later per-account aggregation, grid and window then runs without
    another exchange.
    """
    dated = daily.where(F.col("date").isNotNull())
    return dated.join(account_dim(accounts), "account_id").repartition("account_id")


def clean_from_daily(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean daily totals from already summed (account, day) rows."""
    return join_accounts(daily, accounts).where(F.col("date") <= F.col("update_date"))


def dated_daily(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Daily totals of dated rows joined to their account, future days included."""
    return join_accounts(daily_totals(transactions), accounts)


def clean_daily(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Daily totals of clean transactions, with each account's balance and U."""
    return dated_daily(accounts, transactions).where(F.col("date") <= F.col("update_date"))


def with_age(daily: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    return daily.withColumn("age", period_age("update_date", "date", config))


def period_totals(daily: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Sparse period sums: one row per account and occupied age."""
    return (with_age(daily, config)
            .groupBy("account_id", "balance", "update_date", "age")
            .agg(F.sum("in_cents").alias("in_cents"),
                 F.sum("out_cents").alias("out_cents"),
                 F.sum("n_rows").alias("n_rows"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def age_bounds(periods: DataFrame, config: FlowConfig = DEFAULT_CALENDAR,
               measures: tuple[str, ...] = FLOW_SUMS) -> tuple[Column, Column]:
    """Lowest and highest age of the shared grid, as lazy scalar subqueries.

    The highest is the oldest occupied age of the whole table.  The lowest is
    0, or with config.trim the newest occupied age of the table.  The
    subquery aggregates the same measures as the main plan, so both plans are
    identical up to the account shuffle and adaptive execution reuses that
    shuffle instead of scanning the transactions a second time.
    """
    bounds = periods.agg(F.struct(
        F.min("age").alias("lo"), F.max("age").alias("hi"),
        *[F.sum(k).alias(k) for k in measures],
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("balance").alias("balances"), F.min("update_date").alias("anchor"),
    )).scalar()
    lo = bounds.getField("lo") if config.trim else F.lit(0)
    return lo, bounds.getField("hi")


def dense_periods(periods: DataFrame, config: FlowConfig = DEFAULT_CALENDAR,
                  measures: tuple[str, ...] = FLOW_SUMS) -> DataFrame:
    """Zero-filled period grid: one row per account and age lo..hi.

    The sparse sums of one account (at most one entry per occupied period, a
    number bounded by the calendar, not by the row count) become a map; the
    grid is generated from a sequence and looked up in it, so filling gaps
    needs no extra join or shuffle.  Columns: account_id, balance,
    update_date, first_date, last_date, grid_lo, age, period_end and the
    requested measures (in_cents, out_cents, n_rows by default).
    """
    lo, hi = age_bounds(periods, config, measures)
    per_account = periods.groupBy("account_id", "balance", "update_date").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "age", F.struct(*measures)))).alias("cells"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    grid = per_account.select(
        "account_id", "balance", "update_date", "first_date", "last_date",
        lo.alias("grid_lo"), F.explode(F.sequence(lo, hi)).alias("age"), "cells")
    cell = F.try_element_at(F.col("cells"), F.col("age"))
    return grid.select(
        "account_id", "balance", "update_date", "first_date", "last_date", "grid_lo", "age",
        period_end("update_date", "age", config).alias("period_end"),
        *[F.coalesce(cell.getField(k), F.lit(0).cast("long")).alias(k) for k in measures],
    )


def account_totals(daily: DataFrame) -> DataFrame:
    """Per account: clean sums over all days and first and last clean dates."""
    return daily.groupBy("account_id", "balance", "update_date").agg(
        F.sum("in_cents").alias("in_cents"),
        F.sum("out_cents").alias("out_cents"),
        F.sum("n_rows").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
