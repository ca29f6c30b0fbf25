"""Daily and period flows, balances and the conservation checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.calendar import period_end
from ledgerflow.functions.money import cents_or_null, to_money
from ledgerflow.operators.ledger import (
    FLOW_SUMS, account_totals, clean_daily, dense_periods, period_totals, with_age)


def daily_flows(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Clean money in and money out per account and day, never netted."""
    d = clean_daily(accounts, transactions)
    return d.select("account_id", "date", to_money("in_cents").alias("inflow"),
                    to_money("out_cents").alias("outflow"),
                    F.col("n_rows").alias("n_transactions"))


MONEY_SUMS = ("in_cents", "out_cents")


def period_flow_grid(accounts: DataFrame, transactions: DataFrame,
                     config: FlowConfig = DEFAULT_CALENDAR,
                     measures: tuple[str, ...] = FLOW_SUMS) -> DataFrame:
    """Dense period grid in cents (see ledger.dense_periods)."""
    return dense_periods(period_totals(clean_daily(accounts, transactions), config), config,
                         measures)


def period_flows(accounts: DataFrame, transactions: DataFrame,
                 config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Tumbling period inflow and outflow per account on the shared, zero-filled age grid."""
    g = period_flow_grid(accounts, transactions, config)
    return g.select("account_id", "age", "period_end", to_money("in_cents").alias("inflow"),
                    to_money("out_cents").alias("outflow"),
                    F.col("n_rows").alias("n_transactions"))


def period_calendar(accounts: DataFrame, transactions: DataFrame,
                    config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """The periods of each update date in use, newest first, back to the table's oldest age.

    Ages are first reduced to one row per update date; the table-wide bounds come from those few rows.
    """
    ages = with_age(clean_daily(accounts, transactions), config).groupBy("update_date").agg(
        F.min("age").alias("lo"), F.max("age").alias("hi"))
    everywhere = Window.partitionBy()
    lo = F.min("lo").over(everywhere) if config.trim else F.lit(0)
    cal = ages.select("update_date", lo.alias("lo"), F.max("hi").over(everywhere).alias("hi")).select(
        "update_date", F.explode(F.sequence("lo", "hi")).alias("age"))
    end = period_end("update_date", "age", config)
    start_offset = config.period_days - 1 + config.edge_shift
    return cal.select("update_date", "age",
                      F.date_sub(end, start_offset).alias("period_start"),
                      F.date_sub(end, config.edge_shift).alias("period_end"))


def flow_totals(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Total clean money in and out per account and the net of the two."""
    t = account_totals(clean_daily(accounts, transactions))
    return t.select("account_id", to_money("in_cents").alias("total_inflow"),
                    to_money("out_cents").alias("total_outflow"),
                    to_money(F.col("in_cents") + F.col("out_cents")).alias("net"))


def initial_balance(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Closing balance rewound through every clean transaction: the balance before the oldest."""
    t = account_totals(clean_daily(accounts, transactions))
    bal = cents_or_null("balance")
    return t.select("account_id", to_money(bal).alias("balance"),
                    to_money(bal - F.col("in_cents") - F.col("out_cents")).alias("initial_balance"))


def flow_matrix(accounts: DataFrame, transactions: DataFrame, ages: int = 12,
                config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Account-by-age matrix of the newest periods: inflow_age_k and outflow_age_k.

    A bounded pivot written as conditional sums, one pass per account with no
    pivot-value discovery job.
    """
    p = period_totals(clean_daily(accounts, transactions), config)
    zero = F.lit(0).cast("long")
    cols = []
    for kind, src in (("inflow", "in_cents"), ("outflow", "out_cents")):
        for k in range(ages):
            cols.append(to_money(F.coalesce(F.sum(F.when(F.col("age") == k, F.col(src))), zero))
                        .alias(f"{kind}_age_{k}"))
    return p.groupBy("account_id").agg(*cols)


def running_balance(accounts: DataFrame, transactions: DataFrame,
                    config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Opening and closing balance of every period, rolled back from the closing balance.

    The grid is dense, so a running sum over rows ordered by age is a running
    sum over periods from the newest: opening = balance - sum(net, ages <= age).
    """
    g = period_flow_grid(accounts, transactions, config, MONEY_SUMS)
    net = F.col("in_cents") + F.col("out_cents")
    w = (Window.partitionBy("account_id").orderBy("age")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opening = cents_or_null("balance") - F.sum(net).over(w)
    return (g.select("account_id", "age", "period_end", net.alias("net_cents"),
                     opening.alias("opening_cents"))
            .select("account_id", "age", "period_end", to_money("net_cents").alias("net"),
                    to_money("opening_cents").alias("opening_balance"),
                    to_money(F.col("opening_cents") + F.col("net_cents")).alias("closing_balance")))


def flow_conservation_check(accounts: DataFrame, transactions: DataFrame,
                            config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Per account, period sums against the direct sums of its clean transactions."""
    direct = account_totals(clean_daily(accounts, transactions)).select(
        "account_id", F.col("in_cents").alias("tx_in"), F.col("out_cents").alias("tx_out"))
    grid = period_flow_grid(accounts, transactions, config, MONEY_SUMS).groupBy("account_id").agg(
        F.sum("in_cents").alias("p_in"), F.sum("out_cents").alias("p_out"))
    j = direct.join(grid, "account_id", "left")
    return j.select(
        "account_id", to_money("tx_in").alias("transaction_inflow"),
        to_money("tx_out").alias("transaction_outflow"),
        to_money("p_in").alias("period_inflow"), to_money("p_out").alias("period_outflow"),
        F.coalesce((F.col("tx_in") == F.col("p_in")) & (F.col("tx_out") == F.col("p_out")),
                   F.lit(False)).alias("conserved"))


def balance_reconciliation(accounts: DataFrame, transactions: DataFrame,
                           config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Per account, initial balance plus all period flows against the closing balance."""
    init = initial_balance(accounts, transactions).where(F.col("balance").isNotNull())
    grid = period_flow_grid(accounts, transactions, config, MONEY_SUMS).groupBy(
        "account_id").agg(F.sum(F.col("in_cents") + F.col("out_cents")).alias("net_cents"))
    j = init.join(grid, "account_id", "left")
    rebuilt = F.col("initial_balance") + to_money("net_cents")
    return j.select(
        "account_id", "balance", "initial_balance", to_money("net_cents").alias("flows_net"),
        rebuilt.cast("decimal(18,2)").alias("rebuilt_balance"),
        F.coalesce(rebuilt == F.col("balance"), F.lit(False)).alias("reconciled"))
