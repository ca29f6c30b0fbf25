"""The 13 model features of an account: six periods of flows and the balance before them.

Feature order, oldest period first: inflow_1 .. inflow_6, outflow_1 ..
outflow_6, initial_balance.  Period k (1 oldest, 6 newest) sits at age
base + 6 - k, where base is 0 on the default calendar and the newest
occupied age of the table on the trimmed calendar.  Older flows are folded
into initial_balance, so the features describe the balance path exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.money import cents_or_null, to_double
from ledgerflow.operators.ledger import clean_daily, with_age

LOOKBACK = DEFAULT_CALENDAR.lookback
INFLOW_COLS = [f"inflow_{k}" for k in range(1, LOOKBACK + 1)]
OUTFLOW_COLS = [f"outflow_{k}" for k in range(1, LOOKBACK + 1)]
FEATURE_COLS = INFLOW_COLS + OUTFLOW_COLS + ["initial_balance"]
LABEL_COL = "true_outgoing"


def _sum_at(age_col: Column, target: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(age_col == target, F.col(value))), F.lit(0).cast("long"))


def inference_features(accounts: DataFrame, transactions: DataFrame,
                       config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Features of every account with a clean transaction; no history or activity filter.

    One aggregation per account over its clean daily sums: conditional sums
    pick the six newest periods and the fold of everything else.
    """
    aged = with_age(clean_daily(accounts, transactions), config)
    # The subquery asks for the columns that the features need, so that both share one shuffle and scan.
    base = aged.agg(F.struct(F.min("age").alias("newest"), F.sum("in_cents"), F.sum("out_cents"), F.count("balance"))) \
        .scalar().getField("newest") if config.trim else F.lit(0)
    L = config.lookback
    age = F.col("age")
    aggs = []
    for k in range(1, L + 1):
        aggs.append(_sum_at(age, base + (L - k), "in_cents").alias(f"in_{k}"))
    for k in range(1, L + 1):
        aggs.append(_sum_at(age, base + (L - k), "out_cents").alias(f"out_{k}"))
    aggs.append(F.sum(F.when(age <= base + (L - 1), F.col("in_cents") + F.col("out_cents"))
                      .otherwise(F.lit(0).cast("long"))).alias("recent_net"))
    per = aged.groupBy("account_id", "balance").agg(*aggs)
    return per.select(
        "account_id",
        *[to_double(f"in_{k}").alias(f"inflow_{k}") for k in range(1, L + 1)],
        *[to_double(f"out_{k}").alias(f"outflow_{k}") for k in range(1, L + 1)],
        to_double(cents_or_null("balance") - F.col("recent_net")).alias("initial_balance"))
