"""Labelled, chronologically split training windows.

Each sample is one eligible account and one label age a: the features are
the six periods a+6 (oldest) .. a+1 (newest), the label is the outflow of
period a, and initial_balance is the balance before period a+6.  Windows
slide one period at a time over the dense grid, so they are plain lead()
offsets and running sums over rows ordered by age within an account.  The
split follows the label's period: the newest `holdout` label ages are test,
the next `holdout` validation, the rest train.  Feature periods of different
splits may overlap, as in any walk-forward split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.calendar import days_between
from ledgerflow.functions.money import cents_or_null, to_double
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from ledgerflow.operators.flows import MONEY_SUMS, period_flow_grid



def sliding_samples(accounts: DataFrame, transactions: DataFrame,
                    config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Every full window of every eligible account, before the activity filter.

    Columns: account_id, label_age, grid_lo, active, 13 features, true_outgoing.
    """
    L = config.lookback
    grid = period_flow_grid(accounts, transactions, config, MONEY_SUMS)
    eligible = grid.where(days_between("update_date", "first_date") > config.min_history_days)
    w = Window.partitionBy("account_id").orderBy("age")
    net = F.col("in_cents") + F.col("out_cents")
    moving = (F.col("in_cents") != 0) | (F.col("out_cents") != 0)
    framed = eligible.select(
        "account_id", F.col("age").alias("label_age"), "grid_lo",
        F.lead("age", L).over(w).alias("oldest_age"),
        *[F.lead("in_cents", L + 1 - k).over(w).alias(f"in_{k}") for k in range(1, L + 1)],
        *[F.lead("out_cents", L + 1 - k).over(w).alias(f"out_{k}") for k in range(1, L + 1)],
        F.col("out_cents").alias("label_cents"),
        (cents_or_null("balance") - F.sum(net).over(w.rowsBetween(Window.unboundedPreceding, L)))
        .alias("opening_cents"),
        F.max(moving.cast("int")).over(w.rowsBetween(Window.currentRow, L)).alias("moving"),
    )
    return framed.where(F.col("oldest_age").isNotNull()).select(
        "account_id", "label_age", "grid_lo", (F.col("moving") == 1).alias("active"),
        *[to_double(f"in_{k}").alias(f"inflow_{k}") for k in range(1, L + 1)],
        *[to_double(f"out_{k}").alias(f"outflow_{k}") for k in range(1, L + 1)],
        to_double("opening_cents").alias("initial_balance"),
        to_double("label_cents").alias(LABEL_COL))


def split_of(label_age, grid_lo, holdout: int):
    r = F.col(label_age) - F.col(grid_lo)
    return (F.when(r < holdout, F.lit("test")).when(r < 2 * holdout, F.lit("val"))
            .otherwise(F.lit("train")))


def training_set(accounts: DataFrame, transactions: DataFrame,
                 config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Active windows of eligible accounts with their split.

    A window is kept when any of its seven periods, the label's included, has
    a non-zero inflow or outflow.
    """
    s = sliding_samples(accounts, transactions, config).where(F.col("active"))
    return s.select("account_id", "label_age",
                    split_of("label_age", "grid_lo", config.holdout).alias("split"),
                    *FEATURE_COLS, LABEL_COL)


def labelled_with_inflow(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Some rows of a training set with the inflow of the label's period as their label.

    The label's period is the newest feature period of the account's next window, so the
    flows need not be summed again.  A next window that the activity filter dropped had no
    inflow.  The newest label age has no next window and must not be among the rows.
    """
    newer = samples.select("account_id", (F.col("label_age") + 1).alias("label_age"), F.col("inflow_6").alias("money_in"))
    return rows.join(newer, ["account_id", "label_age"], "left").withColumn(
        LABEL_COL, F.coalesce("money_in", F.lit(0.0))).drop("money_in")


def split_summary(samples: DataFrame) -> DataFrame:
    """Samples per split and each split's share of all samples, to one decimal."""
    counts = samples.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    total = samples.agg(F.count(F.lit(1))).scalar()
    return counts.select("split", "n_rows",
                         F.bround(100.0 * F.col("n_rows") / total, 1).alias("percent"))


def label_profile(samples: DataFrame) -> DataFrame:
    """Per split: sample count, share of zero labels, mean, smallest and largest label."""
    y = F.col(LABEL_COL)
    return samples.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(y == 0) / F.count(F.lit(1))).alias("zero_share"),
        F.avg(y).alias("mean_label"), F.min(y).alias("min_label"), F.max(y).alias("max_label"))
