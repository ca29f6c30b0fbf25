"""Forecasting jobs: every account of the ledger, or every scoring request."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, cents_or_null, to_money
from ledgerflow.models import boosting
from ledgerflow.models.regressors import PREDICTION
from ledgerflow.models.store import name_for, save_model
from ledgerflow.operators import features, samples
from ledgerflow.operators.features import LABEL_COL
from ledgerflow.operators.ledger import account_dim
from ledgerflow.operators.ranking import numbered
from ledgerflow.plans.model_jobs import chosen_settings, forecaster, splits
from ledgerflow.session import output_path
from ledgerflow.sources import requests
from ledgerflow.sources.tables import read_accounts, read_ledger, read_requests


def forecast_accounts(model: PipelineModel, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Next-period outflow of every account with a clean transaction, unclipped."""
    feats = features.inference_features(accounts, transactions)
    return model.transform(feats).select("account_id", F.col(PREDICTION).alias("predicted_amount"))


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every account with the saved model, loaded once, and write the forecasts."""
    model = forecaster(spark, data_dir)
    out = output_path(spark, "batch_forecast")
    forecast_accounts(model, *read_ledger(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_parsed(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Status, reason and forecast of distinct parsed requests.

    Columns: request_id, received_at, status, reason, predicted_amount.
    """
    judged = requests.with_history_reason(parsed)
    accepted = requests.features_of(judged.where(F.col("reason").isNull()), keep=("received_at",))
    scored = model.transform(accepted).select(
        "request_id", "received_at", F.lit("accepted").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.col(PREDICTION).alias("predicted_amount"))
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "status", "reason",
        F.lit(None).cast("double").alias("predicted_amount"))
    return scored.unionByName(rejected)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and forecast every distinct request; write accepted and rejected tables.

    Requests are scored once into <shared>/ledgerflow/score_requests/<run>/all,
    and the accepted and rejected tables are split from that written copy.
    """
    model = forecaster(spark, data_dir)
    parsed = requests.distinct_requests(read_requests(spark, data_dir))
    out = output_path(spark, "score_requests")
    score_parsed(model, parsed).write.mode("overwrite").parquet(f"{out}/all")
    scored = spark.read.parquet(f"{out}/all")
    for status in ("accepted", "rejected"):
        scored.where(F.col("status") == status).write.mode("overwrite").parquet(f"{out}/{status}")
    tables = [spark.read.parquet(f"{out}/{s}") for s in ("accepted", "rejected")]
    return tables[0].unionByName(tables[1]).select("request_id", "status", "reason",
                                                   "predicted_amount")


def account_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose forecast outflow exceeds their closing balance, with the amount missing.

    An account without a balance cannot be judged and is left out.
    """
    balance = F.col("balance").cast(MONEY)
    accounts = read_accounts(spark, data_dir).where("balance IS NOT NULL AND NOT isnan(balance)").select(
        F.col("id").alias("account_id"), "update_date", balance.alias("balance"))
    shortfall = -F.col("predicted_amount") - F.col("balance").cast("double")
    return accounts.join(batch_forecast(spark, data_dir), "account_id").withColumn(
        "shortfall", shortfall).where("shortfall > 0").select(
        "account_id", "update_date", "balance", "predicted_amount", "shortfall")


def value_at_share(values: DataFrame, column: str, share: Decimal) -> float | None:
    """The smallest value such that at least this share of all values are no larger; null without values."""
    rank = math.ceil(share * values.count())
    found = numbered(values.select(column), [column]).where(F.col("place") == max(rank, 1)).first()
    return found[0] if found else None


def balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance one period ahead, from its expected money in and money out.

    The inflow model takes the forecaster's settings and features; its label is the
    account's inflow of the label's period.  It is saved under its own name.
    """
    accounts, transactions = read_ledger(spark, data_dir)
    parts = splits(spark, data_dir)
    settings, outflows = chosen_settings(spark, data_dir, parts), batch_forecast(spark, data_dir)
    model = boosting.boost(settings, samples.labelled_with_inflow(parts["train"], parts["all"])).model
    save_model(spark, model, name_for("inflow_forecaster", data_dir))
    balance = to_money(cents_or_null("balance"))
    return account_dim(accounts).select("account_id", "update_date", balance.alias("balance")).join(
        forecast_accounts(model, accounts, transactions).withColumnRenamed("predicted_amount", "predicted_inflow"), "account_id") \
        .join(outflows.withColumnRenamed("predicted_amount", "predicted_outflow"), "account_id").withColumn(
        "predicted_balance", F.col("balance").cast("double") + F.col("predicted_inflow") + F.col("predicted_outflow"))


def prediction_intervals(spark: SparkSession, data_dir: str, lower: Decimal = Decimal("0.1"),
                         upper: Decimal = Decimal("0.9")) -> DataFrame:
    """Every account's forecast with bounds from the saved model's errors on the validation split."""
    parts = splits(spark, data_dir)
    model, val = forecaster(spark, data_dir, parts), parts["val"]
    errors = model.transform(val).select((F.col(LABEL_COL) - F.col(PREDICTION)).alias("error"))
    bounds = {name: value_at_share(errors, "error", share) for name, share in (("lower", lower), ("upper", upper))}
    return batch_forecast(spark, data_dir).select(
        "account_id", "predicted_amount",
        *[(F.col("predicted_amount") + F.lit(bound).cast("double")).alias(f"{name}_amount")
          for name, bound in bounds.items()],
        F.lit(val.count()).cast("long").alias("n_residuals"))
