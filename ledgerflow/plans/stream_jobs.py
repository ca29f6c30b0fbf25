"""Streaming jobs run to completion over the tables of a ledger folder.

Each job starts its query with an available-now trigger, waits for it to
drain the input, and returns the merged output.  Checkpoints and outputs
live below the shared folder; pass the same `run` folder to resume a
stopped query from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.model_jobs import forecaster
from ledgerflow.session import output_path
from ledgerflow.sources.tables import read_accounts, table_path
from ledgerflow.streaming import flows, requests


def run_folder(spark: SparkSession, name: str, run: str | None) -> str:
    return run or output_path(spark, name)


def daily_flows_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Daily flows maintained from bank_transactions read as a checkpointed stream."""
    base = run_folder(spark, "daily_flows_stream", run)
    q = flows.start_daily_partials(
        flows.transaction_stream(spark, table_path(data_dir, "bank_transactions")),
        f"{base}/partials", f"{base}/checkpoint")
    q.awaitTermination()
    return flows.daily_flows_from(flows.merged_daily(spark, f"{base}/partials"),
                                  read_accounts(spark, data_dir))


def period_flows_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Period flows maintained from bank_transactions read as a checkpointed stream."""
    base = run_folder(spark, "period_flows_stream", run)
    q = flows.start_daily_partials(
        flows.transaction_stream(spark, table_path(data_dir, "bank_transactions")),
        f"{base}/partials", f"{base}/checkpoint")
    q.awaitTermination()
    periods = flows.period_flows_from(flows.merged_daily(spark, f"{base}/partials"),
                                      read_accounts(spark, data_dir))
    periods.write.mode("overwrite").parquet(f"{base}/periods")
    return spark.read.schema(periods.schema).parquet(f"{base}/periods")


def score_requests_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Scores of predict_requests read as a checkpointed stream, one row per request."""
    base = run_folder(spark, "score_requests_stream", run)
    model = forecaster(spark, data_dir)
    q = requests.start_scoring(
        requests.request_stream(spark, table_path(data_dir, "predict_requests")), model,
        f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return requests.scored_output(spark, f"{base}/out")
