"""Daily and period flows maintained from a stream of transactions.

Every micro-batch is summed per (account, day) and appended, keyed by its
batch id, to a table of partial daily sums.  Because sums of sums are the
sums, the current daily flows are the partial table summed again per
(account, day): a row that arrives late for a day already seen simply adds
to that day.  The period grid, which depends on the oldest period of the
whole table, is rebuilt from the compact daily table on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.money import to_money
from ledgerflow.operators.ledger import (
    clean_from_daily, daily_totals, dense_periods, period_totals)
from ledgerflow.sources.tables import TRANSACTIONS_SCHEMA, is_directory


def transaction_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one table; `path` names a Parquet file or folder, read as a file stream."""
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def start_daily_partials(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the query that appends per-batch daily partial sums below out_dir."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merged_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Partial daily sums of every committed batch, summed per (account, day)."""
    parts = spark.read.parquet(out_dir)
    return parts.groupBy("account_id", "date").agg(
        F.sum("in_cents").alias("in_cents"), F.sum("out_cents").alias("out_cents"),
        F.sum("n_rows").alias("n_rows"))


def daily_flows_from(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    clean = clean_from_daily(daily, accounts)
    return clean.select("account_id", "date", to_money("in_cents").alias("inflow"),
                        to_money("out_cents").alias("outflow"),
                        F.col("n_rows").alias("n_transactions"))


def period_flows_from(daily: DataFrame, accounts: DataFrame,
                      config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    grid = dense_periods(period_totals(clean_from_daily(daily, accounts), config), config)
    return grid.select("account_id", "age", "period_end", to_money("in_cents").alias("inflow"),
                       to_money("out_cents").alias("outflow"),
                       F.col("n_rows").alias("n_transactions"))
