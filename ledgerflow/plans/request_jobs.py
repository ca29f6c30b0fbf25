"""Jobs over scoring requests and delivered CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import output_path
from ledgerflow.sources import csv_lines, requests
from ledgerflow.sources.tables import read_ledger_files, read_requests


def request_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """First schema fault of each distinct scoring request."""
    return requests.schema_check(read_requests(spark, data_dir))


def request_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as one row per transaction, keyed by request id and position."""
    return requests.flatten(read_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 model features of each accepted request."""
    return requests.request_features(read_requests(spark, data_dir))


def ledger_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV export lines; write typed accounts, transactions and a quarantine table.

    Outputs land in <shared>/ledgerflow/ledger_csv_ingest/<run>/{parsed,
    accounts,transactions,quarantine}.  The parsed lines are written once and
    the three tables are derived from that written copy, so the text is
    parsed a single time.
    """
    lines = read_ledger_files(spark, data_dir)
    out = output_path(spark, "ledger_csv_ingest")
    csv_lines.parse_lines(lines).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    csv_lines.typed_accounts(parsed).write.mode("overwrite").parquet(f"{out}/accounts")
    csv_lines.typed_transactions(parsed).write.mode("overwrite").parquet(f"{out}/transactions")
    csv_lines.quarantine(parsed, lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return parsed


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and quarantined lines per file and reason."""
    return csv_lines.ingest_summary(csv_lines.parse_lines(read_ledger_files(spark, data_dir)))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason per distinct request with its first received time and copies."""
    p = requests.with_history_reason(requests.parse_requests(read_requests(spark, data_dir)))
    return p.select("request_id", "received_at", "status", "reason")


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day received and outcome, with resent copies counted."""
    p = request_outcomes(spark, data_dir)
    received = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))
    per_group = p.groupBy(F.to_date(received).alias("received_day"), "reason", "request_id") \
        .agg(F.count(F.lit(1)).alias("copies"))
    return per_group.groupBy("received_day", "reason").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("copies") - 1).alias("resent_copies"))
