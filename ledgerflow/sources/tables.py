"""Declared schemas and readers for the four ledger tables.

Tables are read with explicit schemas so that a drifted file fails loudly
instead of silently changing types, and so that Spark prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("update_date", T.DateType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LEDGER_FILES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "bank_accounts": ACCOUNTS_SCHEMA,
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "predict_requests": REQUESTS_SCHEMA,
    "ledger_files": LEDGER_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether path is a folder on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table from data_dir with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_files")


def read_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accounts and transactions tables, in that order."""
    return read_accounts(spark, data_dir), read_transactions(spark, data_dir)
