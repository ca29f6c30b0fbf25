"""Runnable jobs: each reads the ledger tables from a folder and returns or writes a result.

Every job takes (spark, data_dir); data_dir holds bank_accounts,
bank_transactions, predict_requests and ledger_files as Parquet.  Jobs that
persist tables, models or stream checkpoints write below the session's
spark.checkpoint.dir, the folder the cluster shares.
"""
