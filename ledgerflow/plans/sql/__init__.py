"""DuckDB statements that state what a job returns, used to test the Spark plans.

Each file is named after the job it describes and reads the ledger tables as
views named bank_accounts, bank_transactions, predict_requests and
ledger_files.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text describing job `name`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
