"""Delivered exports merged into the ledger and judged for forecasts.

All file lines below are made up for the test.
"""

import datetime as dt

import pytest

from ledgerflow.operators import exports, history
from ledgerflow.sources import csv_lines
from ledgerflow.sources.tables import LEDGER_FILES_SCHEMA, read_ledger, read_ledger_files

D = dt.date
FILES = {
    "accounts_a.csv": ["id,balance,update_date", "1,10.50,2026-05-01", "2,7.00,2026-05-01", "2,8.00,2026-05-01",
                       "3,,2026-05-01", "4,1,2026-05-99", "5,5.00,2026-05-01"],
    "transactions_a.csv": ["account_id,date,amount", "1,2025-01-01,-5.00", "2,2026-04-01,1.00", "3,2025-06-01,-2.00",
                           "3,2025-06-01,-2.00", "3,2026-04-01,", "9,2025-01-01,1.00"],
    "accounts_b.csv": ["id,balance,update_date", "1,20.00,2026-06-01"],
    "transactions_b.csv": ["account_id,date,amount", "1,2026-06-02,-1.00", "2,2025-01-01,-9.00"],
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, number, line) for name, lines in FILES.items() for number, line in enumerate(lines, 1)]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], LEDGER_FILES_SCHEMA)
    return csv_lines.parse_lines(lines).cache()


def test_newest_record_and_its_own_pair_count(parsed):
    records = exports.newest_records(parsed)
    assert {r.id: (r.balance, r.update_date, r.pair) for r in records.collect()} == {
        1: (20.0, D(2026, 6, 1), "_b.csv"), 2: (8.0, D(2026, 5, 1), "_a.csv"), 3: (None, D(2026, 5, 1), "_a.csv"),
        5: (5.0, D(2026, 5, 1), "_a.csv")}
    transactions = exports.paired_transactions(parsed, records)
    assert sorted((r.account_id, r.amount or 0.0) for r in transactions.collect()) == [
        (1, -1.0), (2, 1.0), (3, -2.0), (3, -2.0), (3, 0.0)]
    judged = history.history_validation(records, transactions).collect()
    assert {r.account_id: (r.n_transactions, r.reason) for r in judged} == {
        1: (1, "future_transaction"), 2: (1, "short_history"), 3: (3, None), 5: (0, "no_transactions")}


def test_newer_exports_replace_accounts_once(spark, parsed):
    accounts = spark.createDataFrame(
        [(1, 1.0, D(2026, 6, 1)), (2, float("nan"), D(2026, 1, 1)), (7, 3.0, D(2026, 1, 1))],
        "id long, balance double, update_date date")
    transactions = spark.createDataFrame(
        [(1, D(2026, 1, 1), 4.0), (2, D(2026, 1, 1), 5.0), (8, D(2026, 1, 1), 6.0), (7, None, float("nan"))],
        "account_id long, date date, amount double")
    new_accounts, new_transactions = exports.refreshed_ledger(accounts, transactions, parsed)
    rows = {r.account_id: r for r in exports.refresh_summary(new_accounts, new_transactions).collect()}
    assert {i: (r.source, r.n_transactions, float(r.total_amount)) for i, r in rows.items()} == {
        1: ("ledger", 1, 4.0), 2: ("export", 1, 1.0), 3: ("export", 3, -4.0), 5: ("export", 0, 0.0), 7: ("ledger", 1, 0.0)}
    assert float(rows[2].balance) == 8.0 and rows[3].balance is None
    assert new_transactions.where("account_id = 8").count() == 1
    again = exports.refreshed_ledger(new_accounts.drop("source"), new_transactions, parsed)
    assert again[0].where("source = 'export'").count() == 0
    for before, after in zip((new_accounts.drop("source"), new_transactions), again):
        assert sorted(map(str, before.collect())) == sorted(map(str, after.select(before.columns).collect()))


def test_delivered_files_leave_the_ledger_whole(spark, sf001):
    accounts, transactions = read_ledger(spark, sf001)
    parsed = csv_lines.parse_lines(read_ledger_files(spark, sf001)).cache()
    new_accounts, new_transactions = exports.refreshed_ledger(accounts, transactions, parsed)
    delivered = exports.newest_records(parsed)
    assert new_accounts.count() == accounts.count() + delivered.count()
    assert new_transactions.count() == transactions.count() + exports.paired_transactions(parsed, delivered).count()
