"""CSV export lines parsed into typed records; every line below is made up for the test."""

import datetime as dt

from ledgerflow.sources import csv_lines
from ledgerflow.sources.tables import LEDGER_FILES_SCHEMA

LINES = [
    ("accounts_a.csv", 1, "\ufeffid,balance,update_date", None),
    ("accounts_a.csv", 2, "11,100.50,2026-06-30", "ok"),
    ("accounts_a.csv", 3, "12,,2026-06-30", "ok"),
    ("accounts_a.csv", 4, "13,5,30/06/2026", "bad_date"),
    ("transactions_a.csv", 1, "account_id,date,amount\r", None),
    ("transactions_a.csv", 2, "11,2026-06-01,-3.20\r", "ok"),
    ("transactions_a.csv", 3, ' 11 , 2026-06-02 , "7.5" ', "ok"),
    ("transactions_a.csv", 4, '11,2026-06-03,"-16,51"', "bad_number"),
    ("transactions_a.csv", 5, "11,2026-06-04,-1.00,EUR", "field_count"),
    ("transactions_a.csv", 6, "x11,2026-06-04,-1.00", "bad_id"),
    ("transactions_a.csv", 7, "11,2026-02-30,-1.00", "bad_date"),
    ("transactions_a.csv", 8, "", None),
    ("transactions_a.csv", 9, "account_id,date,amount", None),
    ("transactions_a.csv", 10, "11,2026-06-05,", "ok"),
    ("transactions_a.csv", 11, "11,2026-06-05,", "ok"),
    ("transactions_a.csv", 12, " account_id,date,amount ", "bad_id"),
    ("transactions_a.csv", 13, '11,2026-06-03,"-16', "bad_number"),
    ("transactions_a.csv", 14, '11,2026-06-03,"-16,5', "bad_number"),
]


def parsed(spark):
    rows = [(1000 + i, f, n, line) for i, (f, n, line, _) in enumerate(LINES)]
    return csv_lines.parse_lines(spark.createDataFrame(rows, LEDGER_FILES_SCHEMA))


def test_reasons_and_skips(spark):
    got = {r.line_id: r.reject_reason or "ok" for r in parsed(spark).collect()}
    want = {1000 + i: reason for i, (_, _, _, reason) in enumerate(LINES) if reason}
    assert got == want


def test_typed_values(spark):
    p = parsed(spark)
    accounts = {r.id: r for r in csv_lines.typed_accounts(p).collect()}
    assert float(accounts[11].balance) == 100.5 and accounts[12].balance is None
    assert accounts[11].update_date == dt.date(2026, 6, 30)
    tx = sorted(csv_lines.typed_transactions(p).collect(), key=lambda r: (r.date, str(r.amount)))
    assert [None if r.amount is None else float(r.amount) for r in tx] == [-3.2, 7.5, None, None]


def test_summary_counts_lines(spark):
    s = {(r.file_name, r.reject_reason): r.lines for r in csv_lines.ingest_summary(parsed(spark)).collect()}
    assert s[("transactions_a.csv", None)] == 4 and s[("accounts_a.csv", None)] == 2
