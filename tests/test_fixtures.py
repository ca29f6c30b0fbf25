"""Small hand-built ledgers with known answers, on both calendars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import LEFT_CLOSED_CALENDAR
from ledgerflow.operators import features, flows, history, samples
from ledgerflow.sources.tables import ACCOUNTS_SCHEMA, TRANSACTIONS_SCHEMA

D = dt.date


def ledger(spark, accounts, transactions):
    return (spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
            spark.createDataFrame(transactions, TRANSACTIONS_SCHEMA))


@pytest.fixture
def two_accounts(spark):
    return ledger(spark, [(0, 13.0, D(2021, 8, 2)), (1, 10.0, D(2021, 8, 2))],
                  [(0, D(2020, 11, 2), 200.0), (0, D(2021, 2, 2), -100.0),
                   (1, D(2021, 6, 2), 300.0), (1, D(2021, 7, 2), -200.0)])


@pytest.fixture
def regular_spender(spark):
    days = [D(2020, m, d) for m in range(1, 10) for d in (5, 17, 26)]
    return ledger(spark, [(7, 10000.0, D(2020, 11, 3))], [(7, day, -100.0) for day in days])


def test_only_long_history_is_eligible(two_accounts):
    acc, tx = two_accounts
    assert [r.account_id for r in history.eligible_accounts(acc, tx).collect()] == [0]
    kept = history.eligible_transactions(acc, tx).collect()
    assert sorted(r.amount for r in kept) == [-100.0, 200.0]


def test_two_accounts_history_and_initial_balance(two_accounts):
    acc, tx = two_accounts
    h = {r.account_id: r.history_days for r in history.account_history(acc, tx).collect()}
    assert h == {0: 273, 1: 61}
    init = {r.account_id: float(r.initial_balance) for r in flows.initial_balance(acc, tx).collect()}
    assert init == {0: -87.0, 1: -90.0}


def test_two_accounts_oldest_window(two_accounts):
    acc, tx = two_accounts
    rows = samples.training_set(acc, tx).orderBy(F.col("label_age").desc()).collect()
    oldest = rows[0]
    assert oldest.account_id == 0 and oldest.label_age == 3
    assert [oldest[f"inflow_{k}"] for k in range(1, 7)] == [200, 0, 0, 0, 0, 0]
    assert [oldest[f"outflow_{k}"] for k in range(1, 7)] == [0, 0, 0, -100, 0, 0]
    assert oldest.initial_balance == -87.0 and oldest.true_outgoing == 0.0


def test_regular_spender_features_default(regular_spender):
    acc, tx = regular_spender
    r = features.inference_features(acc, tx).collect()[0]
    assert [r[f"outflow_{k}"] for k in range(1, 7)] == [-300, -300, -300, -200, -300, 0]
    assert all(r[f"inflow_{k}"] == 0 for k in range(1, 7))
    assert r.initial_balance == 11400.0


def test_regular_spender_features_left_closed(regular_spender):
    acc, tx = regular_spender
    r = features.inference_features(acc, tx, LEFT_CLOSED_CALENDAR).collect()[0]
    assert [r[f"outflow_{k}"] for k in range(1, 7)] == [-300, -300, -300, -200, -300, -300]
    assert r.initial_balance == 11700.0


def ramp(spark, accounts=(1, 2)):
    """Two identical accounts; oldest first, inflows 1..12 and outflows -1..-11, -13."""
    u = D(2022, 1, 1)
    outs = [-k for k in range(1, 12)] + [-13]
    txs = []
    for a in accounts:
        for i in range(12):
            day = u - dt.timedelta(days=30 * (11 - i) + 5)
            txs += [(a, day, float(i + 1)), (a, day, float(outs[i]))]
    return ledger(spark, [(a, 99.0, u) for a in accounts], txs)


def test_ramp_split_sizes_and_labels(spark):
    acc, tx = ramp(spark)
    rows = samples.training_set(acc, tx).collect()
    by_split = {}
    for r in rows:
        by_split.setdefault(r.split, []).append(r)
    assert {k: len(v) for k, v in by_split.items()} == {"train": 4, "val": 4, "test": 4}
    labels = {k: sorted({r.true_outgoing for r in v}) for k, v in by_split.items()}
    assert labels == {"train": [-8.0, -7.0], "val": [-10.0, -9.0], "test": [-13.0, -11.0]}
    assert {r.initial_balance for r in rows if r.label_age == 5} == {100.0}


def test_ramp_balance_rolls_forward(spark):
    acc, tx = ramp(spark, accounts=(1,))
    rows = {r.label_age: r for r in samples.training_set(acc, tx).collect()}
    for a in range(0, 5):
        older, newer = rows[a + 1], rows[a]
        assert newer.initial_balance == pytest.approx(
            older.initial_balance + older.inflow_1 + older.outflow_1)
    newest = rows[0]
    closing = newest.initial_balance + sum(newest[f"inflow_{k}"] + newest[f"outflow_{k}"]
                                           for k in range(1, 7)) + 12 + newest.true_outgoing
    assert closing == pytest.approx(99.0)


def test_period_edges_both_calendars(spark):
    u = D(2021, 7, 2)
    acc, tx = ledger(spark, [(5, 0.0, u)],
                     [(5, u - dt.timedelta(days=d), 1.0) for d in (0, 29, 30, 31)])
    aged = flows.period_flows(acc, tx).where(F.col("n_transactions") > 0).collect()
    assert sorted((r.age, r.n_transactions) for r in aged) == [(0, 2), (1, 2)]
    left = flows.period_flows(acc, tx, LEFT_CLOSED_CALENDAR).where(F.col("n_transactions") > 0)
    assert sorted((r.age, r.n_transactions) for r in left.collect()) == [(-1, 1), (0, 2), (1, 1)]


def test_sign_split_and_missing_amounts(spark):
    u = D(2021, 7, 2)
    acc, tx = ledger(spark, [(3, 0.0, u)],
                     [(3, u, 50.0), (3, u, -50.0), (3, u, 0.0), (3, u, None), (3, u, float("nan"))])
    r = flows.daily_flows(acc, tx).collect()[0]
    assert (float(r.inflow), float(r.outflow), r.n_transactions) == (50.0, -50.0, 5)
    window = samples.sliding_samples(acc, tx).collect()
    assert all(not w.active for w in window) or window == []


def test_future_and_orphan_rows_stay_out(spark):
    u = D(2021, 7, 2)
    acc, tx = ledger(spark, [(1, 10.0, u), (2, 5.0, u)],
                     [(1, u - dt.timedelta(days=3), -4.0), (1, u + dt.timedelta(days=2), -7.0),
                      (9, u, 3.0)])
    assert [(r.account_id, float(r.total_outflow)) for r in flows.flow_totals(acc, tx).collect()] == [(1, -4.0)]
    fut = history.future_transactions(acc, tx).collect()
    assert [(r.account_id, r.n_rows, float(r.total_amount)) for r in fut] == [(1, 1, -7.0)]
    reasons = {r.account_id: r.reason for r in history.history_validation(acc, tx).collect()}
    assert reasons == {1: "future_transaction", 2: "no_transactions"}


def test_history_rule_boundaries(spark):
    u = D(2021, 7, 2)
    accounts = [(d, 0.0, u) for d in (180, 181, 183, 184)]
    txs = [(d, u - dt.timedelta(days=d), -1.0) for d in (180, 181, 183, 184)]
    acc, tx = ledger(spark, accounts, txs)
    rules = {r.account_id: (r.train_rule, r.serve_rule)
             for r in history.eligibility_rule_comparison(acc, tx).collect()}
    assert rules == {180: (False, False), 181: (True, False), 183: (True, False), 184: (True, True)}
