"""Laws between jobs, checked on the table copy with nulls, copies and repeated keys."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import flows, history, profiling, samples
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from ledgerflow.sources.tables import read_ledger


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_ledger(spark, odd)


def test_running_balance_laws(tables):
    acc, tx = tables
    rb = flows.running_balance(acc, tx).where(F.col("opening_balance").isNotNull()).cache()
    top = rb.where("age = 0").join(flows.initial_balance(acc, tx), "account_id")
    assert top.where("closing_balance <> balance").count() == 0
    nxt = rb.alias("a").join(rb.alias("b"), (F.col("a.account_id") == F.col("b.account_id"))
                             & (F.col("b.age") == F.col("a.age") + 1))
    assert nxt.where("a.opening_balance <> b.closing_balance").count() == 0
    oldest = rb.groupBy("account_id").agg(F.max("age").alias("age")).join(rb, ["account_id", "age"])
    init = flows.initial_balance(acc, tx).select("account_id", "initial_balance")
    assert oldest.join(init, "account_id").where("opening_balance <> initial_balance").count() == 0


def test_active_windows_are_the_training_set(tables):
    acc, tx = tables
    cols = ["account_id", "label_age", *FEATURE_COLS, LABEL_COL]
    active = samples.sliding_samples(acc, tx).where("active").select(*cols)
    train = samples.training_set(acc, tx).select(*cols)
    assert active.exceptAll(train).count() == 0 and train.exceptAll(active).count() == 0


def test_checks_hold_everywhere(tables):
    acc, tx = tables
    assert flows.flow_conservation_check(acc, tx).where("NOT conserved").count() == 0
    assert flows.balance_reconciliation(acc, tx).where("NOT reconciled").count() == 0


def test_duplicate_counts_agree(tables):
    _, tx = tables
    dup = profiling.duplicate_stats(*tables).where("table_name = 'bank_transactions'").first()
    extra = profiling.duplicate_rows(tx).agg(F.sum("extra_copies")).first()[0] or 0
    assert dup.duplicates == extra and dup.duplicates > 0


def test_key_coverage_laws(tables):
    k = profiling.key_coverage(*tables).first()
    assert k.covered_accounts + k.orphan_accounts == k.transaction_accounts
    approx = profiling.approx_key_coverage(*tables).first()
    assert abs(approx.transaction_accounts_est - k.transaction_accounts) <= 0.02 * k.transaction_accounts
    assert abs(approx.orphan_accounts_est - k.orphan_accounts) <= 0.02 * max(k.orphan_accounts, 1)
    assert approx.orphan_rows == k.orphan_rows


def test_quality_report_agrees_with_jobs(tables):
    acc, tx = tables
    m = {r.metric: r.value for r in profiling.data_quality_report(acc, tx).collect()}
    k = profiling.key_coverage(acc, tx).first()
    assert m["transaction_accounts"] == k.transaction_accounts
    assert m["covered_accounts"] == k.covered_accounts
    assert m["eligible_accounts"] == history.eligible_accounts(acc, tx).count()
    share = history.long_history_share(tx).first()
    assert m["long_history_accounts"] == share.long_accounts
    assert m["transaction_rows"] == tx.count() and m["account_rows"] == acc.count()
