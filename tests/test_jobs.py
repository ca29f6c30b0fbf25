"""The model and forecasting jobs as a whole, on the small ledger, with one forecaster for all of them."""

import math
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.models import boosting
from ledgerflow.operators import samples
from ledgerflow.operators.features import LABEL_COL
from ledgerflow.operators.flows import period_flows
from ledgerflow.plans import export_jobs, model_jobs, scoring_jobs
from ledgerflow.sources.tables import read_accounts, read_ledger


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    """The ledger folder, with a forecaster from a short search."""
    space = model_jobs.ROUTINE_SPACE | {"n_estimators": [6], "min_child_samples": (5, 20)}
    trials = model_jobs.train_and_tune(spark, sf001, n_trials=2, space=space).collect()
    chosen = [t for t in trials if t.chosen]
    assert len(trials) == 2 and len(chosen) == 1 and chosen[0].val_rmse == min(t.val_rmse for t in trials)
    assert model_jobs.chosen_settings(spark, sf001).n_estimators == chosen[0].best_round
    return sf001


def test_saved_model_is_evaluated_and_reloads_unchanged(spark, ledger):
    test = model_jobs.splits(spark, ledger)["test"]
    report = model_jobs.evaluate_model(spark, ledger).first()
    rows = model_jobs.forecaster(spark, ledger).transform(test).select(LABEL_COL, "prediction").collect()
    mean = sum(r[0] for r in rows) / len(rows)
    squares = sum((r[0] - r[1]) ** 2 for r in rows)
    assert report.n_test == len(rows) and report.rmse == pytest.approx((squares / len(rows)) ** 0.5)
    assert report.r2 == pytest.approx(1 - squares / sum((r[0] - mean) ** 2 for r in rows)) and report.r2 > 0
    assert model_jobs.model_roundtrip(spark, ledger).where("predicted_before <> predicted_after").count() == 0


def test_forecasts_bounds_and_risks_agree(spark, ledger):
    forecasts = {r.account_id: r.predicted_amount for r in scoring_jobs.batch_forecast(spark, ledger).collect()}
    val = model_jobs.forecaster(spark, ledger).transform(model_jobs.splits(spark, ledger)["val"])
    errors = sorted(r[0] for r in val.select(F.col(LABEL_COL) - F.col("prediction")).collect())
    at = lambda share: errors[math.ceil(share * len(errors)) - 1]
    for r in scoring_jobs.prediction_intervals(spark, ledger).collect():
        assert r.predicted_amount == forecasts[r.account_id] and r.n_residuals == len(errors)
        assert r.lower_amount == pytest.approx(r.predicted_amount + at(Decimal("0.1")))
        assert r.upper_amount == pytest.approx(r.predicted_amount + at(Decimal("0.9")))
    balances = {r.id: r.balance for r in read_accounts(spark, ledger).collect()}
    short = {i: -p - balances[i] for i, p in forecasts.items()
             if balances[i] is not None and balances[i] == balances[i] and -p > balances[i]}
    risks = {r.account_id: r.shortfall for r in scoring_jobs.account_risk_report(spark, ledger).collect()}
    assert risks == pytest.approx(short)


def test_balances_follow_from_both_forecasts(spark, ledger):
    rows = scoring_jobs.balance_forecast(spark, ledger).collect()
    assert {r.account_id for r in rows} == {r.account_id for r in scoring_jobs.batch_forecast(spark, ledger).collect()}
    for r in rows:
        assert (r.predicted_balance is None) == (r.balance is None)
        if r.balance is not None:
            assert r.predicted_balance == pytest.approx(float(r.balance) + r.predicted_inflow + r.predicted_outflow)
    assert sum(r.predicted_inflow for r in rows) > 0


def test_inflow_labels_equal_the_period_flows(spark, ledger):
    parts = model_jobs.splits(spark, ledger)
    found = samples.labelled_with_inflow(parts["train"], parts["all"]).select("account_id", "label_age", LABEL_COL)
    flows = period_flows(*read_ledger(spark, ledger)).select(
        "account_id", F.col("age").alias("label_age"), F.col("inflow").cast("double"))
    wanted = parts["train"].select("account_id", "label_age").join(flows, ["account_id", "label_age"])
    assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()


@pytest.mark.parametrize("job", [scoring_jobs.balance_forecast])
def test_training_uses_the_samples_that_a_job_has_written(spark, ledger, monkeypatch, job):
    built = []
    build = model_jobs.training_set_build
    monkeypatch.setattr(model_jobs, "training_set_build", lambda *args: built.append(args) or build(*args))
    monkeypatch.setattr(model_jobs, "FORECASTER", f"unsaved_{uuid.uuid4().hex}")
    tune = model_jobs.train_and_tune
    space = boosting.SEARCH_SPACE | {"n_estimators": [2]}
    monkeypatch.setattr(model_jobs, "train_and_tune", lambda *args, **more: tune(*args, n_trials=1, space=space, **more))
    assert job(spark, ledger).count() > 0
    assert len(built) == 1


def test_requests_and_exports_are_forecast_or_rejected(spark, ledger):
    scored = scoring_jobs.score_requests(spark, ledger).collect()
    assert {r.status for r in scored} == {"accepted", "rejected"}
    exported = export_jobs.forecast_exports(spark, ledger).collect()
    for r in scored + exported:
        assert (r.reason is None) == (r.predicted_amount is not None)
    assert any(r.reason is None for r in exported)
