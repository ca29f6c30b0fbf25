"""Model fits against closed forms and laws that any correct fit obeys."""

import numpy as np
import pytest

from ledgerflow.models import boosting, regressors as R
from ledgerflow.operators import samples
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL, inference_features
from ledgerflow.plans.scoring_jobs import forecast_accounts
from ledgerflow.sources.tables import read_ledger


def centred(X, y):
    return X - X.mean(axis=0), y - y.mean()


def coefficients(model):
    lr = model.stages[-1]
    return np.array(lr.coefficients.toArray()), lr.intercept


def planted(spark, rows, seed):
    """Samples whose label depends on two features; some lack a balance."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 100, (rows, len(FEATURE_COLS)))
    y = np.where(x[:, 11] < 0, -500.0, -50.0) + 0.5 * x[:, 5] + rng.normal(0, 5, rows)
    data = [(i, *map(float, r[:-1]), None if i % 7 == 0 else float(r[-1]), float(label)) for i, (r, label) in
            enumerate(zip(x, y))]
    return spark.createDataFrame(data, "account_id long, " + ", ".join(f"{c} double" for c in [*FEATURE_COLS, LABEL_COL]))


def test_every_setting_can_be_drawn_and_penalties_are_refused(spark):
    trials = boosting.search(planted(spark, 300, 3), planted(spark, 100, 4), n_trials=2, patience=2,
                             space=boosting.SEARCH_SPACE | {"n_estimators": [4]})
    table = boosting.trial_table(spark, trials).collect()
    assert [t.trial for t in table] == [0, 1] and all(1 <= t.best_round <= t.stop_round <= 4 for t in table)
    assert boosting.best_trial(trials).val_rmse == min(t.val_rmse for t in table)
    with pytest.raises(ValueError):
        R.BoostSettings(reg_alpha=1.0).estimator(1)


def test_patience():
    assert boosting.patience_end([5, 4, 3, 3, 4, 2], 2) == (3, 5)
    assert boosting.patience_end([5, 4, 3, 3, 4, 2], 3) == (6, None)
    assert boosting.patience_end([1.0], 1) == (1, None)


def test_a_short_fit_is_repeated_with_more_rounds(spark, monkeypatch):
    train, val = planted(spark, 600, 6), planted(spark, 200, 7)
    settings = R.BoostSettings(n_estimators=40, learning_rate=0.3, max_depth=2)
    whole = boosting.boost(settings, train, val, patience=3)
    monkeypatch.setattr(boosting, "FIRST_ROUNDS", 6)
    again = boosting.boost(settings, train, val, patience=3)
    assert again.best_round == whole.best_round > 6 and again.curve == pytest.approx(whole.curve)


def test_rows_without_a_balance_are_scored(spark, odd):
    accounts, transactions = read_ledger(spark, odd)
    data = samples.training_set(accounts, transactions).cache()
    model = boosting.boost(R.BoostSettings(n_estimators=2), data.where("split = 'train'")).model
    assert data.where("initial_balance IS NULL").count() > 0
    assert model.transform(data).where("prediction IS NOT NULL").count() == data.count()
    forecasts = forecast_accounts(model, accounts, transactions)
    assert forecasts.where("predicted_amount IS NOT NULL").count() == inference_features(accounts, transactions).count()
