"""Boosted trees over binned samples: few tasks, the best cut, and the same trees from any number of tasks."""

import numpy as np
import pytest

from ledgerflow.models import boosting, growing
from ledgerflow.models.regressors import BoostSettings
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from tests.test_models import planted

SETTINGS = BoostSettings(n_estimators=3, learning_rate=0.5, max_depth=3, min_child_samples=5)


def test_tasks_follow_the_rows_and_not_the_partitions(spark, monkeypatch):
    train = planted(spark, 900, 21).repartition(12).cache()
    with boosting.binned(train) as (prepared, samples):
        assert samples.blocks.getNumPartitions() == 1
        one, _ = boosting.grown(SETTINGS, samples)
        left = boosting.Growth(samples, SETTINGS.estimator(3))
        left.grow()
        assert sum(len(b.left) for b in left.now.collect()) == 900
        left.release()
    monkeypatch.setattr(growing, "ROWS_A_TASK", 300)
    with boosting.binned(train) as (prepared, samples):
        assert samples.blocks.getNumPartitions() == 4
        four, _ = boosting.grown(SETTINGS, samples)
    for a, b in zip(one.trees, four.trees):
        assert (a.feature, a.cut, a.child, a.rows) == (b.feature, b.cut, b.child, b.rows)
        # What is left after the first tree sums to 0 but for rounding.
        assert a.total == pytest.approx(b.total, abs=1e-6)


def test_the_first_cut_is_the_best_of_all(spark):
    train = planted(spark, 400, 22).fillna(0.0).cache()
    with boosting.binned(train) as (_, samples):
        growth, _ = boosting.grown(BoostSettings(n_estimators=1, max_depth=1, min_child_samples=5), samples)
    rows = train.toPandas()
    y = rows[LABEL_COL].to_numpy()

    def error(feature, cut):
        below = rows[FEATURE_COLS[feature]].to_numpy() <= cut
        sides = [y[below], y[~below]]
        return sum(((s - s.mean()) ** 2).sum() for s in sides) if min(map(len, sides)) >= 5 else np.inf
    tree = growth.trees[0]
    found = error(tree.feature[0], samples.cuts[tree.feature[0]][tree.cut[0]])
    assert found == pytest.approx(min(error(f, cut) for f, cuts in enumerate(samples.cuts) for cut in cuts))


def test_a_fit_over_few_samples_is_one_job_and_equals_one_by_passes(spark, monkeypatch):
    train, val = planted(spark, 900, 23).cache(), planted(spark, 300, 24).cache()
    settings, tracker = BoostSettings(n_estimators=40, learning_rate=0.5, max_depth=3), spark.sparkContext.statusTracker()
    with boosting.binned(train, val) as (_, samples):
        spark.sparkContext.setJobGroup("one-job fit", "")
        one, curve = boosting.grown(settings, samples, patience=3)
        assert len(tracker.getJobIdsForGroup("one-job fit")) == 1
        spark.sparkContext.setJobGroup("passes", "")
    monkeypatch.setattr(growing, "ROWS_A_TASK", 300)
    with boosting.binned(train, val) as (_, samples):
        passes, again = boosting.grown(settings, samples, patience=3)
    assert len(one.trees) == len(passes.trees) == len(curve) and again == pytest.approx(curve)
