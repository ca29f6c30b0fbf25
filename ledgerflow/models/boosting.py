"""Boosted trees with early stopping, and a seeded search, on a fixed chronological split.

MLlib's own boosting stops at the first round that fails to improve, or not at all, and
keeps several large copies of the samples.  Here trees grow over compact binned samples
(see growing), which all trials of a search share.  The validation rows are scored after every
round: training ends once `patience` rounds pass without a better RMSE, and the model keeps
the trees up to the best round.  The result is an ordinary MLlib model.  Trials never see
the test split, and random folds are never used, because they would train on the future.
"""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.models.growing import Growth, Samples, Tree
from ledgerflow.models.regressors import FEATURES_VECTOR, PREDICTION, BoostSettings, fit_features
from ledgerflow.operators.features import LABEL_COL

PATIENCE = 100
# Rounds after which the errors of all rows are first computed anew from the trees so far, and again after as many more.
FIRST_ROUNDS = 32

# Search space of the tuning study: value lists and (low, high) integer pairs,
# sampled uniformly.
SEARCH_SPACE = {
    "n_estimators": [100, 250, 500, 750, 1000, 1250, 2000],
    "learning_rate": [0.006, 0.008, 0.01, 0.014, 0.017, 0.02],
    "max_depth": [2, 3, 5, 7, 10],
    "num_leaves": (2, 100),
    "min_child_samples": (1, 300),
    "colsample_bytree": [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0],
    "subsample": [0.4, 0.5, 0.6, 0.7, 0.8, 1.0],
}


@dataclass(frozen=True)
class Boosted:
    """A fitted model, the validation RMSE after each round, and the best round (from 1)."""

    model: PipelineModel
    curve: list[float]
    best_round: int


def _java_tree(tree: Tree, cuts: list, spark: SparkSession):
    """A grown tree as MLlib's.  It knows the rows and gains of its nodes, but not the spread of their labels."""
    jvm, new_array = spark.sparkContext._jvm, spark.sparkContext._gateway.new_array
    parts, values, nodes = jvm.org.apache.spark.ml.tree, tree.values().tolist(), {}
    for i in reversed(range(len(tree.child))):
        rows, value, below = float(tree.rows[i]), values[i], tree.child[i]
        sums = new_array(jvm.double, 3)
        sums[0], sums[1], sums[2] = rows, rows * value, rows * value * value
        stats = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(sums, tree.rows[i])
        if below == i:
            nodes[i] = parts.LeafNode(value, 0.0, stats)
        else:
            split = parts.ContinuousSplit(tree.feature[i], float(cuts[tree.feature[i]][tree.cut[i]]))
            nodes[i] = parts.InternalNode(value, 0.0, tree.gain[i], nodes[below], nodes[below + 1], split, stats)
    return jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel(
        f"DecisionTreeRegressionModel_{uuid.uuid4().hex[:12]}", nodes[0], len(cuts))


def _assembled(growth: Growth, rounds: int, spark: SparkSession) -> GBTRegressionModel:
    """The first trees as one MLlib boosted model."""
    context = spark.sparkContext
    trees = context._gateway.new_array(context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = _java_tree(growth.trees[i], growth.samples.cuts, spark), growth.weights[i]
    java = context._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        f"GBTRegressionModel_{uuid.uuid4().hex[:12]}", trees, weights)
    java.setFeaturesCol(FEATURES_VECTOR)
    java.setPredictionCol(PREDICTION)
    return GBTRegressionModel(java)


def patience_end(curve: list[float], patience: int) -> tuple[int, int | None]:
    """The best round and the one at which patience ends, both from 1; None if it does not end."""
    best = 0
    for number, error in enumerate(curve):
        if error < curve[best]:
            best = number
        if number - best >= patience:
            return best + 1, number + 1
    return best + 1, None


@contextmanager
def binned(train: DataFrame, val: DataFrame | None = None) -> Iterator[tuple[PipelineModel, Samples]]:
    """The feature stages fitted on train, and the binned samples that any number of fits can share."""
    prepared = fit_features(train)
    samples = Samples.of(prepared.transform(train), None if val is None else prepared.transform(val),
                         prepared.stages[-1].getInputCols(), LABEL_COL)
    try:
        yield prepared, samples
    finally:
        samples.release()


def grown(settings: BoostSettings, samples: Samples, patience: int | None = None,
          scored: bool = True) -> tuple[Growth, list[float]]:
    """All rounds of these settings, or those until patience ends, and the validation RMSE after each if scored."""
    growth = Growth(samples, settings.estimator(settings.n_estimators), FIRST_ROUNDS)

    def ended(curve: list[float]) -> bool:
        return patience is not None and (math.isinf(curve[-1]) or patience_end(curve, patience)[1] is not None)
    curve = growth.grow_all(settings.n_estimators, ended if scored else None)
    growth.release()
    return growth, curve


def boost_binned(settings: BoostSettings, prepared: PipelineModel, samples: Samples, spark: SparkSession,
                 patience: int | None) -> Boosted:
    growth, curve = grown(settings, samples, patience, scored=patience is not None)
    best = patience_end(curve, patience)[0] if curve else len(growth.trees)
    model = PipelineModel([*prepared.stages, _assembled(growth, best, spark)])
    return Boosted(model, curve, best)


def boost(settings: BoostSettings, train: DataFrame, val: DataFrame | None = None,
          patience: int = PATIENCE) -> Boosted:
    """Boosted trees on the unscaled features of train.

    With val, training stops after `patience` rounds without a better RMSE on it and keeps
    the best round; otherwise all n_estimators rounds are grown.
    """
    with binned(train, val) as (prepared, samples):
        return boost_binned(settings, prepared, samples, train.sparkSession, None if val is None else patience)


@dataclass(frozen=True)
class Trial:
    trial: int
    settings: BoostSettings
    boosted: Boosted

    @property
    def kept_settings(self) -> BoostSettings:
        """The settings that grow the kept model: as many rounds as its best one."""
        return replace(self.settings, n_estimators=self.boosted.best_round)

    @property
    def val_rmse(self) -> float:
        return self.boosted.curve[self.boosted.best_round - 1]


def sample_settings(rng: random.Random, space=SEARCH_SPACE, seed: int = 48) -> BoostSettings:
    draw = lambda domain: rng.choice(domain) if isinstance(domain, list) else rng.randint(*domain)
    return BoostSettings(seed=seed, **{name: draw(domain) for name, domain in space.items()})


def search(train: DataFrame, val: DataFrame, n_trials: int = 50, seed: int = 48, space=SEARCH_SPACE,
           parallelism: int = 8, patience: int = PATIENCE) -> list[Trial]:
    """Seeded random search; every trial trains until its rounds or its patience end."""
    rng = random.Random(seed)
    plans = [sample_settings(rng, space, seed) for _ in range(n_trials)]
    with binned(train, val) as (prepared, samples), ThreadPoolExecutor(max_workers=parallelism) as pool:
        fit = lambda settings: boost_binned(settings, prepared, samples, train.sparkSession, patience)
        return [Trial(i, plans[i], boosted) for i, boosted in enumerate(pool.map(fit, plans))]


SETTING_COLUMNS = {"n_estimators": "int", "learning_rate": "double", "max_depth": "int", "num_leaves": "int",
                   "min_child_samples": "int", "colsample_bytree": "double", "subsample": "double"}


def trial_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    """Settings, best and last round and validation RMSE of every trial."""
    assert set(SETTING_COLUMNS) <= {f.name for f in fields(BoostSettings)}
    casts = {"int": int, "double": float}
    rows = [(t.trial, *[casts[kind](getattr(t.settings, name)) for name, kind in SETTING_COLUMNS.items()],
             t.boosted.best_round, len(t.boosted.curve), t.val_rmse) for t in trials]
    columns = ", ".join(f"{name} {kind}" for name, kind in SETTING_COLUMNS.items())
    return spark.createDataFrame(rows, f"trial int, {columns}, best_round int, stop_round int, val_rmse double")


def best_trial(trials: list[Trial]) -> Trial:
    """Lowest validation RMSE, ties to the earlier trial.

    Its model was fitted on train only and stopped at its best round, so it is the refit.
    """
    return min(trials, key=lambda t: (t.val_rmse, t.trial))
