"""MLlib regressors of next-period outflow and their settings.

Linear models are fitted with the normal-equation solver: one distributed
pass builds the 14 x 14 Gram matrix and the Spark driver solves it.  Penalties are
translated so that the optimum is the one of the plain objectives

    linear  min sum (y - b - x.w)^2
    ridge   min sum (y - b - x.w)^2 + alpha * |w|^2
    lasso   min sum (y - b - x.w)^2 / (2n) + alpha * |w|_1

MLlib minimises sum(...)^2 / (2n) + regParam / sd(y) * penalty on a label
scaled by its population deviation, so ridge needs regParam = alpha * sd(y) / n
and lasso regParam = alpha.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.models.forest import grow_forest
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL

SEED = 48
FEATURES_VECTOR = "features"
PREDICTION = "prediction"
BALANCE_COL = "initial_balance"


def feature_stages(columns=FEATURE_COLS) -> list:
    """Feature vector of any row: a missing opening balance takes the median of the fitted rows."""
    filled = [f"{c}_filled" if c == BALANCE_COL else c for c in columns]
    return [Imputer(inputCols=[BALANCE_COL], outputCols=[f"{BALANCE_COL}_filled"], strategy="median"),
            VectorAssembler(inputCols=filled, outputCol=FEATURES_VECTOR)]


def label_stats(train: DataFrame) -> tuple[int, float]:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL_COL).alias("sd")).first()
    return int(row["n"]), float(row["sd"] or 0.0)


def linear_pipeline(kind: str, train: DataFrame, alpha: float = 1.0) -> Pipeline:
    """Least squares ('linear'), ridge or lasso with penalty alpha."""
    if kind == "linear":
        est = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal")
    else:
        n, sd = label_stats(train)
        if kind == "ridge":
            est = LinearRegression(regParam=alpha * sd / max(n, 1), elasticNetParam=0.0,
                                   solver="normal")
        elif kind == "lasso":
            est = LinearRegression(regParam=alpha, elasticNetParam=1.0, solver="normal",
                                   maxIter=1000, tol=1e-12)
        else:
            raise ValueError(f"unknown linear model {kind!r}")
    est = est.setStandardization(False).setFitIntercept(True).setLabelCol(LABEL_COL) \
        .setFeaturesCol(FEATURES_VECTOR)
    return Pipeline(stages=[*feature_stages(), est])


def coefficient_table(model: PipelineModel, spark) -> DataFrame:
    """One row per term: the 13 features in order, then the intercept."""
    lr = model.stages[-1]
    rows = list(zip(FEATURE_COLS, [float(v) for v in lr.coefficients.toArray()]))
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def random_forest(train: DataFrame, num_trees: int = 100, max_depth: int | None = None,
                  min_leaf_rows: int = 1) -> PipelineModel:
    """A forest with all features at every split and, unless max_depth is given, of unlimited depth.

    MLlib's forest holds all trees on the Spark driver, where leaves of one row outgrow it;
    these trees stay on the executors (see forest).
    """
    prepared = fit_features(train)
    forest = grow_forest(prepared.transform(train), prepared.stages[-1].getInputCols(), LABEL_COL, PREDICTION,
                         num_trees, max_depth, min_leaf_rows, SEED)
    return PipelineModel([*prepared.stages, forest])


@dataclass(frozen=True)
class BoostSettings:
    """Boosted-tree settings in the vocabulary of leaf-wise boosting libraries.

    learning_rate is the shrinkage of a tree fitted to the residual.  num_leaves
    has no MLlib counterpart and caps the depth at ceil(log2(num_leaves));
    colsample_bytree becomes the per-node feature fraction.  L1 and L2 leaf
    penalties have no counterpart and are rejected rather than ignored.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    num_leaves: int = 31
    min_child_samples: int = 20
    colsample_bytree: float = 1.0
    subsample: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    seed: int = SEED

    def depth(self) -> int:
        by_leaves = max(1, math.ceil(math.log2(max(self.num_leaves, 2))))
        return max(1, min(self.max_depth, by_leaves, 30))

    def estimator(self, rounds: int) -> GBTRegressor:
        """MLlib's estimator of so many rounds.

        MLlib takes the first tree whole and fits later ones to twice the residual, so its
        step is half the learning rate.
        """
        if self.reg_alpha or self.reg_lambda:
            raise ValueError("leaf penalties reg_alpha and reg_lambda are not supported by MLlib")
        subset = "all" if self.colsample_bytree >= 1.0 else f"{self.colsample_bytree:.2f}"
        return GBTRegressor(
            maxIter=rounds, stepSize=self.learning_rate / 2, maxDepth=self.depth(), seed=self.seed, lossType="squared",
            minInstancesPerNode=self.min_child_samples, featureSubsetStrategy=subset, subsamplingRate=self.subsample,
            labelCol=LABEL_COL, featuresCol=FEATURES_VECTOR, predictionCol=PREDICTION)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    if train.limit(1).count() == 0:
        raise ValueError("the train split is empty: the ledger needs at least 11 periods")
    return pipeline.fit(train)


def fit_features(train: DataFrame) -> PipelineModel:
    """The feature stages for train.  Where no row has a balance, a missing one counts as 0."""
    if train.where(F.col(BALANCE_COL).isNotNull()).isEmpty():
        train = train.fillna(0.0, [BALANCE_COL])
    return fit(Pipeline(stages=feature_stages()), train)
