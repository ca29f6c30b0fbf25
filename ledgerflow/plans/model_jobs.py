"""Model jobs: scaling, model fits, tuning, evaluation and model storage.

All fits read the training samples written by training_set_build, so the
flows are computed once per job and every fit iterates over a compact,
cached table.  The tuned forecaster is saved under a name tied to the
ledger folder; jobs that need it load it, and train it first only when no
saved model exists.  A job that needs samples as well passes its own, so that
training does not build them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.models import boosting, halving, regressors as R
from ledgerflow.models.metrics import regression_report
from ledgerflow.models.scaling import TrainScaler
from ledgerflow.models.store import (
    load_model, load_settings, model_exists, name_for, save_model, save_settings)
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from ledgerflow.plans.ledger_jobs import training_set_build

FORECASTER = "outflow_forecaster"
# The routine search: fewer and shorter trials than the full study, with larger steps, which
# settle in tens of rounds.
ROUTINE_TRIALS, ROUTINE_PATIENCE = 3, 10
ROUTINE_SPACE = boosting.SEARCH_SPACE | {"n_estimators": [40], "learning_rate": [0.3, 0.4, 0.5],
                                         "max_depth": [2, 3, 4]}
EARLY_STOPPING_SETTINGS = R.BoostSettings(n_estimators=2000, learning_rate=0.5, max_depth=3, num_leaves=8)


def splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The written training samples, whole and by split."""
    samples = training_set_build(spark, data_dir)
    return {s: samples.where(F.col("split") == s) for s in ("train", "val", "test")} | {"all": samples}


def scaled_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    parts = splits(spark, data_dir)
    scaler = TrainScaler.fit(parts["train"], FEATURE_COLS)
    return {k: scaler.transform(v) for k, v in parts.items()}


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples with features standardised by train-split statistics."""
    return scaled_splits(spark, data_dir)["all"]


def _linear(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train = scaled_splits(spark, data_dir)["train"]
    model = R.fit(R.linear_pipeline(kind, train), train)
    return R.coefficient_table(model, spark)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients on standardised train features."""
    return _linear(spark, data_dir, "linear")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1) coefficients on standardised train features."""
    return _linear(spark, data_dir, "ridge")


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (penalty 1) coefficients on standardised train features."""
    return _linear(spark, data_dir, "lasso")


def _predictions(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select("account_id", "label_age", "split", LABEL_COL,
                                      F.col(R.PREDICTION).alias("prediction"))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest on standardised features, reported on every split."""
    parts = scaled_splits(spark, data_dir)
    model = R.random_forest(parts["train"])
    preds = _predictions(model, parts["all"])
    return regression_report(preds, LABEL_COL, "prediction", ["split"])


def boosted_trees(spark: SparkSession, data_dir: str,
                  settings: R.BoostSettings = R.BoostSettings()) -> DataFrame:
    """Boosted trees on unscaled features with the given settings, reported per split."""
    parts = splits(spark, data_dir)
    model = boosting.boost(settings, parts["train"]).model
    preds = _predictions(model, parts["all"])
    return regression_report(preds, LABEL_COL, "prediction", ["split"])


def early_stopping(spark: SparkSession, data_dir: str,
                   settings: R.BoostSettings = EARLY_STOPPING_SETTINGS,
                   patience: int = boosting.PATIENCE) -> DataFrame:
    """Validation RMSE per round up to the patience stop, with the best round flagged."""
    parts = splits(spark, data_dir)
    grown = boosting.boost(settings, parts["train"], parts["val"], patience)
    rows = [(i, rmse, i == grown.best_round, i == len(grown.curve)) for i, rmse in enumerate(grown.curve, 1)]
    return spark.createDataFrame(rows, "round int, val_rmse double, best boolean, stopped boolean")


def hyperparameter_search(spark: SparkSession, data_dir: str, n_trials: int = 50) -> DataFrame:
    """The seeded trial table over the study's whole space: settings and validation RMSE, the best flagged.

    Weak trials end early; `boosting.search` grows every trial to its full length instead.
    """
    parts = splits(spark, data_dir)
    return halving.score_table(spark, halving.successive_halving(parts["train"], parts["val"], n_trials))


def train_and_tune(spark: SparkSession, data_dir: str, n_trials: int = ROUTINE_TRIALS,
                   space: dict = ROUTINE_SPACE, patience: int = ROUTINE_PATIENCE,
                   parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Search, keep the best settings' model, fitted on train only, and save it by name.

    Returns the trial table with the chosen trial flagged.  parts are this ledger's splits if
    they are already written.
    """
    parts = parts or splits(spark, data_dir)
    trials = boosting.search(parts["train"], parts["val"], n_trials, space=space, patience=patience)
    best = boosting.best_trial(trials)
    save_model(spark, best.boosted.model, name_for(FORECASTER, data_dir))
    save_settings(spark, best.kept_settings, name_for(FORECASTER, data_dir))
    return boosting.trial_table(spark, trials).withColumn("chosen", F.col("trial") == best.trial)


def forecaster(spark: SparkSession, data_dir: str, parts: dict[str, DataFrame] | None = None):
    """The saved forecaster of this ledger folder, trained first, on parts if given, if none is saved."""
    name = name_for(FORECASTER, data_dir)
    if not model_exists(spark, name):
        train_and_tune(spark, data_dir, parts=parts)
    return load_model(spark, name)


def chosen_settings(spark: SparkSession, data_dir: str, parts: dict[str, DataFrame] | None = None) -> R.BoostSettings:
    """The settings of the saved forecaster, which is trained first if there is none."""
    forecaster(spark, data_dir, parts)
    return load_settings(spark, name_for(FORECASTER, data_dir))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², RMSE and RMSE percent of the saved forecaster on the test split."""
    parts = splits(spark, data_dir)
    model = forecaster(spark, data_dir, parts)
    report = regression_report(_predictions(model, parts["test"]), LABEL_COL, "prediction")
    return report.select(F.col("n").alias("n_test"), "r2", "rmse", "rmse_percent")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before saving and after loading the forecaster back by name."""
    parts = splits(spark, data_dir)
    before = forecaster(spark, data_dir, parts)
    name = name_for(FORECASTER + "_roundtrip", data_dir)
    save_model(spark, before, name)
    after = load_model(spark, name)
    samples = parts["all"]
    p1 = before.transform(samples).select("account_id", "label_age",
                                          F.col(R.PREDICTION).alias("predicted_before"))
    p2 = after.transform(samples).select("account_id", "label_age",
                                         F.col(R.PREDICTION).alias("predicted_after"))
    return p1.join(p2, ["account_id", "label_age"])


MODEL_NAMES = ("linear", "ridge", "lasso", "random_forest", "boosted_trees")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R² of the five model families fitted on standardised train features."""
    parts = scaled_splits(spark, data_dir)
    train, val = parts["train"], parts["val"]
    models = {kind: R.fit(R.linear_pipeline(kind, train), train) for kind in ("linear", "ridge", "lasso")}
    models["random_forest"] = R.random_forest(train)
    models["boosted_trees"] = boosting.boost(R.BoostSettings(n_estimators=100), train).model
    scored = None
    for name, model in models.items():
        p = model.transform(val).select(
            F.lit(name).alias("model"), LABEL_COL, F.col(R.PREDICTION).alias("prediction"))
        scored = p if scored is None else scored.unionByName(p)
    report = regression_report(scored, LABEL_COL, "prediction", ["model"])
    rank = F.row_number().over(Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model")))
    return report.select("model", F.col("r2").alias("val_r2"), rank.cast("int").alias("val_rank"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero and last-outflow naive forecasts scored on every split."""
    samples = splits(spark, data_dir)["all"]
    both = samples.select("split", LABEL_COL, F.lit("zero").alias("predictor"),
                          F.lit(0.0).alias("prediction")).unionByName(
        samples.select("split", LABEL_COL, F.lit("last_outflow").alias("predictor"),
                       F.col("outflow_6").alias("prediction")))
    return regression_report(both, LABEL_COL, "prediction", ["split", "predictor"])
