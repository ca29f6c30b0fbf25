"""Forests whose trees stay on the executors: depth, and the same trees from any number of tasks."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.models import regressors as R
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL


def test_trees_grow_until_every_row_is_told_apart(spark):
    # The best cut always takes the largest label off the rest, so 40 values need 39 levels.
    rows = [(i, *[float(min(max(i % 40 - 15 * (f % 3), 0), 15)) for f in range(len(FEATURE_COLS))], 3.0 ** (i % 40))
            for i in range(800)]
    train = spark.createDataFrame(rows, "account_id long, " + ", ".join(f"{c} double" for c in [*FEATURE_COLS, LABEL_COL]))
    scored = R.random_forest(train, 3).transform(train)
    assert scored.columns[:len(train.columns)] == train.columns and scored.count() == 800
    assert scored.where(F.abs(F.col("prediction") / F.col(LABEL_COL) - 1) > 1e-6).count() == 0
