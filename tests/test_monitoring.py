"""Drift, importance and backtests against plain Python versions and laws."""

import random

import pytest
from pyspark.sql import functions as F
from ledgerflow.models.regressors import BoostSettings
from ledgerflow.operators.drift import distribution_distances
from ledgerflow.operators.features import FEATURE_COLS, LABEL_COL
from ledgerflow.operators.ranking import numbered, running_totals

SETTINGS = BoostSettings(n_estimators=4, learning_rate=0.5, max_depth=3, min_child_samples=5)


def distance(one, other):
    """The largest gap between the shares of values up to x."""
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(one, x) - share(other, x)) for x in one + other) if one and other else None


def test_distances_equal_plain_python(spark):
    rng = random.Random(1)
    columns = ["many_ties", "apart", "empty", "half_empty"]
    make = lambda n, shift: [(float(rng.choice([0, 0, 0, 1, 2, shift])), rng.gauss(shift, 1), None,
                              rng.choice([None, float("nan")]) if shift else 1.5) for _ in range(n)]
    one, other = make(700, 0), make(90, 3)
    schema = ", ".join(f"{c} double" for c in columns)
    frames = [spark.createDataFrame(rows, schema).repartition(4) for rows in (one, other)]
    values = lambda rows, i: [r[i] for r in rows if r[i] is not None and r[i] == r[i]]
    for (a, x), (b, y) in (((one, 0), (other, 1)), ((other, 1), (one, 0)), ((one, 0), (one, 0))):
        got = {r.feature: r for r in distribution_distances(frames[x], frames[y], columns).collect()}
        for i, c in enumerate(columns):
            left, right = values(a, i), values(b, i)
            assert (got[c].n_one, got[c].n_other) == (len(left), len(right))
            assert got[c].mean_one == (pytest.approx(sum(left) / len(left)) if left else None)
            want = distance(left, right)
            assert got[c].distance == (want if want is None else pytest.approx(want))


def test_running_totals_over_many_partitions(spark):
    rows = [(g, i, i % 5) for g in "abc" for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, x int").repartition(6)
    got = {(r.g, r.i): r.upto for r in running_totals(df, ["i"], {"upto": F.col("x")}, ("g",)).collect()}
    assert got == {(g, i): sum(j % 5 for j in range(i + 1)) for g, i, _ in rows}
    assert sorted(r.place for r in numbered(df, ["g", "i"]).collect()) == list(range(1, 901))
    assert numbered(df.limit(0), ["i"]).count() == 0


@pytest.fixture(scope="module")
def history(spark):
    """Made-up samples of ten periods whose label is half of one feature; every ninth lacks a balance."""
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        x = [rng.gauss(0, 100) for _ in FEATURE_COLS]
        x[0], x[-1] = 7.0, None if i % 9 == 0 else x[-1]
        rows.append((i % 120, i // 120, "test" if i < 240 else "train", *x, x[11] / 2 + rng.gauss(0, 1)))
    columns = ", ".join(f"{c} double" for c in [*FEATURE_COLS, LABEL_COL])
    return spark.createDataFrame(rows, f"account_id long, label_age int, split string, {columns}").cache()
