import math
import random

from pyspark.sql import functions as F

from ledgerflow.llm import inner_products
from ledgerflow.llm.inner_products import top_products


def expected(vectors, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return sorted((q, rank, i, -score) for q, v in whole.items() if q % 3 == 0 for rank, (score, i) in enumerate(
        sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole.items() if i != q)[:k], 1))


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 64)
    rng = random.Random(8)
    vectors = [(i, [rng.gauss(0, 1 + i % 7) for _ in range(24)]) for i in range(400)]
    vectors += [(i, vectors[3][1]) for i in range(400, 470)]
    vectors += [(500, None), (501, [None] * 24), (502, [float("nan")] * 24), (503, [float("inf")] * 24),
                (504, [0.0] * 24), (505, []), (506, [1.5, -2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    exact = [(i, None if v is None else list(v)) for i, v in table.collect()]
    got = top_products(table.withColumn("rank", F.lit("x")), F.col("vec_id") % 3 == 0, 20).collect()
    assert sorted(map(tuple, got)) == expected(exact, 20)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    got = top_products(table, F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 3, 8192), (3, 1, 0, 8192)]
    assert top_products(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0
