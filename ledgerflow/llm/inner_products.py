"""Exact top-k inner products over vectors ordered by length.

Components are scaled and rounded down to integers, and a score is the integer inner
product.  Vectors are cut into blocks of descending length.  Every query first meets
the longest vectors, which gives it a k-th best score to beat.  By Cauchy-Schwarz a later
block can only matter to a query if the product of their lengths reaches that score, so
blocks too short for all queries of a group are never brought together with it.
Within a block, vectors are rotated onto the singular directions of the table, where most
of a product lies in the first coordinates; the sum over those plus the product of the
remaining lengths bounds each score, and only pairs whose bound reaches the score to
beat are computed whole.

Vectors that are null, or hold a null or non-finite component, take no part.  Shorter
vectors count as padded with zeros.  Scores are exact below 2^53.  Equal scores go to
the smaller id.  With fewer than k candidates a query gets all of them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import read_corpus, stored

SCALE, BEST = 64, 20
#: Vectors in a block, blocks whose queries form a group, queries compared at once.
BLOCK, GROUP_BLOCKS, AT_ONCE = 4096, 4, 1024
#: Leading coordinates whose product is computed for every pair.
LEADING = 16
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, v (integers as doubles) and squared length of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")).withColumn(
        "length2", F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def singular_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of the vectors' length."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"i": np.repeat(np.arange(width), width), "j": np.tile(np.arange(width), width),
                            "x": total.ravel()})
    cells = vectors.select("v").mapInPandas(products, "i int, j int, x double") \
        .groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros((width, width))
    for cell in cells:
        gram[cell.i, cell.j] = cell.x
    return np.linalg.eigh(gram)[1][:, ::-1]


def _best(directions: np.ndarray, k: int, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The k best vectors of one block for each query of one group that can still use them."""
    width, vectors = len(directions), vectors.sort_values("vec_id")
    c, ids = _matrix(vectors["v"], width), vectors["vec_id"].to_numpy()
    c_turned = c @ directions
    rest = lambda m: np.sqrt(np.square(m[:, LEADING:]).sum(1))
    parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    for begin in range(0, len(queries) if len(vectors) else 0, AT_ONCE):
        some = queries.iloc[begin:begin + AT_ONCE]
        q = _matrix(some["v"], width)
        q_turned = q @ directions
        bound = q_turned[:, :LEADING] @ c_turned[:, :LEADING].T + np.outer(rest(q_turned), rest(c_turned))
        # The bound is rounded; the slack keeps ties in.
        promising = bound + 1e-9 * np.abs(bound) + 1e-3 >= some["beat"].to_numpy()[:, None]
        promising &= ids != some["query_id"].to_numpy()[:, None]
        parts += [_highest(k, query, v, ids[at], c[at]) for query, v, at in zip(some["query_id"], q, promising)]
    return pd.concat(parts)


def _highest(k: int, query: int, v: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    """The k highest exact scores of one query, ids being sorted."""
    scores = vectors @ v
    at = np.argsort(-scores, kind="stable")[:k]
    return pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": scores[at].astype(np.int64)})


def reachable_blocks(queries: DataFrame, ordered: DataFrame) -> DataFrame:
    """group and block of every block, beyond the longest, that some query of the group can use.

    Blocks are numbered by descending length, so each group needs the first few; a
    running count over blocks and groups, sorted together by length, tells how many.
    """
    by_length = Window.orderBy(F.col("length2").desc(), "kind", "id")
    blocks = ordered.groupBy(F.col("block").alias("id")).agg((F.max("length2") * (1 + 1e-9)).alias("length2"))
    needed = F.min(F.when(F.col("beat") > 0, F.col("beat") ** 2 / F.col("length2")).otherwise(0.0))
    groups = queries.groupBy(F.col("group").alias("id")).agg(needed.alias("length2"))
    counted = blocks.withColumn("kind", F.lit(0)).unionByName(groups.withColumn("kind", F.lit(1))) \
        .withColumn("number", F.sum(1 - F.col("kind")).over(by_length))
    numbered = counted.where("kind = 0").select(F.col("id").alias("block"), "number")
    return counted.where("kind = 1 AND number > 1").select(
        F.col("id").alias("group"), F.explode(F.sequence(F.lit(2).cast("long"), "number")).alias("number")) \
        .join(numbered, "number").select("group", "block")


def top_products(vectors: DataFrame, is_query, k: int = BEST) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for each query row.

    vectors: vec_id and embedding; is_query: the condition that marks the queries.
    """
    # Ids that rise along a sorted table number the rows of each of its partitions.
    ordered = whole_vectors(vectors).orderBy(F.col("length2").desc(), "vec_id").withColumn(
        "place", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("block", (F.col("place") / BLOCK).cast("long")), "vectors_by_length")
    width = ordered.agg(F.max(F.size("v"))).first()[0] or 1
    best = partial(_best, singular_directions(ordered, width), k)
    queries = ordered.where(is_query).select(
        F.col("vec_id").alias("query_id"), "v", "length2", (F.col("block") / GROUP_BLOCKS).cast("long").alias("group"))

    def compared(asking: DataFrame, pairs: DataFrame) -> DataFrame:
        # toDF gives the columns of each side an identity of their own.
        one = asking.select("group", "query_id", "v", "beat").join(pairs, "group").toDF(
            "group", "query_id", "v", "beat", "block")
        other = ordered.select("block", "vec_id", "v").join(pairs, "block").toDF("block", "vec_id", "v", "group")
        return one.groupBy("group", "block").cogroup(other.groupBy("group", "block")).applyInPandas(
            lambda asked, vectors: best(asked, vectors), FOUND)

    longest = queries.select("group", F.lit(0).cast("long").alias("block")).distinct()
    found = stored(compared(queries.withColumn("beat", F.lit(float("-inf"))), longest), "products_with_longest")
    beat = found.groupBy("query_id").agg(F.min("score").cast("double").alias("beat"), F.count("score").alias("n"))
    queries = stored(queries.join(beat.where(F.col("n") >= k).drop("n"), "query_id", "left").fillna(
        float("-inf"), ["beat"]), "queries_with_score_to_beat")
    later = compared(queries, reachable_blocks(queries, ordered))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.unionByName(later).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return top_products(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
