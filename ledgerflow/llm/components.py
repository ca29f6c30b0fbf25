"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _smallest(neighbours: DataFrame) -> DataFrame:
    """Each node's neighbours beside the smallest id among them and itself."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return neighbours.join(least.select("a", F.least("a", "least").alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest id reachable, of every node in links (a, b).

    Links are rewired until every node points at the smallest node of its component:
    first each node hands its larger neighbours to its smallest one, then the smaller
    ones.  The number of passes grows with the logarithm of the longest chain.  Loops,
    repeated links and nulls are ignored; without links the result is empty.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        larger = _smallest(_both_ways(links)).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a <> b").distinct()
        smaller = _smallest(downward)
        links = stored(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(smaller.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
