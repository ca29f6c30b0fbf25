"""How far the distributions of two tables' columns lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import running_totals


def _values(df: DataFrame, columns: list[str], one: int) -> DataFrame:
    """Every value of every column as a row, counted as one of the first or of the second table."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(cells)).where("value IS NOT NULL AND NOT isnan(value)").groupBy("feature", "value").agg(
        F.count("value").alias("n")).select(
        "feature", "value", (F.col("n") * one).alias("n_one"), (F.col("n") * (1 - one)).alias("n_other"))


def distribution_distances(one: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """feature, n_one, n_other, mean_one, mean_other and distance of every column.

    distance is the largest difference, over all numbers x, between the shares of values
    that are at most x (the two-sample Kolmogorov-Smirnov statistic); null if a side has no
    values.  Nulls and NaN do not count.

    Equal values are counted first, which leaves one row for each different value, and the
    counts are then added up along the sorted values, over as many tasks as it takes.
    """
    values = _values(one, columns, 1).unionByName(_values(other, columns, 0)).groupBy("feature", "value").agg(
        F.sum("n_one").alias("n_one"), F.sum("n_other").alias("n_other"))
    upto = running_totals(values, ["value"], {"upto_one": F.col("n_one"), "upto_other": F.col("n_other")}, ("feature",))
    sides = upto.groupBy("feature").agg(
        F.sum("n_one").alias("n_one"), F.sum("n_other").alias("n_other"),
        *[F.try_divide(F.sum(F.col("value") * F.col(f"n_{side}")), F.sum(f"n_{side}")).alias(f"mean_{side}")
          for side in ("one", "other")])
    gap = F.abs(F.try_divide("upto_one", "n_one") - F.try_divide("upto_other", "n_other"))
    # Columns without any value have no rows so far.
    names = one.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    distances = upto.select("feature", "upto_one", "upto_other").join(F.broadcast(sides), "feature").groupBy(
        "feature").agg(F.max(gap).alias("distance"))
    return names.join(sides, "feature", "left").join(distances, "feature", "left").select(
        "feature", F.coalesce("n_one", F.lit(0)).alias("n_one"), F.coalesce("n_other", F.lit(0)).alias("n_other"),
        "mean_one", "mean_other", "distance")
