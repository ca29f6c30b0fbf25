"""Running totals over a sorted table of any size, without a window that one task must hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import output_path

# The id that Spark gives a row of a sorted table: the partition above these bits, the place in it below.
PLACE_BITS = 33


def running_totals(df: DataFrame, order: list[str], totals: dict[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    """df with sums over all rows up to each one in this order, within groups of equal `by` columns.

    The rows are sorted over many tasks and written once.  Each sorted partition is summed
    for itself; only its totals, one row per partition and group, are summed again to give
    the partitions their starting points.  Grouping columns must not be null.
    """
    path = output_path(df.sparkSession, "sorted_rows")
    ordered = df.select("*", *[value.cast("long").alias(f"own_{name}") for name, value in totals.items()]).orderBy(
        *by, *order).withColumn("row_id", F.monotonically_increasing_id())
    ordered.write.parquet(path)
    rows = df.sparkSession.read.schema(ordered.schema).parquet(path).withColumn(
        "part", F.shiftright("row_id", PLACE_BITS))
    key = ["part", *by]
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).agg(*[F.sum(f"own_{name}").alias(name) for name in totals]).select(
        *key, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"start_{name}") for name in totals])
    within = Window.partitionBy(*key).orderBy("row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, key).select(
        *df.columns, *[(F.col(f"start_{name}") + F.sum(f"own_{name}").over(within)).alias(name) for name in totals])


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """df with `place`, the number of each row in this order, from 1."""
    return running_totals(df, order, {"place": F.lit(1)})
