"""Running totals over a whole table in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.storage import new_run_folder, write_and_reload


def with_total_before(rows: DataFrame, order: list[Column], weight: Column | None = None) -> DataFrame:
    """The rows with ``before``: the summed ``weight`` (by default the number) of all rows that come earlier in ``order``.

    ``order`` must tell all rows apart. The rows are cut into ranges; each task adds up
    one range, which starts at the total of the ranges before it, so no task holds the
    whole table.
    """
    spark = rows.sparkSession
    ranges = max(1, spark.sparkContext.defaultParallelism)
    weighted = rows.withColumn("_weight", F.lit(1) if weight is None else weight)
    # Stored, so that a lost executor can't cut the ranges anew between their uses.
    ranged = weighted.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    ranged = write_and_reload(ranged, new_run_folder(spark, "ordered"))

    def earlier(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranged.groupBy("_range").agg(F.sum("_weight").alias("_total"))
    # One row for each range, so as many as the session has cores.
    starts = totals.select("_range", earlier("_total", Window.orderBy("_range")).alias("_start"))
    placed = ranged.withColumn("before", earlier("_weight", Window.partitionBy("_range").orderBy(*order)))
    return placed.join(F.broadcast(starts), "_range").withColumn("before", F.col("before") + F.col("_start")).drop("_range", "_start", "_weight")
