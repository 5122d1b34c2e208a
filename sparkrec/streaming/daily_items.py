"""The most popular products of each day, kept current while interactions arrive.

Each micro-batch stores its own counts by day and product and then renews the lists
of the days it touched from all counts of those days. Late interactions therefore
count for their own day however late they are, and a batch that is repeated after a
failure replaces its earlier counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkrec.operators.prepare import coerce_types, drop_incomplete

COUNTS_SCHEMA = "product_id string, interactions bigint, day date, batch bigint"


def _replace_partitions(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def update_lists(root: str, batch: DataFrame, batch_id: int, size: int = 20) -> None:
    """Add one micro-batch of landed interactions to the counts and lists under ``root``."""
    spark = batch.sparkSession
    events = coerce_types(drop_incomplete(batch)).select(F.to_date("event_timestamp").alias("day"), "product_id").filter("day IS NOT NULL")
    counts = events.groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("interactions"))
    # Brought together by day, or each task would write a file for each day.
    _replace_partitions(counts.repartition("day").withColumn("batch", F.lit(batch_id).cast("bigint")), f"{root}/counts", "day", "batch")
    stored = spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts")
    # One value for each day in the batch, so that Spark reads only the folders of those days.
    days = [r.day for r in stored.filter(F.col("batch") == batch_id).select("day").distinct().collect()]
    totals = stored.filter(F.col("day").isin(days)).groupBy("day", "product_id").agg(F.sum("interactions").alias("interactions"))
    by_day = Window.partitionBy("day").orderBy(F.col("interactions").desc(), "product_id")
    lists = totals.withColumn("rank", F.row_number().over(by_day)).filter(F.col("rank") <= size)
    _replace_partitions(lists, f"{root}/lists", "day")


def start(spark: SparkSession, source_path: str, schema, root: str, available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the interaction files at ``source_path``; ``available_now`` takes what is there and stops."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(lambda rows, i: update_lists(root, rows, i))
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_lists(spark: SparkSession, root: str) -> DataFrame:
    """The current lists: (day, rank, product_id, interactions)."""
    lists = spark.read.schema("product_id string, interactions bigint, rank int, day date").parquet(f"{root}/lists")
    return lists.select("day", "rank", "product_id", "interactions")
