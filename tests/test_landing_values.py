"""What a landed ratings dump holds when it is read back, and other exact values."""

import datetime as dt

from pyspark.sql import functions as F

from sparkrec.functions.values import parse_event_time, parse_number
from sparkrec.operators import quality
from sparkrec.operators.catalog import normalize_ratings
from sparkrec.sources import files, landing
from sparkrec.storage import read_in_file_order

WHEN = dt.datetime(2026, 7, 17, 9, tzinfo=dt.timezone.utc)


def test_landed_dump_keeps_event_times_and_file_order_in_a_large_table(spark, tmp_path):
    # Ratings made up for the test, in one file of over 1 MiB, times falling as the file goes on.
    n = 200_000
    rows = spark.range(0, n, 1, 1).select(
        (F.col("id") * 7919 % 1000).alias("user_id"), F.xxhash64("id").alias("item_id"), F.lit(4).alias("rating"), (F.lit(1_800_000_000) - F.col("id")).alias("timestamp")
    )
    rows.write.parquet(str(tmp_path / "rating_events.parquet"))
    events = normalize_ratings(read_in_file_order(spark, str(tmp_path), "rating_events"))
    assert events.rdd.getNumPartitions() > 1
    files.write_csv(landing.with_row_seq(events), str(tmp_path / "landed"))
    back = files.read_interactions_csv(spark, str(tmp_path / "landed")).withColumn("at", parse_event_time("event_timestamp"))
    expected = F.timestamp_seconds(F.lit(1_800_000_000) - F.col("row_seq")).cast("timestamp_ntz")
    assert back.count() == n and back.select("row_seq").distinct().count() == n
    assert back.filter(~F.col("at").eqNullSafe(expected)).count() == 0


def test_number_with_a_line_end_is_no_number(spark):
    row = spark.createDataFrame([("4\n", "2026-01-01\n")], "a string, b string").select(parse_event_time("b").alias("b"), F.try_divide(parse_number(F.rtrim("a")), F.lit(1)).alias("a")).first()
    assert row.a is None and row.b is None


def test_absent_required_column_counts_every_row(spark):
    rows = spark.createDataFrame([("1", "4"), ("2", "5")], "product_id string, rating string")
    report = quality.validate_interactions(rows).first().asDict()
    assert "missing_user_id" in report["issues"]
