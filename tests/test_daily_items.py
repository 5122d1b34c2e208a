"""The daily lists depend neither on the order of arrival nor on the batches."""

from collections import Counter

from sparkrec.streaming import daily_items

SCHEMA = "row_seq bigint, user_id string, product_id string, rating string, event_timestamp string, purchase_flag string"


def _rows():
    # Made-up interactions: two days, late rows, and rows without a usable time, user or product.
    rows = [(f"p{n % 7}", f"2026-07-0{1 + n % 3 % 2} 10:00:00") for n in range(60)]
    rows += [("p9", "2026-07-01"), ("p9", "not-a-date"), ("p9", None), (None, "2026-07-01 08:00:00")]
    return [(n, "u1", product, "4", time, "0") for n, (product, time) in enumerate(rows)]


def _lists(spark, root):
    return sorted(tuple(r) for r in daily_items.daily_lists(spark, root).collect())


def test_lists_equal_a_plain_count(spark, tmp_path):
    source, root = str(tmp_path / "landed"), str(tmp_path / "out")
    for start in range(3):
        spark.createDataFrame(_rows()[start::3], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    schema = spark.read.parquet(source).schema
    for _ in range(2):  # the second run is a restart without new files
        daily_items.start(spark, source, schema, root, available_now=True, max_files_per_trigger=1).awaitTermination()
    counts = Counter((time[:10], product) for _, _, product, _, time, _ in _rows() if product and time and time[0] == "2")
    want = []
    for day in sorted({day for day, _ in counts}):
        ranked = sorted((-n, product) for (d, product), n in counts.items() if d == day)
        want += [(day, rank, product, -n) for rank, (n, product) in enumerate(ranked, 1)]
    assert [(str(day), *rest) for day, *rest in _lists(spark, root)] == want


def test_repeated_batch_counts_once_and_lists_end(spark, tmp_path):
    root = str(tmp_path)
    batch = spark.createDataFrame(_rows(), SCHEMA)
    for _ in range(2):
        daily_items.update_lists(root, batch, 0, size=3)
    daily_items.update_lists(root, batch.filter("event_timestamp IS NULL"), 1, size=3)  # nothing to count
    lists = _lists(spark, root)
    assert [rank for _, rank, _, _ in lists] == [1, 2, 3, 1, 2, 3] and lists[0][3] <= 60
