"""Round trips through the landed file formats, the landing layout and the page fetcher."""

import datetime as dt
import io
import json
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkrec.schemas import GENRES
from sparkrec.sources import files, landing


def test_interactions_csv_binds_by_name_and_keeps_text(spark, tmp_path):
    # Made-up values with separators, quotes, newlines, padding and a long id.
    rows = [
        (1, "U1", " 007", "4.0", "2026-07-01 10:00:00", "1", 'a,"b"\nc'),
        (2, "u1", "7", "abc", "not-a-date", "0", "x" * 400),
        (3, None, "12345", "", None, "1", "s"),
    ]
    df = spark.createDataFrame(rows, "row_seq long, user_id string, product_id string, rating string, event_timestamp string, purchase_flag string, session_id string")
    shuffled = df.select("session_id", "rating", F.lit(1).alias("extra"), "user_id", "event_timestamp", "product_id", "row_seq", "purchase_flag")
    files.write_csv(shuffled, str(tmp_path / "i"))
    back = files.read_interactions_csv(spark, str(tmp_path / "i"))
    got = sorted(back.collect())
    want = sorted(df.collect())
    # An empty string may read back as NULL; nothing else changes.
    def norm(rs):
        return [tuple(None if v == "" else v for v in r) for r in rs]

    assert norm(got) == norm(want)


def test_ratings_tsv_and_latin1_items(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 2, 5, 100), (1, 2, 5, 100), (3, 4, None, None)], "user_id long, item_id long, rating int, timestamp long")
    files.write_csv(ratings, str(tmp_path / "r"), header=False, sep="\t")
    assert sorted(files.read_ratings_tsv(spark, str(tmp_path / "r")).collect()) == sorted(ratings.collect())

    flags = ", ".join(f"0 AS {g}" for g in GENRES[1:])
    items = spark.sql(
        f"SELECT 1L AS movie_id, 'Crème brûlée, ñandú | Straße (1999)' AS title, '01-Jan-1999' AS release_date, "
        f"CAST(NULL AS STRING) AS video_release_date, CAST(NULL AS STRING) AS imdb_url, 1 AS unknown, {flags}"
    )
    files.write_csv(items, str(tmp_path / "m"), header=False, sep="|", encoding=files.LATIN_1)
    raw = open(next((tmp_path / "m").glob("part-*")), "rb").read()
    assert "Crème".encode("latin-1") in raw
    assert files.read_items_delimited(spark, str(tmp_path / "m")).collect() == items.collect()


def test_json_array_round_trip(spark, tmp_path):
    products = spark.createDataFrame(
        [("0012345", "  Café  ", None, "1e3", "high"), ("12345", "x" * 700, " toys ", None, "5")],
        "product_id string, name string, category string, price string, popularity_score string",
    ).repartition(2)
    files.write_json_array(products, str(tmp_path / "p"))
    text = open(next((tmp_path / "p").glob("part-*")), encoding="utf-8").read()
    assert text.startswith("[\n  {") and '"category":null' in text or '"price":null' in text
    assert sorted(files.read_products_json(spark, str(tmp_path / "p")).collect()) == sorted(products.collect())


def test_json_arrays_are_bounded_and_valid(spark, tmp_path):
    for rows, per_file in ((0, 3), (1, 3), (6, 3), (7, 3), (10, 1), (25_000, 12_000)):
        path = tmp_path / f"{rows}-{per_file}"
        files.write_json_array(spark.range(rows).coalesce(1), str(path), per_file=per_file)
        arrays = [json.loads(f.read_text()) for f in sorted(path.glob("part-*")) if f.stat().st_size]
        assert [r["id"] for a in arrays for r in a] == list(range(rows))
        assert len(arrays) == -(-rows // per_file) and all(len(a) <= per_file for a in arrays)


def test_date_partitioned_rerun_replaces_only_that_day(spark, tmp_path):
    df = spark.range(5).select(F.col("id").cast("string").alias("v"))
    root = str(tmp_path / "land")
    for t in (dt.datetime(2026, 7, 17, 9, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 17, 23, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 7, 18, 0, 10, tzinfo=dt.timezone.utc)):
        landing.sink_date_partitioned(df, root, "ratings", t, "csv")
    back = landing.read_date_partitioned(spark, root, "csv", "v string")
    counts = sorted((str(r.ingest_date), r["count"]) for r in back.groupBy("ingest_date").count().collect())
    assert counts == [("2026-07-17", 5), ("2026-07-18", 5)]


def test_snapshot_sink_overwrites(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, c string")
    files.sink_snapshot(df.filter("c IS NULL"), str(tmp_path / "s"), fmt="json")
    assert sorted(files.sink_snapshot(df, str(tmp_path / "s"), fmt="json").collect()) == sorted(df.collect())


def test_manifest_append_is_idempotent_and_latest_batch(spark, tmp_path):
    path = str(tmp_path / "manifest")
    t1, t2 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    files_a = spark.createDataFrame([("ratings", "r/1"), ("api", "a/1"), ("api", "a/1")], "source string, path string")
    landing.append_manifest(spark, path, 1, t1, files_a)
    landing.append_manifest(spark, path, 1, t1, files_a)
    files_b = spark.createDataFrame([("ratings", "r/2")], "source string, path string")
    m = landing.append_manifest(spark, path, 2, t2, files_b)
    assert m.count() == 3
    latest = {r.source: (r.run_id, r.path) for r in landing.latest_batch(m).collect()}
    assert latest == {"ratings": (2, "r/2"), "api": (1, "a/1")}


def test_concurrent_appends_of_one_run_keep_one(spark, tmp_path):
    path = str(tmp_path / "manifest")
    when = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    landed = lambda n: spark.createDataFrame([("ratings", f"r{n}"), ("api", f"a{n}")], "source string, path string")
    landing.append_manifest(spark, path, 1, when, landed(0))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: landing.append_manifest(spark, path, 2, when, landed(n)), range(4)))
    rows = spark.read.parquet(path).filter("run_id = 2").collect()
    assert sorted(r.source for r in rows) == ["api", "ratings"] and len({r.path[1:] for r in rows}) == 1
    assert spark.read.parquet(path).count() == 4 and not list((tmp_path / "manifest").glob("_adding*"))


def test_literal_rows_equal_created_rows(spark):
    from sparkrec.storage import literal_rows

    schema = "name string, n bigint, flag boolean, tags array<string>, at timestamp, x double"
    rows = [
        ("a", 1, True, ["x", "y"], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 1.5),
        ("", None, None, [], None, None),
        ("a", 1, True, ["x", "y"], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 1.5),
    ]
    built = literal_rows(spark, rows, schema)
    created = spark.createDataFrame(rows, schema)
    assert built.schema == created.schema
    assert built.collect() == created.collect()
    assert built.rdd.getNumPartitions() == 1
    empty = literal_rows(spark, [], schema)
    assert empty.schema == created.schema and empty.count() == 0


def test_text_files_are_bounded(spark, tmp_path, monkeypatch):
    """No reader can split these files, so a task would get a whole one however large it is."""
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    rows = spark.range(25).select(F.col("id").alias("row_seq"), F.lit("two\nlines").alias("user_id")).coalesce(1)
    files.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("part-*"))) == 3
    back = files.read_interactions_csv(spark, str(tmp_path / "csv"), ["user_id"])
    assert sorted(map(tuple, back.collect())) == [(i, "two\nlines") for i in range(25)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_landed_text_is_compressed_in_bounded_files(spark, tmp_path, monkeypatch, fmt):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    rows = spark.range(25).select("id", F.lit("two\nlines").alias("text")).coalesce(1)
    folder = landing.sink_date_partitioned(rows, str(tmp_path), "ratings", dt.datetime(2026, 7, 17, tzinfo=dt.timezone.utc), fmt)
    written = [path.name for path in (tmp_path / folder).glob("part-*")]
    assert len(written) == 3 and all(name.endswith(".gz") for name in written)
    back = landing.read_date_partitioned(spark, str(tmp_path), fmt, "id bigint, text string")
    assert sorted(map(tuple, back.select("id", "text").collect())) == [(i, "two\nlines") for i in range(25)]
