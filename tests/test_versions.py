"""Saved feature versions and the catalog key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import quality, versions
from sparkrec.schemas import FEATURE_TABLE
from sparkrec.storage import literal_rows


def test_version_names_with_special_characters_come_back(spark, tmp_path):
    store = versions.FeatureStore(spark, str(tmp_path / "store"))
    names = ["2026/07", "a%20b", "é=1 ?"]
    for n, name in enumerate(names, 1):
        features = literal_rows(spark, [(i, *[None] * (len(FEATURE_TABLE.fields) - 1)) for i in range(n)], FEATURE_TABLE)
        store.save(features, version=name)
    assert {r.version: r["count"] for r in store.versioned_rows().groupBy("version").count().collect()} == {name: n for n, name in enumerate(names, 1)}
    assert [store.read(name).count() for name in names] == [1, 2, 3]


def _features(spark, users, rating):
    rows = [(i, u, "p", rating, *[None] * (len(FEATURE_TABLE.fields) - 4)) for i, u in enumerate(users)]
    return spark.createDataFrame(rows, FEATURE_TABLE)


def test_a_failed_save_leaves_the_earlier_copy(spark, tmp_path):
    store = versions.FeatureStore(spark, str(tmp_path / "store"))
    users = [f"u{i}" for i in range(50)]
    store.write_live(_features(spark, users, 1.0))
    store.save(_features(spark, users, 1.0), version="v1")
    fails = F.when(F.col("user_id") == "u7", F.raise_error(F.lit("made to fail"))).otherwise(F.col("price_scaled"))
    broken = _features(spark, users, 2.0).withColumn("price_scaled", fails.cast("double"))
    for save in (store.write_live, lambda rows: store.save(rows, version="v1")):
        with pytest.raises(Exception, match="made to fail"):
            save(broken)
    for rows in (store.read(), store.read("v1"), store.versioned_rows()):
        assert [tuple(r) for r in rows.groupBy("rating").count().collect()] == [(1.0, 50)]
    assert store.registry().count() == 1
    store.save(_features(spark, users[:3], 3.0), version="v1")
    assert store.read("v1").count() == store.versioned_rows().filter("rating = 3").count() == 3


def test_lookups_read_only_the_buckets_they_need(spark, tmp_path):
    store = versions.FeatureStore(spark, str(tmp_path / "store"))
    users = [f"u{i}" for i in range(200)]
    for version in ("v1", "v2"):
        store.save(_features(spark, users, 1.0), version=version)
    store.write_live(_features(spark, users, 2.0))
    requests = spark.createDataFrame([(1, "u5", "p", "v1"), (2, "u5", "q", "v1"), (3, "u6", "p", None)], "request_id long, user_id string, product_id string, version string")
    found = versions.lookup_features(requests, store.registry(), store.live_rows(), store.versioned_rows())
    assert {r.request_id: (r.status, r.rating) for r in found.collect()} == {1: ("found", 1.0), 2: ("not_found", None), 3: ("found", 2.0)}
    plan = found._jdf.queryExecution().toString()
    bucket = {u: spark.range(1).select(versions.bucket_of(F.lit(u))).first()[0] for u in ("u5", "u6")}
    filters = [line for line in plan.splitlines() if "FileScan" in line and "PartitionFilters" in line and "bucket" in line]
    assert any(f"= {bucket['u5']})" in line and "= v1)" in line for line in filters)
    assert any(f"= {bucket['u6']})" in line for line in filters)


def test_drift_needs_two_registered_versions(spark):
    when = dt.datetime(2026, 7, 1)
    registry = spark.createDataFrame([("v1", when), ("v2", when), ("v1", when)], "version string, saved_at timestamp")
    schema = "version string, " + ", ".join(f"{f} double" for f in versions.DRIFT_FEATURES)
    copies = spark.createDataFrame([("v1", *[1.0] * 8), ("v1", *[3.0] * 8), ("v2", float("nan"), *[5.0] * 7), ("other", *[9.0] * 8)], schema)
    rows = {r.feature: r for r in versions.feature_drift(registry, copies).collect()}
    assert len(rows) == 8 and rows["rating"].current_mean is None and rows["rating"].mean_difference is None
    assert rows["category_code"][1:] == ("v1", "v2", 2.0, 5.0, 3.0, 1.0, 0.0, -1.0)
    assert versions.feature_drift(registry.filter("version = 'v1'"), copies).count() == 0
    assert versions.feature_drift(registry.filter("false"), copies).count() == 0
    with pytest.raises(versions.UnknownVersionError):
        versions.feature_drift(registry, copies, base="other")


def test_repeated_catalog_key_stops_the_run(spark):
    products = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c"), (None, "c")], "product_id string, name string")
    quality.require_unique_catalog_key(products)
    with pytest.raises(quality.DataQualityError, match="repeats 1 product"):
        quality.require_unique_catalog_key(products.unionByName(products.filter("product_id = '1'")))


def test_copies_of_the_live_table_need_no_shuffle(spark, tmp_path):
    store = versions.FeatureStore(spark, str(tmp_path / "store"))
    store.write_live(_features(spark, [f"u{i}" for i in range(50)], 1.0))
    assert "Exchange" not in versions.in_buckets(store.live_rows())._jdf.queryExecution().executedPlan().toString()
    store.save(store.live_rows(), version="v1")
    assert sorted(map(tuple, store.read("v1").select("row_seq", "user_id").collect())) == [(i, f"u{i}") for i in range(50)]
    buckets = [rows.select("user_id", "bucket").collect() for rows in (store.live_rows(), store.versioned_rows())]
    assert sorted(map(tuple, buckets[0])) == sorted(map(tuple, buckets[1]))
