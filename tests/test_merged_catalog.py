"""Merging the own and the outside catalog, on products made up for the test and on the given tables."""

import json

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import prepare, quality
from sparkrec.operators.merged_catalog import merge_catalogs
from sparkrec.plans import intake
from sparkrec.storage import read_table

from tests.compare import data_dir

PRODUCTS = "product_id string, name string, category string, price string, popularity_score string"


def poll(number, day, *products):
    fields = ["id", "title", "category", "price", "rating"]
    return number, day, json.dumps({"products": [dict(zip(fields, p)) for p in products]})


def merged(spark, tmp_path, own, polls):
    snapshots = spark.createDataFrame(polls, "snapshot_id long, day string, payload string")
    snapshots = snapshots.select("snapshot_id", F.to_timestamp("day").alias("fetched_at"), "payload")
    rows = merge_catalogs(spark.createDataFrame(own, PRODUCTS), snapshots, str(tmp_path / "work")).collect()
    return sorted(tuple(r) for r in rows)


def test_own_products_win_and_each_id_stays_once(spark, tmp_path):
    own = [
        ("1", "b", "toys", "10", "3"), ("1", "a", "toys", "9.5", "4"), ("01", "a", "toys", "9.5", "4"), ("01", "a", "toys", "9.5", "4"),
        ("api-5", "own", "toys", "99", "1"), ("api-6", "own", "toys", "-1", "1"), (None, "x", "toys", "1", "1"), ("2", None, "toys", "1", "1"),
    ]
    polls = [
        poll(1, "2026-07-01", (9, "old", "toys", 1.0, 1.0)),
        poll(2, "2026-07-02", (8, "less", "toys", 1.0, 1.0)),
        poll(3, "2026-07-02", (5, "out", "toys", 1.0, 1.0), (6, "out", "toys", 2.0, 1.0), (7, "bad", "toys", 2.0, 5.5)),
        poll(4, "2026-07-03"),  # a poll without products can't be used
    ]
    assert merged(spark, tmp_path, own, polls) == [
        ("01", "a", "toys", 9.5, 4.0, "api"), ("1", "a", "toys", 9.5, 4.0, "api"),
        ("api-5", "own", "toys", 99.0, 1.0, "api"), ("api-6", "out", "toys", 2.0, 1.0, "external_api"),
    ]


def test_only_own_products_without_a_usable_poll(spark, tmp_path):
    assert merged(spark, tmp_path, [("1", "a", "toys", "2", "3")], [poll(1, "2026-07-01")]) == [("1", "a", "toys", 2.0, 3.0, "api")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_catalog_is_valid_and_multiplies_no_interaction(spark, scale):
    catalog = intake.merge_catalogs(spark, data_dir(scale))
    assert quality.validate_products(catalog.drop("source")).first()["issues"] == []
    complete = prepare.drop_incomplete(read_table(spark, data_dir(scale), "interaction_log"))
    assert prepare.enrich_interactions(complete, catalog.drop("source")).count() == complete.count()
