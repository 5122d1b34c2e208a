"""Quality checks on small hand-made tables, including the dirty cases."""

import pytest

from sparkrec.operators import quality

INTERACTIONS = "user_id string, product_id string, rating string, event_timestamp string, purchase_flag string, session_id string"
PRODUCTS = "product_id string, name string, category string, price string, popularity_score string"


def test_valid_interactions_have_no_issues(spark):
    rows = [
        ("U001", "P001", "5", "2026-07-01 10:21:00", "1", "U001-session"),
        ("U002", "P002", "4", "2026-07-02 10:21:00", "0", "U002-session"),
    ]
    r = quality.validate_interactions(spark.createDataFrame(rows, INTERACTIONS)).first()
    assert r.rows == 2 and r.issues == [] and r.rating_range_ok


def test_missing_category_reported(spark):
    df = spark.createDataFrame([("P001", None)], "product_id string, category string")
    r = quality.product_metrics(df).first()
    assert r.issues == ["missing_columns", "missing_values", "missing_category"]
    assert r.missing_columns == ["name", "popularity_score", "price"]
    assert r.invalid_price_values == 1 and r.invalid_popularity_values == 1


def test_dirty_interactions(spark):
    # Made-up rows with a repeat, missing ids, a bad rating and a bad time.
    rows = [
        ("u1", "p1", "5", "2026-07-01 10:00:00", "1", "s1"),
        ("u1", "p1", "5", "2026-07-01 10:00:00", "1", "s1"),
        (None, "p2", "0", "2026-07-01 11:00:00", "1", "s2"),
        ("u2", "p2", "abc", "not-a-date", "0", "s2"),
        ("u3", None, None, None, "1", "s3"),
    ]
    r = quality.interaction_metrics(spark.createDataFrame(rows, INTERACTIONS)).first()
    assert (r.rows, r.missing_values, r.duplicate_rows) == (5, 4, 1)
    assert (r.invalid_rating_values, r.invalid_timestamps) == (3, 2)
    assert r.issues == quality.INTERACTION_ISSUES[1:]


def test_dirty_products(spark):
    rows = [("p1", "a", "books", "10", "0"), ("p2", "b", None, "0", "5"), ("p3", "c", "toys", "abc", "5.01"),
            ("p1", "d", "books", "12", "3")]
    r = quality.product_metrics(spark.createDataFrame(rows, PRODUCTS)).first()
    assert (r.rows, r.missing_values, r.duplicate_rows) == (4, 1, 0)
    assert (r.invalid_price_values, r.invalid_popularity_values) == (2, 1)
    assert r.issues == ["missing_values", "missing_category", "invalid_price", "invalid_popularity"]


def test_missing_tokens_are_missing_and_equal_in_duplicates(spark):
    rows = [("u1", "p1", "4", "2026-07-01", "1", "NA"), ("u1", "p1", "4", "2026-07-01", "1", None)]
    r = quality.interaction_metrics(spark.createDataFrame(rows, INTERACTIONS)).first()
    assert r.missing_values == 2 and r.duplicate_rows == 1


def test_empty_table_passes(spark):
    r = quality.validate_interactions(spark.createDataFrame([], INTERACTIONS)).first()
    assert r.rows == 0 and r.issues == [] and r.rating_range_ok


def test_absent_rating_raises_range_too(spark):
    df = spark.createDataFrame([("u1", "p1")], "user_id string, product_id string")
    r = quality.interaction_metrics(df).first()
    assert r.issues == ["missing_columns", "rating_range"]
    assert r.invalid_rating_values == 1 and r.invalid_timestamps == 1


def test_gate_writes_report_then_fails(spark, tmp_path):
    rows = [("u1", "p1", "9", "2026-07-01", "1", "s")]
    inter = spark.createDataFrame(rows, INTERACTIONS)
    prods = spark.createDataFrame([("p1", "a", "books", "1", "1")], PRODUCTS)
    path = str(tmp_path / "report")
    with pytest.raises(quality.DataQualityError, match="rating_range"):
        quality.quality_gate(inter, prods, path)
    saved = spark.read.parquet(path).collect()
    assert {r.dataset for r in saved} == {"interactions", "products"} and not saved[0].passed
    ok = quality.quality_gate(inter, prods, str(tmp_path / "report2"), gate=False)
    assert ok.count() == 2
