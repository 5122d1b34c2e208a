"""Jobs without a SQL statement of their result, checked by the laws their result must obey."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkrec.operators import catalog, quality
from sparkrec.plans import intake, jobs
from sparkrec.schemas import FEATURE_COLUMNS
from sparkrec.storage import read_table

from tests.compare import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_approximate_medians_are_close_in_rank(spark, odd):
    got = jobs.impute_median_approx(spark, odd).first()
    parsed = jobs._parsed_enriched(spark, odd).select("price", "popularity_score").toPandas()
    for column, value in (("price", got.price_median), ("popularity_score", got.popularity_median)):
        values = parsed[column].dropna().sort_values().to_numpy()
        n = len(values)
        assert value in set(values)
        low, high = (values < value).sum(), (values <= value).sum()
        assert low - 0.01 * n <= n / 2 <= high + 0.01 * n


def test_ingest_batch_lands_the_dump_and_the_newest_usable_poll(spark, odd):
    landed = {r.source: r for r in intake.ingest_batch(spark, odd).collect()}
    assert set(landed) == {"ratings", "api", "external_api"}
    assert landed["ratings"].rows == read_table(spark, odd, "rating_events").count()
    assert landed["api"].rows == read_table(spark, odd, "movie_items").count()
    assert all(r.path.endswith("/2026-07-17") for r in landed.values())


def test_feature_snapshot_and_tables(spark, odd):
    row = intake.feature_snapshot(spark, odd).first()
    features = jobs.feature_table(spark, odd)
    assert row.row_count == features.count() and row.feature_columns == FEATURE_COLUMNS
    assert row.version == "v20260717090000"
    tables = {r.table_name: r for r in jobs.sink_feature_tables(spark, odd).collect()}
    assert tables["user_features"].rows == features.select("user_id").distinct().count()
    assert tables["item_features"].key_unique and tables["interaction_features"].key_unique is None
    assert tables["interaction_features"].rows == features.count()


def test_public_feature_table_keeps_every_rated_line(spark, odd):
    got = intake.public_feature_table(spark, odd)
    rated = read_table(spark, odd, "rating_events").filter(F.col("rating").isNotNull()).count()
    assert got.count() == rated
    assert got.filter(F.col("price_scaled").isNull() | F.col("category_code").isNull()).count() == 0


def test_training_laws(spark, odd):
    m = jobs.train_and_evaluate(spark, odd).first()
    assert m.rmse >= 0 and all(0 <= v <= 1 for v in (m.precision_at_5, m.recall_at_5, m.ndcg_at_5))
    assert abs(m.precision_at_5 - m.recall_at_5 / 5) < 1e-12
    features = jobs.feature_table(spark, odd)
    assert m.train_rows == jobs.train_split(spark, odd).count()
    assert m.test_rows == jobs.holdout_last_positive(spark, odd).count()
    counts = {r.table_name: r.rows for r in jobs.model_tables(spark, odd).collect()}
    assert counts["user_factors"] == features.select("user_id").distinct().count()
    assert counts["item_factors"] == features.select("product_id").distinct().count()
    assert counts["seen"] == jobs.rating_matrix(spark, odd).count()


def test_nmf_factors_are_finite_and_non_negative(spark, odd):
    rows = jobs.nmf_fit(spark, odd).toPandas()
    flat = pd.Series([v for f in rows["factors"] for v in f])
    assert len(rows) > 0 and flat.notna().all() and (flat >= 0).all() and all(len(f) == 3 for f in rows["factors"])


def test_quarantine_leaves_clean_rows(spark, odd):
    rows = intake.quarantine_bad_rows(spark, odd)
    log, products = read_table(spark, odd, "interaction_log"), read_table(spark, odd, "product_catalog")
    assert rows.filter("dataset = 'interactions'").count() == log.count()
    assert rows.filter("dataset = 'products'").count() == products.count()
    clean = log.join(rows.filter("accepted AND dataset = 'interactions'").select("row_seq"), "row_seq", "left_semi")
    assert clean.count() > 0 and quality.validate_interactions(clean).first().issues == []
    # Judged alone, each kind of fault is found as often as the summary counts it.
    found = {(r.dataset, r.issue): r["count"] for r in rows.select("dataset", F.explode("issues").alias("issue")).groupBy("dataset", "issue").count().collect()}
    summary = {r.dataset: r for r in (quality.validate_interactions(log).first(), quality.validate_products(products).first())}
    assert found["interactions", "duplicate_rows"] == summary["interactions"].duplicate_rows
    assert found["interactions", "rating_range"] == summary["interactions"].invalid_rating_values
    assert found["products", "duplicate_rows"] == summary["products"].duplicate_rows
    assert found["products", "invalid_price"] == summary["products"].invalid_price_values


def test_catalog_history(spark):
    def payload(*products):
        keys = ("id", "title", "category", "price", "rating")
        return json.dumps({"products": [dict(zip(keys, p)) for p in products]})

    a, b = (1, "a", "toys", 1.5, 4.0), (2, "b", None, 2.5, 3.0)
    # Made-up polls, not in order: number 3 has a new price, 4 fails, 5 lacks the first product, 7 replaces 6.
    polls = {
        2: (2, payload(a, (1, "copy", "toys", 9.0, 1.0), b)), 1: (1, payload(a, b)), 3: (3, payload((1, "a", "toys", 1.6, 4.0), b)),
        4: (4, "{}"), 5: (5, payload(b)), 6: (6, payload(b)), 7: (6, payload(a, b)),
    }
    rows = [(i, dt.datetime(2026, 7, day), body) for i, (day, body) in polls.items()]
    df = spark.createDataFrame(rows + rows[:2], "snapshot_id bigint, fetched_at timestamp, payload string")
    got = sorted((r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.polls) for r in catalog.catalog_history(df).collect())
    assert got == [("api-1", 1, 3, 1.5, 2), ("api-1", 3, 5, 1.6, 1), ("api-1", 6, None, 1.5, 1), ("api-2", 1, None, 2.5, 5)]
