"""Preparation, features, split and profiles on a small worked example."""

import datetime as dt

import pytest

from sparkrec.operators import features as feat
from sparkrec.operators import prepare as prep
from sparkrec.operators import profile, split, versions

PRODUCTS = [("p1", "n1", "books", "10", "4"), ("p2", "n2", "Toys", "20", "2"), ("p3", "n3", "books", "40", "5"),
            ("p4", "n4", "garden", "1000", "1")]
EVENTS = [(1, "u1", "p1", "5"), (2, "u2", "p1", "3"), (3, "u1", "p2", "4"), (4, "u2", "p2", "2"), (5, "u3", "p3", "1"),
          (6, "u2", "p9", "4"), (7, None, "p1", "5")]


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    products = spark.createDataFrame(PRODUCTS, "product_id string, name string, category string, price string, popularity_score string")
    events = spark.createDataFrame(
        [(s, u, p, r, "2026-07-01 10:00:00", "1", "s") for s, u, p, r in EVENTS],
        "row_seq long, user_id string, product_id string, rating string, event_timestamp string, purchase_flag string, session_id string",
    )
    return prep.prepare_interactions(events, products, str(tmp_path_factory.mktemp("prep"))).cache()


def test_prepared_rows(prepared):
    got = {r.row_seq: (r.category, r.category_code, round(r.price_scaled, 6), round(r.popularity_scaled, 6))
           for r in prepared.collect()}
    assert got == {
        1: ("books", 2, -1.0, 0.447214), 2: ("books", 2, -1.0, 0.447214), 3: ("Toys", 0, 0.0, -1.341641),
        4: ("Toys", 0, 0.0, -1.341641), 5: ("books", 2, 2.0, 1.341641), 6: ("Unknown", 1, 0.0, 0.447214),
    }


def test_features_split_and_profiles(prepared):
    features = feat.feature_table(prepared)
    users = {r.user_id: (r.user_activity_frequency, r.user_avg_rating) for r in feat.user_features(features).collect()}
    assert users == {"u1": (2, 4.5), "u2": (3, 3.0), "u3": (1, 1.0)}
    items = {r.product_id: (r.item_popularity, r.item_avg_rating) for r in feat.item_features(features).collect()}
    assert items == {"p1": (2, 4.0), "p2": (2, 3.0), "p3": (1, 1.0), "p9": (1, 4.0)}
    test = split.holdout_last_positive(features)
    assert sorted((r.user_id, r.row_seq) for r in test.collect()) == [("u1", 3), ("u2", 6)]
    train = split.train_split(features, test)
    assert sorted(r.row_seq for r in train.collect()) == [1, 2, 4, 5]
    hist = [r["count"] for r in profile.rating_histogram(prepared).orderBy("bin").collect()]
    assert hist == [1, 1, 1, 3]
    assert profile.interaction_sparsity(prepared).first().sparsity == 0.5
    corr = {(r.x, r.y): r.corr for r in profile.feature_correlation(prepared).collect()}
    assert corr[("rating", "rating")] == 1.0 and corr[("price_scaled", "rating")] == corr[("rating", "price_scaled")]


def test_constant_and_all_null_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.1, None), (2, 0.1, None), (3, 0.1, None)], "row_seq long, price double, popularity_score double")
    got = prep.standardize(prep.impute_median(df)).orderBy("row_seq").collect()
    assert [r.price_scaled for r in got] == [0.0, 0.0, 0.0]
    assert [r.popularity_scaled for r in got] == [None, None, None]


def test_feature_store_versions_and_lookup(spark, tmp_path):
    store = versions.FeatureStore(spark, str(tmp_path / "store"))
    rows = [(1, "u1", "p1", 5.0, 0.1, 0.2, 1, 2, 4.5, 4.0, 2), (2, "u1", "p1", 3.0, 0.1, 0.2, 1, 2, 4.5, 4.0, 2)]
    from sparkrec.schemas import FEATURE_TABLE

    live = store.write_live(spark.createDataFrame(rows, FEATURE_TABLE))
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    store.save(live, version="v1", saved_at=t0)
    store.save(live.filter("row_seq = 2"), version="v2", saved_at=t0 + dt.timedelta(hours=1))
    store.save(live, version="v1", saved_at=t0 + dt.timedelta(hours=2))
    order = [(r.version, r.position, r.saves) for r in versions.feature_versions(store.registry()).orderBy("position").collect()]
    assert order == [("v1", 1, 2), ("v2", 2, 1)]
    assert store.read("v2").count() == 1 and store.read("latest").count() == 2
    with pytest.raises(versions.UnknownVersionError):
        store.read("v3")
    # Made-up requests: live, versioned, unknown version, unknown user.
    req = spark.createDataFrame([(1, "u1", "p1", None), (2, "u1", "p1", "v2"), (3, "u1", "p1", "Latest"), (4, "x", "p1", "")],
                                "request_id long, user_id string, product_id string, version string")
    got = {r.request_id: (r.version, r.status, r.row_seq) for r in
           versions.lookup_features(req, store.registry(), store.read(), store.versioned_rows()).collect()}
    assert got == {1: ("latest", "found", 1), 2: ("v2", "found", 2), 3: ("Latest", "version_not_found", None), 4: ("", "not_found", None)}


def test_exact_medians(spark):
    import random

    import numpy as np

    rng = random.Random(5)
    for n in (1, 2, 7, 4000):
        vals = [round(rng.choice([rng.uniform(0, 50), 3.0]), 2) for _ in range(n)]
        df = spark.createDataFrame([(v, v if i % 2 else None) for i, v in enumerate(vals)], "price double, popularity_score double")
        got = prep.exact_medians(df).first()
        assert got.price_median == pytest.approx(float(np.median(vals)), abs=1e-12)
        odd_vals = [v for i, v in enumerate(vals) if i % 2]
        assert got.popularity_score_median == (pytest.approx(float(np.median(odd_vals)), abs=1e-12) if odd_vals else None)
