"""The monthly backtest on events made up for the test."""

from datetime import datetime

import pytest

from sparkrec.operators.backtest import monthly_backtest

EVENTS = "user_id string, product_id string, rating double, event_timestamp timestamp"


def event(user, product, month, rating=5.0):
    return user, product, rating, datetime(2026, month, 3)


def test_months_know_only_what_was_before(spark, tmp_path):
    events = [
        event("a", "p1", 1), event("b", "p1", 1), event("b", "p2", 1), event("c", "p3", 1), event("c", "p3", 1),
        event("a", "p3", 2), event("a", "p9", 2),  # the list of a is p2, p3; nobody had p9 yet
        event("b", "p1", 2), event("c", "p1", 2, 2.0), event("d", "p1", 2),  # had before, not liked, and a new user
    ]
    run = lambda rows, name: [tuple(r) for r in monthly_backtest(spark.createDataFrame(rows, EVENTS), str(tmp_path / name)).orderBy("month").collect()]
    (february,) = run(events, "first")
    gain = 0.6309297535714575  # of a hit in second place
    assert february[1:] == (1, pytest.approx(0.2), pytest.approx(0.5), pytest.approx(gain / (1 + gain)))
    later = run([*events, event("a", "p2", 3), event("b", "p3", 3, 4.0)], "second")
    assert later[0] == february and len(later) == 2


def test_no_month_to_evaluate(spark, tmp_path):
    assert monthly_backtest(spark.createDataFrame([event("a", "p1", 1)], EVENTS), str(tmp_path / "work")).count() == 0
