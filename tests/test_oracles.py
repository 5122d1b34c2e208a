"""Each job that has DuckDB SQL returns exactly what the SQL states, on the given tables."""

import pytest

from sparkrec.plans import intake, jobs
from sparkrec.plans.oracles import oracle_queries

from tests.compare import assert_same, data_dir


def job(name):
    return getattr(jobs, name, None) or getattr(intake, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(job(name)(spark, folder), oracle_queries()[name], folder)
