"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from compare import compare_rows, duck_connection
from marketlens.plans import jobs
from marketlens.plans.oracles import oracle_names, oracle_query


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    res = duck.execute(oracle_query(name))
    assert [d[0] for d in res.description] == df.columns
    problems = compare_rows([tuple(r) for r in df.collect()], res.fetchall(), df.columns)
    assert not problems, problems
