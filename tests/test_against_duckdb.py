"""Every job against its DuckDB restatement, on the smallest sample and on the odd-rows copy."""

import pytest

from compare import duckdb_connection, diff
from lapsewatch import jobs
from lapsewatch.sql import oracle_statements

STATEMENTS = oracle_statements()


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_connection(f"{data_root}/{name}") for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_job_matches_duckdb(spark, data_root, connections, sample, query):
    df = getattr(jobs, query)(spark, f"{data_root}/{sample}")
    problem = diff(df, connections[sample], STATEMENTS[query])
    assert problem is None, problem
