"""Compare each query that has a SQL equivalent with DuckDB's result for that SQL."""

import pytest

from tests.support import assert_results_equal, run_sql
from wardstar.crosscheck import load_sql_statements
from wardstar.registry import all_queries

SQL = load_sql_statements()

QUERIES = {name: query for name, query in all_queries().items() if name in SQL}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, awkward_data, name):
    expected = run_sql(SQL[name], awkward_data)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, awkward_data), expected)
