"""Compare each named query with its SQL specification on an extract of edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, connect_duckdb
from tidebook.queries.registry import discover_queries
from tidebook.queries.specification import load_specifications

QUERIES = discover_queries()
SQL = {name: sql for name, sql in load_specifications().items() if name in QUERIES}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Run the selected queries concurrently, since a single query on data this small leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, odd_dir)
        return result_df, result_df.toArrow()

    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    )
    pool = ThreadPoolExecutor(4)
    yield {
        item.callspec.id: pool.submit(run_query, item.callspec.id)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_its_sql(results, odd_dir, name, capsys):
    result_df, arrow_table = results[name].result()
    assert_same_rows(
        arrow_table, connect_duckdb(odd_dir).sql(SQL[name]).to_arrow_table()
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []
