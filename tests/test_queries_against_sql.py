"""Test that each query with DuckDB reference SQL matches it on default, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.builders import write_data_folder
from tests.comparing import assert_same_table, get_physical_plan, run_sql

MODULES = (
    "loading",
    "cleaning",
    "exploration",
    "dashboard",
    "maps",
    "models",
    "streams",
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _find_queries_with_sql() -> list:
    test_cases = []
    for module in MODULES:
        statements = vars(import_module(f"wreckon.queries.{module}_sql"))
        for name, query in vars(import_module(f"wreckon.queries.{module}")).items():
            if callable(query) and name.upper() in statements:
                test_cases.append(
                    pytest.param(query, statements[name.upper()], id=name)
                )
    return test_cases


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "usual":
        return data_dir
    row_counts = (1200, 300) if request.param == "awkward" else (0, 0)
    return write_data_folder(spark, tmp_path_factory.mktemp(request.param), *row_counts)


@pytest.fixture(scope="module")
def outcomes(request, spark, tables):
    """Yield futures for the physical plan and rows of each selected query.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(query):
        result_df = query(spark, tables)
        return get_physical_plan(result_df), result_df.toArrow()

    queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(run_query, query) for query in dict.fromkeys(queries)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), _find_queries_with_sql())
def test_query_matches_sql(tables, outcomes, query, sql):
    plan, rows = outcomes[query].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_table(rows, run_sql(sql, tables))
