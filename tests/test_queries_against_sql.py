"""Tests that each query with a reference SQL implementation matches it on realistic, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from remitwatch import queries
from tests.support import assert_same_rows, run_sql


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            query_namespace = vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            )
            for name, sql in vars(importlib.import_module(module.name)).items():
                query = query_namespace.get(name.lower()) if name.isupper() else None
                if getattr(query, "__module__", None) == query_namespace["__name__"]:
                    yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit all selected cases to a thread pool, since single-threaded planning dominates small queries."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(results, request, query, sql, tables):
    assert_same_rows(
        results[query, tables].result(), run_sql(request.getfixturevalue(tables), sql)
    )
