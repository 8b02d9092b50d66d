"""Compare each query that has a SQL equivalent against that SQL on the sample, edge-case and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, get_physical_plan

PLAN_MODULES = (
    "blocks",
    "entities",
    "files",
    "graph",
    "layout",
    "news",
    "search",
    "sentiment",
    "topics",
)
QUERIES_WITH_SQL = {
    name.lower(): (getattr(module, name.lower()), sql)
    for module in (
        importlib.import_module(f"paperloom.plans.{module_name}")
        for module_name in PLAN_MODULES
    )
    for name, sql in vars(importlib.import_module(f"{module.__name__}_sql")).items()
    if name.isupper()
    and getattr(getattr(module, name.lower(), None), "__module__", None)
    == module.__name__
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, because a single small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name: str, tables: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        session = spark.newSession()
        for setting in CLUSTER_LIKE_CONF.items() if tables == "awkward" else ():
            session.conf.set(*setting)
        result = query(session, data_dirs[tables])
        plan = get_physical_plan(result)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_sql(
            result, data_dirs[tables], sql, may_be_empty=tables == "empty"
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(compare_with_sql, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
