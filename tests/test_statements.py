"""Every query with a SQL definition matches it on realistic, edge-case and empty data."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from basketry.cli import all_queries
from basketry.statements import get_statement
from tests.support import assert_matches_sql

UNSORTED_REPORTS = {"first_vs_repeat", "first_vs_repeat_profile"}
OTHER_SORTED_QUERIES = {"feed_to_basket_report", "adhoc_sql"}


def discover_sql_queries():
    for name, query in sorted(all_queries().items()):
        package_dir = Path(inspect.getfile(query)).parent
        if (package_dir / "sql" / f"{name}.sql").exists():
            ordered = name in OTHER_SORTED_QUERIES or (
                package_dir.name == "reports" and name not in UNSORTED_REPORTS
            )
            yield pytest.param(query, ordered, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime on data this small."""

    def compare(query, ordered, data_dir):
        assert_matches_sql(
            query(spark, data_dir), data_dir, get_statement(query.__name__), ordered
        )

    cases = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            compare,
            case["query"],
            case["ordered"],
            request.getfixturevalue(case["data"]),
        )
        for name, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "ordered"), list(discover_sql_queries()))
def test_query_matches_sql_definition(request, comparisons, query, ordered, data):
    comparisons[request.node.name].result()
