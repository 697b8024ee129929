"""Check that every query with reference SQL matches the DuckDB result for that SQL."""

import pytest

from millrace.catalog import discover_queries, load_query_sql
from tests.support import assert_matches_sql, run_ahead

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if load_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, huge_spark, plant_dir, awkward_dir, empty_dir):
    inputs = {
        "plant": (spark, plant_dir),
        "awkward_and_split": (huge_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, data: str) -> None:
        session, snapshot_dir = inputs[data]
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, snapshot_dir),
            snapshot_dir,
            load_query_sql(QUERIES_WITH_SQL[name]),
        )

    with run_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["plant", "awkward_and_split", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
