"""Check that each query with a SQL statement of the same name returns the same columns and rows as that statement."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_data_dir, started_ahead

PACKAGES = ("store", "warehouse", "demand", "forecast", "streaming", "listings")


def discover_sql_queries():
    for package in PACKAGES:
        queries = import_module(f"orderloom.{package}.queries")
        for name, statement in vars(import_module(f"orderloom.{package}.sql")).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(queries, name.lower())
            ):
                yield pytest.param(
                    getattr(queries, name.lower()), statement, id=name.lower()
                )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def compare(query, statement):
        data_dir = get_data_dir("sf0.01")
        assert_matches_sql(query(spark, data_dir), data_dir, statement)

    with started_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_its_sql(request, comparisons, query, statement):
    comparisons[request.node.name].result()
