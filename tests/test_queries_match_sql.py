"""Tests that every named query with reference SQL returns the same schema and rows as that SQL.

The plan of each materialized intermediate result is also checked for scalability.
"""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.plans.catalog import discover_queries, load_reference_sql
from tests.support import (
    assert_same_rows,
    assert_scalable,
    run_sql,
    get_sample_data_dir,
    started_cases,
    watched_writes,
)

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if load_reference_sql(query)
}


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"sample": get_sample_data_dir("sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_query(name, data):
        return assert_scalable(QUERIES[name](spark, folders[data])).toArrow()

    with watched_writes(assert_scalable), started_cases(
        request, run_query
    ) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(result_of, folders, name, data):
    expected = run_sql(folders[data], load_reference_sql(QUERIES[name]))
    actual = result_of(name=name, data=data)
    assert expected.num_rows > 0
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)
