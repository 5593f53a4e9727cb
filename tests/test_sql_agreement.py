"""Tests that every query with reference SQL returns the same result as that SQL."""

import pytest

from flickfactor.plans.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql, sample_data_dir

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_data(spark, name):
    data_dir = sample_data_dir("sf0.001")
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, scalable_plans, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        empty_dir,
    )
